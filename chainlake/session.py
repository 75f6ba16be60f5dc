"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every chainlake job relies on: UTC session time (block and ingest
# times are UTC), adaptive execution for runtime re-planning and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "chainlake",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the chainlake defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is static, so it is read from the session's configuration.
    Where nothing is configured, ``fallback`` is used. Only a local session may
    do without both: it gets a folder under ``TMPDIR``, which on a cluster the
    executors would not share.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and not fallback and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = fallback or os.path.join(os.environ.get("TMPDIR", "/tmp"), f"chainlake-{uuid.uuid4().hex[:12]}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/chainlake-{label}-{uuid.uuid4().hex[:12]}"
