"""Quality rules, and an isolation forest for what they do not name.

Random splits of text statistics set unusual documents apart early, so a short
path means an odd document. How short is too short is learnt from labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.statistics import COUNTS, ratios, statistics
from chainlake.llm.text import given_id
from chainlake.session import shared_dir

# Left out of the forest: good documents vary as widely in these as bad ones.
UNUSED = ("digits", "dup_lines", "line_words")


def path_length(rows: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of so many rows."""
    n = np.maximum(np.asarray(rows, np.float64), 2)
    return np.where(np.asarray(rows) < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


@dataclass
class IsolationForest:
    """Trees as arrays: measure (-1 for a leaf), limit, first child, path length."""

    trees: list[np.ndarray]
    rows: int

    @classmethod
    def fit(cls, samples: list[np.ndarray], seed: int = 5) -> IsolationForest:
        """A tree for each sample. All samples have the same number of rows."""
        random = np.random.default_rng(seed)
        return cls([_tree(data, random) for data in samples], len(samples[0]))

    def score(self, data: np.ndarray) -> np.ndarray:
        """0 to 1; higher is odder."""
        total, every = np.zeros(len(data)), np.arange(len(data))
        for measure, limit, child, length in self.trees:
            node = np.zeros(len(data), np.int64)
            while (inner := measure[node] >= 0).any():
                right = data[every, np.maximum(measure[node], 0).astype(np.int64)] > limit[node]
                node = np.where(inner, child[node].astype(np.int64) + right, node)
            total += length[node]
        return 2 ** (-total / max(1, len(self.trees)) / max(1.0, float(path_length(self.rows))))


def _tree(data: np.ndarray, random: np.random.Generator) -> np.ndarray:
    deepest = int(np.ceil(np.log2(max(2, len(data)))))
    nodes, waiting = [[-1.0, 0.0, 0.0, 0.0]], [(0, data, 0)]
    while waiting:
        at, rows, depth = waiting.pop()
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        uneven = np.flatnonzero(high > low)
        if depth == deepest or not len(uneven):
            nodes[at][3] = depth + float(path_length(len(rows)))
            continue
        measure = int(random.choice(uneven))
        limit = float(random.uniform(low[measure], high[measure]))
        nodes[at][:3] = measure, limit, len(nodes)
        above = rows[:, measure] > limit
        waiting += [(len(nodes), rows[~above], depth + 1), (len(nodes) + 1, rows[above], depth + 1)]
        nodes += [[-1.0, 0.0, 0.0, 0.0], [-1.0, 0.0, 0.0, 0.0]]
    return np.array(nodes).T


def tree_samples(rows: DataFrame, measures: dict[str, Column], trees: int = 200, size: int = 256, seed: int = 5) -> list[np.ndarray]:
    """Measures of ``size`` rows for each tree, drawn from all rows; of every row if there are fewer.

    Hashes of ``id``, ``twin`` and the tree's number decide, so a rerun draws the same rows.
    """
    share = min(1.0, 1.4 * size / max(1, rows.count()))  # some to spare: chance gives a tree more or fewer
    limit = min(2**63 - 1, int(share * 2**64) - 2**63)
    drawn = rows.select("id", "twin", *[c.alias(n) for n, c in measures.items()], F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.xxhash64("id", "twin", tree) <= F.lit(limit)).alias("trees")).where(
        F.size("trees") > 0).toPandas().sort_values(["id", "twin"])
    if not len(drawn):
        return []
    data, random = drawn[list(measures)].to_numpy(np.float64), np.random.default_rng(seed)
    row, tree = np.repeat(np.arange(len(drawn)), drawn["trees"].map(len)), np.concatenate(drawn["trees"].to_list())
    mine = [row[tree == t] for t in range(trees)]
    size = min(size, min(map(len, mine)))
    return [data[random.choice(m, size, replace=False)] for m in mine]


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def threshold(scored: DataFrame, lost: float = 0.01) -> float:
    """The score above which labelled documents are most often bad.

    Of the good ones (``label`` 1) at most the share ``lost`` may lie above it.
    Without good or without bad ones, nothing is rejected.
    """
    counts = scored.groupBy(F.round("score", 3).alias("score")).agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).orderBy("score").collect()  # 1,001 at most
    score, good, bad = (np.array([float(r[c]) for r in counts]) for c in ("score", "good", "bad"))
    if not len(counts) or not good.sum() or not bad.sum():
        return 1.0
    good_above, bad_above = 1 - np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    gain = np.where(good_above <= lost, bad_above - good_above, -1.0)
    return float(score[gain.argmax()]) + 0.0005


def judge_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's rule statistics, and whether it is worth keeping.

    Columns: ``doc_id``, the counts of ``statistics``, ``base_failed``,
    ``anomaly`` (0 to 1) and ``kept``. Each tree of the forest is grown on a
    sample of all documents that pass the base rules; all labelled documents
    that pass them set the threshold. ``labels`` has
    ``doc_id`` and ``quality``; nulls there are passed over. A null text counts
    as empty and fails. Repeated rows get repeated results.
    """
    shared_dir(docs.sparkSession)
    counted = statistics(docs).checkpoint()  # the texts are read once
    measures = {name: column for name, column in ratios().items() if name not in UNUSED}
    names = list(measures)
    samples = tree_samples(counted.where(~base_failed()), measures)
    forest = IsolationForest.fit(samples) if samples else IsolationForest([], 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.column_stack([batch.column(n).to_numpy() for n in names])
            table = pa.Table.from_batches([batch]).drop_columns(names)
            yield from table.append_column("anomaly", pa.array(forest.score(data))).to_batches()

    scored = counted.select("id", *COUNTS, *[c.alias(n) for n, c in measures.items()]).mapInArrow(
        score, "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double").checkpoint()
    taught = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max("quality").alias("label"))
    limit = threshold(scored.where(~base_failed()).join(taught, "id").withColumnRenamed("anomaly", "score"))
    return scored.select(given_id().alias("doc_id"), *COUNTS, base_failed().alias("base_failed"), "anomaly",
                         (~base_failed() & (F.col("anomaly") <= limit)).alias("kept"))
