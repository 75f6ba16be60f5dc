"""The operators applied to a dataset folder, each with a compact result.

Texts, files and spans that an operator returns become counts and digests here,
so results of two runs or two engines can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import (anomalies, byte_passages, decontaminate, fill_in_middle, licenses, near_duplicates, packing, pii, quality,
                           token_counts, token_files, whitening, word_windows)
from chainlake.session import scratch_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _length(runs: str) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to binary files and read back."""
    path = scratch_path(spark, "token-ids")
    token_files.write_ids(_read(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_ids(spark, path)


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur before."""
    return byte_passages.repeated_bytes(_read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", _length("removed").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    return word_windows.repeated_passages(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", _length("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document, exact or edited."""
    return decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).drop("twin")


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes.

    ``base_labels`` come from the phrases alone. ``score`` is the largest share
    of a notice's words in place; a phrase without a notice counts as a half.
    """
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.col("phrases.start")
    return licenses.scan_licenses(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.share"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores, learnt from three quarters of the labels; the rest is held out for measuring."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _read(spark, folder, "labels").where(~held_out)
    return quality.score_quality(_read(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document. ``base_sha256`` covers e-mail, IP, card and phone spans only."""
    base = pii.KINDS[:4]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return pii.find_personal_data(_read(spark, folder, "documents")).select(
        "doc_id", *map(count, base), F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked to."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document, and whether rules and isolation forest keep it."""
    return anomalies.judge_rules(_read(spark, folder, "documents"), _read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def cut_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and the document restored from that, as digests."""
    path = scratch_path(spark, "frames")
    fill_in_middle.store_frames(_read(spark, folder, "documents"), path)
    digests = fill_in_middle.text_digests("output", "form")
    return fill_in_middle.fill_in_middle(spark.read.parquet(path)).withColumn("digests", digests).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("digests.output").alias("output_sha256"),
        F.col("digests.restored").alias("restored_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened coordinates of every embedding. A deviation too large for a long is null."""
    path = scratch_path(spark, "vectors")
    whitening.write_blocks(_read(spark, folder, "embeddings"), path)
    return whitening.whiten(spark.read.parquet(path)).withColumn("deviation", F.col("deviation").try_cast("long"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2,048 tokens."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > 2048)
