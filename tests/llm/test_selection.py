import os
import random

import numpy as np
from pyspark.sql import functions as F

from chainlake.llm.anomalies import judge_rules, tree_samples
from chainlake.llm.large_groups import settle
from chainlake.llm.near_duplicates import keep_one, near_duplicates
from chainlake.llm.quality import keep_good, score_quality
from chainlake.llm.statistics import text_counts


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def check_links(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            common = len(a & rows[j][1])
            if common >= 0.8 * (len(a) + len(rows[j][1]) - common):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    order = lambda i: -(2**63) if i is None else i
    classes = {}
    for i, (name, _) in enumerate(rows):
        classes[find(i)] = min(classes.get(find(i), name), name, key=order)
    want = sorted(((name, classes[find(i)], links[i]) for i, (name, _) in enumerate(rows)), key=str)
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in near_duplicates(docs).collect()), key=str) == want
    assert keep_one(docs).count() == len(classes)


def test_links_between_all_pairs(spark, make_docs, odd_rows):
    # Made-up near copies: each differs from the next in one word.
    words = [f"n{i}" for i in range(200)]
    chain = [(100 + i, " ".join(words[:20 * i] + ["changed"] + words[20 * i + 1:])) for i in range(10)]
    check_links(make_docs(odd_rows + chain))
    check_links(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")))
    assert near_duplicates(make_docs([])).count() == 0


def test_large_groups_are_compared_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr("chainlake.llm.near_duplicates.BLOCK", 4)
    words = [f"n{i}" for i in range(200)]
    check_links(make_docs([(i, " ".join(words[:7 * i] + ["changed"] + words[7 * i + 1:])) for i in range(28)]))


def test_clusters_of_near_copies(make_docs, monkeypatch):
    """Made-up copies of three related texts with up to 12 changed words: links are proven, refuted and compared."""
    monkeypatch.setattr("chainlake.llm.near_duplicates.BLOCK", 8)
    draw = random.Random(4)
    words = [f"n{i}" for i in range(150)]
    rows = []
    for i in range(150):
        text = words[:100 + 25 * (i % 3)] + [f"t{i % 3}x{j}" for j in range(50 - 25 * (i % 3))]
        for _ in range(draw.choice([0, 1, 1, 2, 3, 5, 12])):
            text[draw.randrange(150)] = f"changed{draw.randrange(1000)}"
        rows.append((i, " ".join(text)))
    check_links(make_docs(rows))


def test_few_pairs_of_a_cluster_are_compared(spark):
    """Of 4,000 sets that each lack a few numbers of one range, distances settle nearly all links."""
    draw = np.random.Generator(np.random.PCG64(1))
    rows = [(i, 0, 16, i % 16, 1, np.delete(np.arange(300, dtype=np.uint64), draw.integers(0, 300, 10)).tobytes()) for i in range(4000)]
    sets = spark.createDataFrame(rows, "class long, root long, blocks long, block long, copies long, shingles binary")
    proven, left = settle(sets, 0.8, 256)
    assert left.count() == 0
    assert proven.agg(F.sum("links")).first()[0] == 4000 * 3999


def test_quality_of_held_out_documents(spark, make_docs, odd_rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    scored = score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    odd = make_docs(odd_rows)
    assert score_quality(odd, labels.limit(0)).where("score = 0.5").count() == len(odd_rows)
    assert keep_good(make_docs([]), labels).count() == 0
    assert keep_good(docs, labels).columns == docs.columns


def test_counts_of_a_text():
    text = "a b\n\na b\n# é!\n" + "one two three four five six seven eight " * 2
    words = text.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert text_counts(text.encode())[:5] == (len(words), sum(map(len, words)), 1, 1, len(repeated))


def test_judged_documents(spark, make_docs, odd_rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_rules(docs, labels).join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.94 and kept[0] < 0.3
    rows = judge_rules(make_docs(odd_rows), labels.limit(0)).collect()
    assert len(rows) == len(odd_rows) and all(r.base_failed and not r.kept for r in rows if r.n_words < 20)
    assert judge_rules(make_docs([]), labels).count() == 0


def test_trees_draw_from_all_rows(spark):
    rows = spark.range(60_000).withColumn("twin", F.lit(7))
    samples = tree_samples(rows, {"number": F.col("id")})
    assert len(samples) == 200 and all(len(set(s[:, 0])) == 256 for s in samples)
    assert len({n for s in samples for n in s[:, 0]}) > 30_000  # a smaller pool would give fewer
    assert [len(s) for s in tree_samples(rows.limit(9), {"number": F.col("id")}, trees=3)] == [9, 9, 9]
    assert tree_samples(rows.limit(0), {"number": F.col("id")}) == []


def test_pipeline(spark):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert 100 < packed.select("doc_id").distinct().count() < 200
