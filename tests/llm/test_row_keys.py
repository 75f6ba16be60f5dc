import pytest
from pyspark.sql import functions as F

from chainlake.llm.byte_passages import repeated_bytes
from chainlake.llm.decontaminate import drop_leaked
from chainlake.llm.near_duplicates import keep_one
from chainlake.llm.word_windows import repeated_passages


@pytest.fixture(scope="module")
def alike(spark):
    """Two different texts with one 32-bit hash, each with passages of its own."""
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("w"), F.col("id") * 31 + i)), " ")
    pairs = spark.range(400_000).select(words.alias("text")).groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).where("size(texts) > 1")
    return pairs.first()["texts"][:2]


@pytest.mark.parametrize("id_", [None, 5])
def test_documents_that_share_an_id_stay_apart(spark, make_docs, alike, id_):
    rows = [(id_, text) for text in alike]
    docs = make_docs(rows)
    assert sorted(r.text for r in keep_one(docs).collect()) == sorted(alike)
    benchmark = spark.createDataFrame([(1, alike[0])], "item_id long, text string")
    assert [r.text for r in drop_leaked(docs, benchmark).collect()] == [alike[1]]
    doubled = make_docs(rows + [(9, text) for text in alike])
    assert sorted(r.kept for r in repeated_passages(doubled).collect()) == sorted(["", "", *alike])
    assert sorted(r.kept.decode() for r in repeated_bytes(doubled).collect()) == sorted(["", "", *alike])


def test_clashing_column_names_stay(make_docs):
    docs = make_docs([(1, "a text"), (2, "another text")]).withColumn("_twin", F.lit(3))
    assert keep_one(docs).columns == docs.columns
