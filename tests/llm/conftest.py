import os

import pytest

SCHEMA = "doc_id long, text string, id string, twin double, places int, source string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text), with columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 0.5, 7, "s") for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null and empty ones, repeated rows and ids, shared passages, a long text."""
    words = [f"w{i * i % 97}x{i % 13}" for i in range(400)]
    shared = " ".join(words[100:140])
    return [
        (None, None), (None, shared), (1, None), (1, ""), (2, "   \n\t"), (3, " ".join(words)), (4, " ".join(words)), (4, " ".join(words)),
        (5, "start " + shared + " ünïcode end"), (6, "other\t" + shared.replace(" ", "  ") + "\nend"), (6, "same id " + shared),
        (7, "ab" * 300), (8, "x" + "ab" * 200), (9, " ".join(words[:60]) * 40), (10, "short text"), (11, "é" * 150), (12, "é" * 150),
    ]
