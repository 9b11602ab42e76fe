import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, nulls, empty, long and repeated rows, and clashing column names."""
    words = [f"w{i % 97}x{i * 7 % 31}" for i in range(400)]
    long = " ".join(words)
    rows = [(1, long), (2, long), (3, long + " tail"), (4, " ".join(words[:180] + ["changed"] + words[181:])),
            (5, None), (6, ""), (7, "  \n "), (8, "one two"), (9, "One  TWO"), (10, "Ünïcode wörds 日本語 😀 don't"),
            (11, "a " * 3000), (12, "x" * 20000), (13, "start " + " ".join(words[100:150]) + " end"), (None, "no id"), (8, "one two")]
    df = spark.createDataFrame([(i, t, "en", f"k{i}", 0, 0) for i, t in rows],
                               "doc_id long, text string, lang string, key string, hash int, salt int")
    return df.repartition(3).cache()
