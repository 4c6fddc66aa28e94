import os

import pytest

#: Texts with the odd cases that every operator must take: null, empty, blank, one
#: word, repeated rows, and one very long text. All are made up for the tests.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "a b  c"), (5, "a b  c"), (6, "lorem ipsum dolor " * 20_000), (None, "no key here")]


@pytest.fixture()
def odd(spark):
    """Odd rows with columns whose names the operators use inside."""
    rows = [(k, t, None, "x", 1) for k, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, spans int")


@pytest.fixture()
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
