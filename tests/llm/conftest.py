import pytest

#: Rows made up for the tests: null, empty, blank, repeated and very long texts, odd letters.
TEXTS = [
    None, "", "  \n ", "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "The  quick\tbrown fox jumps over the lazy dog near the old river bank today.", "ÀÉ don't STOP now 9a8 中文 \U0001f600 <|endoftext|>x",
    "first line of this text\nshared line number one\nlast", "Shared LINE number one  \nshared line number one\nshort\nshort", "word " * 30_000,
    "the quick brown fox jumps over the lazy dog near the old river bank again.", "one", "one", "x" * 5000,
]


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, content string, slice long").repartition(5)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
