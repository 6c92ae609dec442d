import pytest

# Odd texts made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "the the the", "They're  here,\n 12 \tof us \u0085!", "aaaaaaaaaaaaaaa" * 50,
             "zażółć gęślą jaźń \U0001f600\U0001f600", "<|endoftext|> and # 2", "word " * 3000, "x" * 20000, "they came home", "they came home"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd and repeated texts, repeated and null ids, and a column that clashes with results."""
    rows = [(i, text, "en", "a") for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "a repeated id", "en", "a"), (None, "no id at all", None, None), (4, "a", "en", "a"), (4, "a", "en", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
