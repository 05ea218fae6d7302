import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from texts; extra columns carry names that the operators use themselves."""
    def make(texts, lang=None, source=None, start=0):
        rows = [(start + i, t, lang[i] if lang else "en", source[i] if source else "s", -1, "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, part string, score int")
    return make
