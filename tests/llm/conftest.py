import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture
def docs(spark):
    """Makes documents from ``(doc_id, text)`` or longer rows; ``size`` clashes with a name that operators add."""
    def make(rows):
        return spark.createDataFrame([(*r, *(None, None, "en", "s", 1, "odd")[len(r):]) for r in rows], DOCS)
    return make
