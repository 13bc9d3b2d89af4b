import pytest

TEXT = "doc_id bigint, text string, lang string, n_words string"


@pytest.fixture
def documents(spark):
    """Builds documents with two more columns, one of which clashes with names that operators add."""
    return lambda rows: spark.createDataFrame([(i, t, None, "own") for i, t in rows], TEXT)
