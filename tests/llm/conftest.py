import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table, with a column whose name an operator uses itself."""

    def build(*rows):
        data = [(i, text, i) for i, text in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, n_words long")

    return build
