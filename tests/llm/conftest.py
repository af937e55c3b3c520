import pytest

from loanlens.llm import jobs


@pytest.fixture(autouse=True)
def importable(spark):
    """Python workers import the library from its folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", jobs.LIBRARY)


@pytest.fixture
def docs(spark):
    """A documents table from texts; ids count from 0."""
    def make(texts, start=0):
        rows = [(i, t, "en", "web") for i, t in enumerate(texts, start)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    return make
