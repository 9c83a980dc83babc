import pytest

# All rows in these tests are made up for them.
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table of made-up texts; ids count from 0 unless rows are (id, text) pairs."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], DOCS)

    return make


@pytest.fixture
def stored(tmp_path):
    """Writes tables as ``<name>.parquet`` and returns their folder."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
