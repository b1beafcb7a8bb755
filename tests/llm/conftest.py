import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars int")

    return build
