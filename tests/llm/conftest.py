from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with a column whose name clashes with
    what operators add."""

    def make(*rows):
        full = [(i, t, "en", "s", None if t is None else len(t), 7.0) for i, t in rows]
        return spark.createDataFrame(full, f"{DOCUMENTS}, score double").repartition(2, "doc_id")

    return make
