"""Rows that the tests of the corpus operators build for themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        whole = [(*row, None, None)[:4] if len(row) < 4 else row for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in whole], DOCUMENTS)

    return make
