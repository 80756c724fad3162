"""Helpers for small document tables; all texts in these tests are made up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, row_key string, key string"


@pytest.fixture
def documents(spark):
    """Build documents from (doc_id, text[, lang[, source]]); two columns have names that operators use too."""

    def build(rows):
        full = [(*row, *[None] * (4 - len(row)), "own", "own") for row in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build
