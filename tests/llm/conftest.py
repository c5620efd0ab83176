from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CLASHING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture
def documents(frame):
    """Return a factory for two-partition document DataFrames, with extra null columns to expose name collisions."""

    def make_documents(rows):
        extra_columns = (
            F.lit(None).cast("string").alias(name) for name in CLASHING_COLUMNS
        )
        return frame(rows, DOCUMENT_SCHEMA).select("*", *extra_columns).coalesce(2)

    return make_documents
