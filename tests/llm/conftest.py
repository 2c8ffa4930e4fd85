import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CLASHING_NAMES, DOCUMENT_SCHEMA, generate_text


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Return edge-case rows: null, empty, blank, non-alphabetic and very long text, a duplicate and a null ID."""
    rng = random.Random(11)
    duplicate_row = (9_006, generate_text(rng, 60))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\n"),
        (9_003, "?! 12 ..."),
        (9_004, "Ünï 中文 \N{GRINNING FACE}\0"),
        (9_005, generate_text(rng, 70_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 60)),
    ]


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""

    def create_documents(rows: list[tuple]) -> DataFrame:
        return (
            table(DOCUMENT_SCHEMA, rows)
            .withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine")))
            .coalesce(3)
        )

    return create_documents
