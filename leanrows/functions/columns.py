"""Helpers for referencing columns whose names may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(column: ColumnOrName) -> Column:
    """Return the top-level column with exactly this name. A ``Column`` is returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column
