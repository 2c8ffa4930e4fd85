"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from leanrows.operators.lookup import Lookup

ROW_COL = "row"


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into the ``ROW_COL`` struct and add ``temp_cols``, avoiding name collisions."""
    return df.select(
        struct("*").alias(ROW_COL),
        *[value.alias(name) for name, value in temp_cols.items()]
    )


def unpack_row(packed: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``ROW_COL`` struct and append ``new_cols``, replacing any columns with the same name."""
    retained_cols = [
        name
        for name in packed.schema[ROW_COL].dataType.names
        if name.lower() not in new_cols
    ]
    # Use two projections, or Spark could resolve a temporary column to an unpacked column with the same name.
    projected = packed.select(
        ROW_COL, *[value.alias(name) for name, value in new_cols.items()]
    )
    return projected.select(
        *[projected[ROW_COL].getField(name).alias(name) for name in retained_cols],
        *new_cols
    )


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of ``df`` whose ``key`` has a match in ``ids``."""
    return _join_ids(df, ids, key, "semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is null or has no match in ``ids``."""
    return _join_ids(df, ids, key, "anti")


def _join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Broadcast the ids if they are small enough, to avoid shuffling ``df``. Otherwise use a sort-merge join."""
    lookup = Lookup.compute(ids.select(col(key).alias("listed_id")).distinct())
    hinted_ids = lookup.rows.hint("broadcast" if lookup.fits_broadcast else "merge")
    return df.join(hinted_ids, df[key] == hinted_ids["listed_id"], how)
