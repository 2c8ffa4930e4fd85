"""Write and read dictionary-encoded tables, which store labels as integer codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leanrows.functions.columns import quoted
from leanrows.operators.categories import build_dictionaries, decode, encode
from leanrows.operators.schema import conform
from leanrows.sources.files import read_json, write_json
from leanrows.sources.parquet import write_parquet


def write_encoded(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Dictionary-encode string ``columns``, write ``codes`` and ``dictionaries``, and return the encoded table."""
    labels_df = conform(df, dict.fromkeys(columns, "string"))
    # Invalidate the metadata until both tables are written, so stale codes are never read with new dictionaries.
    write_json(df.sparkSession, f"{path}/columns.json", None)
    dictionaries = write_parquet(
        build_dictionaries(labels_df, columns), f"{path}/dictionaries"
    )
    encoded_df = write_parquet(encode(df, dictionaries, columns), f"{path}/codes")
    write_json(
        df.sparkSession,
        f"{path}/columns.json",
        {"all": df.columns, "encoded": list(columns)},
    )
    return encoded_df


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_encoded`, restoring its original labels and column order."""
    metadata = read_json(spark, f"{path}/columns.json")
    if metadata is None:
        raise ValueError(f"the table in {path} was not written completely")
    encoded_df, dictionaries = (
        spark.read.parquet(f"{path}/{name}") for name in ("codes", "dictionaries")
    )
    return decode(encoded_df, dictionaries, metadata["encoded"]).select(
        *map(quoted, metadata["all"])
    )
