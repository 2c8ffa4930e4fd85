"""Size limits that keep every task and broadcast bounded. Each can be overridden in the Spark session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit read from the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Rows sorted per task in operators that need a global ordering.
ROWS_PER_RANGE = ConfigLimit("spark.leanrows.rowsPerRange", 2_000_000)

# Broadcast threshold for lookup tables, compared against their measured size.
BROADCAST_BYTES = ConfigLimit("spark.leanrows.broadcastBytes", 64_000_000)

# Rows per batch when sending small groups to Python workers. A larger group gets its own batch.
ROWS_PER_GROUP = ConfigLimit("spark.leanrows.rowsPerGroup", 250_000)

# Number of table versions whose files are retained after updates. By default no file is ever deleted.
RETAINED_VERSIONS = ConfigLimit("spark.leanrows.keptVersions", 10**10)
