import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from leanrows.limits import ConfigLimit
from leanrows.sources.literals import literal_table
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir, Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_tables(output_dir, Path(sample_dir), empty=True)
    return str(output_dir)


@pytest.fixture
def configure(
    spark: SparkSession,
) -> Iterator[Callable[[ConfigLimit | str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_config(setting: ConfigLimit | str, value: object) -> None:
        name = setting.setting if isinstance(setting, ConfigLimit) else setting
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_config
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def create_df(schema: str, rows: list) -> DataFrame:
        return literal_table(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df
