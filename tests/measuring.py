"""Collect Spark task input and shuffle metrics from an event log scoped to a block of test code."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession, log_file: Path) -> Iterator[Counter]:
    """Yield ``rows_read`` and ``rows_shuffled`` totals for all tasks in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(log_file.parent.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_file.name, jvm.scala.Option.empty(), log_dir_uri, log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with log_file.open() as lines:
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        ):
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
            totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
