"""Build shuffled training shards from raw documents.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Each stage's output is materialized as Parquet, and only that output is passed on.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from leanrows.functions.columns import quoted
from leanrows.llm.decontamination import drop_contaminated
from leanrows.llm.mixing import sample_mixture
from leanrows.llm.queries import (
    DECISION_THRESHOLD,
    NUM_SHARDS,
    fit_toxicity_model,
    build_training_mixture,
)
from leanrows.llm.sharding import shuffle_into_shards, write_shards
from leanrows.llm.simhash import drop_near_duplicates
from leanrows.llm.toxicity import drop_toxic
from leanrows.sources.parquet import read_table
from leanrows.sources.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir), DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture, with one row per epoch a document is used in. Documents with no words are dropped."""
    return sample_mixture(docs, build_training_mixture()).select(
        *map(quoted, docs.columns)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle uniformly and assign every row, including duplicates, a unique ``shard`` and ``slot`` pair."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the remaining documents with their shard and slot. Empty input gives empty output.

    :param output_dir: where to write the shards, one directory each. Defaults to the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    sharded_df = final_stage_fn(spark, docs, sf_dir)
    return write_shards(sharded_df, output_dir) if output_dir else stage(sharded_df)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder for the shards")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    sharded_df = run(spark, args.tables, args.output)
    print(f"wrote {sharded_df.count()} documents to {args.output}")


if __name__ == "__main__":
    main()
