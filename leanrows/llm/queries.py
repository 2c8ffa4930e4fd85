"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

Queries read ``documents``, ``labels``, ``benchmark`` and ``embeddings`` from one directory of Parquet tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    when,
)

from leanrows.llm.arrays import encode_utf8
from leanrows.llm.decontamination import build_contamination_report
from leanrows.llm.language import LanguageModel, with_language
from leanrows.llm.mixing import MixtureLevel, Mixture, sample_mixture
from leanrows.llm.neighbours import HashIndex
from leanrows.llm.passages import remove_repeated_passages
from leanrows.llm.quality import QualityModel, with_quality
from leanrows.llm.sampling import held_out
from leanrows.llm.sharding import shuffle_into_shards
from leanrows.llm.simhash import find_near_duplicate_groups
from leanrows.llm.token_counts import with_token_counts
from leanrows.llm.toxicity import ToxicityModel, with_toxicity
from leanrows.sources.parquet import read_table

NUM_SHARDS = 16
DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Sources for each curated domain. All other sources are treated as web text.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "encyclopedia": ["src5", "src6", "src7"],
}


def build_training_mixture() -> Mixture:
    """Build the target mixture: weighted by domain, then by language, then equally by source, for up to two epochs."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    domains = MixtureLevel(
        "domain",
        coalesce(*domain_cases, lit("web")),
        {"web": 0.55, "books": 0.25, "encyclopedia": 0.2},
    )
    languages = MixtureLevel(
        "lang", "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}, default=0.01
    )
    return Mixture([domains, languages, MixtureLevel("source", "source")], max_epochs=2)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on ``docs``, holding out a third of the labels."""
    return ToxicityModel.fit(
        docs,
        _select_training_labels(
            read_table(spark, data_dir, "labels"), "toxic", held_out(3, 1)
        ),
    )


def _select_training_labels(
    df: DataFrame, label_col: str, is_held_out: Column
) -> DataFrame:
    return df.filter(~is_held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, score_col: str, is_held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= DECISION_THRESHOLD).cast("int")
    return scored.select("doc_id", is_held_out, score_col, predicted).toDF(
        "doc_id", "held_out", "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position after a uniform shuffle into 16 shards of equal row count."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return shuffle_into_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return HashIndex.fit(vectors, k=5).nearest(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a quarter of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = QualityModel.fit(
        docs,
        _select_training_labels(
            read_table(spark, data_dir, "labels"), "quality", is_held_out
        ),
    )
    return _select_predictions(with_quality(docs, model), "quality", is_held_out)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflow. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        octet_length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, after normalizing obfuscated words."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        with_toxicity(docs, fit_toxicity_model(spark, docs, data_dir)),
        "toxicity",
        held_out(3, 1),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the target mixture, returning one row per sampled document and epoch."""
    return sample_mixture(
        read_table(spark, data_dir, "documents"), build_training_mixture()
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    predictions = with_language(
        docs,
        LanguageModel.fit(docs, _select_training_labels(docs, "lang", is_held_out)),
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, returning each text and its removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


ALL_QUERIES = [
    *(toxicity_scores, quality_scores, language_predictions, token_counts),
    *(simhash_groups, deduplicated_passages, benchmark_contamination),
    *(mixed_corpus, shard_manifest, nearest_embeddings),
]
