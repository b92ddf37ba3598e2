"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from drawhouse.llm.decontamination import find_leaks, drop_leaked_docs
from drawhouse.llm.minhash import remove_near_duplicates
from drawhouse.llm.mixing import plan_mix, assign_cyclic_weights
from drawhouse.llm.quality import quality_score
from drawhouse.llm.queries import MIN_QUALITY_SCORE, SOURCE_WEIGHTS, train_quality_model
from drawhouse.llm.secrets import mask_secrets
from drawhouse.sources.scratch import stage_step
from drawhouse.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality classifier, unchanged. Drop null and empty texts.

    Each row is scored independently on its full text. If no document is labelled, only null and
    empty texts are dropped.
    """
    return docs.where(
        quality_score(train_quality_model(docs, sf_dir)) >= MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster, unchanged, with one row per id.

    Rows with no id or no words are not clustered and are always retained.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each doc_id whose text contains a benchmark passage.

    Other rows pass through unchanged, including duplicates and null or empty texts.
    """
    return drop_leaked_docs(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order (`mix_position`), once per `epoch` they appear in.

    Null counts as its own source, texts with no words are never sampled, and duplicate rows
    count once.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared Parquet.

    Extra columns pass through every stage, and an empty table produces an empty mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_step(stage_fn(spark, docs, sf_dir))
    return docs
