"""Queries that apply the corpus operators to full input tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.llm import secrets
from drawhouse.llm.chat import format_conversations
from drawhouse.llm.decontamination import find_leaks, leak_report
from drawhouse.llm.embedding_dedup import find_embedding_duplicates
from drawhouse.llm.language_id import fit_languages, identify_languages
from drawhouse.llm.language_model import fit_language_model, score_texts
from drawhouse.llm.minhash import find_near_duplicates
from drawhouse.llm.mixing import plan_mix, assign_cyclic_weights
from drawhouse.llm.quality import QualityModel, fit_quality, score_quality
from drawhouse.llm.suffix_dedup import remove_repeated_substrings
from drawhouse.operators.frames import project
from drawhouse.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3
MIN_SHARED_WORDS = 51

# Predicates for the rows held out from each model's training set for evaluation.
_QUALITY_HELD_OUT = "(crc32(string(doc_id)) % 5 <=> 0)"
_SCORING_HELD_OUT = "(crc32(string(doc_id)) % 7 <=> 2)"
_LANGUAGE_HELD_OUT = "(crc32(string(doc_id)) % 4 <=> 2)"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its cluster and its keep flag."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with a budget equal to the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.where(f"NOT {_QUALITY_HELD_OUT}"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_QUALITY_SCORE`."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_QUALITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts by secret pattern, their span digest, and all spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans_expr = f"filter(secrets, s -> s.kind != '{secrets.ENTROPY_KIND}')"
    count_exprs = {
        f"n_{rule.kind}": f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}')))"
        for rule in secrets.SECRET_PATTERNS
    }
    return project(
        secrets.scan_secrets(
            read_table(spark, data_dir, "documents"), whole_match=True
        ),
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({serialize_spans(pattern_spans_expr)}, 256)",
        spans=serialize_spans("secrets"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeated substrings (400+ bytes) removed per document and a digest of the rest.

    `n_shared_words` counts the words in passages of over 50 words that also occur in another
    document, whether or not those passages are long enough to be removed.
    """

    def sum_span_lengths(spans: str) -> str:
        return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"

    return project(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents"), shared_words=MIN_SHARED_WORDS
        ),
        "doc_id",
        "n_bytes",
        n_removed=sum_span_lengths("spans"),
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
        n_shared_words=sum_span_lengths("shared"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and attention models."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(f"NOT {_SCORING_HELD_OUT}"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{_SCORING_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.token_qtty}L AS train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that is a snapshot of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-score rejection flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(f"NOT {_LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a passage from a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return leak_report(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))
