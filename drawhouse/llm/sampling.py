"""Deterministic, size-capped stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project
from drawhouse.operators.skew import count_rows_per_key
from drawhouse.sources.scratch import materialize_for_join

_HASH_BUCKETS = 1 << 52


def uniform_hash(key: str) -> str:
    """Return a SQL expression that deterministically hashes `key` to a uniform value in [0, 1)."""
    return f"(pmod(xxhash64({key}), {_HASH_BUCKETS}) / {_HASH_BUCKETS})"


def sample_per_label(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to `max_per_label` distinct, non-null (`doc_id`, `label`) pairs for each label.

    Each row's `weight` is the number of rows it represents. Large classes are first downsampled to
    about twice the sample size, so that no single task has to rank an entire class.
    """
    pairs = labels.select("doc_id", "label").dropna().distinct()
    with_counts = pairs.join(
        materialize_for_join(count_rows_per_key(pairs, "label")), "label"
    )
    downsampled = with_counts.where(
        f"{uniform_hash('doc_id')} * row_qtty < {2 * max_per_label + 20}"
    )
    rank_expr = f"row_number() OVER (PARTITION BY label ORDER BY {uniform_hash('doc_id')}, doc_id)"
    sampled = project(downsampled, "*", place=rank_expr).where(
        f"place <= {max_per_label}"
    )
    return project(
        sampled, "doc_id", "label", weight=f"greatest(row_qtty / {max_per_label}, 1)"
    )
