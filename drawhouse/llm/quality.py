"""A text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good text and one on bad. A text's compression gain is the
bytes saved by the good dictionary relative to the bad one, per byte of text. Logistic calibration
maps the gain to the probability that the text is good. Calibration is cross-fitted on out-of-fold
gains, so every label is used for both dictionary training and calibration.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from drawhouse.llm.sampling import uniform_hash, sample_per_label
from drawhouse.operators.frames import project, aggregate_by, union_all
from drawhouse.sources.scratch import materialize_for_join, materialize

# Compress in chunks; otherwise a long text would soon act as its own dictionary.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3

# Gains of short texts are noisy, so smooth each text with this many extra bytes at the mean gain.
_PRIOR_BYTES = 64
_FOLDS = 3

_SENTENCE = re.compile(rb"[^.\n]{20,}[.\n]?")


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and calibration parameters returned by `fit_quality`."""

    bad: bytes
    good: bytes
    mean_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 3000,
    sample_chunks: int = 3000,
    dictionary_bytes: int = 32_768,
) -> QualityModel:
    """Fit a model on the `text` of `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Uses at most `sample_docs` documents per class and at most `sample_chunks` 1 KiB chunks per
    dictionary. Other label values, null ids and empty texts are ignored. An id with both labels is
    treated as bad, and duplicate texts count once. A class with no examples gets an empty
    dictionary. With no labels at all, every non-empty text scores 0.5.
    """
    valid_labels = aggregate_by(
        labels.where("quality IN (0, 1)"), "doc_id", label="min(quality)"
    )
    sampled = sample_per_label(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"), sample_docs
    )
    examples = (
        docs.select("doc_id", "text")
        .where("text != ''")
        .join(materialize_for_join(sampled), "doc_id")
    )
    fold_expr = f"int({uniform_hash('text')} * {_FOLDS})"
    examples = materialize(
        project(examples, "label", "weight", "text", fold=fold_expr).distinct()
    )

    def collect_chunks(label: int) -> list[dict]:
        texts = project(
            examples.where(f"label = {label}"), "fold", whole="binary(text)"
        )
        starts_expr = f"sequence(1, length(whole), {_CHUNK_BYTES})"
        chunk_expr = f"explode(transform({starts_expr}, at -> substring(whole, at, {_CHUNK_BYTES})))"
        chunks = project(texts, "fold", piece=chunk_expr).orderBy(
            xxhash64("piece"), "fold"
        )
        return chunks.limit(sample_chunks).toArrow().to_pylist()

    chunks_by_label = [collect_chunks(0), collect_chunks(1)]

    def train_dictionaries(held_out_fold: int | None = None) -> QualityModel:
        train_chunks = (
            [row["piece"] for row in rows if row["fold"] != held_out_fold]
            for rows in chunks_by_label
        )
        return QualityModel(
            *(_build_dictionary(chunks, dictionary_bytes) for chunks in train_chunks)
        )

    def evaluate_fold(fold: int) -> DataFrame:
        bytes_saved = _compression_gain(train_dictionaries(held_out_fold=fold)).alias(
            "saved"
        )
        size = octet_length("text")
        return examples.where(f"fold = {fold}").select(
            "label", "weight", bytes_saved, size
        )

    out_of_fold = union_all(map(evaluate_fold, range(_FOLDS)))
    calibration_data = np.array(sorted(out_of_fold.take(2 * sample_docs)), float)
    return _calibrate(
        train_dictionaries(), *calibration_data.reshape(-1, len(out_of_fold.columns)).T
    )


def quality_score(model: QualityModel) -> Column:
    """Return the probability that the `text` column is good, or 0 if it is null or empty.

    The score depends only on the full, untruncated text, so identical texts get identical scores.
    """
    size = octet_length("text")
    gain = (_compression_gain(model) + _PRIOR_BYTES * model.mean_gain) / (
        size.cast("long") + _PRIOR_BYTES
    )
    probability = 1 / (1 + exp(-model.slope * gain - model.intercept))
    return when(size > 0, probability).otherwise(0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite `score` with each row's `quality_score`. Duplicate rows are preserved."""
    return docs.withColumn("score", quality_score(model))


def _compression_gain(model: QualityModel) -> Column:
    """Return the bytes saved on `text` by the good dictionary over the bad one, clamped at 0.

    Purely repetitive text benefits from neither dictionary, and should not outscore text that the
    bad dictionary compresses well.
    """

    @arrow_udf("long")
    def count_bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_bad = _build_compressor(model.bad).compress
        compress_good = _build_compressor(model.good).compress
        for texts in batches:
            totals = [
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _split_chunks(text.as_py())
                )
                for text in texts
            ]
            yield pa.array(totals, pa.int64())

    return greatest(count_bytes_saved(col("text").cast("binary")), lit(0))


def _split_chunks(text: bytes | None) -> Iterator[bytes]:
    """Split the text into evenly sized chunks of at most `_CHUNK_BYTES` bytes."""
    size = len(text or b"")
    num_chunks = -(-size // _CHUNK_BYTES)
    for index in range(num_chunks):
        yield text[size * index // num_chunks : size * (index + 1) // num_chunks]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )


def _build_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a dictionary, deduplicating sentences first so shared boilerplate does not fill it."""
    seen = set()

    def keep_first_occurrence(match: re.Match) -> bytes:
        is_new = match[0] not in seen
        seen.add(match[0])
        return match[0] if is_new else b""

    chunks = [
        deduplicated
        for chunk in chunks
        if (deduplicated := _SENTENCE.sub(keep_first_occurrence, chunk))
    ]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few chunks to train on; fall back to a raw-content dictionary.
        return b"".join(chunks)[:size]


def _calibrate(
    model: QualityModel,
    labels: np.ndarray,
    weights: np.ndarray,
    bytes_saved: np.ndarray,
    sizes: np.ndarray,
) -> QualityModel:
    """Apply Platt scaling: weighted logistic regression on labels smoothed by class counts."""
    if not len(labels):
        return model
    mean_gain = weights @ bytes_saved / (weights @ sizes)
    gains = (bytes_saved + _PRIOR_BYTES * mean_gain) / (sizes + _PRIOR_BYTES)
    num_good = labels.sum()
    num_bad = (1 - labels).sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))

    design = np.column_stack([gains, np.ones_like(gains)])
    coefs = np.zeros(2)
    weighted = design.T * weights
    ridge = np.diag([1e-5, 1e-9])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = weighted @ (design * (probs * (1 - probs))[:, None]) + ridge
        # Halve the Newton step, since a full step can overshoot on nearly separable classes.
        coefs -= 0.5 * np.linalg.solve(
            hessian, weighted @ (probs - targets) + ridge @ coefs
        )
    slope, intercept = coefs.tolist()
    return replace(model, mean_gain=float(mean_gain), slope=slope, intercept=intercept)
