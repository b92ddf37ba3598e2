"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
examples are clustered per language, so prose, lists and different scripts need not share one
centroid. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if it is much farther from that centroid than the training examples are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from drawhouse.llm.arrays import (
    SPACE,
    build_character_mask,
    iter_texts,
    normalize_code_points,
)
from drawhouse.llm.sampling import sample_per_label
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.sources.scratch import materialize_for_join, materialize_with_metrics

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 10


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. Column j of `centroids` has label `languages[j]` and max distance `radii[j]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]


def fit_languages(
    docs: DataFrame,
    *,
    sample_docs: int = 1000,
    centroids: int = 4,
    accepted_share: float = 0.98
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `sample_docs` `doc_id` values per language.

    Each language gets up to `centroids` centroids, with a radius that covers `accepted_share` of
    its examples. Rows with a null id, a null language or no letters are ignored. Rows with the same
    id and language are deduplicated to the maximum text. An empty input produces a model with no
    languages.
    """
    letter_mask = build_character_mask(str.isalpha)

    @arrow_udf("features array<int>, weights array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        tf_vectors = [term_frequencies(text, letter_mask) for text in iter_texts(texts)]
        features = pa.array([tf[0] for tf in tf_vectors], pa.list_(pa.int32()))
        weights = pa.array([tf[1] for tf in tf_vectors], pa.list_(pa.float32()))
        return pa.StructArray.from_arrays([features, weights], ["features", "weights"])

    labelled = project(docs, "doc_id", "text", label="lang")
    sampled = labelled.join(
        materialize_for_join(sample_per_label(labelled, sample_docs)),
        ["doc_id", "label"],
    )
    texts = aggregate_by(sampled, "doc_id", "label", text="max(text)").where(
        r"text RLIKE r'\p{L}'"
    )
    featurized = texts.withColumn("profile", extract_features("text")).select(
        "doc_id", "label", "profile.*"
    )
    examples, metrics = materialize_with_metrics(featurized, row_qtty="count(*)")

    doc_frequencies = np.zeros(_FEATURES)
    feature_counts = aggregate_by(
        project(examples, feature="explode(features)"), "feature", docs="count(*)"
    )
    for feature, count in feature_counts.collect():
        doc_frequencies[feature] = count
    idf = (1 + np.log((1 + metrics["row_qtty"]) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(key, rows):
        rows = rows.sort_by("doc_id")
        vectors = np.zeros((len(rows), _FEATURES), np.float32)
        for vector, features, weights in zip(
            vectors, rows["features"], rows["weights"]
        ):
            features = features.values.to_numpy()
            vector[features] = _l2_normalize(weights.values.to_numpy() * idf[features])
        centres = spherical_k_means(vectors, centroids)
        radius = np.quantile(1 - (vectors @ centres.T).max(axis=1), accepted_share)
        return pa.table(
            {
                "label": pa.repeat(key[0], len(centres)),
                "centroid": pa.array(list(centres), pa.list_(pa.float32())),
                "radius": np.full(len(centres), radius, np.float64),
            }
        )

    schema = "label string, centroid array<float>, radius double"
    clustered = (
        repartition_for_compute(examples, "label")
        .groupBy("label")
        .applyInArrow(fit_centroids, schema)
    )
    centroid_table = clustered.toArrow().sort_by("label")
    matrix = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURES)
    )
    return LanguageModel(
        idf,
        matrix.T.copy(),
        centroid_table["label"].to_pylist(),
        centroid_table["radius"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full `text`, preserving duplicate rows.

    Adds `lang_pred` (the nearest language, with ties broken by name), `score` (its cosine
    similarity) and `rejected` (true if the text is too far from the centroid to trust the
    prediction). If the text is null or has no letters, or the model has no languages, the row is
    labelled "und", scores 0 and is rejected. Existing columns with these three names are
    overwritten, and all others are preserved.
    """
    letter_mask = build_character_mask(str.isalpha)

    def classify_text(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        features, weights = term_frequencies(text, letter_mask)
        similarities = _l2_normalize(
            weights * model.idf[features]
        ) @ model.centroids.take(features, axis=0)
        best_index = int(similarities.argmax())
        similarity = min(float(similarities[best_index]), 1.0)
        return (
            model.languages[best_index],
            similarity,
            1 - similarity > model.radii[best_index] + 1e-6,
        )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            yield pa.array(
                [classify_text(text) for text in iter_texts(texts)], result_type
            )

    predictions = docs.withColumn("lang_pred", predict("text"))
    fields = ("lang_pred", "score", "rejected")
    return predictions.withColumns({name: col("lang_pred")[name] for name in fields})


def term_frequencies(
    text: str, letter_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed character n-grams and their sublinear TF weights, 1 + ln(count)."""
    normalized = normalize_code_points(text, letter_mask)
    code_points = np.full(len(normalized) + 2, SPACE, np.uint32)
    code_points[1:-1] = normalized
    hashes = [code_points * _GOLDEN_RATIO]
    for size in range(1, _MAX_NGRAM_SIZE):
        hashes.append((hashes[-1][:-1] + code_points[size:]) * _GOLDEN_RATIO)
    counts = np.bincount(np.concatenate(hashes) >> np.uint32(32 - _FEATURE_BITS))
    features = np.flatnonzero(counts > 0).astype(np.int32)
    return features, 1 + np.log(counts[features].astype(np.float32))


def spherical_k_means(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to `max_clusters` centroids to unit vectors by cosine, dropping empty clusters."""
    assignments = np.arange(len(vectors)) % max_clusters
    for _ in range(_CLUSTERING_STEPS):
        membership = np.unique(assignments)[:, None] == assignments
        centres = _l2_normalize(membership.astype(np.float32) @ vectors)
        assignments = (vectors @ centres.T).argmax(axis=1)
    return centres


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))
