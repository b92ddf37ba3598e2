import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from drawhouse.llm import queries
from drawhouse.llm.embedding_dedup import (
    find_embedding_duplicates,
    candidate_pair_mask,
    quantise,
)
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    assert_matches_statement,
    brute_force_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int, dimensions: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(6, dimensions))
    return centroids[rng.integers(6, size=count)] + rng.normal(
        0, noise, (count, dimensions)
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


@pytest.mark.parametrize("dimensions", [2, 64, 2000])
def test_candidate_mask_keeps_similar_pairs_and_drops_dissimilar_pairs(dimensions):
    vectors = make_clustered_vectors(300, dimensions, 0.33)
    vectors[:40, 0] *= 30
    is_candidate = candidate_pair_mask(quantise(vectors), quantise(vectors), 0.9)
    similarity = cosine_similarity_matrix(vectors)
    assert is_candidate[similarity >= 0.9].all()
    assert not is_candidate[similarity < 0.6].any()


def test_matches_brute_force_across_tiles_with_skewed_data(spark):
    vectors = make_clustered_vectors(150, 16, 0.42)
    vectors = np.concatenate([vectors, vectors[[7] * 300], vectors[:5] * 3])
    similarity = cosine_similarity_matrix(vectors)
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    components = brute_force_components(
        range(len(vectors)), lambda a, b: similarity[a, b] >= 0.9
    )
    assert_rows(
        find_embedding_duplicates(
            with_conflicting_columns(vectors_df, "id", "vector", "tile", "kept"),
            tile_rows=40,
        ),
        [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, (degree, min_id) in components.items()
        ],
    )


def test_handles_invalid_vectors_invalid_ids_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = list(enumerate(invalid_vectors)) + [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (20, [-3.0, -4.0]),
        (21, [0.0, 2.0**1000]),
        (22, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    assert_rows(
        find_embedding_duplicates(
            create_df(spark, rows, VECTORS_SCHEMA), threshold=0.8
        ),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
        + [(20, 1, 20, True), (21, 1, 20, False)],
    )


def test_empty_input(spark):
    assert_rows(find_embedding_duplicates(create_df(spark, [], VECTORS_SCHEMA)), [])


def test_query_matches_reference_sql(spark, tmp_path):
    rows = list(
        enumerate([*make_clustered_vectors(80, 8, 0.3).tolist(), None, [0.0] * 8])
    )
    table = create_df(spark, rows, "vec_id long, embedding array<float>").toArrow()
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_statement(
        result, "embedding_near_duplicates", str(tmp_path), "embeddings"
    )
