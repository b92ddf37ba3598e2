"""Near-duplicate detection for embeddings, using tiled int8 products and exact verification.

A unit vector u is quantized as s * c, with scale s, int8 codes c and a known error norm e. By
Cauchy-Schwarz, the cosine similarity of two vectors differs from the dot product of their quantized
forms by at most e1 + e2 + e1 * e2. Pairs whose upper bound is below the threshold are pruned using
only the codes, which are a quarter of the size of floats. The rest are verified at full precision.

There are no false negatives, but the cost is quadratic in the number of distinct vectors. Each unit
of work is one pair of tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drawhouse.llm.copies import (
    group_exact_duplicates,
    select_representatives,
    propagate_to_duplicates,
)
from drawhouse.operators.components import connected_components
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.sources.scratch import materialize, materialize_with_metrics

_IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)
_TILE_PAIR = ("dimensions", "left_tile", "right_tile")

# Tile rows per matrix multiplication, sized so that the products fit in the CPU cache.
_STRIP_ROWS = 128


def find_embedding_duplicates(
    vectors: DataFrame, *, threshold: float = 0.9, tile_rows: int = 4096
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows by linking pairs with float64 cosine >= `threshold`.

    Returns one row per vec_id: `n_links` to other vectors, `component_id` (the smallest id in its
    connected component) and `kept` (true for that id). Identical vectors are linked. Vectors that
    are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions are never linked. Rows with a null id are dropped, and duplicate ids use
    the maximum vector. An empty input produces an empty result, and other columns are ignored.
    """
    with_ids = project(vectors, id="bigint(vec_id)", vector="embedding").where(
        "id IS NOT NULL"
    )
    vectors_by_id = materialize(aggregate_by(with_ids, "id", vector="max(vector)"))
    digest_expr = (
        f"if({_IS_VALID_VECTOR}, array(xxhash64(1, vector), xxhash64(2, vector)), NULL)"
    )
    duplicate_groups = group_exact_duplicates(
        project(vectors_by_id, "id", digest=digest_expr)
    )
    distinct_vectors, metrics = materialize_with_metrics(
        vectors_by_id.where(_IS_VALID_VECTOR).join(
            select_representatives(duplicate_groups), "id"
        ),
        row_qtty="count(*)",
    )
    num_tiles = max(1, -(-metrics["row_qtty"] // tile_rows))
    tile_expr = f"pmod(xxhash64(id), {num_tiles})"
    tiled = project(
        distinct_vectors, "id", "vector", dimensions="size(vector)", tile=tile_expr
    )

    verified = materialize(
        _verify_candidates(
            _find_candidates(tiled, num_tiles, threshold), distinct_vectors, threshold
        )
    )
    components = connected_components(
        project(verified.where("id != root"), a="root", b="id")
    )
    linked = aggregate_by(verified, "id AS node", partners="sum(partners)").join(
        components, "node"
    )
    return propagate_to_duplicates(duplicate_groups, linked).selectExpr(
        "id AS vec_id",
        "coalesce(partners, 0) + copies - 1 AS n_links",
        "component_id",
        "kept",
    )


def _find_candidates(tiled: DataFrame, num_tiles: int, threshold: float) -> DataFrame:
    """Return the vectors that have a candidate match within each tile pair.

    Left-tile rows include `suspects`, a candidate bitmap over the returned right-tile rows.
    """

    def pack_tile(key, rows):
        rows = rows.sort_by("id")
        arrays = [rows["id"].to_numpy(), *quantise(_to_scaled_matrix(rows))]
        columns = [[value] for value in key] + [[array.tobytes()] for array in arrays]
        return pa.table(
            columns, ["dimensions", "tile", "ids", "codes", "scales", "errors"]
        )

    def filter_tile_pair(key, tiles):
        sorted_tiles = tiles.sort_by("tile").to_pylist()
        (left_ids, *left), (right_ids, *right) = _unpack_tile(
            sorted_tiles[0]
        ), _unpack_tile(sorted_tiles[-1])
        is_candidate = candidate_pair_mask(left, right, threshold)
        if len(sorted_tiles) == 1:
            is_candidate = np.triu(is_candidate, 1)
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        bitmaps = [
            bits.tobytes()
            for bits in np.packbits(is_candidate[left_mask][:, right_mask], axis=1)
        ]
        ids = np.concatenate([left_ids[left_mask], right_ids[right_mask]])
        bitmap_column = pa.array(bitmaps + [None] * int(right_mask.sum()), pa.binary())
        key_columns = [pa.repeat(value, len(ids)) for value in key]
        return pa.table(
            [*key_columns, ids, bitmap_column], [*_TILE_PAIR, "id", "suspects"]
        )

    tiles = tiled.groupBy("dimensions", "tile").applyInArrow(
        pack_tile,
        "dimensions int, tile long, ids binary, codes binary, scales binary, errors binary",
    )
    replicated = project(tiles, "*", other=f"explode(sequence(0L, {num_tiles - 1}L))")
    tile_pairs = project(
        replicated,
        "*",
        left_tile="least(tile, other)",
        right_tile="greatest(tile, other)",
    )
    schema = "dimensions int, left_tile long, right_tile long, id long, suspects binary"
    return (
        repartition_for_compute(tile_pairs, *_TILE_PAIR)
        .groupBy(*_TILE_PAIR)
        .applyInArrow(filter_tile_pair, schema)
    )


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates and return `partners` and `root` per tile pair and linked vector.

    Within the tile pair, `partners` is the neighbour count, including exact duplicates, and `root`
    is the smallest id in the connected component. A task therefore emits one row per vector rather
    than one per link, even for a dense cluster.
    """

    def verify_tile_pair(rows):
        rows = rows.sort_by("id")
        left = rows.filter(rows["suspects"].is_valid())
        right = rows.filter(rows["suspects"].is_null())
        nodes, node_indices = np.unique(
            np.concatenate([left["id"], right["id"]]), return_inverse=True
        )
        copy_counts = np.zeros(len(nodes), np.int64)
        copy_counts[node_indices] = np.concatenate([left["copies"], right["copies"]])

        degrees = np.zeros_like(copy_counts)
        roots = np.arange(len(nodes))
        for node_index, right_indices in zip(
            node_indices, _verified_neighbours(left, right, threshold)
        ):
            neighbours = node_indices[len(left) + right_indices]
            degrees[node_index] += copy_counts[neighbours].sum()
            degrees[neighbours] += copy_counts[node_index]
            if (roots[neighbours] != roots[node_index]).any():
                roots_to_merge = np.append(roots[neighbours], roots[node_index])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        result = pa.table({"id": nodes, "partners": degrees, "root": nodes[roots]})
        return result.filter(degrees > 0)

    grouped = repartition_for_compute(
        candidates.join(distinct_vectors, "id"), *_TILE_PAIR
    ).groupBy(*_TILE_PAIR)
    return grouped.applyInArrow(verify_tile_pair, "id long, partners long, root long")


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalize each vector and return its int8 codes, scale and quantization error norm."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return codes.astype(np.int8), scales, errors.astype(np.float32)


def candidate_pair_mask(left, right, threshold: float) -> np.ndarray:
    """Given two `quantise` results, return a mask of pairs whose cosine may reach `threshold`."""
    (left_codes, left_scales, left_errors), (
        right_codes,
        right_scales,
        right_errors,
    ) = (left, right)
    # Multiplying the codes is fastest in float32, and exact up to 1,040 dimensions. The margin
    # covers worst-case rounding beyond that, plus rounding in the scales and errors.
    margin = (left_codes.shape[1] + 16) * 2.0**-22
    row_thresholds = (
        threshold - margin - left_errors * (1 + right_errors.max())
    ).astype(np.float32)
    right_transposed = right_codes.T.astype(np.float32)
    is_candidate = np.empty((len(left_codes), len(right_codes)), bool)
    for start in range(0, len(left_codes), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        products = left_codes[strip].astype(np.float32) @ right_transposed
        products *= left_scales[strip, None]
        products *= right_scales
        products += right_errors
        np.greater_equal(products, row_thresholds[strip, None], out=is_candidate[strip])
    return is_candidate


def _verified_neighbours(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[np.ndarray]:
    """For each left row, yield the indices of candidate right rows with cosine >= `threshold`."""
    right_vectors = _to_scaled_matrix(right)
    right_norms = np.linalg.norm(right_vectors, axis=1)
    for vector, bitmap in zip(_to_scaled_matrix(left), left["suspects"].to_pylist()):
        candidates = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        similarities = (
            right_vectors[candidates]
            @ vector
            / (right_norms[candidates] * np.linalg.norm(vector))
        )
        yield candidates[similarities >= threshold]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two so squaring cannot overflow."""
    flat = rows["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat.astype(np.float64).reshape(len(rows), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _unpack_tile(tile: dict) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(tile["ids"], np.int64)
    codes = np.frombuffer(tile["codes"], np.int8).reshape(len(ids), -1)
    scales, errors = (
        np.frombuffer(tile[name], np.float32) for name in ("scales", "errors")
    )
    return ids, codes, scales, errors
