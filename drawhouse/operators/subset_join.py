"""Join two arrays of ball set bitmasks on their common subsets, within a single task."""

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from drawhouse.game import BALL_COUNT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBE_ROWS = 1024
_BATCH_PAIRS = 1 << 20
_BATCH_ROWS = 4096


def find_tile_pairs(tile: pa.Table, min_shared: int) -> Iterator[pa.RecordBatch]:
    """Yield members `a` and `b` and their `shared` set for each matching lower and upper row."""
    tile = tile.append_column("id", pc.struct_field(tile["member"], "id"))
    tile = tile.sort_by([("is_upper", "ascending"), ("id", "ascending")])
    members = tile["member"].combine_chunks()
    ids = tile["id"].combine_chunks()
    sets, is_lower, is_upper, is_settled = (
        tile[name].to_numpy()
        for name in ("ball_set", "is_lower", "is_upper", "is_settled")
    )
    for side_masks in (
        (is_lower & ~is_settled, is_upper),
        (is_lower & is_settled, is_upper & ~is_settled),
    ):
        left, right = map(np.flatnonzero, side_masks)
        for left_idx, right_idx in find_matching_sets(
            sets[left], sets[right], min_shared
        ):
            a, b = left[left_idx], right[right_idx]
            # Order rows with equal or null ids by ball set, and skip the pair if the sets are equal.
            id_is_less = (
                pc.less(ids.take(a), ids.take(b)).fill_null(False).to_numpy(False)
            )
            is_pair = (a < b) & (id_is_less | (sets[a] != sets[b]))
            in_order = id_is_less | (sets[a] > sets[b])
            a, b = np.where(in_order, a, b)[is_pair], np.where(in_order, b, a)[is_pair]
            for start in range(0, len(a), _BATCH_ROWS):
                pair_idx = (
                    a[start : start + _BATCH_ROWS],
                    b[start : start + _BATCH_ROWS],
                )
                shared = pa.array(sets[pair_idx[0]] & sets[pair_idx[1]])
                yield pa.record_batch(
                    [*map(members.take, pair_idx), shared], ["a", "b", "shared"]
                )


def find_matching_sets(
    left: np.ndarray, right: np.ndarray, min_shared: int
) -> Iterator[tuple]:
    """Yield the `left` and `right` indices of all pairs that share at least `min_shared` balls.

    Pairs are yielded in ascending order, in batches of bounded size. Only the distinct sets of
    `right` are indexed, so duplicate draws do not increase the number of entries per subset.
    """
    if not len(left) or not len(right):
        return
    distinct_sets, counts = np.unique(right, return_counts=True)
    right_order = np.argsort(right)
    set_offsets = np.cumsum(counts) - counts
    subset_index, index_set_ids = _sorted_subsets(distinct_sets, min_shared)
    for start in range(0, len(left), _PROBE_ROWS):
        probes = left[start : start + _PROBE_ROWS]
        subsets, rows = _sorted_subsets(probes, min_shared)
        low, high = (
            np.searchsorted(subset_index, subsets, side) for side in ("left", "right")
        )
        subset_idx, positions = _expand_ranges(low, high - low)
        subsets, rows, set_ids = (
            subsets[subset_idx],
            rows[subset_idx],
            index_set_ids[positions],
        )
        # Deduplicate pairs that match on several subsets, keeping the subset with the highest bits.
        is_canonical = ((probes[rows] & distinct_sets[set_ids]) ^ subsets) < (
            subsets & -subsets
        )
        rows = rows[is_canonical]
        set_ids = set_ids[is_canonical]

        batch_ids = np.cumsum(np.bincount(rows, counts[set_ids])) // _BATCH_PAIRS
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids[rows] == batch_id
            match_idx, positions = _expand_ranges(
                set_offsets[set_ids[in_batch]], counts[set_ids[in_batch]]
            )
            yield _sort_pairs(start + rows[in_batch][match_idx], right_order[positions])


def _sorted_subsets(sets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all subsets of `size` balls in ascending order, with the index of each source set."""
    bits = sets[:, None] & (1 << np.arange(BALL_COUNT, dtype=np.int32))
    set_sizes = np.count_nonzero(bits, axis=1)
    subsets, source_rows = [], []
    for set_size in np.unique(set_sizes):
        rows = np.flatnonzero(set_sizes == set_size).astype(np.int32)
        balls = bits[rows][bits[rows] != 0].reshape(len(rows), set_size)
        for dropped in combinations(range(set_size), set_size - size):
            subsets.append(sets[rows] ^ balls[:, dropped].sum(axis=1, dtype=np.int32))
            source_rows.append(rows)
    return _sort_pairs(np.concatenate(subsets), np.concatenate(source_rows))


def _sort_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = major.astype(np.int64) << 32 | minor
    packed.sort()
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )
