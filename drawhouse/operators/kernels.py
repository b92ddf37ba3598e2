"""The array routines that run inside tasks, each on a share of the data of bounded size."""

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Sent along with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALF_BITS = 10
_HALF_SIZE = 1 << _HALF_BITS
TAIL_BITS = 2 * _HALF_BITS

_INT64_LIMITS = np.iinfo(np.int64)
_AGGREGATORS = {
    "sum": (np.add, 0),
    "min": (np.minimum, _INT64_LIMITS.max),
    "max": (np.maximum, _INT64_LIMITS.min),
}


def popcount_table() -> np.ndarray:
    """The number of bits set in each of the 20-bit sets."""
    half = np.array([bits.bit_count() for bits in range(_HALF_SIZE)], np.int8)
    return np.add.outer(half, half).ravel()


def aggregate_supersets(
    sets: np.ndarray, values: np.ndarray, wanted: np.ndarray, how: str
) -> np.ndarray:
    """For each wanted 20-bit set, the sum, min or max of the values of the sets that contain it.

    This is Yates' algorithm, run on the upper and then on the lower ten bits. Each half is
    tabulated only for the patterns of the other half that occur.
    """
    combine, neutral = _AGGREGATORS[how]
    if (values == neutral).all():
        return np.full(len(wanted), neutral, np.int64)
    lower_patterns, lower_index = _index_patterns(sets & (_HALF_SIZE - 1))
    upper_patterns, upper_index = _index_patterns(wanted >> _HALF_BITS)

    by_upper = np.full((_HALF_SIZE, len(lower_patterns)), neutral, np.int64)
    combine.at(by_upper, (sets >> _HALF_BITS, lower_index), values)
    _aggregate_rows_in_place(by_upper, combine)

    by_lower = np.full((_HALF_SIZE, len(upper_patterns)), neutral, np.int64)
    by_lower[lower_patterns] = by_upper[upper_patterns].T
    _aggregate_rows_in_place(by_lower, combine)
    return by_lower[wanted & (_HALF_SIZE - 1), upper_index]


def _index_patterns(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    present = np.bincount(halves, minlength=_HALF_SIZE) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[halves]


def _aggregate_rows_in_place(table: np.ndarray, combine: np.ufunc) -> None:
    for bit in range(_HALF_BITS):
        pairs = table.reshape(_HALF_SIZE >> (bit + 1), 2, table.shape[1] << bit)
        combine(pairs[:, 0], pairs[:, 1], out=pairs[:, 0])


def aggregate_subset_neighbours(
    sets: np.ndarray, weights: np.ndarray, ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each 20-bit set, look at the other rows that contain each of its subsets of `size` bits.

    Returns their weights, summed once per common subset, and the smallest of their distinct ids.
    """
    total = np.zeros(_HALF_SIZE * _HALF_SIZE, np.int64)
    smallest, runner_up = np.full((2, len(total)), _INT64_LIMITS.max)
    memberships = list(_iter_subsets(sets, size))
    for rows, subsets in memberships:
        np.add.at(total, subsets, weights[rows])
        np.minimum.at(smallest, subsets, ids[rows])
    for rows, subsets in memberships:
        beaten = ids[rows] != smallest[subsets]
        np.minimum.at(runner_up, subsets[beaten], ids[rows[beaten]])

    met = np.zeros(len(sets), np.int64)
    nearest = np.full(len(sets), _INT64_LIMITS.max)
    for rows, subsets in memberships:
        met[rows] += total[subsets] - weights[rows]
        other = np.where(
            ids[rows] == smallest[subsets], runner_up[subsets], smallest[subsets]
        )
        nearest[rows] = np.minimum(nearest[rows], other)
    return met, nearest


def _iter_subsets(
    sets: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each choice of bits to drop: the rows that can drop them, and what remains."""
    surplus = popcount_table()[sets] - size
    for count in range(surplus.max() + 1):
        rows = np.flatnonzero(surplus == count).astype(np.int32)
        candidates = sets[rows]
        for bits in combinations(range(TAIL_BITS), count):
            dropped = sum(1 << bit for bit in bits)
            able = candidates & dropped == dropped
            yield rows[able], candidates[able] ^ dropped


def sum_pair_counts(counts: np.ndarray) -> int:
    """The exact sum of C(count, 2). The counts are squared in two parts, which cannot overflow."""
    high, low = counts >> 20, counts & ((1 << 20) - 1)
    squares = (int(high @ high) << 40) + (int(high @ low) << 21) + int(low @ low)
    return (squares - int(counts.sum())) // 2


def rising_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch of rows with one `major` number and a rising minor one: its `low` and `high`."""
    for batch in filter(len, batches):
        majors, minors = (column.to_numpy() for column in batch.columns)
        breaks = np.flatnonzero(
            (majors[1:] != majors[:-1]) | (minors[1:] <= minors[:-1])
        )
        firsts = np.append(0, breaks + 1)
        lasts = np.append(breaks, -1)
        runs = [majors[firsts], minors[firsts], minors[lasts]]
        yield pa.record_batch(runs, ["major", "low", "high"])
