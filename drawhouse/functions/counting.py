"""Overlap counting by inclusion-exclusion."""

from collections.abc import Mapping
from math import comb


def inversion_weight(size: int, overlap: int) -> int:
    """Return the weight of a common subset of `size` items in counting overlaps of size `overlap`.

    The weights of all subsets of an intersection sum to 1 if it has `overlap` items, otherwise 0.
    """
    return (-1) ** (size - overlap) * comb(size, overlap) if size >= overlap else 0


def exact_overlap_count(overlap: int, subset_counts: Mapping[int, str]) -> str:
    """Count overlaps of exactly `overlap` items, given the common subset counts by size."""
    terms = (
        f"{inversion_weight(size, overlap)} * {count}"
        for size, count in subset_counts.items()
        if size >= overlap
    )
    return f"({' + '.join(terms)})"
