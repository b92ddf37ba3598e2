"""Shared NumPy and Arrow helpers that run inside executor tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer that maps nearby values far apart."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of consecutive values."""
    hashes, width = values.astype(np.uint64), 1
    while width < n:
        step = min(width, n - width)
        shifted = hashes[step:]
        hashes = mix64(hashes[:-step])
        hashes += shifted
        width += step
    return mix64(hashes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. Oversized items get their own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Spark's row-count-based batches into a few megabytes of non-null `text` each."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            yield batch[chunk]


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i is `spellings[indices[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A-Z and split on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    cumulative_words = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = cumulative_words[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def build_character_mask(predicate: Callable[[str], bool]) -> np.ndarray:
    """Build a boolean mask over all code points from a predicate such as `str.isalpha`."""
    return np.fromiter(map(predicate, map(chr, range(sys.maxunicode + 1))), bool)


def normalize_code_points(text: str, allowed_mask: np.ndarray) -> np.ndarray:
    """Return the runs of case-folded code points in `allowed_mask`, separated by single spaces."""
    code_points = np.frombuffer(text.casefold().encode("utf-32-le"), np.uint32)
    is_allowed = allowed_mask.take(code_points)
    keep_mask = is_allowed.copy()
    keep_mask[1:] |= is_allowed[:-1]
    normalized = np.where(is_allowed, code_points, SPACE)[keep_mask]
    return (
        normalized[:-1] if len(normalized) and normalized[-1] == SPACE else normalized
    )
