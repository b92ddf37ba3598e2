"""Sample the few suffixes of a text that must be sorted to find all long repeated substrings.

Among any `choices` consecutive positions, the one whose next few bytes have the minimum hash is an
anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). A window of `length` bytes belongs to the
anchor among its first positions. Equal windows therefore have their anchor at the same offset and
split into the same anchor-to-anchor phrases, wherever they occur.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from drawhouse.llm.arrays import ngram_hashes

# Periodic text has an anchor in every period. Suffixes that match on this many phrases are treated
# as ties, which is safe because every tie is later verified byte by byte.
MAX_PHRASES = 8

SUFFIX_TYPE = (
    "struct<phrase: long, depth: int, anchor: int, nearest: int, farthest: int>"
)

_STRETCH = 1 << 16


@dataclass(frozen=True)
class SuffixSampler:
    """Selects anchors for repeats of `length` bytes, about one every `choices` / 2 bytes."""

    length: int

    @property
    def choices(self) -> int:
        return max(1, self.length * 3 // 10)

    @property
    def seed_bytes(self) -> int:
        return max(1, self.length * 2 // 25)

    def suffixes(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's sampled suffixes in position order, as `SUFFIX_TYPE`.

        `phrase` is a hash of the bytes up to and including the next anchor's seed, and `depth` the
        number of phrases that lie within every window of this `anchor`. Those windows start from
        `nearest` to `farthest` bytes before it; near the end of a text that range is empty.
        """
        suffix_tables = [self._suffixes_of(text) for text in texts]
        offsets = np.cumsum([0] + [table.shape[1] for table in suffix_tables])
        phrases, *int_columns = np.concatenate(suffix_tables, axis=1)
        columns = [phrases, *(column.astype(np.int32) for column in int_columns)]
        names = ["phrase", "depth", "anchor", "nearest", "farthest"]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, names)
        )

    def _suffixes_of(self, text: bytes) -> np.ndarray:
        if len(text) < self.length:
            return np.empty((5, 0), np.int64)
        seed_bytes = self.seed_bytes
        span = self.choices + self.seed_bytes - 1
        data = np.frombuffer(text, np.uint8)
        chunk_starts = range(0, len(data) - span + 1, _STRETCH)
        min_positions = np.concatenate(
            [
                start + self._picks(data[start : start + _STRETCH + span - 1])
                for start in chunk_starts
            ]
        )
        run_starts = np.concatenate(
            [[0], np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1]
        )
        anchors = min_positions[run_starts]
        suffix_starts = anchors[:-1]

        # The last anchor that depends only on bytes common to all windows of each suffix.
        last_anchors = min_positions.take(
            suffix_starts + (self.length - self.choices + 1 - span), mode="clip"
        )
        depths = np.minimum(
            np.searchsorted(anchors, last_anchors) - np.arange(len(suffix_starts)),
            MAX_PHRASES,
        )
        bounds = anchors.tolist()
        phrases = [
            xxhash.xxh3_64_intdigest(text[a : b + seed_bytes])
            for a, b in zip(bounds, bounds[1:])
        ]
        nearest = suffix_starts - np.minimum(
            run_starts[1:] - 1, len(text) - self.length
        )
        hashes = np.array(phrases, np.uint64).view(np.int64)
        return np.array(
            [hashes, depths, suffix_starts, nearest, suffix_starts - run_starts[:-1]]
        )

    def _picks(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of each sliding window of `choices` positions, leftmost on ties."""
        keys = ngram_hashes(data, self.seed_bytes)
        keys <<= np.uint64(32)
        keys |= np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return keys.astype(np.uint32).view(np.int32)
