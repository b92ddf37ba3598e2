"""Benchmark decontamination by approximate substring matching with a q-gram filter.

By the q-gram lemma, a passage of m characters that matches with at most k edits shares at least
m + 1 - q * (k + 1) q-grams with the matched text, all within k + 1 adjacent diagonals (Jokinen and
Ukkonen, 1991). Shared q-grams are counted in overlapping diagonal bands, and only bands that reach
this count are aligned. The filter has no false negatives, and alignment removes all false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr

from drawhouse.llm.arrays import (
    build_character_mask,
    iter_texts,
    normalize_code_points,
    ngram_hashes,
    slice_by_size,
    concat_ranges,
    split_text_batches,
)
from drawhouse.operators.frames import project, aggregate_by, union_all
from drawhouse.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
)

# Batch sizes within a task: characters of text, q-gram hits, and bands to align.
_STRETCH = 1 << 16
_HITS = 1 << 21
_BANDS = 4096

# The low bits of a key hold the diagonal; the high bits hold the passage index.
_DIAGONAL_BITS = 40


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Case, punctuation and spacing are ignored in documents and items.

    Items are split into passages of `passage_chars` with 50% overlap, so excerpts also match.
    A match allows `edit_rate` edits per character, capped so that at least one q-gram stays intact.
    Items shorter than `least_chars` are skipped because they would match unrelated text.
    """

    passage_chars: int = 80
    least_chars: int = 30
    edit_rate: float = 0.1
    q: int = 8

    def passages(self, item: str) -> list[str]:
        if len(item) < max(self.least_chars, self.q):
            return []
        last_start = max(len(item) - self.passage_chars, 0)
        starts = [*range(0, last_start, self.passage_chars // 2), last_start]
        return [item[start : start + self.passage_chars] for start in starts]

    def edit_budget(self, size: int) -> int:
        return min(int(size * self.edit_rate + 1e-9), size // self.q - 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_passages: int = 25_000,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `text` shares a passage, with minimum `edits`.

    Passages are sent to tasks in blocks of about `block_passages`, and the corpus is scanned once
    per block without a shuffle. Texts are never truncated; null and empty texts match nothing.
    Rows with the same id, including null, count as one document or item. An empty input produces
    no pairs, and other columns are ignored.
    """
    alnum_mask = build_character_mask(str.isalnum)

    @arrow_udf("array<string>")
    def split_passages(items: pa.Array) -> pa.Array:
        normalized = (
            normalize_code_points(item, alnum_mask).tobytes().decode("utf-32-le")
            for item in iter_texts(items)
        )
        return pa.array(
            [config.passages(item) for item in normalized], pa.list_(pa.string())
        )

    passages = benchmark.select(
        "item_id", explode(split_passages("text")).alias("passage")
    ).distinct()
    passages, metrics = materialize_with_metrics(passages, row_qtty="count(*)")
    num_blocks = max(1, -(-metrics["row_qtty"] // block_passages))
    texts = docs.select("doc_id", "text").where("text != ''")
    id_types = dict(texts.dtypes + passages.dtypes)
    schema = f"doc_id {id_types['doc_id']}, item_id {id_types['item_id']}, edits long"

    def search_block(block_id: int) -> DataFrame:
        block_filter = f"pmod(xxhash64(item_id, passage), {num_blocks}) = {block_id}"
        block = passages.where(block_filter).toArrow()
        index = PassageIndex(block["passage"].to_pylist(), config)
        item_ids = block["item_id"].combine_chunks()

        def scan_partition(batches):
            for batch in split_text_batches(batches):
                normalized = [
                    normalize_code_points(text, alnum_mask)
                    for text in iter_texts(batch["text"])
                ]
                row_indices, passage_indices, edits = index.search(normalized)
                columns = [
                    batch["doc_id"].take(row_indices),
                    item_ids.take(passage_indices),
                    edits,
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "edits"])

        return materialize(texts.mapInArrow(scan_partition, schema))

    matches = union_all(map(search_block, range(num_blocks)))
    return aggregate_by(matches, "doc_id", "item_id", edits="min(edits)")


def leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `first_item_id` and `edits` per row of `docs`."""
    leak_stats = aggregate_by(
        leaks,
        "doc_id AS leaked_id",
        n_items="count(*)",
        first_item_id="min(item_id)",
        edits="min(edits)",
    )
    joined = docs.select("doc_id").join(
        leak_stats, expr("doc_id <=> leaked_id"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "first_item_id",
        "edits",
    )


def drop_leaked_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` appears in `leaks`, preserving all columns."""
    leaked_ids = materialize_for_join(project(leaks, leaked_id="doc_id").distinct())
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["leaked_id"]), "anti"
    )


class PassageIndex:
    """Hash index of passage q-grams. Collisions can add candidates but never lose a match."""

    def __init__(self, passages: Sequence[str], config: MatchConfig):
        self.q = config.q
        self.sizes = np.array([len(passage) for passage in passages], np.int64)
        self.budgets = np.array(
            [config.edit_budget(size) for size in self.sizes], np.int64
        )
        self.least_shared = self.sizes + 1 - self.q * (self.budgets + 1)
        self.slack = int(self.budgets.max(initial=0))
        # A band is two adjacent strips of diagonals, each wider than the largest edit budget.
        self.strip_bits = self.slack.bit_length()
        self.reach = config.passage_chars + 2 * (self.slack + (1 << self.strip_bits))

        width = config.passage_chars
        padded = "".join(passage.ljust(width) for passage in passages).encode(
            "utf-32-le"
        )
        self.passages = np.frombuffer(padded, np.uint32).reshape(-1, width)
        positions = concat_ranges(
            np.arange(len(passages)) * width, self.sizes - self.q + 1
        )
        self.slot_bits = (4 * len(positions) + 1).bit_length()
        slots = self._slots(self.passages.ravel())[positions]
        passage_indices, offsets = np.divmod(positions[np.argsort(slots)], width)
        self.keys = (passage_indices << _DIAGONAL_BITS) - offsets
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = np.cumsum(self.slot_sizes, dtype=np.int32) - self.slot_sizes

    def search(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return a (3, num_matches) array of text indices, passage indices and edit distances."""
        # Concatenate the texts with enough padding that no match can span two of them.
        padding = np.zeros(self.reach, np.uint32)
        code_points = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding]
        )
        text_ends = np.cumsum([self.reach + len(text) for text in texts])

        matches = [np.empty((3, 0), np.int64)]
        for bands in _rechunk(self._promising_bands(code_points), _BANDS):
            passage_indices, diagonals = np.divmod(
                bands << self.strip_bits, 1 << _DIAGONAL_BITS
            )
            edits = self._align(code_points, passage_indices, diagonals - self.slack)
            candidates = np.stack(
                [np.searchsorted(text_ends, diagonals), passage_indices, edits]
            )
            matches.append(
                np.unique(candidates[:, edits <= self.budgets[passage_indices]], axis=1)
            )
        return np.unique(np.concatenate(matches, axis=1), axis=1)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (
            ngram_hashes(code_points, self.q) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def _promising_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bands with enough shared q-grams, each identified by its first strip."""
        for start in range(self.reach, len(code_points), _STRETCH):
            slots = self._slots(code_points[start : start + _STRETCH + self.reach])
            counts = self.slot_sizes.take(slots)
            for chunk in slice_by_size(counts[:_STRETCH], _HITS):
                positions = chunk.start + np.flatnonzero(
                    counts[chunk.start : chunk.stop + self.reach] > 0
                )
                hit_counts = counts.take(positions)
                strips = self.keys.take(
                    concat_ranges(
                        self.slot_starts.take(slots.take(positions)), hit_counts
                    )
                )
                strips += np.repeat(start + positions, hit_counts)
                strips >>= self.strip_bits
                strips.sort()
                # Hits are sorted, so the band starting at hit i has n hits if it contains hit i + n - 1.
                last_hit = self.least_shared.take(
                    strips >> (_DIAGONAL_BITS - self.strip_bits)
                )
                last_hit += np.arange(-1, len(strips) - 1)
                has_enough_hits = (last_hit < len(strips)) & (
                    strips.take(last_hit, mode="clip") - strips <= 1
                )
                yield np.unique(strips[has_enough_hits])

    def _align(
        self, code_points: np.ndarray, passage_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's banded edit distance from its start, vectorized across bands."""
        num_diagonals = (1 << self.strip_bits) + 2 * self.slack
        passage_chars = self.passages[passage_indices].T.copy()
        sizes = self.sizes[passage_indices]
        text_chars = code_points.take(
            starts + np.arange(len(passage_chars) + num_diagonals)[:, None], mode="clip"
        )
        costs = np.zeros(
            (num_diagonals, len(passage_indices)),
            np.min_scalar_type(2 * len(passage_chars)),
        )
        edits = np.zeros(len(passage_indices), np.int64)
        for row, characters in enumerate(passage_chars):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + num_diagonals] != characters
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for insertions in (1 << bit for bit in range(self.strip_bits)):
                np.minimum(
                    costs[insertions:],
                    costs[:-insertions] + insertions,
                    out=costs[insertions:],
                )
            if (is_last_row := sizes == row + 1).any():
                edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits


def _rechunk(arrays: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield the values in chunks of `size`, followed by a possibly empty remainder."""
    pending = np.empty(0, np.int64)
    for array in arrays:
        pending = np.concatenate([pending, array])
        while len(pending) >= size:
            yield pending[:size]
            pending = pending[size:]
    yield pending
