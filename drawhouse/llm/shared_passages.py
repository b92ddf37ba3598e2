"""Find every word n-gram (window) that a text shares with another text.

A window's seed is the minimum hash of the shorter n-grams within it (winnowing), so equal windows
have equal seeds. Adjacent windows usually do too, and are shuffled as one block. If a seed occurs
in only one text, its blocks are pruned. Otherwise, if its blocks are all identical, they are shared.
Only the remaining blocks are compared window by window. Words and windows compare by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from drawhouse.llm.arrays import (
    SPACE,
    ngram_hashes,
    slice_by_size,
    concat_ranges,
    mix64,
)
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import broadcast_if_few, stage_step

# Hash texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def find_shared_runs(corpus: DataFrame, length: int) -> DataFrame:
    """Return the bounds of runs of `length`-word windows that also occur in another row's `text`.

    The `opens` and exclusive `closes` of a `row_id` are word offsets. They are unordered and spread
    over several rows; once both are sorted they pair up into runs, some of which may be empty.
    """
    blocks = corpus.select("row_id", "text").mapInArrow(
        partial(_iter_blocks, length=length),
        "row_id long, start int, size int, seed long, digest long",
    )
    candidates = stage_step(_find_candidate_blocks(stage_step(blocks)))

    # A run starts where a candidate block begins or an unshared window ends.
    unshared = _find_unshared_windows(
        corpus, candidates.where("size(undecided) > 0"), length
    )
    gaps = project(
        unshared,
        "row_id",
        opens="transform(starts, start -> start + 1)",
        closes="starts",
    )
    return candidates.drop("undecided").unionByName(gaps)


def _find_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Return, per `row_id`, the bounds of blocks with a shared seed and which are `undecided`."""
    seeds = aggregate_by(
        blocks,
        "seed",
        row_qtty="count(*)",
        is_shared="min(row_id) < max(row_id)",
        is_undecided="min(digest) < max(digest)",
    )
    seeds = stage_step(seeds.where("is_shared"))
    seed_flags = seeds.select("seed", "is_undecided")
    candidates = salted_join(
        blocks, seed_flags, ["seed"], spread_by="row_id, start", counts=seeds
    )
    return aggregate_by(
        candidates.repartition("row_id"),
        "row_id",
        opens="collect_list(start)",
        closes="collect_list(start + size)",
        undecided="collect_list(struct(start, size)) FILTER (WHERE is_undecided)",
    )


def _find_unshared_windows(
    corpus: DataFrame, pending: DataFrame, length: int
) -> DataFrame:
    """Return the `row_id` and `starts` of each undecided window that occurs in no other row.

    This is a single aggregation, so even a passage in a third of all texts causes no skew.
    """
    pending_ids = broadcast_if_few(pending.select("row_id"), pending.count())
    texts = corpus.join(pending_ids, "row_id", "semi").join(pending, "row_id")
    windows = texts.select("row_id", "text", "undecided").mapInArrow(
        partial(_iter_windows, length=length),
        "row_id long, digest long, starts array<int>",
    )
    window_counts = aggregate_by(
        windows,
        "digest",
        row_id="first(row_id)",
        starts="first(starts)",
        row_qtty="count(*)",
    )
    return window_counts.where("row_qtty = 1")


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's blocks of adjacent windows with one `seed`; `digest` sums their hashes."""
    seed_words = max(1, length // 3)
    for batch, words, offsets in _with_word_hashes(batches):
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        positions = concat_ranges(offsets[:-1], counts)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        seeds = _sliding_min(ngram_hashes(words, seed_words), length - seed_words + 1)[
            positions
        ]
        block_starts = _run_starts(row_indices, seeds)
        digests = np.add.reduceat(ngram_hashes(words, length)[positions], block_starts)
        yield pa.record_batch(
            {
                "row_id": batch["row_id"].take(row_indices[block_starts]),
                "start": pa.array(
                    positions[block_starts] - offsets[row_indices[block_starts]],
                    pa.int32(),
                ),
                "size": pa.array(
                    np.diff(block_starts, append=len(positions)), pa.int32()
                ),
                "seed": seeds[block_starts].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _iter_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct windows in each text's `undecided` blocks, with all of their `starts`."""
    for batch, words, offsets in _with_word_hashes(batches):
        blocks = batch["undecided"].flatten()
        block_starts = blocks.field("start").to_numpy()
        sizes = blocks.field("size").to_numpy()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["undecided"].value_lengths().to_numpy()
        )
        starts = concat_ranges(block_starts, sizes)
        row_indices = np.repeat(row_indices, sizes)
        digests = ngram_hashes(words, length)[offsets[row_indices] + starts].view(
            np.int64
        )
        order = np.lexsort((digests, row_indices))
        group_starts = _run_starts(row_indices[order], digests[order])
        yield pa.record_batch(
            {
                "row_id": batch["row_id"].take(row_indices[order[group_starts]]),
                "digest": digests[order[group_starts]],
                "starts": pa.ListArray.from_arrays(
                    np.append(group_starts, len(order)), starts[order].astype(np.int32)
                ),
            }
        )


def _with_word_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield small chunks of the batches, each with the `_word_hashes` of its binary `text`."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            yield batch[chunk], *_word_hashes(batch["text"][chunk].to_pylist())


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the offset of each text's first word.

    Texts are split on ASCII whitespace, and only A-Z are lowercased.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == SPACE) | (data >= ord("\t")) & (data <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    sizes = (ends - starts).view(np.uint64)

    # A word of up to 16 bytes is fully determined by its length and its first and last 8 bytes.
    uint64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    unused_bits = 64 - 8 * np.minimum(sizes, 8)
    hashes = mix64(mix64(uint64_view[starts] << unused_bits >> unused_bits) + sizes)
    over_8_bytes = np.flatnonzero(sizes > 8)
    over_16_bytes = np.flatnonzero(sizes > 16)
    hashes[over_8_bytes] = mix64(
        mix64(hashes[over_8_bytes]) + uint64_view[ends[over_8_bytes] - 8]
    )
    long_spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxh3_64_intdigest(joined[a:b]) for a, b in long_spans), np.uint64
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0] + [len(text) + 1 for text in texts])
    )


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _run_starts(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the start position of each run with the same row index and value."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = (row_indices[1:] != row_indices[:-1]) | (values[1:] != values[:-1])
    return np.flatnonzero(is_first)
