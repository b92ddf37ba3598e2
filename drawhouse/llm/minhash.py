"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity.

Signatures use one-permutation hashing: a single hash function assigns shingles to bins and each bin
keeps its minimum. An empty bin copies from a bin chosen by its own random probe sequence (optimal
densification; Shrivastava, 2017). Documents that match on every bin of a band share a bucket. Each
bucket yields a star of candidate edges from its centre (the smallest id) to every other member, so
a cluster of n near-duplicates costs n comparisons per band.

A star misses pairs that are similar to each other but not to the centre. If a bucket still spans
several connected components, a second pass uses each member outside the largest one as a centre.
That pass runs in tiles of bounded size, and tasks emit only the edges that merge components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from drawhouse.llm.arrays import (
    ngram_hashes,
    concat_ranges,
    mix64,
    split_words,
    split_text_batches,
)
from drawhouse.llm.copies import (
    group_exact_duplicates,
    select_representatives,
    propagate_to_duplicates,
)
from drawhouse.operators.components import connected_components
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
    stage_step,
)

# Approximate shingles per tile. Each document counts as at least _MIN_LOAD shingles.
TILE_SHINGLES = 256_000
_MIN_LOAD = 1000


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle length in words, Jaccard similarity threshold (`percent`) and LSH banding settings.

    A pair with similarity s shares no bucket with probability (1 - s^band_bins)^bands. With the
    defaults, that is 1 in 50,000 at 0.75 and 1 in 8 million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_bins: int = 5

    def holds(self, shared, size, other_size):
        return 100 * shared >= self.percent * (size + other_size - shared)


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, given `doc_id` and `text` columns.

    Returns one row per doc_id with `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (true for that id). The full text is split on ASCII whitespace, with A-Z
    lowercased. A text shorter than the shingle length forms a single shingle; null texts and texts
    without words match nothing. Rows with a null id are dropped, and for duplicate ids the row with
    the most shingles is used. Empty input gives empty output. Other columns are ignored.
    """
    texts = project(docs, id="bigint(doc_id)", text="coalesce(text, '')").where(
        "id IS NOT NULL"
    )
    texts = project(texts, "*", text_hash="xxhash64(text)")
    sketches = stage_step(_compute_sketches(texts, config))
    exact_groups = group_exact_duplicates(sketches)
    unique_sketches = sketches.join(select_representatives(exact_groups), "id", "semi")
    buckets = stage_step(
        _find_shared_buckets(project(unique_sketches, "id", bucket="explode(buckets)"))
    )

    candidate_keys = sketches.join(buckets, "id", "semi").select(
        "id", "text_hash", "n_shingles"
    )
    candidates = texts.join(
        materialize_for_join(candidate_keys), ["id", "text_hash"]
    ).dropDuplicates(["id"])
    candidates = stage_step(candidates.drop("text_hash"))
    components = connected_components(_verify_star_edges(buckets, candidates, config))
    cross_edges, metrics = materialize_with_metrics(
        _find_cross_component_edges(buckets, components, candidates, config),
        link_qtty="count(*)",
    )
    if metrics["link_qtty"]:
        components = connected_components(components.toDF("a", "b").union(cross_edges))

    clusters = propagate_to_duplicates(exact_groups, components).join(sketches, "id")
    return clusters.selectExpr("id AS doc_id", "n_shingles", "component_id", "kept")


def remove_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with all columns. Null-id rows pass through."""
    row_counts = aggregate_by(docs, "doc_id", row_qtty="count(*)")
    clusters = find_near_duplicates(docs, config).join(row_counts, "doc_id")
    affected_ids = materialize_for_join(
        clusters.where("NOT kept OR row_qtty > 1").select("doc_id", "kept")
    )
    packed = project(docs, "doc_id", whole="struct(*)")
    duplicate_id_rows = packed.join(affected_ids.where("kept"), "doc_id", "semi")
    deduplicated = aggregate_by(
        duplicate_id_rows, "doc_id", whole="max_by(whole, to_json(whole))"
    )
    return (
        packed.join(affected_ids, "doc_id", "anti")
        .union(deduplicated)
        .select("whole.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts)
    vocabulary = words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]
    shingles = ngram_hashes(word_hashes, shingle_words)
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start < shingle_words:
            yield ngram_hashes(word_hashes[start:stop], stop - start)
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]


class OnePermutationHasher:
    """Computes MinHash signatures of length `num_bins` from a single hash per shingle."""

    def __init__(self, num_bins: int):
        self._floors = np.array(
            [(index << 64) // num_bins for index in range(num_bins)], np.uint64
        )
        sort_keys = mix64(mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)))
        self._donors = np.argsort(sort_keys.reshape(num_bins, num_bins), axis=1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a sorted, non-empty set of shingle hashes."""
        min_indices = np.searchsorted(shingles, self._floors)
        is_filled = min_indices < np.concatenate([min_indices[1:], [len(shingles)]])
        if not is_filled.all():
            probe_bins = self._donors[~is_filled]
            first_filled = is_filled.take(probe_bins).argmax(axis=1)
            min_indices[~is_filled] = min_indices[
                probe_bins[np.arange(len(probe_bins)), first_filled]
            ]
        return shingles[min_indices]


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute `n_shingles` and `text_hash` per `id`, plus `digest` and `buckets` if non-empty."""
    num_bins = config.bands * config.band_bins

    def sketch_batches(batches):
        hasher = OnePermutationHasher(num_bins)
        for batch in split_text_batches(batches):
            doc_shingles = list(shingle_sets(batch["text"], config.shingle_words))
            sizes = np.array([len(shingles) for shingles in doc_shingles])
            signatures = np.array(
                [hasher.signature(s) for s in doc_shingles if len(s)], np.uint64
            )
            bucket_keys = np.arange(config.bands, dtype=np.uint64)
            for values in np.hsplit(signatures.reshape(-1, num_bins), config.band_bins):
                bucket_keys = mix64(bucket_keys + values)
            offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * config.bands
            digests = [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in doc_shingles
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "text_hash": batch["text_hash"],
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, bucket_keys.ravel().view(np.int64)
                    ),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, text_hash long, digest binary, buckets array<long>",
    )
    largest_sketch_expr = "max(struct(n_shingles, text_hash, digest, buckets))"
    return aggregate_by(sketches, "id", sketch=largest_sketch_expr).select(
        "id", "sketch.*"
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and the bucket's `centre` for buckets with more than one member.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    bucket_stats = aggregate_by(
        entries,
        "bucket",
        centre="min(id)",
        row_qtty="count(*)",
        members="bit_xor(xxhash64(id))",
    )
    shared = bucket_stats.where("row_qtty > 1")
    shared = stage_step(
        aggregate_by(shared, "centre", "row_qtty", "members", bucket="min(bucket)")
    )
    centres = shared.select("bucket", "centre")
    return salted_join(entries, centres, ["bucket"], spread_by="id", counts=shared)


def _verify_star_edges(
    buckets: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the centre-to-member edges (`a`, `b`) that meet the Jaccard threshold."""

    def verify_batches(batches):
        for batch in split_text_batches(batches):
            member_shingles = shingle_sets(batch["text"], config.shingle_words)
            centre_shingles = shingle_sets(batch["central_text"], config.shingle_words)
            is_match = [
                config.holds(
                    len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)
                )
                for x, y in zip(member_shingles, centre_shingles)
            ]
            yield pa.record_batch({"a": batch["centre"], "b": batch["id"]}).filter(
                is_match
            )

    edges = materialize(buckets.where("id != centre").select("centre", "id").distinct())
    texts = candidates.select("id", "text")
    with_centre_text = salted_join(
        edges, texts.toDF("centre", "central_text"), ["centre"], spread_by="id"
    )
    # No salting needed: a document is in one bucket per band, which bounds its edges as a member.
    return with_centre_text.join(texts, "id").mapInArrow(
        verify_batches, "a long, b long"
    )


def _find_cross_component_edges(
    buckets: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return edges (`a`, `b`) between components with near-duplicate members in the same bucket."""

    def compare_tile_pair(key, table):
        doc_shingles = list(
            shingle_sets(table["text"].combine_chunks(), config.shingle_words)
        )
        centres = np.flatnonzero(table["tile"].to_numpy() == key[1].as_py())
        edges = list(
            _iter_merge_edges(
                doc_shingles, table["component"].to_numpy().copy(), centres, config
            )
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    members = buckets.where("id != centre").join(
        components.toDF("id", "component"), "id", "left"
    )
    members = members.join(candidates.select("id", "n_shingles"), "id")
    load_expr = f"greatest(n_shingles, {_MIN_LOAD})"
    members = materialize(
        project(
            members, "bucket", "id", component="coalesce(component, id)", load=load_expr
        )
    )
    component_stats = aggregate_by(
        members, "bucket", "component", load="sum(load)", row_qtty="count(*)"
    )
    split_buckets = aggregate_by(
        component_stats,
        "bucket",
        row_qtty="sum(row_qtty)",
        largest="max(struct(load, component)).component",
        stray_tiles=f"ceil((sum(load) - max(load)) / {TILE_SHINGLES})",
        core_tiles=f"ceil(max(load) / {TILE_SHINGLES})",
    )
    split_buckets = materialize(split_buckets.where("stray_tiles > 0"))

    # Compare all tile pairs except those where both tiles belong to the largest component.
    core_tile_expr = "stray_tiles + pmod(xxhash64(id), core_tiles)"
    pair_count_expr = "stray_tiles + if(component = largest, 0, core_tiles)"
    tiled = project(
        salted_join(
            members, split_buckets, ["bucket"], spread_by="id", counts=split_buckets
        ).join(candidates, "id"),
        "bucket",
        "component",
        "text",
        tile=f"if(component = largest, {core_tile_expr}, pmod(xxhash64(id), stray_tiles))",
        other=f"explode(sequence(0L, {pair_count_expr} - 1))",
    )
    paired = project(tiled, "*", low="least(tile, other)", high="greatest(tile, other)")
    group_keys = ("bucket", "low", "high")
    return (
        repartition_for_compute(paired, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compare_tile_pair, "a long, b long")
    )


def _iter_merge_edges(
    doc_shingles: list[np.ndarray],
    components: np.ndarray,
    centres: np.ndarray,
    config: MinHashConfig,
) -> Iterator[tuple[int, int]]:
    """Match each centre against all sets via an inverted index, merging `components` in place."""
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    shingles = np.concatenate(doc_shingles)
    order = np.argsort(shingles)
    shingles, doc_indices = (
        shingles[order],
        np.repeat(np.arange(len(doc_shingles)), sizes)[order],
    )
    for centre in centres:
        starts = np.searchsorted(shingles, doc_shingles[centre], "left")
        stops = np.searchsorted(shingles, doc_shingles[centre], "right")
        overlaps = np.bincount(
            doc_indices[concat_ranges(starts, stops - starts)],
            minlength=len(doc_shingles),
        )
        centre_component = components[centre]
        for other in set(components[config.holds(overlaps, sizes, sizes[centre])]) - {
            centre_component
        }:
            components[components == other] = centre_component
            yield centre_component, other
