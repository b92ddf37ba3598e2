"""Remove long duplicate substrings from a corpus using prefix doubling on a sparse suffix array.

One row per byte would be dozens of times the corpus size at every step, so only suffixes that start
at anchors are sorted, with whole phrases as symbols (see `suffix_sampling`). Spark pairs each
suffix's rank with the rank 1, 2, then 4 phrases ahead, sorts the pairs and reranks them. A suffix
drops out once it is unique or its compared prefix exceeds the threshold: the bytes common to all
windows of its anchor.

Every repeated window belongs to a suffix that is still tied at that point. An exact check of the
bytes around those ties finds where each repeat begins and ends. Bytes are compared by hash: 64 bits
per phrase, and another 128 in the check.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr

from drawhouse.llm.arrays import split_text_batches
from drawhouse.llm.shared_passages import find_shared_runs
from drawhouse.llm.suffix_sampling import MAX_PHRASES, SUFFIX_TYPE, SuffixSampler
from drawhouse.operators.frames import project, aggregate_by, union_all
from drawhouse.operators.skew import MAX_HOT_KEYS
from drawhouse.sources.scratch import broadcast_if_few, stage_step

# Number of hash buckets for rank pairs. Each bucket is sorted and ranked independently.
_BUCKETS = 1 << 24

# Hot key detection: sample one in _PROBE_INTERVAL suffixes; a pair seen _HOT_ANSWERS times is hot.
_PROBE_INTERVAL = 64
_HOT_ANSWERS = 3

# Each level of the exact check splits an undecided range of windows into this many subranges.
_SPLIT_FACTOR = 11


def remove_repeated_substrings(
    docs: DataFrame, *, length: int = 400, shared_words: int | None = None
) -> DataFrame:
    """Remove from each `text` all bytes covered by a repeated substring of `length` bytes.

    Returns each row's `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and exclusive
    `end`), and the `kept` bytes, which may begin or end mid-character. All occurrences are removed,
    including overlapping ones and those within a single text. Matches never cross texts and are
    evaluated on the original input. Texts are never truncated, and null is treated as empty. Each
    row is a separate document regardless of its id, so duplicate rows match each other. Empty input
    gives empty output, and other columns are ignored.

    A copied passage of short words can be under `length` bytes. If `shared_words` is set, an extra
    column `shared` holds the maximal spans of word positions covered by n-grams of that size that
    also occur in another row, ignoring whitespace and ASCII case. It does not affect the removal.
    """
    if length < 2:
        raise ValueError("a repeat needs at least two bytes")
    if shared_words is not None and shared_words < 1:
        raise ValueError("a passage needs at least one word")
    sampler = SuffixSampler(length)
    corpus = stage_step(_sample_suffixes(docs, sampler))
    annotated = corpus.drop("suffixes")
    extra_columns = []
    if shared_words is not None:
        # Run this first so its shuffle files are freed before the tied texts are staged on disk.
        shared = stage_step(
            _runs_to_spans(find_shared_runs(corpus, shared_words), shared_words)
        )
        annotated = _with_spans(annotated, shared, "shared")
        extra_columns = ["shared"]
    tied = stage_step(
        _get_tied_windows(corpus, stage_step(_find_tied_suffixes(corpus)))
    )
    spans = stage_step(
        _covered_spans(tied, _find_unique_windows(tied, sampler), length)
    )

    annotated = _with_spans(annotated, spans, "spans")
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    deduplicated_text = arrow_udf(_remove_spans, "binary")("text", "spans").alias(
        "kept"
    )
    return annotated.select(
        "doc_id", n_bytes, "spans", deduplicated_text, *extra_columns
    )


def _with_spans(df: DataFrame, spans: DataFrame, column: str) -> DataFrame:
    """Left join `spans` on `row_id` as `column`, defaulting to an empty array."""
    spans = spans.where("size(spans) > 0").withColumnRenamed("spans", column)
    (span_count,) = spans.selectExpr(f"coalesce(sum(size({column})), 0)").first()
    joined = df.join(broadcast_if_few(spans, span_count), "row_id", "left")
    return joined.withColumn(column, expr(f"coalesce({column}, array())"))


def _sample_suffixes(docs: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return each row's `doc_id` and binary `text`, with its sampled `suffixes` and a `row_id`."""

    def append_suffixes(batches):
        for batch in split_text_batches(batches):
            yield batch.append_column(
                "suffixes", sampler.suffixes(batch["text"].to_pylist())
            )

    texts = project(docs, "doc_id", text="binary(coalesce(text, ''))")
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text binary, suffixes array<{SUFFIX_TYPE}>"
    return project(
        texts.mapInArrow(append_suffixes, schema),
        "*",
        row_id="monotonically_increasing_id()",
    )


def _find_tied_suffixes(corpus: DataFrame) -> DataFrame:
    """Return `ties` per `row_id`: the `place` and `rank` of suffixes still tied at their `depth`."""
    suffixes = project(
        corpus, "row_id", phrases="suffixes.phrase", depths="suffixes.depth"
    )
    suffixes = suffixes.selectExpr(
        "row_id", "depths", "posexplode(phrases) AS (place, phrase)"
    )
    phrases = project(suffixes, "row_id", "place", "phrase", depth="depths[place]")
    steps = [stage_step(_rerank(phrases, ["phrase"]))]
    while (prefix_length := 1 << len(steps) - 1) < MAX_PHRASES:
        steps.append(
            stage_step(
                _rerank(
                    _attach_next_rank(steps[-1], prefix_length), ["rank", "next_rank"]
                )
            )
        )

    finished = union_all(
        project(ranks, "row_id", ties=f"filter(ties, tie -> tie.depth <= {1 << step})")
        for step, ranks in enumerate(steps)
    )
    return aggregate_by(
        finished.where("size(ties) > 0"), "row_id", ties="flatten(collect_list(ties))"
    )


def _attach_next_rank(ranks: DataFrame, prefix_length: int) -> DataFrame:
    """Add `next_rank`, the rank `prefix_length` phrases ahead, to each unfinished suffix.

    The offset is capped so the comparison ends at the suffix's depth. If any suffix up to that
    offset was dropped as unique, this one contains it and is dropped too.
    """
    ties = ranks.selectExpr("row_id", "ties", "posexplode(ties) AS (slot, tie)")
    offset = f"least({prefix_length}, tie.depth - {prefix_length})"
    next_tie = f"get(ties, slot + {offset})"
    paired = ties.where(
        f"tie.depth > {prefix_length} AND {next_tie}.place = tie.place + {offset}"
    )
    return project(paired, "row_id", "tie.*", next_rank=f"{next_tie}.rank")


def _rerank(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Sort suffixes by `keys`, give equal keys the same new rank, and collect the ties per text.

    A hot pair is known to be tied and gets a negative rank up front. Its suffixes need not be
    colocated, so they are spread across the buckets to avoid skew.
    """
    key = ", ".join(keys)
    position_hash = "xxhash64(row_id, place)"
    sample_counts = aggregate_by(
        pairs.where(f"{position_hash} % {_PROBE_INTERVAL} = 0"),
        *keys,
        answers="count(*)",
    )
    hot_keys = sample_counts.where(f"answers >= {_HOT_ANSWERS}").orderBy(
        desc("answers"), *keys
    )
    hot_ranks = project(
        hot_keys.limit(MAX_HOT_KEYS), *keys, hot_rank=f"xxhash64({key}) | {-1 << 63}L"
    )

    bucket_hash = f"if(hot_rank IS NULL, xxhash64({key}), {position_hash})"
    joined = pairs.join(broadcast(hot_ranks), keys, "left")
    bucketed = project(joined, "*", bucket=f"int(pmod({bucket_hash}, {_BUCKETS}))")
    over_clause = f"OVER (PARTITION BY bucket ORDER BY {key})"
    tie_conditions = [
        " AND ".join(f"{func}({k}) {over_clause} = {k}" for k in keys)
        for func in ("lag", "lead")
    ]
    ranked = project(
        bucketed,
        "row_id",
        "place",
        "depth",
        new_rank=f"coalesce(hot_rank, bigint(dense_rank() {over_clause}) * {_BUCKETS} + bucket)",
        is_tied=" OR ".join(["hot_rank IS NOT NULL", *tie_conditions]),
    )
    ties = "sort_array(collect_list(struct(place, depth, new_rank AS rank)))"
    return aggregate_by(
        ranked.where("is_tied").repartition("row_id"), "row_id", ties=ties
    )


def _get_tied_windows(corpus: DataFrame, ties: DataFrame) -> DataFrame:
    """Return the `text` of each row with ties, and the `blocks` of windows for those ties."""
    tied_docs = corpus.join(
        broadcast_if_few(ties.select("row_id"), ties.count()), "row_id", "semi"
    )
    suffix = "suffixes[tie.place]"
    block = f"struct(tie.rank, {suffix}.anchor, {suffix}.nearest, {suffix}.farthest, 1L AS copies)"
    blocks = f"filter(transform(ties, tie -> {block}), block -> block.nearest <= block.farthest)"
    return project(tied_docs.join(ties, "row_id"), "row_id", "text", blocks=blocks)


def _find_unique_windows(tied: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the `blocks` of tied windows that occur only once, per `row_id` and check level."""
    unique, pending, width = [], tied, sampler.choices
    while True:
        classified = stage_step(_split_and_match_blocks(pending, sampler.length, width))
        unique.append(project(classified, "row_id", blocks="unmatched"))
        if width == 1:
            return union_all(unique)
        undecided = project(
            classified.where("size(undecided) > 0"), "row_id", blocks="undecided"
        )
        pending = tied.drop("blocks").join(undecided, "row_id")
        width = -(-width // _SPLIT_FACTOR)


def _split_and_match_blocks(pending: DataFrame, length: int, width: int) -> DataFrame:
    """Split blocks at multiples of `width` from their anchor and identify the `unmatched` ones.

    A block's core is the intersection of its windows' byte ranges, and its hull is their union.
    Blocks are deduplicated by hull. If no other hull has the same core, the block's windows are all
    unique or all repeated. Otherwise it is `undecided`, or needed to resolve a block that is. Both
    steps are aggregations, so even a passage in a third of all texts causes no skew.
    """
    sub_blocks = pending.selectExpr("row_id", "text", "inline(blocks)").selectExpr(
        "*",
        f"explode(sequence(nearest - nearest % {width}, farthest, {width})) AS edge",
    )
    sub_blocks = project(
        sub_blocks,
        "* EXCEPT (nearest, farthest)",
        nearest="greatest(nearest, edge)",
        farthest=f"least(farthest, edge + {width - 1})",
    )
    hull = f"substring(text, anchor - farthest + 1, {length} + farthest - nearest)"
    hashed = project(
        sub_blocks,
        "* EXCEPT (text, rank, edge)",
        rank=f"xxhash64(rank, edge, substring(text, anchor - edge + 1, {length - width + 1}))",
        hull=f"xxhash64(farthest, {hull})",
    )

    # Any duplicate can represent the group, and `first` takes all columns from the same row.
    location_aggs = {
        name: f"first({name})" for name in ("row_id", "anchor", "nearest", "farthest")
    }
    hulls = aggregate_by(hashed, "rank", "hull", **location_aggs, copies="sum(copies)")
    if width == 1:
        classified = project(hulls.where("copies = 1"), "*", is_alone="true")
    else:
        hulls = stage_step(hulls.drop("hull"))
        cores = aggregate_by(
            hulls, "rank", **location_aggs, is_alone="count(*) = 1"
        ).where("is_alone")
        classified = hulls.join(cores.drop("rank"), list(location_aggs), "left")
    block = "struct(rank, anchor, nearest, farthest, copies)"
    return aggregate_by(
        classified.where("is_alone IS NULL OR copies = 1").repartition("row_id"),
        "row_id",
        unmatched=f"collect_list({block}) FILTER (WHERE is_alone)",
        undecided=f"collect_list({block}) FILTER (WHERE is_alone IS NULL)",
    )


def _covered_spans(tied: DataFrame, unique: DataFrame, length: int) -> DataFrame:
    """Return, per `row_id`, the byte `spans` covered by tied windows that are not unique."""

    def get_block_bounds(
        df: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        starts = "transform(blocks, block -> block.anchor - block.farthest)"
        ends = "transform(blocks, block -> block.anchor - block.nearest + 1)"
        return project(df, "row_id", **{start_column: starts, end_column: ends})

    # A run of repeated windows starts where a tied block begins or a unique one ends.
    runs = get_block_bounds(tied, "opens", "closes").unionByName(
        get_block_bounds(unique, "closes", "opens")
    )
    return _runs_to_spans(runs, length)


def _runs_to_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs of windows bounded by `opens` and `closes` into `spans` per `row_id`."""

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_runs(run_starts: pa.Array, run_ends: pa.Array) -> pa.Array:
        merged = [
            _merge_spans(a.values, b.values, length)
            for a, b in zip(run_starts, run_ends)
        ]
        return pa.array(
            merged, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    bounds = aggregate_by(
        runs,
        "row_id",
        opens="flatten(collect_list(opens))",
        closes="flatten(collect_list(closes))",
    )
    return bounds.select("row_id", merge_runs("opens", "closes").alias("spans"))


def _merge_spans(
    run_starts: pa.Array, run_ends: pa.Array, length: int
) -> list[tuple[int, int]]:
    """Return the maximal spans covered by runs of windows, given their bounds in any order."""
    run_starts = np.sort(run_starts.to_numpy())
    run_ends = np.sort(run_ends.to_numpy())
    starts = run_starts[run_starts < run_ends]
    ends = run_ends[run_starts < run_ends] + (length - 1)
    if not len(starts):
        return []
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0] + [span["end"] for span in text_spans]
        ends = [span["start"] for span in text_spans] + [len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    cleaned_texts = (
        remove_from_text(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(cleaned_texts, pa.binary(), size=len(texts))
