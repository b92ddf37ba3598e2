"""Convert chat logs to training text using only built-in Spark functions.

A service that logs the full history with every request stores one conversation as a series of
growing snapshots. To deduplicate them, each turn gets a rolling hash of the preceding turns, and an
anti-join removes conversations whose full hash matches a proper prefix of another conversation.

Deduplication uses only hashes. The text is read a second time and shuffled once for rendering.
Only conversations too long for one row have their text shuffled twice, to join turn positions first.
"""

import operator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from drawhouse.llm.expressions import prefix_scan
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.ordering import order_by_range
from drawhouse.operators.skew import count_rows_per_key
from drawhouse.sources.scratch import materialize_for_join, stage_step

_TURN_KEY = ["conv_id", "is_unnumbered", "turn", "role", "content"]
_TURN_ORDER = ", ".join(_TURN_KEY[1:])

# The 128-bit hash of a prefix is the sum of its turns' hashes, each salted with its position.
_HASH_TERMS = {
    half: f"cast(xxhash64('{half}', place, role, content) AS decimal(19, 0))"
    for half in ("high", "low")
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1024,
) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, `role`, `text`), dropping prefixes of longer ones.

    Returns `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, the rendered `text`, and
    `trained_spans`: the code point ranges of the trained role's messages, including end delimiters.
    Most conversations fit in one row (part 0); those over `part_turns` turns span multiple rows.

    Turns are compared by role and full text, not by turn number. Duplicate conversations keep the
    smallest id. A null role becomes "unknown" and null text becomes empty. Unnumbered turns sort
    last, ties are broken by role and then by the text's MD5, and duplicate rows count once. Rows
    with a null conv_id are dropped, empty input gives empty output, and other columns are ignored.
    """
    cleaned_df = project(
        turns_df.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text"),
        "conv_id",
        is_unnumbered="turn IS NULL",
        turn="coalesce(turn, 0)",
        role="coalesce(role, 'unknown')",
        content="unhex(md5(coalesce(text, '')))",
        text="coalesce(text, '')",
    )
    counts_df = count_rows_per_key(cleaned_df, "conv_id")
    long_ids_df = materialize_for_join(
        counts_df.where(f"row_qtty > {part_turns}").select("conv_id")
    )
    short_df = cleaned_df.join(long_ids_df, "conv_id", "anti")
    long_df = cleaned_df.join(long_ids_df, "conv_id", "semi").dropDuplicates(_TURN_KEY)
    hashed_df = stage_step(
        _prefix_hashes_single_task(short_df).unionByName(
            _prefix_hashes_blockwise(long_df)
        )
    )
    maximal_df = stage_step(_find_maximal_conversations(hashed_df))

    long_positions_df = hashed_df.join(long_ids_df, "conv_id", "semi")
    long_parts_df = project(
        long_positions_df, *_TURN_KEY, part=f"place div {part_turns}"
    )
    assigned_df = project(short_df, "*", part="0L").unionByName(
        long_df.join(long_parts_df, _TURN_KEY)
    )
    parts_df = aggregate_by(
        assigned_df.repartition("conv_id", "part"),
        "conv_id",
        "part",
        turns=f"sort_array(collect_set(struct({_TURN_ORDER}, text)))",
    )
    maximal_parts_df = project(
        maximal_df, "*", part=f"explode(sequence(0L, (n_turns - 1) div {part_turns}))"
    )
    parts_df = parts_df.join(maximal_parts_df.hint("shuffle_hash"), ["conv_id", "part"])
    return parts_df.withColumns(_render(col("turns"), template)).drop("turns")


def _prefix_hashes_single_task(turns_df: DataFrame) -> DataFrame:
    """Compute each distinct turn's position (`place`) and hash of prior turns (`high`, `low`)."""
    window = f"""OVER (PARTITION BY conv_id ORDER BY {_TURN_ORDER}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    distinct_df = turns_df.select(*_TURN_KEY).repartition("conv_id").distinct()
    sums = {
        half: f"coalesce(sum({term}) {window}, 0)" for half, term in _HASH_TERMS.items()
    }
    return project(project(distinct_df, "*", place=f"count(*) {window}"), "*", **sums)


def _prefix_hashes_blockwise(turns_df: DataFrame) -> DataFrame:
    """Compute positions and prefix hashes with blockwise sums, for conversations of any length."""
    ordered = order_by_range(turns_df.select(*_TURN_KEY), *_TURN_KEY)
    indexed_df = ordered.with_preceding(by=["conv_id"], sums={"place": "1L"})
    hashed_df = replace(ordered, rows=indexed_df).with_preceding(
        by=["conv_id"], sums=_HASH_TERMS
    )
    return hashed_df.select(*_TURN_KEY, "place", *_HASH_TERMS)


def _find_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` of conversations that are not proper prefixes."""
    hash_sums = {half: f"sum({term})" for half, term in _HASH_TERMS.items()}
    join_keys = [*_HASH_TERMS, "n_turns"]
    conversations_df = aggregate_by(
        hashed_df, "conv_id", n_turns="count(*)", **hash_sums
    )
    distinct_df = aggregate_by(
        conversations_df, *join_keys, conv_id="min(conv_id)", n_copies="count(*)"
    )
    prefixes_df = project(
        hashed_df.where("place > 0"), *_HASH_TERMS, n_turns="place"
    ).distinct()
    return distinct_df.join(prefixes_df, join_keys, "anti").drop(*_HASH_TERMS)


def _render(turns: Column, template: ChatTemplate) -> dict[str, Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.after_text))

    def get_trained_span(turn: Column, end: Column) -> Column:
        span = struct(
            (end - length(render_body(turn))).alias("start"), end.alias("end")
        )
        return when(turn.role == template.trained_role, span)

    rendered_turns = transform(
        turns, lambda turn: concat(render_header(turn), render_body(turn))
    )
    ends = prefix_scan(
        transform(rendered_turns, lambda text: length(text)), operator.add
    )
    spans = F.filter(
        zip_with(turns, ends, get_trained_span), lambda span: span.isNotNull()
    )
    return {"text": array_join(rendered_turns, ""), "trained_spans": spans}
