"""Gap statistics: the number of baskets between successive appearances of an item.

A window partitioned only by item would be skewed by frequent items. Instead, the history is split
into segments of consecutive baskets and each item is aggregated per segment. Only those partial
aggregates are then sorted to find the gaps that cross segment boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from drawhouse.functions.numbers import ratio_half_up
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by

BASKETS_PER_SEGMENT = 1 << 14


def with_segment(baskets_df: DataFrame, segment_size: int) -> DataFrame:
    """Add a `segment` column by bucketing each basket's `position`."""
    return project(baskets_df, "*", segment=f"position DIV {segment_size}")


def explode_appearances(baskets_df: DataFrame, items_expr: str) -> DataFrame:
    """Explode `items_expr` to one row per basket and distinct `item`, for `summarize_gaps`.

    Baskets are repartitioned by segment before exploding, so only one row per basket is shuffled.
    """
    segmented_df = repartition_for_compute(
        with_segment(baskets_df, BASKETS_PER_SEGMENT), "segment"
    )
    return segmented_df.selectExpr(
        "*", f"explode(array_distinct({items_expr})) AS item"
    )


def summarize_gaps(
    appearances_df: DataFrame, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate gaps per item, given one row per `item` and `position` with its `segment`.

    Returns `first_position`, `last_position`, `appearance_qtty`, the `max_gap` between successive
    appearances (null for a single appearance), `break_qtty` (the number of nonzero gaps), and the
    `label_cols` of the last appearance.
    """
    prev_position = "lag(position) OVER (PARTITION BY item, segment ORDER BY position)"
    segment_stats_df = aggregate_by(
        project(appearances_df, "*", gap=f"position - {prev_position} - 1"),
        "item",
        "segment",
        first_position="min(position)",
        last_position="max(position)",
        appearance_qtty="count(*)",
        max_gap="max(gap)",
        break_qtty="count_if(gap > 0)",
        **{label: f"max_by({label}, position)" for label in label_cols},
    )
    prev_last_position = (
        "lag(last_position) OVER (PARTITION BY item ORDER BY first_position)"
    )
    return aggregate_by(
        project(
            segment_stats_df, "*", edge_gap=f"first_position - {prev_last_position} - 1"
        ),
        "item",
        first_position="min(first_position)",
        last_position="max(last_position)",
        appearance_qtty="sum(appearance_qtty)",
        max_gap="max(greatest(max_gap, edge_gap))",
        break_qtty="sum(break_qtty) + count_if(edge_gap > 0)",
        **{label: f"max_by({label}, last_position)" for label in label_cols},
    )


def compute_item_gaps(
    appearances_df: DataFrame, universe_df: DataFrame, basket_count: int
) -> DataFrame:
    """Return the last `basket` and `day` and three gap metrics for each `item` in `universe_df`.

    `appearances_df` follows the input schema of `summarize_gaps`, with label columns `basket` and
    `day` and positions from 1 to `basket_count`. The current gap is still open, so it is excluded
    from the maximum and average gaps.
    """
    # Closed gaps sum to the span from first to last appearance minus the number of appearances.
    closed_gap_total = "(last_position - first_position + 1 - appearance_qtty)"
    return project(
        universe_df.join(
            summarize_gaps(appearances_df, ["basket", "day"]), "item", "left"
        ),
        "item",
        "basket",
        "day",
        current_gap_qtty=f"{basket_count} - last_position",
        max_gap_qtty="max_gap",
        avg_gap_avg=ratio_half_up(closed_gap_total, "(appearance_qtty - 1)", 2),
    )
