"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from drawhouse.operators.frames import aggregate_by
from drawhouse.operators.ordering import order_by_key
from drawhouse.sources.scratch import materialize_for_join


def compute_exact_medians(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `row_qtty`, `total` and `median` per group from a histogram of integer values.

    `histogram_df` has one row per group and `value`, with its `row_qtty`. The `by` columns must be
    non-null. Unlike Spark's built-in `median`, this avoids collecting a group's values in one task.
    """
    ordered = order_by_key(histogram_df, "value")
    group_totals_df = aggregate_by(
        ordered.rows,
        *by,
        group_qtty="sum(row_qtty)",
        total="sum(cast(value AS decimal(19,0)) * row_qtty)",
    )
    cumulative_df = ordered.with_preceding(by=by, sums={"below": "row_qtty"})
    # A middle value has at most half of the rows below it and at most half above it.
    middle_values_df = cumulative_df.join(
        materialize_for_join(group_totals_df), list(by)
    ).where("2 * below <= group_qtty AND 2 * (below + row_qtty) >= group_qtty")
    return aggregate_by(
        middle_values_df,
        *by,
        row_qtty="max(group_qtty)",
        total="max(total)",
        median="avg(value)",
    )
