"""Relative item frequencies, computed over multiple windows of recent baskets at once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from drawhouse.functions.literals import literal
from drawhouse.functions.numbers import percentage
from drawhouse.operators.frames import scalar_aggregate, project, aggregate_by
from drawhouse.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class FrequencyWindows:
    """Lookback windows: the last N baskets by key, the last Y years by date, and all history."""

    noun: str = "basket"
    baskets: Sequence[int] = (1, 2, 3, 5, 10, 15, 25)
    years: Sequence[int] = (1, 2, 3, 5, 10)

    @property
    def columns(self) -> list[str]:
        """The name of the percentage column for each window."""
        basket_labels = [
            self.noun if n == 1 else f"{n}_{self.noun}s" for n in self.baskets
        ]
        year_labels = ["1_year" if n == 1 else f"{n}_years" for n in self.years]
        return [f"last_{window}_pct" for window in basket_labels + year_labels] + [
            "total_pct"
        ]


def compute_item_frequency(
    baskets_df: DataFrame,
    universe_df: DataFrame,
    windows: FrequencyWindows,
    items_expr: str = "items",
    slots: str = "size(items)",
) -> DataFrame:
    """Return one row per `item` in `universe_df` with its frequency percentage in each window.

    `baskets_df` needs a unique `basket` key and a `day`; `items_expr` selects the item array.
    Each percentage is the item's occurrence count divided by the window's sum of `slots`, or null
    for an empty window.
    """
    baskets_df, metrics = materialize_with_metrics(baskets_df, last_day="max(day)")
    conditions = _window_conditions(baskets_df, metrics["last_day"], windows)

    occurrences_df = baskets_df.selectExpr(
        "basket", "day", f"explode({items_expr}) AS item"
    )
    hits_df = aggregate_by(
        occurrences_df, "item", hits=_array_expr(f"count_if({c})" for c in conditions)
    )
    slot_totals = scalar_aggregate(
        baskets_df, _array_expr(f"sum(if({c}, {slots}, 0))" for c in conditions)
    )
    counts_df = universe_df.join(hits_df, "item", "left").withColumn(
        "capacity", slot_totals
    )

    pct_expr = percentage("coalesce(hits[i], 0)", "slots")
    pct_df = project(
        counts_df, "item", shares=f"transform(capacity, (slots, i) -> {pct_expr})"
    )
    pct_cols = {name: f"shares[{index}]" for index, name in enumerate(windows.columns)}
    return project(pct_df, "item", **pct_cols)


def _window_conditions(
    baskets_df: DataFrame, last_day, windows: FrequencyWindows
) -> list[str]:
    """Build a SQL predicate per window. Collecting the latest keys avoids ranking all baskets."""
    max_window_size = max(windows.baskets, default=0)
    latest_rows = (
        baskets_df.select("basket").orderBy(desc("basket")).take(max_window_size)
    )
    start_keys = [
        latest_rows[:count][-1].basket if latest_rows else None
        for count in windows.baskets
    ]
    return [
        *(f"basket >= {literal(start_key)}" for start_key in start_keys),
        *(
            f"day >= add_months({literal(last_day)}, {-12 * years})"
            for years in windows.years
        ),
        "true",
    ]


def _array_expr(elements) -> str:
    return f"array({', '.join(elements)})"
