"""Itemset generation and support counting for items of any sortable type."""

from pyspark.sql import DataFrame

from drawhouse.functions.numbers import percentage
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.ordering import order_by_range
from drawhouse.sources.scratch import broadcast_if_few, materialize_with_metrics


def item_columns(size: int) -> list[str]:
    return [f"item_{index}" for index in range(1, size + 1)]


def explode_combinations(baskets_df: DataFrame, size: int) -> DataFrame:
    """Return one row per basket and combination of `size` items, with `item_1` < `item_2` < ...

    The `items` array must be sorted and free of duplicates.
    """
    df = project(baskets_df, "*", remaining="items")
    for column in item_columns(size):
        df = df.selectExpr("*", f"posexplode(remaining) AS (taken, {column})")
        remaining_expr = "slice(remaining, taken + 2, size(remaining))"
        df = project(df, "* EXCEPT (remaining, taken)", remaining=remaining_expr)
    return df.drop("remaining")


def generate_all_combinations(universe_df: DataFrame, size: int) -> DataFrame:
    """Generate every combination of `size` `item` values, named as in `explode_combinations`.

    Index combinations are generated in parallel and joined back to the items, so the items never
    need to fit in a single row.
    """
    ordered = order_by_range(universe_df.select("item").dropna().distinct(), "item")
    item_count = ordered.row_qtty
    index_cols = [f"{column}_place" for column in item_columns(size)]
    df = universe_df.sparkSession.range(1, item_count + 1).toDF(index_cols[0])
    for prev_col, index_col in zip(index_cols, index_cols[1:]):
        prefixes_df = repartition_for_compute(
            df.where(f"{prev_col} < {item_count}"), *df.columns
        )
        df = prefixes_df.selectExpr(
            "*", f"explode(sequence({prev_col} + 1, {item_count}L)) AS {index_col}"
        )
    items_df = ordered.numbered("place")
    for column, index_col in zip(item_columns(size), index_cols):
        df = df.join(
            broadcast_if_few(items_df.toDF(column, index_col), item_count), index_col
        )
    return df.select(*item_columns(size))


def count_itemsets(
    baskets_df: DataFrame, universe_df: DataFrame, size: int, items_expr: str = "items"
) -> DataFrame:
    """Count the baskets containing each combination of `size` values of `universe_df.item`.

    `together_qtty` is the support count, including zeros, and `together_pct` is its percentage of
    all baskets. `items_expr` selects a basket's sorted array. Duplicate rows are exploded only once.
    """
    distinct_df, metrics = materialize_with_metrics(
        aggregate_by(baskets_df, *baskets_df.columns, held="count(*)"),
        basket_qtty="coalesce(sum(held), 0)",
    )

    key_cols = item_columns(size)
    zero_counts_df = project(
        generate_all_combinations(universe_df, size), *key_cols, held="0L"
    )
    observed_df = explode_combinations(
        project(distinct_df, "held", items=items_expr), size
    ).select(*key_cols, "held")
    counts_df = aggregate_by(
        observed_df.union(zero_counts_df), *key_cols, together_qtty="sum(held)"
    )
    return project(
        counts_df,
        "*",
        together_pct=percentage("together_qtty", str(metrics["basket_qtty"])),
    )
