"""Mart operators applied to retail orders, with variable-size baskets and many distinct items."""

from pyspark.sql import DataFrame

from drawhouse.operators.basket_similarity import find_similar_baskets
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.frequency import FrequencyWindows, compute_item_frequency
from drawhouse.operators.gaps import compute_item_gaps, with_segment
from drawhouse.operators.itemsets import item_columns, count_itemsets
from drawhouse.operators.ordering import order_by_key
from drawhouse.operators.skew import salted_join, count_rows_per_key
from drawhouse.sources.scratch import materialize

# Most parts are rare, so segments must be large to produce fewer summary rows than line items.
_ORDERS_PER_SEGMENT = 1 << 18


def _select_order_dates(orders: DataFrame) -> DataFrame:
    return project(orders, basket="o_orderkey", day="date(o_orderdate)")


def _select_order_parts(lineitem: DataFrame) -> DataFrame:
    return project(
        lineitem.where("l_partkey IS NOT NULL"), basket="l_orderkey", item="l_partkey"
    )


def _distinct_brands(part: DataFrame) -> DataFrame:
    return project(part.where("p_brand IS NOT NULL"), item="p_brand").distinct()


def brand_baskets(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Collect each order's distinct brands into `items`, omitting orders with no brands.

    The array stays small regardless of the number of line items.
    """
    part_brands = project(
        part.where("p_brand IS NOT NULL"), item="p_partkey", brand="p_brand"
    )
    line_items = salted_join(
        _select_order_parts(lineitem), part_brands, ["item"], spread_by="basket"
    )
    baskets = aggregate_by(line_items, "basket", items="sort_array(collect_set(brand))")
    return baskets.join(_select_order_dates(orders), "basket")


def brand_frequency(
    orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Compute each brand's share of occurrences over recent orders, recent years and all time."""
    baskets = brand_baskets(orders, lineitem, part)
    shares = compute_item_frequency(baskets, _distinct_brands(part), FrequencyWindows())
    return shares.withColumnRenamed("item", "p_brand")


def brand_combinations(
    orders: DataFrame, lineitem: DataFrame, part: DataFrame, size: int = 3
) -> DataFrame:
    """Count the orders that contain each combination of `size` brands."""
    baskets = brand_baskets(orders, lineitem, part)
    counts = count_itemsets(baskets.select("items"), _distinct_brands(part), size)
    return counts.withColumnsRenamed(
        {c: c.replace("item", "brand") for c in item_columns(size)}
    )


def part_gaps(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Compute the gaps between occurrences of each part, measured in orders."""
    sorted_orders = order_by_key(_select_order_dates(orders), "basket")
    baskets = with_segment(sorted_orders.numbered("position"), _ORDERS_PER_SEGMENT)
    line_items = _select_order_parts(lineitem)
    occurrences = salted_join(
        line_items.distinct(),
        baskets,
        ["basket"],
        spread_by="item",
        counts=count_rows_per_key(line_items, "basket"),
    )
    gaps = compute_item_gaps(
        occurrences, project(part, item="p_partkey"), sorted_orders.row_qtty
    )
    return gaps.withColumnsRenamed(
        {"item": "p_partkey", "basket": "last_orderkey", "day": "last_order_dt"}
    )


def similar_orders(
    orders: DataFrame, lineitem: DataFrame, min_shared: int = 2
) -> DataFrame:
    """Return all pairs of orders with at least `min_shared` parts in common."""
    order_keys = project(orders, basket="o_orderkey")
    pairs = base_pairs = materialize(
        find_similar_baskets(_select_order_parts(lineitem), min_shared, order_keys)
    )
    details = orders.selectExpr("o_orderkey", "o_custkey", "date(o_orderdate)")
    for side in "ab":
        join_key = f"basket_{side}"
        side_details = details.toDF(
            join_key, f"order_{side}_custkey", f"order_{side}_dt"
        )
        counts = count_rows_per_key(base_pairs, join_key)
        pairs = salted_join(
            pairs,
            side_details,
            [join_key],
            spread_by="basket_a, basket_b",
            counts=counts,
        )
    return pairs.selectExpr(
        "basket_a AS order_a_key",
        "basket_b AS order_b_key",
        "size(shared) AS shared_part_qtty",
        "shared AS shared_parts",
        "order_a_custkey",
        "order_b_custkey",
        "order_a_dt",
        "order_b_dt",
    )
