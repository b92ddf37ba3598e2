"""Find pairs of baskets that share at least t items, for large and sparse item domains.

Baskets are split by size (after Deng, Tao and Li, 2018). Small ones are joined on their t-item
subsets, so even an item in a third of all baskets produces no false candidate pairs.
A large basket has too many subsets and is never collected into an array: it is joined item by item.
"""

from itertools import permutations
from math import comb

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.itemsets import explode_combinations, item_columns
from drawhouse.operators.latest import get_top_n_per_key
from drawhouse.operators.pairs import compute_key_sizes, join_linked_pairs
from drawhouse.operators.skew import salted_join, count_rows_per_key
from drawhouse.sources.scratch import materialize_for_join, materialize

# A basket is small if it has at most this many t-item subsets.
MAX_SUBSETS = 4096


def find_similar_baskets(
    lines: DataFrame, min_shared: int, known: DataFrame | None = None
) -> DataFrame:
    """Return pairs `basket_a` < `basket_b` with at least `min_shared` `shared` items (ascending).

    `lines` has a `basket` and a non-null `item`; duplicate lines count once. If `known` is given,
    only the baskets in that table are paired.
    """
    if min_shared < 1:
        raise ValueError("baskets must share at least one item")
    max_small_size = min_shared
    while comb(max_small_size + 1, min_shared) <= MAX_SUBSETS:
        max_small_size += 1

    def filter_known(df: DataFrame) -> DataFrame:
        return df if known is None else df.join(known, "basket", "semi")

    def find_small_pairs(df: DataFrame) -> DataFrame:
        baskets = aggregate_by(df, "basket", items="sort_array(collect_set(item))")
        return _find_small_basket_pairs(
            filter_known(baskets.where(f"size(items) >= {min_shared}")), min_shared
        )

    # The line count is a cheap upper bound on a basket's number of distinct items.
    if (
        count_rows_per_key(lines, "basket")
        .where(f"row_qtty > {max_small_size}")
        .isEmpty()
    ):
        return find_small_pairs(lines)
    lines = materialize(lines.select("basket", "item").distinct())
    sizes = materialize(filter_known(count_rows_per_key(lines, "basket")))
    lines_with_size = salted_join(lines, sizes, ["basket"], spread_by="item")
    lines = materialize(
        project(
            lines_with_size, "basket", "item", is_large=f"row_qtty > {max_small_size}"
        )
    )
    return find_small_pairs(lines.where("NOT is_large")).unionByName(
        _find_large_basket_pairs(lines, min_shared)
    )


def _find_small_basket_pairs(baskets: DataFrame, min_shared: int) -> DataFrame:
    baskets = materialize(baskets)
    subset = ", ".join(item_columns(min_shared))
    signatures = project(
        explode_combinations(baskets, min_shared),
        key=f"xxhash64({subset})",
        member=f"struct(basket AS id, array({subset}) AS subset)",
    )
    shared_keys = materialize_for_join(
        compute_key_sizes(signatures).where("member_qtty > 1").drop("member_qtty")
    )
    links = project(
        shared_keys, key_a="key", tiles_a="tiles", key_b="key", tiles_b="tiles"
    )
    pairs = join_linked_pairs(links, materialize(signatures.join(shared_keys, "key")))
    # Compare the subsets themselves to reject hash collisions. The union of a pair's matching
    # subsets is its full intersection, so signatures need not carry the whole basket.
    shared_items = pairs.where("a.subset = b.subset").selectExpr(
        "a.id AS basket_a", "b.id AS basket_b", "explode(a.subset) AS item"
    )
    return aggregate_by(
        shared_items, "basket_a", "basket_b", shared="sort_array(collect_set(item))"
    )


def find_large_basket_candidates(
    lines: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate matches (large `basket`, `partner`, `item`) and the items left unsearched.

    The rarest item that two matching baskets share is not among either one's t - 1 most frequent
    (prefix filtering). Both sides therefore exclude those from the search, and a basket with too
    few items yields no candidates. Items that are still hot are salted across many tasks.
    """
    item_counts = aggregate_by(
        lines, "item", row_qtty="count(*)", is_wanted="max(is_large)"
    )
    frequency = materialize(
        item_counts.where("is_wanted AND row_qtty > 1").drop("is_wanted")
    )
    candidate_lines = materialize(
        salted_join(lines, frequency, ["item"], spread_by="basket", counts=frequency)
    )
    suffix_items = get_top_n_per_key(
        candidate_lines, ["basket"], ["row_qtty DESC", "item"], min_shared - 1
    )
    suffix_items = materialize(suffix_items.select("basket", "item"))
    prefix_items = candidate_lines.join(suffix_items, ["basket", "item"], "anti")
    matches = salted_join(
        project(prefix_items, "item", "is_large", partner="basket"),
        prefix_items.where("is_large").select("basket", "item"),
        ["item"],
        spread_by="partner",
        counts=frequency,
    )
    return (
        matches.where("NOT is_large OR basket < partner").select(
            "basket", "partner", "item"
        ),
        suffix_items,
    )


def _find_large_basket_pairs(lines: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs with a large basket, verifying candidates against each side's excluded items."""
    matches, suffix_items = find_large_basket_candidates(lines, min_shared)
    matches = materialize(matches)
    pair_key = "basket, partner"
    candidates = matches.select("basket", "partner").distinct()
    for side, other_side in permutations(("basket", "partner")):
        probes = materialize(
            salted_join(
                candidates, suffix_items.toDF(side, "item"), [side], spread_by=pair_key
            )
        )
        other_items = lines.select("basket", "item").toDF(other_side, "item")
        matches = matches.unionByName(
            salted_join(probes, other_items, [other_side, "item"], spread_by=pair_key)
        )
    pairs = aggregate_by(
        matches,
        f"least({pair_key}) AS basket_a",
        f"greatest({pair_key}) AS basket_b",
        shared="sort_array(collect_set(item))",
    )
    return pairs.where(f"size(shared) >= {min_shared}")
