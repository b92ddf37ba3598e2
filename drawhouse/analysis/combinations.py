"""Ball co-occurrence and frequent itemsets in complete draws."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from drawhouse.functions.ball_sets import ball_set_to_array
from drawhouse.game import QUINTET_SIZE
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.latest import get_top_n_per_key
from drawhouse.operators.lattice import (
    find_frequent_subsets,
    count_subsets_by_group,
    explode_near_subsets,
)
from drawhouse.sources.scratch import materialize, materialize_with_metrics


def top_quintets_per_year(draws: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's most frequent five-ball combinations with their next-year counts."""
    dated_draws = draws.where("draw_date IS NOT NULL")
    yearly_draws = materialize(
        project(dated_draws, "ball_set", year_nbr="year(draw_date)", weight="1L")
    )
    quintet_counts = count_subsets_by_group(yearly_draws, "year_nbr", QUINTET_SIZE)
    top_quintets = get_top_n_per_key(
        quintet_counts, ["year_nbr"], ["together_qtty DESC", "subset DESC"], top_n
    )

    # Each draw contributes to its own year's draw count and to the previous year's top quintets.
    # The broadcast is bounded because there are only `top_n` quintets per calendar year.
    quintet_years = top_quintets.selectExpr(
        "*", "explode(array(year_nbr, year_nbr + 1)) AS drawn_in"
    )
    joined = project(yearly_draws, "ball_set", drawn_in="year_nbr").join(
        broadcast(quintet_years), "drawn_in"
    )
    contains_quintet = "int((ball_set & subset) = subset)"
    quintet_stats = aggregate_by(
        joined,
        "year_nbr",
        "rank_nbr",
        "subset",
        "together_qtty",
        draw_qtty="count_if(drawn_in = year_nbr)",
        next_year_together_qtty=f"sum({contains_quintet}) FILTER (WHERE drawn_in > year_nbr)",
    )
    return quintet_stats.selectExpr(
        "year_nbr",
        "rank_nbr",
        f"{ball_set_to_array('subset')} AS balls",
        "* EXCEPT (year_nbr, rank_nbr, subset)",
    )


def frequent_sets(
    draws: DataFrame, min_percent: int = 3, min_count: int = 2
) -> DataFrame:
    """Return all ball sets whose support meets both `min_percent` and `min_count`."""
    weighted_draws, metrics = materialize_with_metrics(
        project(draws, "ball_set", weight="1L"), qtty="count(*)"
    )
    min_support = max(min_count, (min_percent * metrics["qtty"] + 99) // 100)
    itemsets = find_frequent_subsets(weighted_draws, min_support).withColumnRenamed(
        "subset", "frequent_set"
    )

    # Each set emits a row for itself and for each subset with one ball fewer. Those subsets are
    # also frequent, with at least the same support. A set with only its own row is maximal.
    flagged_itemsets = aggregate_by(
        explode_near_subsets(itemsets, "frequent_set", 1).where("subset != 0"),
        "subset",
        together_qtty="max(together_qtty)",
        maximal_flg="count(*) = 1",
    )
    return flagged_itemsets.selectExpr(
        f"array_join(transform({ball_set_to_array('subset')}, b -> lpad(b, 2, '0')), '-') AS balls_desc",
        "bit_count(subset) AS ball_qtty",
        "together_qtty",
        "maximal_flg",
    )
