"""Geographic analysis of top-prize winners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, grouping_id

from drawhouse.functions.numbers import money_total
from drawhouse.game import TOP_TIER
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.latest import get_top_n_per_key
from drawhouse.plans.bronze import tier_expr
from drawhouse.plans.contests import WINNING_LOCATIONS
from drawhouse.plans.silver import explode_winning_locations
from drawhouse.sources.documents import with_ball_set

# HyperLogLog sketches with 2^14 registers have a standard error below 1 percent.
_SKETCH_BITS = 14


def by_place(documents: DataFrame) -> DataFrame:
    """Count top-prize winners by city, by state and overall."""
    location_rollup = (
        explode_winning_locations(documents)
        .rollup("state_cd", "city_nm")
        .agg(
            grouping_id().alias("summed_over"),
            count("*").alias("entry_qtty"),
            expr("coalesce(sum(winner_qtty), 0)").alias("winner_qtty"),
            count_distinct("contest_number").alias("contest_qtty"),
            F.max("contest_number").alias("last_contest_nbr"),
        )
    )
    return location_rollup.where("entry_qtty > 0").selectExpr(
        "CASE summed_over WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level_cd",
        "coalesce(state_cd, 'ALL') AS state_cd",
        "coalesce(city_nm, 'ALL') AS city_nm",
        "* EXCEPT (summed_over, state_cd, city_nm)",
    )


def top_cities(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's `top_n` cities by top-prize winnings."""
    with_top_prize = project(
        documents, "* EXCEPT (tiers)", prize_amt=f"{tier_expr(TOP_TIER)}.prize_amount"
    )
    city_totals = aggregate_by(
        explode_winning_locations(with_top_prize).where(
            "winner_qtty IS NOT NULL AND prize_amt IS NOT NULL"
        ),
        "year(draw_date) AS year_nbr",
        "state_cd",
        "city_nm",
        winner_qtty="sum(winner_qtty)",
        won_amt=money_total("sum(winner_qtty * prize_amt)"),
    )
    ranked = get_top_n_per_key(
        city_totals, ["year_nbr"], ["won_amt DESC", "state_cd", "city_nm"], top_n
    )
    return ranked.select(
        "year_nbr", "rank_nbr", "state_cd", "city_nm", "winner_qtty", "won_amt"
    )


def distinct_by_year(documents: DataFrame) -> DataFrame:
    """Estimate distinct counts of ball sets and winning locations, per year and overall (year 0).

    The documents are read once, and only the yearly sketches are shuffled and merged.
    """
    exploded = with_ball_set(documents.where("draw_date IS NOT NULL")).selectExpr(
        "draw_date",
        "ball_set",
        f"posexplode_outer({WINNING_LOCATIONS}) AS (index, place)",
    )
    location_key = "concat(length(place.city_nm), ':', place.city_nm, place.state_cd)"
    yearly_sketches = aggregate_by(
        exploded,
        "year(draw_date) AS drawn_in",
        contests="count_if(coalesce(index, 0) = 0)",
        ball_sets=f"hll_sketch_agg(ball_set, {_SKETCH_BITS})",
        places=f"hll_sketch_agg({location_key}, {_SKETCH_BITS})",
    )
    return aggregate_by(
        yearly_sketches.selectExpr("*", "explode(array(0, drawn_in)) AS year_nbr"),
        "year_nbr",
        contest_qtty="sum(contests)",
        ball_set_estimate="hll_sketch_estimate(hll_union_agg(ball_sets))",
        place_estimate="hll_sketch_estimate(hll_union_agg(places))",
    )
