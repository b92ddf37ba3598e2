"""Gold layer: five data marts for downstream consumers.

Each mart is built from contest records, sourced either from the stored star schema or directly from
the documents (see `silver.denormalize_star` and `contests.build_contest_records`).
"""

from pyspark.sql import DataFrame

from drawhouse.functions.ball_sets import ball_set_to_array, to_ball_set
from drawhouse.functions.literals import struct_of
from drawhouse.functions.numbers import percentage
from drawhouse.game import DRAW_SIZE, PRIZE_TIERS, QUINTET_SIZE, TOP_TIER
from drawhouse.operators.ball_similarity import similar_pairs
from drawhouse.operators.calendar import weekday_name, with_holidays
from drawhouse.operators.frames import project
from drawhouse.operators.frequency import FrequencyWindows, compute_item_frequency
from drawhouse.operators.gaps import explode_appearances, compute_item_gaps
from drawhouse.operators.lattice import count_subsets
from drawhouse.operators.ordering import order_by_key
from drawhouse.plans.bronze import tier_expr
from drawhouse.plans.contests import AMOUNTS, DESCRIPTORS, LOCATION_COLUMNS
from drawhouse.sources.scratch import materialize_with_metrics

# Two fair draws share 9 balls on average and 11 or more about 10% of the time.
# Sharing 13 is rare enough to report.
MIN_SHARED_BALLS = 13

CONTEST_WINDOWS = FrequencyWindows("contest")
QUINTET_COLUMNS = [f"ball_{position}_nbr" for position in range(1, QUINTET_SIZE + 1)]


def location_list_expr(locations: str) -> str:
    """Return SQL for each winning location's city, state and winner count, in source order."""
    return f"transform({locations}, won -> struct(won.city_nm, won.state_cd, won.winner_qtty))"


_CUBE_FILTER = "size(balls) > 0 AND size(tiers) > 0"
_BALL_ARRAYS = {"balls_draw_order": "balls", "balls_sorted": "sort_array(balls)"}
_WINNING_LOCATION_COLUMNS = {
    f"tier_{TOP_TIER}_winning_municipality_qtty": "bigint(size(winning_places))",
    f"tier_{TOP_TIER}_winning_locations": location_list_expr("winning_places"),
}
_TOP_TIER_WINNER_COLUMNS = {
    f"tier_{TOP_TIER}_winner_qtty": f"bigint({tier_expr(TOP_TIER)}.winner_count)",
    **_WINNING_LOCATION_COLUMNS,
}


def build_cube_contest(records: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one wide row per contest that has at least one ball and one prize tier."""
    tier_columns = {}
    for tier in reversed(PRIZE_TIERS):
        tier_columns[f"tier_{tier}_winner_qtty"] = (
            f"bigint({tier_expr(tier)}.winner_count)"
        )
        tier_columns[f"tier_{tier}_prize_amt"] = f"{tier_expr(tier)}.prize_amount"
    winner_counts = "array_compact(tiers.winner_count)"
    return project(
        with_holidays(records.where(_CUBE_FILTER), "draw_dt", holidays),
        "contest_nbr",
        "draw_dt",
        draw_day_of_week_nm=weekday_name("draw_dt"),
        draw_year_nbr="year(draw_dt)",
        draw_month_nbr="month(draw_dt)",
        draw_holiday_flg="holiday_flg",
        draw_holiday_nm="holiday_nm",
        **{name: name for name in ("next_draw_dt", *LOCATION_COLUMNS, *DESCRIPTORS)},
        **_BALL_ARRAYS,
        **tier_columns,
        winner_total_qtty=f"aggregate({winner_counts}, bigint(NULL), (sum, n) -> nvl(sum, 0) + n)",
        **_WINNING_LOCATION_COLUMNS,
        **{name: name for name in AMOUNTS},
    )


def build_pair_sides(records: DataFrame) -> DataFrame:
    """Return the `ball_set` and a `member` struct of attributes per contest with a top tier."""
    member_fields = {
        "id": "contest_nbr",
        **{name: name for name in ("draw_dt", *LOCATION_COLUMNS)},
        **_TOP_TIER_WINNER_COLUMNS,
    }
    return project(
        records.where(f"array_contains(tiers.prize_tier_number, {TOP_TIER})"),
        ball_set=to_ball_set("balls"),
        member=struct_of(member_fields),
    )


def build_flattened_pairs(
    sides: DataFrame,
    min_shared: int = MIN_SHARED_BALLS,
    unchanged_expr: str | None = None,
) -> DataFrame:
    """Find similar pairs in the output of `build_pair_sides` and flatten each side into columns.

    Pairs in which both sides satisfy `unchanged_expr` are skipped.
    """
    side_columns = {
        f"contest_{side}_{name}": f"{side}.{name}"
        for group in (["draw_dt"], LOCATION_COLUMNS, _TOP_TIER_WINNER_COLUMNS)
        for side in "ab"
        for name in group
    }
    return project(
        similar_pairs(sides, min_shared, unchanged_expr),
        contest_a_nbr="a.id",
        contest_b_nbr="b.id",
        shared_ball_qtty="bit_count(shared)",
        shared_balls=ball_set_to_array("shared"),
        **side_columns,
    )


def find_pair_keys(sides: DataFrame, unchanged_expr: str | None = None) -> DataFrame:
    """Return only each pair's contest numbers, at a much lower cost than `build_flattened_pairs`."""
    id_only_sides = project(sides, "* EXCEPT (member)", member="struct(member.id)")
    pairs = similar_pairs(id_only_sides, MIN_SHARED_BALLS, unchanged_expr)
    return project(pairs, contest_a_nbr="a.id", contest_b_nbr="b.id")


def similar_contests(
    records: DataFrame, min_shared: int = MIN_SHARED_BALLS
) -> DataFrame:
    """Return all pairs of contests that have a top tier and share at least `min_shared` balls."""
    return build_flattened_pairs(build_pair_sides(records), min_shared)


def _to_baskets(records: DataFrame) -> DataFrame:
    return project(records, basket="contest_nbr", day="draw_dt", items="balls")


def build_ball_frequency(
    records: DataFrame, dim_ball: DataFrame, windows: FrequencyWindows = CONTEST_WINDOWS
) -> DataFrame:
    """Compute each ball's share of the 15 balls drawn per contest.

    The windows cover recent contests, recent years and the full history.
    """
    all_balls = project(dim_ball, item="ball_nbr")
    frequencies = compute_item_frequency(
        _to_baskets(records), all_balls, windows, slots=str(DRAW_SIZE)
    )
    return frequencies.withColumnRenamed("item", "ball_nbr")


def build_ball_gap(records: DataFrame, dim_ball: DataFrame) -> DataFrame:
    """Count the contests since each ball was last drawn, with its longest and mean closed gap."""
    ordered = order_by_key(_to_baskets(records), "basket")
    appearances = explode_appearances(ordered.numbered("position"), "items")
    gaps = compute_item_gaps(
        appearances, project(dim_ball, item="ball_nbr"), ordered.row_qtty
    )
    return gaps.withColumnsRenamed(
        {"item": "ball_nbr", "basket": "last_contest_nbr", "day": "last_draw_dt"}
    )


def with_quintet_columns(subsets: DataFrame) -> DataFrame:
    """Unpack the `subset` bitmask into five leading ball columns."""
    ball_columns = (
        f"quintet[{index}] AS {name}" for index, name in enumerate(QUINTET_COLUMNS)
    )
    unpacked = project(subsets, "*", quintet=ball_set_to_array("subset"))
    return unpacked.selectExpr(*ball_columns, "* EXCEPT (subset, quintet)")


def with_together_pct(quintets: DataFrame, contest_count: int) -> DataFrame:
    return project(
        quintets, "*", together_pct=percentage("together_qtty", str(contest_count))
    )


def count_quintets(records: DataFrame) -> tuple[DataFrame, int]:
    """Return all 53,130 five-ball combinations with `together_qtty`, and the contest count."""
    draws, metrics = materialize_with_metrics(
        project(records, ball_set=to_ball_set("balls"), weight="1L"),
        contest_qtty="count(*)",
    )
    return (
        with_quintet_columns(count_subsets(draws, QUINTET_SIZE)),
        metrics["contest_qtty"],
    )


def build_ball_quintets(records: DataFrame) -> DataFrame:
    """Compute the count and percentage of contests that drew each five-ball combination."""
    return with_together_pct(*count_quintets(records))
