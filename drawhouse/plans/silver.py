"""Silver layer: the star schema.

Every surrogate key is derived from its natural key, so fact tables compute their foreign keys
instead of joining to dimensions that grow with the data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from drawhouse.functions.dates import date_id
from drawhouse.functions.keys import surrogate_key
from drawhouse.functions.literals import literal, struct_of
from drawhouse.functions.places import NOT_APPLICABLE, location_id
from drawhouse.functions.text import normalize_text
from drawhouse.operators.calendar import build_calendar
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.plans import bronze, contests
from drawhouse.plans.contests import AMOUNTS, DESCRIPTORS, LOCATION_COLUMNS

# A winning bet has a city and a state but no venue.
_NO_VENUE = literal(NOT_APPLICABLE)


def build_dim_ball(ball_names: DataFrame) -> DataFrame:
    number_expr = "int(ball_number)"
    return project(
        ball_names, dim_ball_id=number_expr, ball_nbr=number_expr, ball_nm="ball_name"
    )


def build_dim_draw_position(ball_orders: DataFrame) -> DataFrame:
    position_expr = "int(draw_order)"
    return project(
        ball_orders,
        dim_draw_position_id=position_expr,
        draw_position_nbr=position_expr,
        draw_position_nm="order_name",
    )


def count_tier_descriptions(documents: DataFrame) -> DataFrame:
    """Count contests per prize tier and normalized description."""
    raw_counts = aggregate_by(
        bronze.build_prize_tiers(documents),
        "prize_tier_number",
        "prize_tier_description",
        uses="count(*)",
    )
    return aggregate_by(
        raw_counts,
        "prize_tier_number AS prize_tier_nbr",
        f"{normalize_text('prize_tier_description')} AS prize_tier_desc",
        contest_qtty="sum(uses)",
    )


def build_dim_prize_tier(descriptions: DataFrame) -> DataFrame:
    """Build one row per prize tier, keeping the first description in code-point order."""
    tiers = aggregate_by(
        descriptions, "prize_tier_nbr", prize_tier_desc="min(prize_tier_desc)"
    )
    return tiers.selectExpr("prize_tier_nbr AS dim_prize_tier_id", "*")


def find_conflicting_tier_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return all descriptions for tiers that have more than one."""
    description_counts = aggregate_by(
        descriptions, "prize_tier_nbr", description_qtty="count(*)"
    )
    return descriptions.join(
        description_counts.where("description_qtty > 1"), "prize_tier_nbr"
    )


def build_dim_location(documents: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Build one row per distinct draw or winning-bet location across all documents."""
    bet_location = struct_of(
        {"location_nm": _NO_VENUE, "city_nm": "p.city_nm", "state_cd": "p.state_cd"}
    )
    bet_locations = f"transform({contests.LISTED_LOCATIONS}, p -> {bet_location})"
    locations = contests.with_draw_location(documents, venue_aliases).selectExpr(
        f"inline(concat(array(struct({', '.join(LOCATION_COLUMNS)})), {bet_locations}))"
    )
    return locations.distinct().selectExpr(f"{location_id()} AS dim_location_id", "*")


def get_calendar_bounds(documents: DataFrame) -> DataFrame:
    """Return the earliest draw date and the latest draw or next-draw date."""
    return aggregate_by(
        documents,
        first_day="min(draw_date)",
        last_day="max(greatest(draw_date, next_draw_date))",
    )


def dim_date(documents: DataFrame, holidays: DataFrame) -> DataFrame:
    return build_calendar(get_calendar_bounds(documents), holidays)


def dim_contest(
    documents: DataFrame, venue_aliases: DataFrame, first_draw_date: Column
) -> DataFrame:
    return contests.enrich_contests(
        documents, venue_aliases, first_draw_date
    ).selectExpr(
        "contest_nbr AS dim_contest_id",
        "contest_nbr",
        f"{date_id('draw_dt')} AS draw_dim_date_id",
        f"{date_id('next_draw_dt')} AS next_draw_dim_date_id",
        f"{location_id()} AS dim_location_id",
        *DESCRIPTORS,
    )


def build_fact_contest_summary(documents: DataFrame) -> DataFrame:
    return project(
        contests.filter_valid_contests(documents),
        fact_contest_summary_id=surrogate_key("contest_number"),
        dim_contest_id="contest_number",
        **AMOUNTS,
    )


def build_fact_ball_draws(
    documents: DataFrame, ball_names: DataFrame, ball_orders: DataFrame
) -> DataFrame:
    """Build one row per contest and draw position, with the ball drawn.

    The surrogate key excludes the ball number, so it stays stable when a ball is corrected.
    """
    # Safe to broadcast: the game rules fix these lookup tables at 25 and 15 rows.
    valid_draws = (
        bronze.build_ball_draws(contests.filter_valid_contests(documents))
        .join(broadcast(ball_names), "ball_number", "semi")
        .join(broadcast(ball_orders), "draw_order", "semi")
    )
    return project(
        valid_draws,
        fact_ball_draw_id=surrogate_key("contest_number", "draw_order"),
        dim_contest_id="contest_number",
        dim_draw_position_id="draw_order",
        dim_ball_id="ball_number",
    )


def build_fact_prize_tiers(documents: DataFrame) -> DataFrame:
    return project(
        bronze.build_prize_tiers(contests.filter_valid_contests(documents)),
        fact_prize_tier_id=surrogate_key("contest_number", "prize_tier_number"),
        dim_contest_id="contest_number",
        dim_prize_tier_id="prize_tier_number",
        winner_qtty="winner_count",
        prize_amt="prize_amount",
    )


def explode_winning_locations(documents: DataFrame) -> DataFrame:
    """Explode to the `fact_winning_municipalities` grain, with city, state and document fields."""
    return contests.filter_valid_contests(documents).selectExpr(
        "* EXCEPT (municipalities)", f"inline({contests.WINNING_LOCATIONS})"
    )


def build_fact_winning_municipalities(documents: DataFrame) -> DataFrame:
    return project(
        explode_winning_locations(documents),
        fact_winning_municipality_id=surrogate_key(
            "contest_number", "winner_index_nbr"
        ),
        dim_contest_id="contest_number",
        winner_index_nbr="winner_index_nbr",
        dim_location_id=location_id(_NO_VENUE),
        winner_qtty="winner_qtty",
    )


def denormalize_star(read_silver: Callable[[str], DataFrame]) -> DataFrame:
    """Rebuild the output of `contests.build_contest_records` from the tables `read_silver` returns.

    Each fact table is aggregated per contest before the join. Every collected array comes from a
    single document, so it is no larger than a source row that has already been read.
    """

    def collect_per_contest(
        facts: DataFrame, output_column: str, **fields: str
    ) -> DataFrame:
        sorted_array = f"sort_array(collect_list({struct_of(fields)}))"
        return aggregate_by(facts, "dim_contest_id", **{output_column: sorted_array})

    def read_date_role(role: str) -> DataFrame:
        # Safe to broadcast: dim_date has one row per day, regardless of the number of contests.
        dates = read_silver("dim_date").select("dim_date_id", "date_dt")
        return broadcast(dates.toDF(f"{role}_dim_date_id", f"{role}_dt"))

    def read_with_location(table_name: str) -> DataFrame:
        # Salt the skewed join key: one venue hosts half of the draws, and a tenth of the winning
        # bets are placed online.
        locations = read_silver("dim_location")
        return salted_join(
            read_silver(table_name),
            locations,
            ["dim_location_id"],
            spread_by="dim_contest_id",
        )

    balls = collect_per_contest(
        read_silver("fact_ball_draws"),
        "drawn",
        position="dim_draw_position_id",
        ball="dim_ball_id",
    )
    tiers = collect_per_contest(
        read_silver("fact_prize_tiers"),
        "tiers",
        prize_tier_number="dim_prize_tier_id",
        winner_count="winner_qtty",
        prize_amount="prize_amt",
    )
    winning_locations = collect_per_contest(
        read_with_location("fact_winning_municipalities"),
        "winning_places",
        **{
            name: name
            for name in ("winner_index_nbr", "city_nm", "state_cd", "winner_qtty")
        },
    )
    joined = (
        read_with_location("dim_contest")
        .join(read_date_role("draw"), "draw_dim_date_id")
        .join(read_date_role("next_draw"), "next_draw_dim_date_id", "left")
    )
    for contest_facts in (
        read_silver("fact_contest_summary"),
        balls,
        tiers,
        winning_locations,
    ):
        joined = joined.join(contest_facts, "dim_contest_id", "left")
    return project(
        joined,
        "contest_nbr",
        "draw_dt",
        "next_draw_dt",
        *LOCATION_COLUMNS,
        *DESCRIPTORS,
        *AMOUNTS,
        balls="coalesce(drawn.ball, array())",
        tiers="coalesce(tiers, array())",
        winning_places="coalesce(winning_places, array())",
    )
