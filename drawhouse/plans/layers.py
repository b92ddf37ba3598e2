"""Map table names to plan builders. Each plan is built lazily, when its builder is called."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project
from drawhouse.plans import bronze, contests, gold, silver
from drawhouse.plans.dictionaries import LookupTables
from drawhouse.sources.scratch import stage

TablePlans = dict[str, Callable[[], DataFrame]]

# Maps each table that resolves source conflicts to the audit table showing the discarded rows.
FINDINGS = {
    "bronze_prize_tiers": ("tiers_set_aside", bronze.tiers_set_aside),
    "dim_prize_tier": (
        "reworded_tiers",
        lambda documents: silver.find_conflicting_tier_descriptions(
            silver.count_tier_descriptions(documents)
        ),
    ),
}


def plan_typed_tables(documents: DataFrame, lookups: LookupTables) -> TablePlans:
    """Return plan builders for the bronze and silver tables, given typed documents."""
    return {
        "bronze_draws": lambda: bronze.build_draws(documents),
        "bronze_ball_draws": lambda: bronze.build_ball_draws(documents),
        "bronze_prize_tiers": lambda: bronze.build_prize_tiers(documents),
        "bronze_winning_municipalities": lambda: bronze.build_winning_municipalities(
            documents
        ),
        "dim_ball": lambda: silver.build_dim_ball(lookups.ball_names),
        "dim_draw_position": lambda: silver.build_dim_draw_position(
            lookups.ball_orders
        ),
        "dim_prize_tier": lambda: silver.build_dim_prize_tier(
            silver.count_tier_descriptions(documents)
        ),
        "dim_location": lambda: silver.build_dim_location(
            documents, lookups.venue_aliases
        ),
        "dim_date": lambda: silver.dim_date(documents, lookups.holidays),
        "dim_contest": lambda: silver.dim_contest(
            documents, lookups.venue_aliases, contests.first_draw_date(documents)
        ),
        "fact_contest_summary": lambda: silver.build_fact_contest_summary(documents),
        "fact_ball_draws": lambda: silver.build_fact_ball_draws(
            documents, lookups.ball_names, lookups.ball_orders
        ),
        "fact_prize_tiers": lambda: silver.build_fact_prize_tiers(documents),
        "fact_winning_municipalities": lambda: silver.build_fact_winning_municipalities(
            documents
        ),
    }


def plan_marts(
    read_silver: Callable[[str], DataFrame], stage_records: bool
) -> TablePlans:
    """Return plan builders for the gold tables, reading silver tables by name with `read_silver`.

    If `stage_records` is true, the star schema is joined once and reused by all marts. Otherwise
    Catalyst prunes the join to the fact tables that each mart needs.
    """
    records = silver.denormalize_star(read_silver)
    if stage_records:
        records = stage(records)
    holidays = project(
        read_silver("dim_date").where("holiday_flg"),
        holiday_date="date_dt",
        holiday_name="holiday_nm",
    )
    return {
        "cube_contest": lambda: gold.build_cube_contest(records, holidays),
        "similar_contests": lambda: gold.similar_contests(records),
        "ball_frequency": lambda: gold.build_ball_frequency(
            records, read_silver("dim_ball")
        ),
        "ball_gap": lambda: gold.build_ball_gap(records, read_silver("dim_ball")),
        "ball_quintets": lambda: gold.build_ball_quintets(records),
    }
