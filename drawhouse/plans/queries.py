"""Entry points for warehouse jobs and tables, each taking a SparkSession and an input directory.

Individual tables are computed directly from the documents, parsing only the required fields.
Jobs that write output use a new folder under spark.checkpoint.dir and return the data read back
from it; `drawhouse.cli` runs the same jobs against user-supplied paths.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.literals import literal_list, literal
from drawhouse.operators.frames import project, union_all
from drawhouse.plans import bronze, contests, gold, silver
from drawhouse.plans.catalog import TABLES, select_tables
from drawhouse.plans.contests import AMOUNTS, DATE_AND_LOCATION_FIELDS, RECORD_FIELDS
from drawhouse.plans.dictionaries import read_lookup_tables, read_holidays
from drawhouse.plans.landing import Landing, get_documents_to_load
from drawhouse.sources.documents import (
    SCALAR_FIELDS,
    read_documents,
    parse_typed_fields,
)
from drawhouse.sources.draw_folder import read_draw_folder, write_draw_folder
from drawhouse.sources.saves import (
    classify_saves,
    get_latest_readable,
    parse_typed_saves,
)
from drawhouse.sources.scratch import materialize, new_scratch_folder
from drawhouse.sources.tables import read_landed, read_saves, read_table

log = logging.getLogger(__name__)


def scan_draw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON file per contest, then read the folder back as typed rows."""
    folder = new_scratch_folder(spark, "draws")
    write_draw_folder(
        get_latest_readable(classify_saves(read_saves(spark, data_dir))), folder
    )
    files = read_draw_folder(spark, folder)
    output_fields = ("draw_date", "collected_amount", "balls")
    return project(
        parse_typed_saves(files, *output_fields, "tiers", "municipalities"),
        "contest_number",
        "file_name",
        *output_fields,
        tier_qtty="size(tiers)",
        municipality_qtty="size(municipalities)",
    )


def bronze_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar fields of each landed document as typed columns."""
    return bronze.build_draws(read_documents(spark, data_dir, *SCALAR_FIELDS))


def bronze_ball_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed contest's balls with their draw positions."""
    return bronze.build_ball_draws(read_documents(spark, data_dir, "balls"))


def bronze_winning_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed contest's top-prize winning locations as reported by the source."""
    return bronze.build_winning_municipalities(
        read_documents(spark, data_dir, "municipalities")
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed location dimension shared by draws and winning bets."""
    fields = ("draw_location", "draw_city_state", "municipalities")
    documents = read_documents(spark, data_dir, *fields)
    return silver.build_dim_location(
        documents, read_table(spark, data_dir, "venue_aliases")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row for every day in the period of the draws."""
    documents = read_documents(spark, data_dir, "draw_date", "next_draw_date")
    return silver.dim_date(documents, read_holidays(spark, data_dir))


def dim_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contest dimension: two role-playing dates, location and special-draw flag."""
    documents = read_documents(spark, data_dir, *contests.DIMENSION_FIELDS)
    documents, first_draw_date = contests.materialize_documents(documents)
    return silver.dim_contest(
        documents, read_table(spark, data_dir, "venue_aliases"), first_draw_date
    )


def fact_contest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven monetary measures for each contest."""
    documents = read_documents(
        spark, data_dir, *DATE_AND_LOCATION_FIELDS, *AMOUNTS.values()
    )
    return silver.build_fact_contest_summary(documents)


def fact_ball_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ball drawn at each position of each contest."""
    return silver.build_fact_ball_draws(
        read_documents(spark, data_dir, *DATE_AND_LOCATION_FIELDS, "balls"),
        read_table(spark, data_dir, "ball_names"),
        read_table(spark, data_dir, "ball_orders"),
    )


def fact_prize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner count and prize amount per contest and tier."""
    return silver.build_fact_prize_tiers(
        read_documents(spark, data_dir, *DATE_AND_LOCATION_FIELDS, "tiers")
    )


def fact_winning_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-prize winner count per contest and listed location."""
    documents = read_documents(
        spark, data_dir, *DATE_AND_LOCATION_FIELDS, "municipalities"
    )
    return silver.build_fact_winning_municipalities(documents)


def cube_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per contest: date, location, balls, tiers, winning locations, amounts."""
    documents, first_draw_date = contests.materialize_documents(
        read_documents(spark, data_dir, *RECORD_FIELDS)
    )
    aliases = read_table(spark, data_dir, "venue_aliases")
    records = contests.build_contest_records(documents, aliases, first_draw_date)
    return gold.build_cube_contest(records, read_holidays(spark, data_dir))


def similar_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of contests that share at least 13 balls, with the details of both."""
    documents = read_documents(spark, data_dir, *contests.PAIR_FIELDS)
    aliases = read_table(spark, data_dir, "venue_aliases")
    return gold.similar_contests(contests.build_pair_records(documents, aliases))


def ball_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's share of drawn balls over recent contests, recent years and all time."""
    balls = silver.build_dim_ball(read_table(spark, data_dir, "ball_names"))
    return gold.build_ball_frequency(
        contests.read_contest_lists(spark, data_dir, "balls"), balls
    )


def ball_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contests since each ball was last drawn, with its longest and mean gap."""
    balls = silver.build_dim_ball(read_table(spark, data_dir, "ball_names"))
    return gold.build_ball_gap(
        contests.read_contest_lists(spark, data_dir, "balls"), balls
    )


def ball_quintets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contests that drew each of the 53,130 five-ball combinations."""
    return gold.build_ball_quintets(
        contests.read_contest_lists(spark, data_dir, "balls")
    )


def winning_locations_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each contest's winning locations to JSON for consumers that lack nested types."""
    documents = read_documents(
        spark, data_dir, *DATE_AND_LOCATION_FIELDS, "municipalities"
    )
    contest_locations = project(
        contests.filter_valid_contests(documents),
        contest_nbr="contest_number",
        places=gold.location_list_expr(contests.WINNING_LOCATIONS),
    )
    return project(
        contest_locations,
        "contest_nbr",
        location_qtty="bigint(size(places))",
        locations_json="to_json(places, map('ignoreNullFields', 'false'))",
    )
