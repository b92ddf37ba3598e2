"""Data quality checks and audits that take a Spark session and an input data directory.

A check returns its result rows whether or not it passes, and emits a `CheckFailed` warning on
failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawhouse.functions.literals import literal
from drawhouse.game import PRIZE_TIERS
from drawhouse.operators import rules
from drawhouse.operators.check_result import run_check
from drawhouse.operators.frames import project, aggregate_by, union_all
from drawhouse.operators.history import build_version_history
from drawhouse.plans import bronze, contests, gold, layers
from drawhouse.plans import queries as warehouse_queries
from drawhouse.plans.contests import DATE_AND_LOCATION_FIELDS
from drawhouse.plans.dictionaries import read_lookup_tables, read_holidays
from drawhouse.plans.landing import get_documents_to_load
from drawhouse.quality import audits
from drawhouse.sources.documents import read_documents, with_missing_scalars
from drawhouse.sources.saves import get_current_files, parse_typed_saves, unreadable
from drawhouse.sources.scratch import materialize, new_scratch_folder
from drawhouse.sources.tables import read_landed, read_saves, read_table


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate save IDs, holiday dates, and balls or prize tiers within a contest."""
    documents_df = materialize(read_documents(spark, data_dir, "balls", "tiers"))
    tables = {
        "save_id": read_table(spark, data_dir, "draw_files"),
        "holiday_date": read_table(spark, data_dir, "holiday_feed"),
        "contest_ball": bronze.build_ball_draws(documents_df),
        "contest_tier": bronze.classify_tiers(documents_df),
    }
    unique_rules = [
        rules.unique("save_id", "save_id"),
        rules.unique("holiday_date", "holiday_date"),
        rules.unique("contest_ball", "contest_number", "ball_number"),
        rules.unique("contest_tier", "contest_number", "prize_tier_number"),
    ]
    duplicates_df = rules.find_violations(tables, unique_rules)
    result_df = duplicates_df.selectExpr("table_nm AS check_nm", "key_desc", "row_qtty")
    return run_check("unique keys", result_df).signal()


def _plan_partial_tables(
    spark: SparkSession, data_dir: str, *members: str
) -> layers.TablePlans:
    """Plan the bronze and silver tables from a single parse of only date, location and `members`."""
    documents_df = materialize(
        read_documents(spark, data_dir, *DATE_AND_LOCATION_FIELDS, *members)
    )
    return layers.plan_typed_tables(
        with_missing_scalars(documents_df), read_lookup_tables(spark, data_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in the twelve columns that the star schema joins depend on."""
    flag_fields = ("is_accumulated", *contests.SPECIAL_DRAW_FIELDS)
    plans = _plan_partial_tables(
        spark, data_dir, "next_draw_date", *flag_fields, "balls", "municipalities"
    )
    required_columns = {
        "bronze_draws": ["contest_number", "is_accumulated", "draw_date"],
        "bronze_ball_draws": ["ball_number"],
        "dim_location": contests.LOCATION_COLUMNS,
        "dim_contest": [
            "draw_dim_date_id",
            "next_draw_dim_date_id",
            "dim_location_id",
            "is_accumulated_flg",
            "independence_day_flg",
        ],
    }
    null_counts_df = union_all(
        rules.count_nulls(plans[name](), columns).selectExpr(
            f"{literal(name)} AS table_nm", "*"
        )
        for name, columns in required_columns.items()
    )
    return run_check(
        "not null", project(null_counts_df, "*", passed_flg="null_qtty = 0")
    ).signal()


# Foreign keys as (child table, child column, referenced dimension).
_RELATIONSHIPS = [
    ("bronze_ball_draws", "contest_number", "dim_contest"),
    ("bronze_ball_draws", "ball_number", "dim_ball"),
    ("bronze_ball_draws", "draw_order", "dim_draw_position"),
    ("dim_contest", "draw_dim_date_id", "dim_date"),
    ("dim_contest", "next_draw_dim_date_id", "dim_date"),
    ("dim_contest", "dim_location_id", "dim_location"),
    ("fact_ball_draws", "dim_contest_id", "dim_contest"),
    ("fact_winning_municipalities", "dim_location_id", "dim_location"),
]


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphan rows in the star schema's foreign keys and its upstream lookups."""
    plans = _plan_partial_tables(
        spark, data_dir, "next_draw_date", "balls", "tiers", "municipalities"
    )
    foreign_key_rules = [
        rules.foreign_key(child, column, parent, f"{parent}_id")
        for child, column, parent in _RELATIONSHIPS
    ]
    table_names = {
        name for child, _, parent in _RELATIONSHIPS for name in (child, parent)
    }
    counts_df = aggregate_by(
        rules.evaluate_rules(
            {name: plans[name]() for name in table_names}, foreign_key_rules
        ),
        "rule_id",
        checked_qtty="sum(row_qtty)",
        orphan_row_qtty="sum(if(failed_flg, row_qtty, 0))",
        orphan_key_qtty="count_if(failed_flg)",
    )
    rule_counts_df = (
        rules.rules_to_df(spark, foreign_key_rules)
        .join(counts_df, "rule_id", "left")
        .fillna(0)
    )
    result_df = project(
        rule_counts_df, "* EXCEPT (rule_id, check_cd)", passed_flg="orphan_key_qtty = 0"
    )
    return run_check("relationships", result_df).signal()


def payload_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed documents to find uninformative fields and type drift."""
    return audits.profile_fields(read_landed(spark, data_dir))


def payload_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for landed values that fail type conversion and would silently become null."""
    errors_df = audits.find_conversion_errors(read_landed(spark, data_dir))
    return run_check("conversion errors", errors_df).signal()


def audit_redundant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests where a redundant field conflicts with the field the warehouse uses."""
    members = ("balls", "sorted_balls", "tiers", "is_accumulated", "draw_date")
    return audits.find_redundant_field_conflicts(
        read_documents(spark, data_dir, *members)
    )


def reconcile_top_tier_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests whose winner counts by location do not sum to the top-tier winner count."""
    return audits.find_unreconciled_winners(
        read_documents(spark, data_dir, "tiers", "municipalities")
    )


def unmapped_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue spellings missing from the alias table, each with its closest canonical name."""
    documents_df = read_documents(spark, data_dir, "draw_location")
    return audits.unmapped_venues(
        documents_df, read_table(spark, data_dir, "venue_aliases")
    )


def contest_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each contest's date, sales and balls, which upserts overwrite."""
    tracked_fields = ("draw_date", "collected_amount", "balls")
    saves_df = (
        parse_typed_saves(read_saves(spark, data_dir), *tracked_fields)
        .drop("file_name")
        .distinct()
    )
    versions_df = build_version_history(
        saves_df, "contest_number", "saved_at", "save_id", tracked_fields
    )
    return versions_df.withColumnRenamed("observation_qtty", "save_qtty")


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded files that a load would reject and that need to be fetched again."""
    rejected_df = unreadable(get_current_files(read_saves(spark, data_dir)))
    return rejected_df.select("file_name", "save_id", "reason_cd")


def corrected_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which fields of landed contests would change if the download folder were loaded."""
    incoming_df = get_documents_to_load(read_saves(spark, data_dir))
    return audits.find_changed_fields(read_landed(spark, data_dir), incoming_df)


def contest_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests with a wrong previous or next contest number, or a wrong next draw date."""
    members = (
        "draw_date",
        "next_draw_date",
        "previous_contest_number",
        "next_contest_number",
    )
    return audits.find_chain_breaks(
        materialize(read_documents(spark, data_dir, *members))
    )
