"""Entry points that run the streaming jobs given a session and a folder of input tables.

Each starts with empty state in a new folder under spark.checkpoint.dir, processes all available
saves, and returns the stored result. `drawhouse.cli` runs the jobs against persistent locations.
"""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.documents import read_complete_draws, parse_typed_fields
from drawhouse.sources.scratch import new_scratch_folder
from drawhouse.sources.tables import table_path
from drawhouse.streaming.alerts import SimilarDrawAlerts
from drawhouse.streaming.health import DailyIntake, RefetchBursts
from drawhouse.streaming.job import StreamJob, read_save_stream
from drawhouse.streaming.landing import LandingStream
from drawhouse.streaming.summaries import BallCounts, MonthlySales


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *inputs: DataFrame
) -> DataFrame:
    path = table_path(data_dir, "draw_files")
    saves = read_save_stream(spark, path)
    return job(spark, new_scratch_folder(spark, "stream"), *inputs).catch_up(saves)


def stream_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert saves into the landing table, handling duplicates and late arrivals."""
    landed = _run_stream_job(LandingStream, spark, data_dir)
    df = landed.select("contest_number", "save_id", "saved_at", "payload")
    return parse_typed_fields(df, "draw_date", "collected_amount", "remarks")


def stream_ball_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ball's frequency and gap as results and corrections arrive."""
    return _run_stream_job(BallCounts, spark, data_dir)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sales by draw month as results and corrections arrive."""
    return _run_stream_job(MonthlySales, spark, data_dir)


def stream_similar_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each save that differs from another landed contest by at most one ball."""
    return _run_stream_job(
        SimilarDrawAlerts, spark, data_dir, read_complete_draws(spark, data_dir)
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of saves, unreadable files and distinct contests."""
    return _run_stream_job(DailyIntake, spark, data_dir)


def stream_refetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of repeated fetches of the same file."""
    return _run_stream_job(RefetchBursts, spark, data_dir)
