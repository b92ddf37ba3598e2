"""Readers for input tables, each a `<name>.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.filesystem import HadoopPath

SCHEMAS = {
    "landed_draws": "contest_number bigint, payload string, fetched_at timestamp",
    "draw_files": "save_id bigint, file_name string, saved_at timestamp, body string",
    "holiday_feed": "holiday_date string, holiday_name string",
    "ball_names": "ball_number bigint, ball_name string",
    "ball_orders": "draw_order bigint, order_name string",
    "venue_aliases": "alias_nm string, venue_nm string",
    "bet_prices": "valid_from date, bet_price decimal(18,2)",
    "ball_picks": "pick_id bigint, picked array<int>",
}

# These may be supplied as `<name>.csv` instead. The header's names are ignored, so the columns
# must be in schema order.
_MANUALLY_MAINTAINED_TABLES = {
    "holiday_feed",
    "ball_names",
    "ball_orders",
    "venue_aliases",
    "bet_prices",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    if (
        name in _MANUALLY_MAINTAINED_TABLES
        and HadoopPath(spark, csv_path := f"{data_dir}/{name}.csv").is_file()
    ):
        return reader.csv(
            csv_path, header=True, escape='"', multiLine=True, mode="FAILFAST"
        )
    return reader.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table populated by previous loads, with one JSON document per contest."""
    return read_table(spark, data_dir, "landed_draws")


def read_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the save log, which records every file write to the download folder."""
    return read_table(spark, data_dir, "draw_files")
