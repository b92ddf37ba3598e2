"""Small lookup tables used to build the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.text import ascii_fold
from drawhouse.operators.frames import project, aggregate_by, union_all
from drawhouse.sources.tables import read_table

FIRST_HOLIDAY_YEAR = 2003
LAST_HOLIDAY_YEAR = 2027


@dataclass(frozen=True)
class LookupTables:
    holidays: DataFrame
    ball_names: DataFrame
    ball_orders: DataFrame
    venue_aliases: DataFrame

    def fingerprint(self) -> int:
        """Hash the holidays and venue aliases to detect changes. The ball lookups are static."""
        row_hashes = union_all(
            df.selectExpr("xxhash64(*) AS entry")
            for df in (self.holidays, self.venue_aliases)
        )
        return row_hashes.selectExpr("coalesce(bit_xor(entry), 0)").first()[0]


def build_holiday_lookup(
    feed: DataFrame,
    first_year: int = FIRST_HOLIDAY_YEAR,
    last_year: int = LAST_HOLIDAY_YEAR,
) -> DataFrame:
    """Return one row per valid holiday date in the year range.

    Each date's names are folded to ASCII, deduplicated and joined with ' / '.
    """
    is_iso_date = r"holiday_date RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
    holidays = project(
        feed.where(f"{is_iso_date} AND holiday_name IS NOT NULL"),
        holiday_date="try_cast(holiday_date AS date)",
        name=ascii_fold("holiday_name"),
    )
    return aggregate_by(
        holidays.where(f"year(holiday_date) BETWEEN {first_year} AND {last_year}"),
        "holiday_date",
        holiday_name="array_join(sort_array(collect_set(name)), ' / ')",
    )


def get_canonical_venues(venue_aliases: DataFrame) -> DataFrame:
    """Return the distinct `venue_nm` values that the aliases map to."""
    return venue_aliases.select("venue_nm").distinct()


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holiday_lookup(read_table(spark, data_dir, "holiday_feed"))


def read_lookup_tables(
    spark: SparkSession, data_dir: str, last_holiday_year: int = LAST_HOLIDAY_YEAR
) -> LookupTables:
    feed = read_table(spark, data_dir, "holiday_feed")
    return LookupTables(
        holidays=build_holiday_lookup(feed, last_year=last_holiday_year),
        ball_names=read_table(spark, data_dir, "ball_names"),
        ball_orders=read_table(spark, data_dir, "ball_orders"),
        venue_aliases=read_table(spark, data_dir, "venue_aliases"),
    )
