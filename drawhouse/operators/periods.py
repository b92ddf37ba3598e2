"""Validity periods and as-of joins for effective-dated values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from drawhouse.operators.frames import project

_LAST_YEAR = 9999


def with_valid_to(changes_df: DataFrame) -> DataFrame:
    """Add `valid_to`: the day before the next `valid_from`, or null for the last period.

    `valid_from` is unique, so the table and the unpartitioned window hold at most one row per day.
    """
    next_valid_from = "lead(valid_from) OVER (ORDER BY valid_from)"
    return project(changes_df, "*", valid_to=f"date_sub({next_valid_from}, 1)")


def join_period(
    df: DataFrame, date_col: str, changes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the period in effect on `date_col`; dates before the first have no match.

    Each period is exploded to one row per year that it overlaps, which allows an equi-join.
    """
    years_expr = f"sequence(year(valid_from), coalesce(year(valid_to), {_LAST_YEAR}))"
    periods_df = with_valid_to(changes_df).selectExpr(
        "*", f"explode({years_expr}) AS period_year"
    )
    join_condition = (
        f"year({date_col}) = period_year AND {date_col} >= valid_from "
        f"AND (valid_to IS NULL OR {date_col} <= valid_to)"
    )
    return df.join(broadcast(periods_df), expr(join_condition), how).drop("period_year")
