"""Ticket sales analysis. Zero sales mean the value was not recorded; those contests are excluded."""

from pyspark.sql import DataFrame

from drawhouse.functions.dates import iso_weekday, month_id
from drawhouse.functions.numbers import money_total
from drawhouse.operators.calendar import with_holidays
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.median import compute_exact_medians
from drawhouse.plans.contests import IS_SPECIAL_DRAW, filter_valid_contests

HAS_SALES = "collected_amount > 0 AND draw_date IS NOT NULL"
CARRIED_BAND_WIDTH = 1_000_000


def with_previous_contest(
    df: DataFrame, documents: DataFrame, **fields: str
) -> DataFrame:
    """Inner join each row to the given fields of the document for `contest_number - 1`."""
    previous = project(documents, contest_number="try_add(contest_number, 1)", **fields)
    return df.join(previous, "contest_number")


def by_calendar(documents: DataFrame, holidays: DataFrame) -> DataFrame:
    """Aggregate sales by weekday, holiday and special draw, with all subtotals and exact medians."""
    dimensions = {
        "weekday_cd": f"string({iso_weekday('draw_date')})",
        "holiday_cd": "if(holiday_flg, 'Y', 'N')",
        "special_cd": f"if({IS_SPECIAL_DRAW}, 'Y', 'N')",
    }
    sales = with_holidays(
        filter_valid_contests(documents).where(HAS_SALES), "draw_date", holidays
    )
    df = project(sales, **dimensions, value="bigint(collected_amount * 100)")
    for dim in dimensions:
        df = df.selectExpr(
            f"* EXCEPT ({dim})", f"explode(array({dim}, 'ALL')) AS {dim}"
        )
    histogram = aggregate_by(df, *dimensions, "value", row_qtty="count(*)")
    return project(
        compute_exact_medians(histogram, list(dimensions)),
        *dimensions,
        contest_qtty="row_qtty",
        collected_amt=money_total("total / 100"),
        collected_avg="double(total) / row_qtty / 100",
        collected_median="median / 100",
    )


def by_carried_prize(documents: DataFrame) -> DataFrame:
    """Compute mean sales per year and carryover band, and their ratio to the no-carryover mean.

    `documents` is read twice, so it should be cheap to read.
    """
    with_carryover = with_previous_contest(
        documents.where(HAS_SALES), documents, carried="next_accumulated_amount"
    )
    bands = aggregate_by(
        with_carryover.where("carried IS NOT NULL"),
        "year(draw_date) AS year_nbr",
        f"bigint(ceil(carried / {CARRIED_BAND_WIDTH})) AS band_nbr",
        contest_qtty="count(*)",
        carried_avg="double(sum(carried)) / count(*)",
        collected_avg="double(sum(collected_amount)) / count(*)",
    )
    baseline = "max(if(band_nbr = 0, collected_avg, NULL)) OVER (PARTITION BY year_nbr)"
    return project(bands, "*", uplift=f"collected_avg / {baseline}")


def monthly_trend(documents: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales with trailing 12-month totals and year-over-year growth.

    The window functions run over monthly aggregates rather than individual contests.
    """
    monthly_sales = aggregate_by(
        documents.where(HAS_SALES),
        "trunc(draw_date, 'month') AS sold_in",
        contests="count(*)",
        collected="sum(collected_amount)",
    )
    # Fill gaps: each month with sales also generates rows for the missing months after it.
    fill_end = (
        "coalesce(add_months(lead(sold_in) OVER (ORDER BY sold_in), -1), sold_in)"
    )
    months = project(monthly_sales, "*", until=fill_end).selectExpr(
        "*", "explode(sequence(sold_in, until, INTERVAL 1 MONTH)) AS month"
    )
    series = project(
        months,
        year_month_nbr=month_id("month"),
        contest_qtty="if(month = sold_in, contests, 0)",
        collected_amt=money_total("if(month = sold_in, collected, 0)"),
    )
    trailing_sum = "sum(collected_amt) OVER (ORDER BY year_month_nbr ROWS 11 PRECEDING)"
    prior_year = "lag(collected_amt, 12) OVER (ORDER BY year_month_nbr)"
    return project(
        series,
        "*",
        trailing_12_months_amt=money_total(trailing_sum),
        year_over_year_pct=f"try_divide(100 * double(collected_amt - {prior_year}), {prior_year})",
    )
