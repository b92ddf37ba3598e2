"""Build the date dimension: one row per day, with attributes in Portuguese."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from drawhouse.functions.dates import date_id, iso_weekday, month_id
from drawhouse.functions.literals import literal_list, literal
from drawhouse.functions.places import NOT_APPLICABLE
from drawhouse.operators.frames import project

# Portuguese month and weekday names, in upper case and without accents.
MONTH_NAMES = (
    "JANEIRO FEVEREIRO MARCO ABRIL MAIO JUNHO JULHO AGOSTO SETEMBRO OUTUBRO NOVEMBRO DEZEMBRO"
).split()
WEEKDAY_NAMES = (
    "SEGUNDA-FEIRA TERCA-FEIRA QUARTA-FEIRA QUINTA-FEIRA SEXTA-FEIRA SABADO DOMINGO"
).split()

# Periods of a year: Portuguese name, length in months, and year multiplier for the year-period key.
_YEAR_PARTS = {
    "semester": ("SEMESTRE", 6, 10),
    "quarter": ("TRIMESTRE", 3, 10),
    "bimester": ("BIMESTRE", 2, 100),
}


def weekday_name(date_expr: str) -> str:
    return f"elt({iso_weekday(date_expr)}, {literal_list(WEEKDAY_NAMES)})"


def month_name(date_expr: str) -> str:
    return f"elt(month({date_expr}), {literal_list(MONTH_NAMES)})"


def with_holidays(df: DataFrame, date_expr: str, holidays: DataFrame) -> DataFrame:
    """Add `holiday_flg` and `holiday_nm` for a date column.

    The holiday lookup has at most one row per day in the years it covers, so it is safe to broadcast.
    """
    joined = df.join(broadcast(holidays), expr(f"{date_expr} = holiday_date"), "left")
    return project(
        joined,
        "* EXCEPT (holiday_date, holiday_name)",
        holiday_flg="holiday_date IS NOT NULL",
        holiday_nm=f"coalesce(holiday_name, {literal(NOT_APPLICABLE)})",
    )


def build_calendar(bounds: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per day from `first_day` to `last_day` of the single-row `bounds`.

    The result is empty if either bound is null.
    """
    days = bounds.where("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS d"
    )
    attributes = (
        _date_label_columns("d")
        | _year_columns("d")
        | _month_columns("d")
        | _week_columns("d")
        | _day_columns("d")
    )
    return with_holidays(project(days, **attributes), "date_dt", holidays)


def _date_label_columns(date_expr: str) -> dict[str, str]:
    long_date = f"concat_ws(' DE ', string(day({date_expr})), {month_name(date_expr)}, string(year({date_expr})))"
    return {
        "dim_date_id": date_id(date_expr),
        "date_dt": date_expr,
        "date_desc": f"date_format({date_expr}, 'dd/MM/yyyy')",
        "date_long_desc": f"concat({weekday_name(date_expr)}, ', ', {long_date})",
    }


def _year_columns(date_expr: str) -> dict[str, str]:
    columns = {
        "year_nbr": f"year({date_expr})",
        "leap_year_flg": f"dayofyear(make_date(year({date_expr}), 12, 31)) = 366",
    }
    for period, (label, months, multiplier) in _YEAR_PARTS.items():
        period_number = f"cast((month({date_expr}) - 1) DIV {months} + 1 AS int)"
        columns[f"{period}_nbr"] = period_number
        columns[f"{period}_nm"] = f"concat({period_number}, 'O {label}')"
        columns[f"year_{period}_nbr"] = (
            f"year({date_expr}) * {multiplier} + {period_number}"
        )
    return columns


def _month_columns(date_expr: str) -> dict[str, str]:
    abbreviation = f"left({month_name(date_expr)}, 3)"
    return {
        "month_nbr": f"month({date_expr})",
        "month_nm": month_name(date_expr),
        "month_abbr_nm": abbreviation,
        "year_month_nbr": month_id(date_expr),
        "year_month_desc": f"concat({abbreviation}, '/', year({date_expr}))",
        "days_in_month_qtty": f"day(last_day({date_expr}))",
        "month_start_dt": f"trunc({date_expr}, 'month')",
        "month_end_dt": f"last_day({date_expr})",
        "month_start_flg": f"day({date_expr}) = 1",
        "month_end_flg": f"{date_expr} = last_day({date_expr})",
    }


def _week_columns(date_expr: str) -> dict[str, str]:
    iso_year = f"extract(YEAROFWEEK FROM {date_expr})"
    return {
        "iso_year_nbr": iso_year,
        "iso_week_nbr": f"weekofyear({date_expr})",
        "year_week_nbr": f"{iso_year} * 100 + weekofyear({date_expr})",
        "week_start_dt": f"trunc({date_expr}, 'week')",
        "week_end_dt": f"date_add(trunc({date_expr}, 'week'), 6)",
    }


def _day_columns(date_expr: str) -> dict[str, str]:
    return {
        "day_nbr": f"day({date_expr})",
        "day_of_year_nbr": f"dayofyear({date_expr})",
        "day_of_week_nbr": iso_weekday(date_expr),
        "day_of_week_nm": weekday_name(date_expr),
        "day_of_week_abbr_nm": f"left({weekday_name(date_expr)}, 3)",
        "weekend_flg": f"{iso_weekday(date_expr)} >= 6",
    }
