"""Date arithmetic that does not depend on the session's time zone."""

_MICROS_PER_DAY = 86_400_000_000


def month_id(date_expr: str) -> str:
    """Return a date's month as a yyyymm integer."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def date_id(date_expr: str) -> str:
    """Return a date as a yyyymmdd integer."""
    return f"({month_id(date_expr)} * 100 + day({date_expr}))"


def iso_weekday(date_expr: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date_expr}) + 1)"


def utc_day(instant: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({instant})"
    midnight = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return f"date_from_unix_date(cast({midnight} DIV {_MICROS_PER_DAY} AS int))"
