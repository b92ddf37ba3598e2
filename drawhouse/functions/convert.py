"""SQL expressions that cast raw JSON values to typed columns. Invalid values become null."""

# Day/month/year with optional leading zeros. Year 0000 is rejected.
_DATE_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def without_nuls(text: str) -> str:
    """Remove the NUL characters that the source uses to pad some values."""
    return rf"regexp_replace({text}, r'\x00', '')"


def _to_whole_number(text: str, sql_type: str) -> str:
    decimal_expr = f"try_cast({text} AS decimal(38,18))"
    return (
        f"coalesce(try_cast({text} AS {sql_type}), "
        f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {sql_type}), NULL))"
    )


def to_int(text: str) -> str:
    """Cast to a 32-bit integer without truncating: '07' and '7.0' become 7, '7.5' becomes null."""
    return _to_whole_number(text, "int")


def to_bigint(text: str) -> str:
    """Cast to a 64-bit integer using the same rules as `to_int`."""
    return _to_whole_number(text, "bigint")


def to_amount(text: str) -> str:
    """Cast a monetary amount to a decimal with two decimal places."""
    return f"try_cast({text} AS decimal(18,2))"


def to_date(text: str) -> str:
    """Parse a day/month/year string, returning null for invalid dates."""
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_to_date(trim({text}), 'd/M/yyyy'), NULL)"


def to_boolean(text: str) -> str:
    """Parse only JSON `true` and `false`; a plain cast would also accept 'y' or '0'."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def to_text(text: str) -> str:
    """Return the text unchanged."""
    return text


def first_number(text: str) -> str:
    """Extract the first sequence of digits as an integer."""
    return f"try_cast(regexp_extract({text}, '[0-9]+', 0) AS int)"
