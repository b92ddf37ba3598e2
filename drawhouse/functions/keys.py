"""Deterministic keys that are stable across builds."""

from drawhouse.functions.literals import literal

# Delimiter and null placeholder used to serialise composite keys.
KEY_SEPARATOR = "|"
NULL_MARKER = "<null>"

# 13 hex digits are 52 bits, which spreadsheets and JavaScript store without precision loss.
_HEX_DIGITS = 13


def concat_key_parts(*parts: str) -> str:
    """Concatenate key parts into a delimited string, replacing nulls with `NULL_MARKER`."""
    exprs = (
        f"coalesce(cast({part} AS string), {literal(NULL_MARKER)})" for part in parts
    )
    return f"concat_ws({literal(KEY_SEPARATOR)}, {', '.join(exprs)})"


def surrogate_key(*parts: str) -> str:
    """Build a surrogate key from the first 52 bits of the natural key's MD5 hash."""
    return f"cast(conv(substr(md5({concat_key_parts(*parts)}), 1, {_HEX_DIGITS}), 16, 10) AS bigint)"
