"""Transformations of raw JSON that preserve formatting, numeric precision and unknown fields."""

_NUL = r"\\u0000"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Matches string content up to the closing quote or the next NUL.
_NUL_FREE_CONTENT = r'(?:[^"\\]++|\\(?!u0000).)*+'
_NAME_END = r'"\s*+:'

# Matches `\u0000` where a plain replace is unsafe: after a backslash or inside a field name.
_AMBIGUOUS_NUL = rf"{_NUL}(?:(?<=\\{_NUL})|{_NUL_FREE_CONTENT}{_NAME_END})"

# Scans one string at a time. Each match ends after NULs in a value, and the next resumes there.
_TO_NEXT_VALUE = rf'(?:[^"]++|"(?:[^"\\]++|\\.)*+{_NAME_END})*+"'
_TO_NEXT_NUL = rf'(?:(?!\A)|\A{_TO_NEXT_VALUE})(?:{_NUL_FREE_CONTENT}"{_TO_NEXT_VALUE})*+{_NUL_FREE_CONTENT}'
_THROUGH_NULS = rf"\G({_TO_NEXT_NUL})(?:{_NUL})++"


def strip_nuls(document: str) -> str:
    """Remove NUL characters from every string value in a JSON document, in linear time."""
    slow_path = f"regexp_replace({document}, r'{_THROUGH_NULS}', '$1')"
    fast_path = rf"replace({document}, r'\u0000', '')"
    return f"if({document} RLIKE r'{_AMBIGUOUS_NUL}', {slow_path}, {fast_path})"


def mark_strings(document: str) -> str:
    """Prefix field names and string values with a quote to identify strings after parsing."""
    return rf"""regexp_replace({document}, r'"({_STRING_CONTENT})"', r'"\\"$1"')"""


def quote_fractions(document: str, prefix: str = "") -> str:
    """Convert numbers with a decimal point or exponent to strings starting with `prefix`.

    Spark would otherwise parse these numbers as doubles, which can change their digits.
    """
    skip_pattern = rf'(?:"{_STRING_CONTENT}"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+'
    return rf"""regexp_replace({document}, r'\G({skip_pattern})([0-9.eE+-]++)', r'$1"{prefix}$2"')"""
