"""Text normalisation.

Spark has no Unicode normalisation function, so lookup tables are built once from Python's
Unicode database and passed to built-in functions.
"""

import json
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import chain
from string import ascii_lowercase

from drawhouse.functions.literals import literal

# The Latin, Greek and Cyrillic blocks that contain precomposed accented letters.
_ALPHABETS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))

# Sufficient for Portuguese text: Latin-1 (except the sharp s) and the combining accents.
_COMMON_RANGES = (range(0x0000, 0x00DF), range(0x00E0, 0x0100), range(0x0300, 0x0330))

# No character beyond the first two Unicode planes decomposes to ASCII.
_NON_ASCII = range(0x80, 0x20000)


def _iter_characters(*blocks: range) -> Iterable[str]:
    return map(chr, chain(*blocks))


def _to_unaccented_upper(character: str) -> str:
    decomposed = unicodedata.normalize("NFD", character.upper())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


def _build_translate_args(characters: Iterable[str]) -> str:
    """Build the from/to arguments for `translate`, which deletes characters with no replacement."""
    changed = [
        character
        for character in characters
        if _to_unaccented_upper(character) != character
    ]
    changed.sort(key=lambda character: not _to_unaccented_upper(character))
    return f"{literal(''.join(changed))}, {literal(''.join(map(_to_unaccented_upper, changed)))}"


_COMMON_TO_UNACCENTED = _build_translate_args(_iter_characters(*_COMMON_RANGES))
_UPPER_TO_UNACCENTED = _build_translate_args(
    c for c in _iter_characters(*_ALPHABETS) if c == c.upper()
)
_UNCOMMON_CHAR_PATTERN = (
    "[^"
    + "".join(rf"\u{block[0]:04x}-\u{block[-1]:04x}" for block in _COMMON_RANGES)
    + "]"
)


@cache
def _build_ascii_table() -> str:
    folded = {
        character: unicodedata.normalize("NFKD", character)
        .encode("ascii", "ignore")
        .decode()
        for character in filter(unicodedata.decomposition, _iter_characters(_NON_ASCII))
    }
    return json.dumps(
        {key: value for key, value in folded.items() if value}, ensure_ascii=False
    )


def normalize_text(text: str) -> str:
    """Trim spaces, upper-case and remove precomposed or combining accents. Tabs are preserved.

    Text with only common characters takes one pass; other text needs full Unicode case mapping.
    """
    fast_path = f"translate(trim({text}), {_COMMON_TO_UNACCENTED})"
    uppercased = f"translate(upper(trim({text})), {_UPPER_TO_UNACCENTED})"
    slow_path = rf"regexp_replace({uppercased}, r'\p{{M}}', '')"
    return f"if({text} RLIKE r'{_UNCOMMON_CHAR_PATTERN}', {slow_path}, {fast_path})"


def ascii_fold(text: str) -> str:
    """Convert to upper-case ASCII using NFKD decomposition, and trim whitespace.

    Stricter than `normalize_text`: ligatures are expanded, the ordinal indicator (U+00BA) becomes
    'O', and characters with no ASCII form, such as the sharp s (U+00DF), are dropped.
    """
    lookup = f"from_json({literal(_build_ascii_table())}, 'map<string,string>')"
    segments = rf"regexp_extract_all({text}, r'\p{{ASCII}}+|\P{{ASCII}}', 0)"
    folded = f"transform({segments}, p -> if(ascii(p) < 128, p, try_element_at({lookup}, p)))"
    trim_pattern = r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
    stripped = f"regexp_replace(array_join({folded}, ''), r'{trim_pattern}', '')"
    return f"translate({stripped}, {_build_translate_args(ascii_lowercase)})"
