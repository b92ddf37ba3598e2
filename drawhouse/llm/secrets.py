"""Detect and mask credentials using built-in Spark functions, without a shuffle.

Three regular expressions match known secret formats. In addition, every long run of key-like
characters is a candidate. It is flagged if any sliding window reaches the entropy threshold for a
random string of its character class, unless it matches the allow-list.
"""

import math
import operator
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from drawhouse.llm.expressions import let, prefix_scan


class SecretPattern(NamedTuple):
    """A rule whose capture `group` ends the match and is a secret if its length is >= `least`."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


class CharacterClass(NamedTuple):
    """Entropy threshold for `pattern` matches: `bits` per character over `window` characters."""

    pattern: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

ENTROPY_KIND = "entropy"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-="

# Hexadecimal, single-case alphanumeric and base64. The first class matching a candidate applies.
CHARACTER_CLASSES = (
    CharacterClass("^[0-9a-fA-F]+$", window=20, bits=3.0),
    CharacterClass("^(?:[0-9a-z]+|[0-9A-Z]+)=*$", window=20, bits=3.6),
    CharacterClass("^", window=20, bits=3.85),
)

# Words and paths, UUIDs, package integrity hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    "^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[A-Za-z]?[0-9]*+(?:[+/_=-]|$))*+$",
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i)example|placeholder|changeme|xxxxxx",
    "(?i)abcdefgh|01234567",
)

# Fixed-point scale for entropy, so rounding error does not accumulate as the window slides.
_UNITS_PER_BIT = 1 << 30


def secret_spans(
    text: Column, allow_list: Sequence[str] = ALLOW_LIST, *, whole_match: bool = False
) -> Column:
    """Return an array of secret spans (`kind`, `start`, `end`), sorted by start and then kind.

    Offsets are 0-based code points, and the end is exclusive. Spans of the same kind never overlap;
    spans of different kinds may. The allow-list contains regular expressions and suppresses only
    entropy findings. Null or empty text has no spans, and long text is never truncated. An
    assignment's span covers its value; with `whole_match` it starts at the keyword instead.
    """
    kinds = lit([rule.kind for rule in SECRET_PATTERNS] + [ENTROPY_KIND])
    span_arrays = [
        _known_secret_spans(text, rule, kind_index, whole_match)
        for kind_index, rule in enumerate(SECRET_PATTERNS)
    ]
    span_arrays.append(
        _match_spans(
            text,
            CANDIDATE_PATTERN,
            len(SECRET_PATTERNS),
            lambda match: when(_is_high_entropy(match, allow_list), match),
        )
    )
    return transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            kinds[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def scan_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_match: bool = False
) -> DataFrame:
    """Add a `secrets` column containing the `secret_spans` of each row's `text`.

    An existing `secrets` column is overwritten. Other columns and duplicate rows are preserved.
    """
    spans = secret_spans(col("text"), allow_list, whole_match=whole_match)
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each run of overlapping or adjacent secret spans in `text` with a single `mask`.

    Texts without secrets (including null and empty texts) and all other columns are unchanged.
    """
    text = col("text")

    def replace_spans(spans: Column, max_ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = zeroifnull(get(max_ends, index - 1))
            starts_new_run = (index == 0) | (span.start > previous_end)
            return when(
                starts_new_run, concat(slice_text(previous_end, span.start), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        max_ends = prefix_scan(transform(spans, lambda span: span.end), greatest)
        bindings = struct(
            max_ends.alias("reaches"), split(text, "").alias("characters")
        )
        masked = let(
            bindings,
            lambda bound: replace_spans(spans, bound.reaches, bound.characters),
        )
        return when(size(spans) > 0, masked).otherwise(text)

    return docs.withColumn("text", let(secret_spans(text, allow_list), mask_text))


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy (bits per character), or null if too short.

    With c the count of each character in the window, the entropy is log2(window) - sum(c * log2(c))
    / window. Each step increments one count, decrements one, and updates the sum by table lookup.
    """
    terms = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(window + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = symbols[index]
            leaving = get(symbols, index - window)
            decrement = zeroifnull(deltas[acc.counts[leaving] - 1])
            increment = deltas[
                acc.counts[entering] - entering.eqNullSafe(leaving).cast("int")
            ]
            counts = transform(
                acc.counts,
                lambda count, symbol: (
                    count
                    + (symbol == entering).cast("int")
                    - symbol.eqNullSafe(leaving).cast("int")
                ),
            )
            total = acc.total - decrement + increment
            return make_state(
                counts, total, when(index >= window - 1, F.least(acc.lowest, total))
            )

        zero = lit(0).cast("long")
        initial_state = make_state(
            array_repeat(lit(0), len(_ALPHABET)), zero, lit(None).cast("long")
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        ).lowest

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(_ALPHABET), char) - 1
    )
    return math.log2(window) - let(symbols, find_min_total) / (window * _UNITS_PER_BIT)


def _is_high_entropy(candidate: Column, allow_list: Sequence[str]) -> Column:
    allow_list_checks = [
        when(candidate.rlike(pattern), False) for pattern in allow_list
    ]
    entropy_checks = [
        when(
            candidate.rlike(char_class.pattern),
            max_window_entropy(candidate, char_class.window) >= char_class.bits,
        )
        for char_class in CHARACTER_CLASSES
    ]
    return coalesce(*allow_list_checks, *entropy_checks)


def _known_secret_spans(
    text: Column, rule: SecretPattern, kind_index: int, whole_match: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group)
        return when(F.length(value) >= rule.least, match if whole_match else value)

    return _match_spans(text, rule.pattern, kind_index, extract_secret)


def _match_spans(
    text: Column,
    pattern: str,
    kind_index: int,
    extract_secret: Callable[[Column], Column],
) -> Column:
    """Return secret spans for `pattern`; `extract_secret` returns a match's secret suffix or null.

    Spark does not return offsets for all matches, so they are derived from match and gap lengths.
    """

    def make_span(length: Column, end: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            lit(kind_index).alias("order"),
            end.alias("end"),
        )

    def locate_secrets(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(lengths, prefix_scan(strides, operator.add), make_span)
        valid_spans = F.filter(spans, lambda span: span.start.isNotNull())
        return when(array_max(lengths).isNotNull(), valid_spans).otherwise(array())

    def build_spans(matches: Column) -> Column:
        lengths = transform(matches, lambda match: F.length(extract_secret(match)))
        return let(lengths, lambda bound: locate_secrets(matches, bound))

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
