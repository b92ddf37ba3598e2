"""Audits that profile the landed documents and detect issues that type conversion would hide."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from drawhouse.functions import convert
from drawhouse.functions.json_text import mark_strings, quote_fractions
from drawhouse.functions.literals import literal, struct_of
from drawhouse.functions.text import normalize_text
from drawhouse.game import TOP_TIER
from drawhouse.operators.diff import diff_rows
from drawhouse.operators.frames import (
    evaluate_once,
    scalar_aggregate,
    project,
    aggregate_by,
)
from drawhouse.operators.skew import salted_join
from drawhouse.plans.bronze import tier_expr
from drawhouse.plans.dictionaries import get_canonical_venues
from drawhouse.sources.documents import (
    ARRAY_FIELDS,
    DOCUMENT_FIELDS,
    SCALAR_FIELDS,
    ScalarField,
    parse_raw_fields,
    parse_typed_fields,
)
from drawhouse.sources.scratch import materialize

_VENUES_PER_BLOCK = 1000
_JSON_TYPES = ("null", "text", "number", "boolean", "nested")

# Numeric fields of array elements that the warehouse retains.
_AUDITED_ELEMENT_FIELDS = {
    "tiers": ("winner_count", "prize_amount"),
    "municipalities": ("winner_count",),
}


def _explode_field_values(landed: DataFrame) -> DataFrame:
    """Return one row per document and field (`member_nm`), with the value in `text`.

    String values are prefixed with `"`. Values are read as text because a duplicate key at any
    depth would make variant parsing fail.
    """
    marked_payload = quote_fractions(mark_strings("payload"))
    parsed = evaluate_once(
        landed, members=f"from_json({marked_payload}, 'map<string,string>')"
    )
    # Keep the last value of a duplicate key, consistent with the typed columns.
    has_duplicate_keys = "size(array_distinct(map_keys(members))) < size(members)"
    entries = evaluate_once(
        parsed, names=f"if({has_duplicate_keys}, map_keys(members), NULL)"
    ).selectExpr("names", "posexplode(members) AS (index, name, value)")
    is_last_occurrence = "names IS NULL OR NOT array_contains(slice(names, index + 2, size(names)), name)"
    number_expr = "if(value RLIKE '^[-0-9]', to_json(try_parse_json(value)), NULL)"
    return evaluate_once(
        entries.where(is_last_occurrence),
        member_nm="substr(name, 2)",
        text=f"coalesce({number_expr}, value, 'null')",
    )


def profile_fields(landed: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON type and the distinct scalars per top-level field."""
    json_type = """CASE
        WHEN text = 'null' THEN 'null'
        WHEN text IN ('true', 'false') THEN 'boolean'
        WHEN startswith(text, '"') THEN 'text'
        WHEN left(text, 1) IN ('[', '{') THEN 'nested'
        ELSE 'number' END"""
    # Variants serialize equal decimals identically. Only numbers in scientific notation, which
    # variants store as doubles, need to be normalized to that form.
    as_decimal = "to_json(cast(try_cast(text AS decimal(38,18)) AS variant))"
    canonical_value = f"""CASE
        WHEN kind IN ('null', 'nested') THEN NULL
        WHEN kind = 'number' AND (contains(text, 'E') OR endswith(text, '.0'))
            AND try_cast({as_decimal} AS double) = try_cast(text AS double) THEN {as_decimal}
        ELSE text END"""
    value_counts = aggregate_by(
        project(_explode_field_values(landed), "member_nm", "text", kind=json_type),
        "member_nm",
        "kind",
        f"{canonical_value} AS simple_value",
        uses="count(*)",
    )
    type_counts = {
        f"{name}_qtty": f"sum(if(kind = '{name}', uses, 0))" for name in _JSON_TYPES
    }
    profile = aggregate_by(
        value_counts,
        "member_nm",
        present="sum(uses)",
        **type_counts,
        distinct_qtty="count(simple_value)",
    )
    return profile.withColumn(
        "documents", scalar_aggregate(landed, "count(*)")
    ).selectExpr(
        "member_nm",
        "documents - present AS absent_qtty",
        *type_counts,
        "distinct_qtty",
        "nested_qtty = 0 AND distinct_qtty <= 1 AS uninformative_flg",
    )


def _conversion_error_expr(field: ScalarField, raw_value: str, element_nbr: str) -> str:
    error_fields = {
        "member_nm": literal(field.source),
        "element_nbr": element_nbr,
        "raw_value": raw_value,
    }
    typed_value = field.typed(raw_value, convert.without_nuls)
    return f"if({raw_value} IS NOT NULL AND ({typed_value}) IS NULL, {struct_of(error_fields)}, NULL)"


def _conversion_error_exprs(scalars: Sequence[str]) -> Iterator[str]:
    yield f"array({', '.join(_conversion_error_expr(SCALAR_FIELDS[name], name, '0') for name in scalars)})"
    ball_field = ScalarField(
        ARRAY_FIELDS["balls"].source, ARRAY_FIELDS["balls"].conversion
    )
    yield f"transform(balls, (element, i) -> {_conversion_error_expr(ball_field, 'element', 'i + 1')})"
    for array_name, field_names in _AUDITED_ELEMENT_FIELDS.items():
        for field in map(ARRAY_FIELDS[array_name].fields.get, field_names):
            error_expr = _conversion_error_expr(
                field, field.as_sent(f"element.{field.source}"), "i + 1"
            )
            yield f"transform({array_name}, (element, i) -> {error_expr})"


def find_conversion_errors(landed: DataFrame) -> DataFrame:
    """Find non-null source values that become null under the pipeline's own type conversions."""
    scalars = [
        name
        for name, field in SCALAR_FIELDS.items()
        if field.conversion is not convert.to_text
    ]
    # Quote fractional numbers to preserve their digits. NUL is a safe marker for them because no
    # landed document contains it.
    quoted = project(
        landed, "contest_number", payload=quote_fractions("payload", r"\\u0000")
    )
    raw_fields = parse_raw_fields(quoted, *scalars, "balls", *_AUDITED_ELEMENT_FIELDS)
    errors_expr = (
        f"array_compact(concat({', '.join(_conversion_error_exprs(scalars))}))"
    )
    unmarked_value = r"""regexp_replace(raw_value, r'"\\u0000([^"]*)"|\x00', '$1')"""
    errors = raw_fields.selectExpr("contest_number", f"inline({errors_expr})")
    return project(errors, "* EXCEPT (raw_value)", raw_value=unmarked_value)


def _find_rule_violations(
    documents: DataFrame, violation_conditions: Mapping[str, str]
) -> DataFrame:
    code_exprs = ", ".join(
        f"if({condition}, {literal(code)}, NULL)"
        for code, condition in violation_conditions.items()
    )
    violated_rule = f"explode(array_compact(array({code_exprs})))"
    return project(
        documents, "contest_number", rule_cd=violated_rule, draw_dt="draw_date"
    )


def find_redundant_field_conflicts(documents: DataFrame) -> DataFrame:
    """Find contests where a field that the warehouse drops or trusts conflicts with another."""
    # Tiers also have an ordinal, which is 1 for 15 hits and increases as the hit count decreases.
    is_valid_ordinal = (
        f"(listed.ordinal = {TOP_TIER + 1} - listed.prize_tier_number) IS TRUE"
    )
    violation_conditions = {
        "sorted_list": "sorted_balls != sort_array(balls) OR exists(balls, ball -> ball IS NULL)",
        "tier_ordinal": f"NOT forall(tiers, listed -> {is_valid_ordinal})",
        "rollover_flag": f"is_accumulated != ({tier_expr(TOP_TIER)}.winner_count = 0)",
    }
    return _find_rule_violations(documents, violation_conditions)


def find_unreconciled_winners(documents: DataFrame) -> DataFrame:
    """Find contests whose per-municipality winner counts do not sum to the top-tier count."""
    winner_counts = "array_compact(municipalities.winner_count)"
    totals = evaluate_once(
        documents,
        tier_15_winner_qtty=f"bigint({tier_expr(TOP_TIER)}.winner_count)",
        municipality_qtty="bigint(size(municipalities))",
        municipality_winner_qtty=f"aggregate({winner_counts}, 0L, (sum, n) -> sum + n)",
    )
    return totals.selectExpr(
        "contest_number AS contest_nbr",
        "tier_15_winner_qtty",
        "municipality_qtty",
        "municipality_winner_qtty",
        "municipality_winner_qtty - tier_15_winner_qtty AS difference_qtty",
    ).where("difference_qtty != 0")


def unmapped_venues(documents: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Find venue spellings missing from the alias table.

    Each row includes usage statistics and the closest canonical name by Levenshtein distance.
    """
    spellings = aggregate_by(
        evaluate_once(documents, location_nm=normalize_text("draw_location")),
        "location_nm",
        contest_qtty="count(*)",
        first_contest_nbr="min(contest_number)",
        last_contest_nbr="max(contest_number)",
    )
    mapped = venue_aliases.selectExpr(
        "explode(array(alias_nm, venue_nm)) AS location_nm"
    )
    unmapped = materialize(
        spellings.where("location_nm != ''").join(mapped, "location_nm", "anti")
    )

    # Compare each spelling with the canonical names in blocks, to keep arrays small at any scale.
    venues = get_canonical_venues(venue_aliases)
    block_count = 1 + venues.count() // _VENUES_PER_BLOCK
    block_expr = f"pmod(xxhash64(venue_nm), {block_count}) AS block"
    venue_blocks = aggregate_by(venues, block_expr, venues="collect_list(venue_nm)")
    replicated = project(
        unmapped, "*", block=f"explode(sequence(0L, {block_count - 1}L))"
    )
    candidate = struct_of(
        {"distance": "levenshtein(location_nm, venue)", "name": "venue"}
    )
    closest_matches = aggregate_by(
        salted_join(
            replicated, venue_blocks, ["block"], "left", spread_by="location_nm"
        ),
        *unmapped.columns,
        nearest=f"min(array_min(transform(venues, venue -> {candidate})))",
    )
    return project(
        closest_matches,
        "* EXCEPT (nearest)",
        nearest_venue_nm="nearest.name",
        distance_qtty="nearest.distance",
    )


def find_chain_breaks(documents: DataFrame) -> DataFrame:
    """Find incorrect previous/next contest numbers and draw dates at odds with the next contest.

    Returns one row per contest and violated rule; rules with a null operand are skipped.
    `documents` is scanned twice, so it should be cheap to read.
    """
    next_contests = project(
        documents,
        contest_number="try_subtract(contest_number, 1)",
        following_date="draw_date",
    )
    violation_conditions = {
        "previous_number": "previous_contest_number != try_subtract(contest_number, 1)",
        "next_number": "next_contest_number != try_add(contest_number, 1)",
        "next_draw_moved": "following_date != next_draw_date",
        "next_drawn_earlier": "following_date < draw_date",
    }
    return _find_rule_violations(
        documents.join(next_contests, "contest_number", "left"), violation_conditions
    )


def find_changed_fields(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """For each field, summarize the landed contests whose typed value a load would change."""

    def build_fingerprints(df: DataFrame) -> DataFrame:
        # Hash the remarks and arrays to avoid shuffling their full contents.
        hashed_fields = {
            name: f"unhex(md5(to_json(struct({name}))))"
            for name in (*ARRAY_FIELDS, "remarks")
        }
        unhashed_fields = (
            name for name in DOCUMENT_FIELDS if name not in hashed_fields
        )
        return project(
            parse_typed_fields(df, *DOCUMENT_FIELDS),
            "contest_number",
            *unhashed_fields,
            **hashed_fields,
        )

    changes = diff_rows(
        build_fingerprints(landed), build_fingerprints(incoming), "contest_number"
    )
    return aggregate_by(
        changes.selectExpr("contest_number", "explode(changed_columns) AS member_nm"),
        "member_nm",
        contest_qtty="count(*)",
        first_contest_nbr="min(contest_number)",
        last_contest_nbr="max(contest_number)",
    )
