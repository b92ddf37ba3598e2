"""Business rules that transform typed documents into cleaned contest records.

Each document fully describes one contest, so the rules operate on a single nested row and need no
shuffle. The silver tables are flattened from these rows, and the marts are computed from them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from drawhouse.functions.ball_sets import is_ball
from drawhouse.functions.literals import literal, struct_of
from drawhouse.functions.places import place_name, state_code
from drawhouse.functions.text import normalize_text
from drawhouse.game import DRAW_SIZE
from drawhouse.operators.frames import evaluate_once, scalar_aggregate, project
from drawhouse.plans.bronze import DEDUPLICATED_TIERS
from drawhouse.sources.documents import SCALAR_FIELDS, read_documents
from drawhouse.sources.scratch import broadcast_if_few, materialize_with_metrics

# Documents with a null date or location are excluded from the star schema. Blank strings are valid.
DATE_AND_LOCATION_FIELDS = ("draw_date", "draw_location", "draw_city_state")
IS_VALID_CONTEST = " AND ".join(
    f"{field} IS NOT NULL" for field in DATE_AND_LOCATION_FIELDS
)

# The publisher's flag for the yearly Independence Day draw is unreliable. Since 2013 the draw can
# also be detected by a zero special fund, but only in September: the fund is 0 at other times too.
SPECIAL_DRAW_FIELDS = ("special_contest_indicator", "special_accumulated_amount")
IS_SPECIAL_DRAW = """(special_contest_indicator = 2
    OR (month(draw_date) = 9 AND year(draw_date) >= 2013 AND special_accumulated_amount = 0)
) IS TRUE"""

# Valid ball numbers among the first 15 listed, in draw order. Duplicates are kept.
VALID_BALLS = f"filter(slice(balls, 1, {DRAW_SIZE}), ball -> {is_ball('ball')})"

_CLEAN_ARRAY_EXPRS = {
    "balls": VALID_BALLS,
    "tiers": f"transform({DEDUPLICATED_TIERS}, t -> (t.prize_tier_number, t.winner_count, t.prize_amount))",
}

# Maps each monetary measure to its source field.
AMOUNTS = {
    "collected_amt": "collected_amount",
    "accumulated_amt": "accumulated_amount_0_5",
    "special_accumulated_amt": "special_accumulated_amount",
    "next_accumulated_amt": "next_accumulated_amount",
    "next_estimated_prize_amt": "next_estimated_prize",
    "guarantee_fund_balance_amt": "guarantee_fund_balance",
    "total_prize_tier_one_amt": "total_prize_tier_one_amount",
}

# Contest attributes other than dates and location.
DESCRIPTORS = {
    "is_accumulated_flg": "is_accumulated",
    "show_city_detail_flg": "show_city_detail",
    "independence_day_flg": IS_SPECIAL_DRAW,
    "remarks_desc": normalize_text("remarks"),
    "previous_contest_nbr": "previous_contest_number",
    "final_contest_nbr": "final_contest_number_0_5",
    "next_contest_nbr": "next_contest_number",
}

LOCATION_COLUMNS = ("location_nm", "city_nm", "state_cd")
DIMENSION_FIELDS = tuple(
    name
    for name in SCALAR_FIELDS
    if name not in AMOUNTS.values() or name in SPECIAL_DRAW_FIELDS
)
RECORD_FIELDS = (*SCALAR_FIELDS, "balls", "tiers", "municipalities")
PAIR_FIELDS = (*DATE_AND_LOCATION_FIELDS, "balls", "tiers", "municipalities")


def filter_valid_contests(documents: DataFrame) -> DataFrame:
    """Keep the documents with a non-null draw date and location."""
    return documents.where(IS_VALID_CONTEST)


def first_draw_date(documents: DataFrame) -> Column:
    """Return the earliest draw date across all documents, which is the calendar's start date."""
    return scalar_aggregate(documents, "min(draw_date)")


def materialize_documents(documents: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize the documents to avoid reparsing, and return them with their first draw date."""
    materialized_df, metrics = materialize_with_metrics(
        documents, first_day="string(min(draw_date))"
    )
    return materialized_df, expr(f"date({literal(metrics['first_day'])})")


def with_draw_location(documents: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Add the cleaned `location_nm`, `city_nm` and `state_cd` of the draw."""
    cleaned_df = evaluate_once(
        documents,
        spelling=place_name("draw_location"),
        city_nm=place_name("split_part(draw_city_state, ',', 1)"),
        sent_state=normalize_text("split_part(draw_city_state, ',', 2)"),
    )
    aliases_df = broadcast_if_few(venue_aliases, venue_aliases.count())
    return project(
        cleaned_df.join(aliases_df, expr("spelling = alias_nm"), "left"),
        "* EXCEPT (spelling, sent_state, alias_nm, venue_nm)",
        location_nm="coalesce(venue_nm, spelling)",
        state_cd=state_code("sent_state", "city_nm"),
    )


def _listed_locations_expr() -> str:
    normalized_fields = {
        "city_nm": place_name("listed.city"),
        "state": normalize_text("listed.state"),
        "winner_qtty": "listed.winner_count",
    }
    output_fields = {
        "winner_index_nbr": "index + 1",
        "city_nm": "place.city_nm",
        "state_cd": state_code("place.state", "place.city_nm"),
        "winner_qtty": "place.winner_qtty",
    }
    normalized_expr = (
        f"transform(municipalities, listed -> {struct_of(normalized_fields)})"
    )
    return f"transform({normalized_expr}, (place, index) -> {struct_of(output_fields)})"


# Cleaned top-prize locations: all listed entries, and only those with a non-null city and state.
LISTED_LOCATIONS = _listed_locations_expr()
WINNING_LOCATIONS = (
    f"filter({LISTED_LOCATIONS}, p -> p.city_nm IS NOT NULL AND p.state_cd IS NOT NULL)"
)


def enrich_contests(
    documents: DataFrame, venue_aliases: DataFrame, calendar_start: Column
) -> DataFrame:
    """Return valid contests with `contest_nbr`, `draw_dt`, `next_draw_dt`, location and descriptors.

    A next draw date earlier than `calendar_start` is outside the calendar and is set to null.
    """
    contests_df = with_draw_location(filter_valid_contests(documents), venue_aliases)
    return project(
        contests_df.withColumn("first_day", calendar_start),
        "* EXCEPT (first_day)",
        contest_nbr="contest_number",
        draw_dt="draw_date",
        next_draw_dt="if(next_draw_date >= first_day, next_draw_date, NULL)",
        **DESCRIPTORS,
    )


def build_contest_records(
    documents: DataFrame, venue_aliases: DataFrame, calendar_start: Column
) -> DataFrame:
    """Return one nested row per contest with all of its star schema attributes and measures."""
    return project(
        enrich_contests(documents, venue_aliases, calendar_start),
        "contest_nbr",
        "draw_dt",
        "next_draw_dt",
        *LOCATION_COLUMNS,
        *DESCRIPTORS,
        **AMOUNTS,
        **_CLEAN_ARRAY_EXPRS,
        winning_places=WINNING_LOCATIONS,
    )


def build_pair_records(documents: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Return the `build_contest_records` columns used by contest pairs, from `PAIR_FIELDS` only."""
    return project(
        with_draw_location(filter_valid_contests(documents), venue_aliases),
        *LOCATION_COLUMNS,
        contest_nbr="contest_number",
        draw_dt="draw_date",
        **_CLEAN_ARRAY_EXPRS,
        winning_places=WINNING_LOCATIONS,
    )


def read_contest_lists(
    spark: SparkSession, data_dir: str, *array_fields: str
) -> DataFrame:
    """Read each contest's number, draw date and requested arrays ('balls' or 'tiers').

    The values match `build_contest_records`, but parsing fewer fields makes this cheaper.
    """
    return project(
        filter_valid_contests(
            read_documents(spark, data_dir, *DATE_AND_LOCATION_FIELDS, *array_fields)
        ),
        contest_nbr="contest_number",
        draw_dt="draw_date",
        **{name: _CLEAN_ARRAY_EXPRS[name] for name in array_fields},
    )
