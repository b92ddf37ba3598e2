"""Bronze layer: documents flattened into typed tables, with source text left unchanged.

Each table is derived from the typed documents row by row, without a shuffle.
"""

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project
from drawhouse.sources.documents import SCALAR_FIELDS


def tier_expr(tier_number: int | str) -> str:
    """Build SQL for the first element of `tiers` with this number of hits, or null if none."""
    return f"get(filter(tiers, listed -> listed.prize_tier_number = {tier_number}), 0)"


def _is_first_tier_occurrence(element: str, index: str) -> str:
    """Build SQL testing whether a tier is the first with its number; null if it has no number."""
    return f"array_position(tiers.prize_tier_number, {element}.prize_tier_number) = {index} + 1"


DEDUPLICATED_TIERS = (
    f"filter(tiers, (listed, index) -> {_is_first_tier_occurrence('listed', 'index')})"
)


def build_draws(documents: DataFrame) -> DataFrame:
    """Return one row per contest with all informative scalar fields."""
    return documents.select("contest_number", *SCALAR_FIELDS)


def build_ball_draws(documents: DataFrame) -> DataFrame:
    """Return one row per listed ball, valid or not, with its position in the draw."""
    balls_df = documents.selectExpr(
        "contest_number", "posexplode(balls) AS (index, ball_number)"
    )
    return balls_df.selectExpr(
        "contest_number", "index + 1 AS draw_order", "ball_number"
    )


def classify_tiers(documents: DataFrame) -> DataFrame:
    """Explode the tiers, setting `reason_cd` on those with a null or duplicate tier number."""
    tiers_df = documents.selectExpr(
        "contest_number", "tiers", "posexplode(tiers) AS (index, tier)"
    )
    return project(
        tiers_df,
        "contest_number",
        "tier.*",
        element_nbr="index + 1",
        reason_cd=f"""CASE WHEN tier.prize_tier_number IS NULL THEN 'no_tier_number'
                           WHEN NOT {_is_first_tier_occurrence("tier", "index")} THEN 'repeated_tier_number' END""",
    )


def build_prize_tiers(documents: DataFrame) -> DataFrame:
    """Return one row per contest and tier number (the hits named in the tier's description)."""
    valid_df = classify_tiers(documents).where("reason_cd IS NULL")
    return valid_df.drop("ordinal", "element_nbr", "reason_cd")


def tiers_set_aside(documents: DataFrame) -> DataFrame:
    """Return the tiers rejected by `build_prize_tiers`, with the rejection reason."""
    return classify_tiers(documents).where("reason_cd IS NOT NULL")


def build_winning_municipalities(documents: DataFrame) -> DataFrame:
    """Return one row per listed location where the top prize was won, in source order."""
    locations_df = documents.selectExpr(
        "contest_number", "posexplode(municipalities) AS (index, place)"
    )
    return locations_df.selectExpr(
        "contest_number", "index + 1 AS winner_index", "place.*"
    )
