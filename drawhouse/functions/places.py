"""Cleaning rules for venues, cities and states, shared by draws and winning bets."""

from drawhouse.functions.keys import surrogate_key
from drawhouse.functions.literals import literal
from drawhouse.functions.text import normalize_text

# Placeholders for blank values and for fields that do not apply to a row.
NOT_INFORMED = "---NAO INFORMADO---"
NOT_APPLICABLE = "---NAO SE APLICA---"

# The source reports online bets under this city; they are assigned this state code.
ONLINE_CITY = "CANAL ELETRONICO"
ONLINE_STATE = "XX"

# Maps the source's placeholder and truncated state codes to their corrected values.
STATE_REPAIRS = {"--": ONLINE_STATE, "C": "CE", "G": "GO"}


def place_name(text: str) -> str:
    """Normalise a venue or city name, replacing blanks with `NOT_INFORMED` and preserving nulls."""
    return rf"regexp_replace({normalize_text(text)}, r'^\z', {literal(NOT_INFORMED)})"


def state_code(state: str, city: str) -> str:
    """Return the corrected state code. Both arguments must already be normalised."""
    when_clauses = " ".join(
        f"WHEN {literal(raw)} THEN {literal(fixed)}"
        for raw, fixed in STATE_REPAIRS.items()
    )
    corrected = f"CASE {state} {when_clauses} ELSE {state} END"
    return f"if({city} = {literal(ONLINE_CITY)}, {literal(ONLINE_STATE)}, {corrected})"


def location_id(
    venue: str = "location_nm", city: str = "city_nm", state: str = "state_cd"
) -> str:
    """Derive a cleaned location's surrogate key from its text alone, avoiding a lookup join."""
    return surrogate_key(venue, city, state)
