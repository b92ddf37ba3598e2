"""Data catalog: descriptions and constraints for each warehouse table and column.

Column suffixes: _id key, _nbr number, _nm name, _cd code, _dt date, _flg flag, _desc description,
_amt money, _qtty count, _pct percentage, _avg mean.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import StructField, StructType

from drawhouse.game import DRAW_SIZE, PRIZE_TIERS
from drawhouse.operators import rules
from drawhouse.operators.calendar import MONTH_NAMES, WEEKDAY_NAMES
from drawhouse.operators.rules import Rule
from drawhouse.plans.contests import AMOUNTS, LOCATION_COLUMNS
from drawhouse.plans.gold import CONTEST_WINDOWS, MIN_SHARED_BALLS, QUINTET_COLUMNS


@dataclass(frozen=True)
class ColumnSpec:
    description: str
    required: bool = False
    accepted: Collection | None = None
    parent: tuple[str, str] | None = None


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    description: str
    key: Sequence[str]
    columns: Mapping[str, ColumnSpec]
    natural_key: Sequence[str] = ()
    group: str | None = None
    holds_pairs: bool = False

    def documented(self, schema: StructType) -> StructType:
        """Return the schema with each column's description as its comment."""
        return StructType(
            [
                StructField(
                    f.name,
                    f.dataType,
                    True,
                    {"comment": self.columns[f.name].description},
                )
                for f in schema
            ]
        )

    def key_rules(self) -> list[Rule]:
        """Return the primary key, unique key and foreign key rules."""
        table_rules = [
            rules.unique(self.name, *key) for key in (self.key, self.natural_key) if key
        ]
        for name, column in self.columns.items():
            if name in self.key:
                table_rules.append(rules.not_null(self.name, name, self.key))
            if column.parent:
                table_rules.append(rules.foreign_key(self.name, name, *column.parent))
        return [replace(rule, screened=self.holds_pairs) for rule in table_rules]

    def value_rules(self) -> list[Rule]:
        """Return the not-null rules for required non-key columns and all accepted-values rules."""
        table_rules = []
        for name, column in self.columns.items():
            if column.required and name not in self.key:
                table_rules.append(rules.not_null(self.name, name, self.key))
            if column.accepted:
                table_rules.append(
                    rules.accepted_values(self.name, name, column.accepted)
                )
        return [replace(rule, screened=self.holds_pairs) for rule in table_rules]


def _required(description: str, **constraints) -> ColumnSpec:
    return ColumnSpec(description, required=True, **constraints)


def _dimension_fk(description: str, dimension: str) -> ColumnSpec:
    return _required(description, parent=(dimension, f"{dimension}_id"))


_CONTEST_NUMBER = _required("Number of the contest.")
_CONTEST_FK = _dimension_fk("The contest.", "dim_contest")
_CONTEST_NUMBER_PARENT = ("dim_contest", "contest_nbr")
_BALL_NUMBER_FK = _required("Number of the ball.", parent=("dim_ball", "ball_nbr"))
_DRAW_DATE = _required("Day of the draw.")
_ROLLOVER_DESCRIPTION = "Whether nobody had 15 hits, so that the top prize rolled over."
_SHOW_CITIES = ColumnSpec("Whether the publisher displays the winners by city.")
_SPECIAL_DRAW_DESCRIPTION = "Whether this is the yearly Independence Day draw."
_CLEAN_REMARKS = ColumnSpec(
    "The publisher's remarks, in upper case and without accents."
)
_PREVIOUS_CONTEST = ColumnSpec(
    "Number of the contest before this one, 0 if there is none."
)
_CYCLE_END_CONTEST = ColumnSpec(
    "Number of the contest that ends the current bonus cycle."
)
_NEXT_CONTEST = ColumnSpec("Number of the contest after this one.")
_HITS = _required("Hits that a bet needs to win in this tier.", accepted=PRIZE_TIERS)
_TIER_WINNERS = ColumnSpec("Bets that won in this tier.")
_TIER_PRIZE = ColumnSpec("Prize paid to each winning bet of this tier.")
_LIST_POSITION = _required("Position in the document's list of winning places, from 1.")
_LOCATION_WINNERS = ColumnSpec("Bets with 15 hits made in this place.")

_LOCATION_COLUMNS = {
    "location_nm": _required(
        "Venue of the draw, or a placeholder if it is blank or has none."
    ),
    "city_nm": _required(
        "City in upper case without accents, or a placeholder if it is blank."
    ),
    "state_cd": _required("Code of the state; XX stands for online bets."),
}
_AMOUNT_COLUMNS = {
    "collected_amt": ColumnSpec("Ticket sales; 0 means that they were not recorded."),
    "accumulated_amt": ColumnSpec("Money saved up for the end of the bonus cycle."),
    "special_accumulated_amt": ColumnSpec(
        "Money saved up for the yearly special draw."
    ),
    "next_accumulated_amt": ColumnSpec("Top prize carried into the next contest."),
    "next_estimated_prize_amt": ColumnSpec("Top prize announced for the next contest."),
    "guarantee_fund_balance_amt": ColumnSpec("Balance of the reserve fund."),
    "total_prize_tier_one_amt": ColumnSpec(
        "Money paid to all bets with 15 hits together."
    ),
}
_WINNING_LOCATION_COLUMNS = {
    "tier_15_winning_municipality_qtty": _required(
        "Listed places with a bet of 15 hits."
    ),
    "tier_15_winning_locations": _required(
        "Those places in source order. Their winners need not add up to those of the tier."
    ),
}

LANDING = TableSpec(
    "landing",
    "raw",
    "One JSON document per contest, from which everything else can be rebuilt.",
    key=["contest_number"],
    columns={
        "contest_number": _CONTEST_NUMBER,
        "payload": ColumnSpec("The document as published, without NUL characters."),
        "fetched_at": ColumnSpec("When the document was loaded."),
        "file_name": ColumnSpec("The file that it was loaded from, if known."),
        "save_id": ColumnSpec("The save that wrote that file, if known."),
        "saved_at": ColumnSpec("When that file was saved, if known."),
    },
)

LOOKUP_TABLES = [
    TableSpec(
        "bronze",
        "holidays",
        "The national holidays, one row per date.",
        key=["holiday_date"],
        columns={
            "holiday_date": _required("Day of the holiday."),
            "holiday_name": _required(
                "Its names in upper-case ASCII, joined by a slash."
            ),
        },
    ),
    TableSpec(
        "bronze",
        "ball_names",
        "The name of each ball.",
        key=["ball_number"],
        natural_key=["ball_name"],
        columns={
            "ball_number": _required("Number of the ball, 1 to 25."),
            "ball_name": _required("Name of the ball."),
        },
    ),
    TableSpec(
        "bronze",
        "ball_orders",
        "The name of each position in a draw.",
        key=["draw_order"],
        natural_key=["order_name"],
        columns={
            "draw_order": _required("Position in the draw, 1 to 15."),
            "order_name": _required("Name of the position."),
        },
    ),
]

BRONZE = [
    TableSpec(
        "bronze",
        "bronze_draws",
        "The single values of each landed document, typed. What does not convert is null.",
        key=["contest_number"],
        columns={
            "contest_number": _CONTEST_NUMBER,
            "is_accumulated": _required(_ROLLOVER_DESCRIPTION),
            "draw_date": _DRAW_DATE,
            "next_draw_date": ColumnSpec("Day announced for the next draw."),
            "show_city_detail": _SHOW_CITIES,
            "special_contest_indicator": ColumnSpec(
                "2 if marked as the special draw, else 1."
            ),
            "draw_location": ColumnSpec("Venue of the draw, as sent."),
            "draw_city_state": ColumnSpec(
                "City and state of the draw in one text, as sent."
            ),
            "previous_contest_number": _PREVIOUS_CONTEST,
            "final_contest_number_0_5": _CYCLE_END_CONTEST,
            "next_contest_number": _NEXT_CONTEST,
            "remarks": ColumnSpec("The publisher's remarks, as sent."),
            **{field: _AMOUNT_COLUMNS[measure] for measure, field in AMOUNTS.items()},
        },
    ),
    TableSpec(
        "bronze",
        "bronze_ball_draws",
        "Every element of each document's list of balls, valid or not.",
        key=["contest_number", "draw_order"],
        columns={
            "contest_number": _CONTEST_NUMBER,
            "draw_order": _required("Position in the list, from 1."),
            "ball_number": _required("The number at that position."),
        },
    ),
    TableSpec(
        "bronze",
        "bronze_prize_tiers",
        "Each document's prize tiers: the first element for each number of hits.",
        key=["contest_number", "prize_tier_number"],
        columns={
            "contest_number": _CONTEST_NUMBER,
            "prize_tier_number": _HITS,
            "prize_tier_description": ColumnSpec("Description of the tier, as sent."),
            "winner_count": _TIER_WINNERS,
            "prize_amount": _TIER_PRIZE,
        },
    ),
    TableSpec(
        "bronze",
        "bronze_winning_municipalities",
        "Every listed place where a contest's top prize was won.",
        key=["contest_number", "winner_index"],
        columns={
            "contest_number": _CONTEST_NUMBER,
            "winner_index": _LIST_POSITION,
            "state": ColumnSpec("Code of the state, as sent."),
            "city": ColumnSpec("City, as sent."),
            "winner_count": _LOCATION_WINNERS,
        },
    ),
]


def _year_part_columns(
    period: str, periods_per_year: int, example: str
) -> dict[str, ColumnSpec]:
    return {
        f"{period}_nbr": ColumnSpec(
            f"The {period} of the year, from 1.",
            accepted=range(1, periods_per_year + 1),
        ),
        f"{period}_nm": ColumnSpec(f"Portuguese name of the {period}."),
        f"year_{period}_nbr": ColumnSpec(
            f"Year and {period} in one number, such as {example}."
        ),
    }


_CALENDAR_COLUMNS = {
    "dim_date_id": _required("The day as yyyymmdd."),
    "date_dt": _required("The day."),
    "date_desc": ColumnSpec("The day as dd/mm/yyyy."),
    "date_long_desc": ColumnSpec(
        "The day spelled out in Portuguese, with its weekday."
    ),
    "year_nbr": _required("Calendar year."),
    "leap_year_flg": ColumnSpec("Whether the year has 366 days."),
    **_year_part_columns("semester", 2, "20211"),
    **_year_part_columns("quarter", 4, "20213"),
    **_year_part_columns("bimester", 6, "202105"),
    "month_nbr": ColumnSpec("Month, 1 to 12.", accepted=range(1, 13)),
    "month_nm": ColumnSpec("Portuguese name of the month.", accepted=MONTH_NAMES),
    "month_abbr_nm": ColumnSpec("First three letters of the month's name."),
    "year_month_nbr": ColumnSpec("The month as yyyymm."),
    "year_month_desc": ColumnSpec("Label of the month, such as MAR/2021."),
    "days_in_month_qtty": ColumnSpec("Length of the month in days."),
    "month_start_dt": ColumnSpec("The day on which the month begins."),
    "month_end_dt": ColumnSpec("The day on which the month ends."),
    "month_start_flg": ColumnSpec("Whether the month begins on this day."),
    "month_end_flg": ColumnSpec("Whether the month ends on this day."),
    "iso_year_nbr": ColumnSpec("The year that the ISO week belongs to."),
    "iso_week_nbr": ColumnSpec("ISO week, 1 to 53."),
    "year_week_nbr": ColumnSpec("ISO year and week in one number, such as 202109."),
    "week_start_dt": ColumnSpec("The week's Monday."),
    "week_end_dt": ColumnSpec("The week's Sunday."),
    "day_nbr": ColumnSpec("Day within the month, from 1."),
    "day_of_year_nbr": ColumnSpec("Day within the year, from 1."),
    "day_of_week_nbr": ColumnSpec(
        "1 for Monday to 7 for Sunday.", accepted=range(1, 8)
    ),
    "day_of_week_nm": ColumnSpec(
        "Portuguese name of the weekday.", accepted=WEEKDAY_NAMES
    ),
    "day_of_week_abbr_nm": ColumnSpec("First three letters of the weekday's name."),
    "weekend_flg": ColumnSpec("Whether the day is a Saturday or a Sunday."),
    "holiday_flg": _required("Whether the holiday dictionary lists the day."),
    "holiday_nm": _required("Name of the holiday, or a placeholder on other days."),
}

DIMENSIONS = [
    TableSpec(
        "silver",
        "dim_ball",
        "The 25 balls.",
        group="dim",
        key=["dim_ball_id"],
        natural_key=["ball_nbr"],
        columns={
            "dim_ball_id": _required("Key; equals the ball's number."),
            "ball_nbr": _required("Number of the ball."),
            "ball_nm": _required("Name of the ball."),
        },
    ),
    TableSpec(
        "silver",
        "dim_draw_position",
        "The 15 positions at which a ball can come out.",
        group="dim",
        key=["dim_draw_position_id"],
        natural_key=["draw_position_nbr"],
        columns={
            "dim_draw_position_id": _required("Key; equals the position."),
            "draw_position_nbr": _required("Position in the draw, from 1."),
            "draw_position_nm": _required("Name of the position."),
        },
    ),
    TableSpec(
        "silver",
        "dim_prize_tier",
        "The prize tiers that any document names.",
        group="dim",
        key=["dim_prize_tier_id"],
        natural_key=["prize_tier_nbr"],
        columns={
            "dim_prize_tier_id": _required("Key; equals the tier's hits."),
            "prize_tier_nbr": _HITS,
            "prize_tier_desc": _required("Description of the tier, normalised."),
        },
    ),
    TableSpec(
        "silver",
        "dim_location",
        "The places of draws and of winning bets.",
        group="dim",
        key=["dim_location_id"],
        natural_key=LOCATION_COLUMNS,
        columns={
            "dim_location_id": _required("Hash of venue, city and state."),
            **_LOCATION_COLUMNS,
        },
    ),
    TableSpec(
        "silver",
        "dim_date",
        "Every day from the first draw to the last day that a document names.",
        group="dim",
        key=["dim_date_id"],
        natural_key=["date_dt"],
        columns=_CALENDAR_COLUMNS,
    ),
    TableSpec(
        "silver",
        "dim_contest",
        "The landed contests that have a date and a place.",
        group="dim",
        key=["dim_contest_id"],
        natural_key=["contest_nbr"],
        columns={
            "dim_contest_id": _required("Key; equals the contest's number."),
            "contest_nbr": _CONTEST_NUMBER,
            "draw_dim_date_id": _dimension_fk("Day of the draw.", "dim_date"),
            "next_draw_dim_date_id": _dimension_fk(
                "Day announced for the next draw.", "dim_date"
            ),
            "dim_location_id": _dimension_fk(
                "Where the draw took place.", "dim_location"
            ),
            "is_accumulated_flg": _required(_ROLLOVER_DESCRIPTION),
            "show_city_detail_flg": _SHOW_CITIES,
            "independence_day_flg": _required(_SPECIAL_DRAW_DESCRIPTION),
            "remarks_desc": _CLEAN_REMARKS,
            "previous_contest_nbr": _PREVIOUS_CONTEST,
            "final_contest_nbr": _CYCLE_END_CONTEST,
            "next_contest_nbr": _NEXT_CONTEST,
        },
    ),
]

FACTS = [
    TableSpec(
        "silver",
        "fact_contest_summary",
        "The money measures of each contest.",
        group="fact",
        key=["fact_contest_summary_id"],
        natural_key=["dim_contest_id"],
        columns={
            "fact_contest_summary_id": _required("Hash of the contest."),
            "dim_contest_id": _CONTEST_FK,
            **_AMOUNT_COLUMNS,
        },
    ),
    TableSpec(
        "silver",
        "fact_ball_draws",
        "Which ball came out at which position of a contest.",
        group="fact",
        key=["fact_ball_draw_id"],
        natural_key=["dim_contest_id", "dim_draw_position_id"],
        columns={
            "fact_ball_draw_id": _required("Hash of contest and position."),
            "dim_contest_id": _CONTEST_FK,
            "dim_draw_position_id": _dimension_fk("The position.", "dim_draw_position"),
            "dim_ball_id": _dimension_fk("The ball.", "dim_ball"),
        },
    ),
    TableSpec(
        "silver",
        "fact_prize_tiers",
        "Winners and prize of each contest and tier.",
        group="fact",
        key=["fact_prize_tier_id"],
        natural_key=["dim_contest_id", "dim_prize_tier_id"],
        columns={
            "fact_prize_tier_id": _required("Hash of contest and tier."),
            "dim_contest_id": _CONTEST_FK,
            "dim_prize_tier_id": _dimension_fk("The tier.", "dim_prize_tier"),
            "winner_qtty": _TIER_WINNERS,
            "prize_amt": _TIER_PRIZE,
        },
    ),
    TableSpec(
        "silver",
        "fact_winning_municipalities",
        "The top-prize winners of each contest by listed place.",
        group="fact",
        key=["fact_winning_municipality_id"],
        natural_key=["dim_contest_id", "winner_index_nbr"],
        columns={
            "fact_winning_municipality_id": _required(
                "Hash of contest and list position."
            ),
            "dim_contest_id": _CONTEST_FK,
            "winner_index_nbr": _LIST_POSITION,
            "dim_location_id": _dimension_fk(
                "Where the bets were made.", "dim_location"
            ),
            "winner_qtty": _LOCATION_WINNERS,
        },
    ),
]


def _pair_side_columns(side: str, label: str) -> dict[str, ColumnSpec]:
    columns = {
        "nbr": _required("Its number.", parent=_CONTEST_NUMBER_PARENT),
        "draw_dt": _DRAW_DATE,
        **_LOCATION_COLUMNS,
        "tier_15_winner_qtty": _required("Bets with 15 hits."),
        **_WINNING_LOCATION_COLUMNS,
    }
    return {
        f"contest_{side}_{name}": _required(
            f"{label}: {column.description}", parent=column.parent
        )
        for name, column in columns.items()
    }


def _window_pct_column(column: str) -> ColumnSpec:
    window = (
        column.removesuffix("_pct").replace("_", " ").replace("total", "whole history")
    )
    return _required(f"The ball's percentage of all balls drawn in the {window}.")


GOLD = [
    TableSpec(
        "gold",
        "cube_contest",
        "One wide row per contest, to be read without joins.",
        group="cube",
        key=["contest_nbr"],
        columns={
            "contest_nbr": _required(
                "Number of the contest.", parent=_CONTEST_NUMBER_PARENT
            ),
            "draw_dt": _DRAW_DATE,
            "draw_day_of_week_nm": ColumnSpec("Portuguese name of the draw's weekday."),
            "draw_year_nbr": ColumnSpec("Calendar year of the draw."),
            "draw_month_nbr": ColumnSpec("Month of the draw, 1 to 12."),
            "draw_holiday_flg": ColumnSpec("Whether the draw fell on a holiday."),
            "draw_holiday_nm": ColumnSpec("Name of that holiday, or a placeholder."),
            "next_draw_dt": ColumnSpec(
                "Day announced for the next draw, if within the calendar."
            ),
            **_LOCATION_COLUMNS,
            "is_accumulated_flg": ColumnSpec(_ROLLOVER_DESCRIPTION),
            "show_city_detail_flg": _SHOW_CITIES,
            "independence_day_flg": ColumnSpec(_SPECIAL_DRAW_DESCRIPTION),
            "remarks_desc": _CLEAN_REMARKS,
            "previous_contest_nbr": _PREVIOUS_CONTEST,
            "final_contest_nbr": _CYCLE_END_CONTEST,
            "next_contest_nbr": _NEXT_CONTEST,
            "balls_draw_order": _required("The balls as they came out."),
            "balls_sorted": _required("The balls, ascending."),
            **{
                f"tier_{n}_winner_qtty": ColumnSpec(f"Bets with {n} hits.")
                for n in PRIZE_TIERS
            },
            **{
                f"tier_{n}_prize_amt": ColumnSpec(f"Prize for {n} hits.")
                for n in PRIZE_TIERS
            },
            "winner_total_qtty": _required("Winning bets of all tiers together."),
            **_WINNING_LOCATION_COLUMNS,
            **_AMOUNT_COLUMNS,
        },
    ),
    TableSpec(
        "gold",
        "similar_contests",
        "Every pair of contests that drew nearly the same balls.",
        group="similarity",
        holds_pairs=True,
        key=["contest_a_nbr", "contest_b_nbr"],
        columns={
            "shared_ball_qtty": _required(
                "How many balls both drew.",
                accepted=range(MIN_SHARED_BALLS, DRAW_SIZE + 1),
            ),
            "shared_balls": _required("Those balls, ascending."),
            **_pair_side_columns("a", "Lower-numbered contest"),
            **_pair_side_columns("b", "Higher-numbered contest"),
        },
    ),
    TableSpec(
        "gold",
        "ball_frequency",
        "Each ball's share of the drawn balls, over windows of recent contests and years.",
        group="frequency",
        key=["ball_nbr"],
        columns={
            "ball_nbr": _BALL_NUMBER_FK,
            **{
                column: _window_pct_column(column) for column in CONTEST_WINDOWS.columns
            },
        },
    ),
    TableSpec(
        "gold",
        "ball_gap",
        "How long each ball has been absent, beside its past absences.",
        group="gap",
        key=["ball_nbr"],
        columns={
            "ball_nbr": _BALL_NUMBER_FK,
            "last_contest_nbr": _required(
                "The last contest to draw it.", parent=_CONTEST_NUMBER_PARENT
            ),
            "last_draw_dt": _required("Day of that contest."),
            "current_gap_qtty": _required("Contests since then."),
            "max_gap_qtty": _required(
                "Most contests ever between two of its appearances."
            ),
            "avg_gap_avg": _required(
                "Mean number of contests between two of its appearances."
            ),
        },
    ),
    TableSpec(
        "gold",
        "ball_quintets",
        "How often each of the 53,130 five-ball combinations was drawn.",
        group="quintet",
        key=QUINTET_COLUMNS,
        columns={
            **{
                column: _required(f"Ball {position} of the combination, ascending.")
                for position, column in enumerate(QUINTET_COLUMNS, 1)
            },
            "together_qtty": _required("Contests that drew all five."),
            "together_pct": _required("Their percentage of all contests."),
        },
    ),
]

BUILT_TABLES = [*BRONZE, *DIMENSIONS, *FACTS, *GOLD]
TABLES = {spec.name: spec for spec in (LANDING, *LOOKUP_TABLES, *BUILT_TABLES)}


def select_tables(selectors: Collection[str] = ()) -> list[str]:
    """Return the built tables matching any layer, group or name selector; all if none is given."""
    labels = {spec.name: {spec.layer, spec.group, spec.name} for spec in BUILT_TABLES}
    if unknown := set(selectors).difference(*labels.values()):
        raise ValueError(
            f"no layer, group or table is called {', '.join(sorted(unknown))}"
        )
    return [
        name for name in labels if not selectors or labels[name].intersection(selectors)
    ]
