"""Regression models for sales, which are predictable, and for drawn balls, which are not."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from drawhouse.analysis.sales import (
    CARRIED_BAND_WIDTH,
    HAS_SALES,
    with_previous_contest,
)
from drawhouse.analysis.sequences import add_draw_sequence, build_history_features
from drawhouse.functions.dates import iso_weekday
from drawhouse.functions.literals import literal
from drawhouse.game import BALL_COUNT, DRAW_SIZE
from drawhouse.operators.calendar import with_holidays
from drawhouse.operators.frames import create_literal_df, project
from drawhouse.operators.periods import join_period
from drawhouse.operators.regression import fit_least_squares
from drawhouse.plans.contests import (
    DATE_AND_LOCATION_FIELDS,
    IS_VALID_CONTEST,
    IS_SPECIAL_DRAW,
    SPECIAL_DRAW_FIELDS,
)
from drawhouse.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

SALES_FIELDS = (
    *DATE_AND_LOCATION_FIELDS,
    *SPECIAL_DRAW_FIELDS,
    "collected_amount",
    "next_accumulated_amount",
)
FORECAST_START = date(2021, 1, 1)
EXPECTED_RANDOM_HITS = DRAW_SIZE * DRAW_SIZE / BALL_COUNT

_FIRST_YEAR = 2003
_LOG_SALES = "ln(collected_amount)"
SALES_TERMS = {
    "carried": f"log1p(double(carried) / {CARRIED_BAND_WIDTH})",
    "year": f"year(draw_date) - {_FIRST_YEAR}",
    "holiday": "holiday_flg",
    "special": "special_flg",
    **{f"weekday_{day}": f"{iso_weekday('draw_date')} = {day}" for day in range(2, 8)},
}


@dataclass(frozen=True)
class ScoredPredictions:
    """Holdout predictions and their score, which is None if the holdout set is empty."""

    rows: DataFrame
    score: float | None


def sales_observations(documents: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return contests with sales and a known rollover amount, with their pre-draw features."""
    contests = materialize(
        project(
            documents,
            "contest_number",
            "draw_date",
            "collected_amount",
            "next_accumulated_amount",
            special_flg=IS_SPECIAL_DRAW,
            usable=f"{IS_VALID_CONTEST} AND {HAS_SALES}",
        )
    )
    with_rollover = with_previous_contest(
        contests.where("usable"), contests, carried="next_accumulated_amount"
    )
    return with_holidays(
        with_rollover.where("carried >= 0"), "draw_date", holidays
    ).select(
        "contest_number",
        "draw_date",
        "collected_amount",
        "carried",
        "special_flg",
        "holiday_flg",
    )


def sales_regression(observations: DataFrame) -> DataFrame:
    """Regress log sales on rollover amount, year, holiday, special draw and weekday."""
    model = fit_least_squares(observations, _LOG_SALES, SALES_TERMS)
    return create_literal_df(
        observations.sparkSession,
        [
            (*term, model.row_qtty, model.r_squared)
            for term in model.coefficients.items()
        ],
        term_nm="string",
        coefficient="double",
        row_qtty="bigint",
        r_squared="double",
    )


def sales_forecast(
    observations: DataFrame, bet_prices: DataFrame, split_date: date = FORECAST_START
) -> ScoredPredictions:
    """Train on contests before `split_date` and predict sales from that date onwards.

    Uses the `sales_regression` model with bet price as an additional feature. The score is the
    mean absolute error of log sales.
    """
    with_prices = materialize(
        join_period(observations, "draw_date", bet_prices, "left")
    )
    terms = SALES_TERMS | {
        "unpriced": "bet_price IS NULL",
        "price": "coalesce(ln(bet_price), 0)",
    }
    model = fit_least_squares(
        with_prices.where(f"draw_date < {literal(split_date)}"), _LOG_SALES, terms
    )

    # Clamp between one cent and the sales column's limit so that extrapolation stays finite.
    clamped_prediction = f"least(greatest(exp({model.prediction()}), 0.01D), 1e16D)"
    predictions = project(
        with_prices.where(
            f"draw_date >= {literal(split_date)} AND {model.row_qtty} > 0"
        ),
        contest_nbr="contest_number",
        draw_dt="draw_date",
        collected_amt="collected_amount",
        predicted_amt=clamped_prediction,
    )
    result, metrics = materialize_with_metrics(
        predictions, error="avg(abs(ln(predicted_amt) - ln(collected_amt)))"
    )
    log.info(
        "sales forecast: mean absolute log error %s on held-out contests",
        metrics["error"],
    )
    return ScoredPredictions(result, metrics["error"])


def ball_prediction(draws: DataFrame, training_percent: int = 80) -> ScoredPredictions:
    """Train on the earliest draws and pick the 15 most probable balls for each later draw.

    The model is linear in the ball's recent frequencies and current gap. The score is the mean
    number of hits per draw. Fair draws give 9; a higher score indicates leakage of future data.
    """
    lookbacks = (5, 25)
    sequenced_draws, draw_count = add_draw_sequence(draws)
    holdout_start = draw_count * training_percent // 100 + 1

    # Terms are centered on their expected value so the earliest draws' short history adds no bias.
    base_rate = DRAW_SIZE / BALL_COUNT
    terms = {
        f"recent_{k}": f"hits_in_{k} - {base_rate} * least({k}, contest_seq - 1)"
        for k in lookbacks
    }
    terms["gap"] = "log1p(contest_seq - 1 - coalesce(last_hit_seq, 0))"
    training_set = build_history_features(
        sequenced_draws, lookbacks, range(1, holdout_start)
    )
    model = fit_least_squares(training_set, "drawn_flg", terms)

    probability = model.prediction() if model.row_qtty else literal(base_rate)
    predictions = project(
        build_history_features(
            sequenced_draws, lookbacks, range(holdout_start, draw_count + 1)
        ),
        "contest_nbr",
        "ball_nbr",
        "drawn_flg",
        probability=f"least(greatest({probability}, 0D), 1D)",
    )
    rank = "row_number() OVER (PARTITION BY contest_nbr ORDER BY probability DESC, ball_nbr)"
    result, metrics = materialize_with_metrics(
        project(predictions, "*", picked_flg=f"{rank} <= {DRAW_SIZE}"),
        hits=f"avg(int(picked_flg AND drawn_flg)) * {BALL_COUNT}",
    )
    log.info(
        "ball prediction: %s hits per draw, where chance gives %s",
        metrics["hits"],
        EXPECTED_RANDOM_HITS,
    )
    return ScoredPredictions(result, metrics["hits"])
