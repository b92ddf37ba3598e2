"""Tests comparing significance tests, estimates and models with Python reference computations."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest

from drawhouse.analysis import models, queries, sequences
from drawhouse.operators.regression import fit_least_squares
from drawhouse.sources.documents import read_complete_draws
from drawhouse.sources.tables import read_table
from tests.building import FIRST_FIFTEEN, create_df, pack
from tests.comparing import assert_matches_sql, assert_rows, run_plain_sql

BALLS = range(1, 26)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def draws(data_dir):
    return (
        run_plain_sql("complete_draws", data_dir).sort_by("contest_number").to_pylist()
    )


def normal_tail(z):
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_tail(statistic):
    """Return the upper-tail probability for 24 degrees of freedom via Gauss-Laguerre quadrature."""
    nodes, weights = np.polynomial.laguerre.laggauss(8)
    half_statistic = statistic / 2
    return (
        math.exp(-half_statistic)
        * float(weights @ (nodes + half_statistic) ** 11)
        / math.gamma(12)
    )


def count_cooccurrences(draws, size):
    counts = Counter(
        c for draw in draws for c in combinations(sorted(draw["balls"]), size)
    )
    return {
        combination: counts[combination] for combination in combinations(BALLS, size)
    }


def test_fairness_chi_square(spark, data_dir, draws):
    draws_by_period = defaultdict(list, {0: draws})
    for draw in filter(lambda draw: draw["draw_date"], draws):
        draws_by_period[draw["draw_date"].year].append(draw)
    expected = []
    for year, period_draws in draws_by_period.items():
        mean = 0.6 * len(period_draws)
        statistic = 2.4 * sum(
            (observed - mean) ** 2 / mean
            for observed in count_cooccurrences(period_draws, 1).values()
        )
        p = chi_square_tail(statistic)
        expected.append(
            (
                year,
                len(period_draws),
                statistic,
                p,
                len(draws_by_period),
                min(1.0, p * len(draws_by_period)),
            )
        )
    assert_rows(queries.fairness_chi_square(spark, data_dir), expected)


def test_ball_position_bias(spark, data_dir, draws):
    n, expected = len(draws), []
    for position in range(1, 16):
        for ball in BALLS:
            count = sum(draw["balls"][position - 1] == ball for draw in draws)
            z = (25 * count - n) / math.sqrt(24 * n)
            p = normal_tail(z)
            expected.append((position, ball, count, n / 25, z, p, min(1.0, 375 * p)))
    assert_rows(queries.ball_position_bias(spark, data_dir), expected)


def test_ball_pair_tests(spark, data_dir, draws):
    n, results = len(draws), []
    for pair, count in count_cooccurrences(draws, 2).items():
        z = (20 * count - 7 * n) / math.sqrt(91 * n)
        results.append((*pair, count, 0.35 * n, z, normal_tail(z)))
    results.sort(key=lambda row: row[-1])
    adjusted_p_values = accumulate(
        (min(1.0, (300 - i) * row[-1]) for i, row in enumerate(results)), max
    )
    expected = [(*row, p) for row, p in zip(results, adjusted_p_values)]
    assert_rows(queries.ball_pair_tests(spark, data_dir), expected)


def test_quintet_outliers(spark, data_dir, draws):
    n, results = len(draws), []
    for quintet, count in count_cooccurrences(draws, 5).items():
        z = (230 * count - 13 * n) / math.sqrt(2821 * n)
        results.append((*quintet, count, z, normal_tail(z)))
    results.sort(key=lambda row: -row[-1])
    q_values = accumulate(
        (53130 * row[-1] / (53130 - i) for i, row in enumerate(results)), min
    )
    expected = [(*row, q, q < 0.05) for row, q in zip(results, q_values)]
    assert_rows(queries.quintet_outliers(spark, data_dir), expected)


def compute_streak_rows(ball_lists):
    n = len(ball_lists)
    for ball in BALLS:
        streaks = [
            (hit, len(list(run))) for hit, run in groupby(ball in b for b in ball_lists)
        ]
        hit_lengths = [length for hit, length in streaks if hit]
        mean = 2 * sum(hit_lengths) * (n - sum(hit_lengths)) / n
        p = None
        if mean > 1:
            p = normal_tail(
                (len(streaks) - mean - 1) / math.sqrt(mean * (mean - 1) / (n - 1))
            )
        counts = (
            sum(hit_lengths),
            n - sum(hit_lengths),
            len(streaks),
            max(hit_lengths, default=0),
        )
        yield ball, *counts, p, p and min(1.0, 25 * p)


def test_ball_streak_tests(spark, data_dir, draws):
    expected = list(compute_streak_rows([draw["balls"] for draw in draws]))
    assert_rows(queries.ball_streak_tests(spark, data_dir), expected)


def test_streaks_for_balls_always_or_never_drawn(spark):
    ball_lists = [FIRST_FIFTEEN, list(range(2, 17))]
    draws_df = create_df(
        spark, enumerate(map(pack, ball_lists)), "contest_nbr bigint, ball_set int"
    )
    assert_rows(sequences.streak_tests(draws_df), list(compute_streak_rows(ball_lists)))


def test_ball_history_across_many_segments(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sequences, "SEGMENT_DRAWS", 29)
    assert_matches_sql(queries.ball_history(spark, data_dir), "ball_history", data_dir)


def years_by_contest(data_dir):
    documents = run_plain_sql("bronze_draws", data_dir).to_pylist()
    return {
        d["contest_number"]: d["draw_date"].year for d in documents if d["draw_date"]
    }


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, draws):
    years = years_by_contest(data_dir)
    places = run_plain_sql("place_mentions", data_dir).to_pylist()
    estimates = queries.approx_distinct_by_year(spark, data_dir).collect()
    assert sorted(row.year_nbr for row in estimates) == sorted({0, *years.values()})
    for row in estimates:
        contests = {
            number for number, year in years.items() if row.year_nbr in (0, year)
        }
        distinct_ball_sets = {
            draw["bits"] for draw in draws if draw["contest_number"] in contests
        }
        distinct_places = {
            (place["city_nm"], place["state_cd"])
            for place in places
            if place["position"] and place["contest_number"] in contests
        }
        assert row.contest_qtty == len(contests)
        assert row.ball_set_estimate == pytest.approx(len(distinct_ball_sets), rel=0.05)
        assert row.place_estimate == pytest.approx(
            sum(None not in p for p in distinct_places), rel=0.05
        )


def test_least_squares_drops_collinear_terms(spark):
    terms = {"x": "id", "again": "0.1 * id + 7", "zero": "0", "odd": "id % 2"}
    model = fit_least_squares(spark.range(50), "2 + 3 * id - id % 2", terms)
    expected = {"intercept": 2, "x": 3, "again": None, "zero": None, "odd": -1}
    assert model.coefficients == pytest.approx(expected)
    assert (model.row_qtty, model.r_squared) == (50, pytest.approx(1))


def test_prediction_scores_at_chance_on_fair_draws(spark, sample_dir):
    draws_df = read_complete_draws(spark, sample_dir)
    n = draws_df.count()
    holdout_size = n - n * 8 // 10
    prediction = models.ball_prediction(draws_df)
    rows = prediction.rows.collect()
    assert (len(rows), sum(row.picked_flg for row in rows)) == (
        25 * holdout_size,
        15 * holdout_size,
    )
    assert np.mean([row.probability for row in rows]) == pytest.approx(0.6, abs=0.02)
    hits = sum(row.picked_flg and row.drawn_flg for row in rows)
    assert prediction.score == pytest.approx(hits / holdout_size)
    assert prediction.score == pytest.approx(9, abs=0.02 + 6 / math.sqrt(holdout_size))


def test_prediction_scores_above_chance_on_biased_draws(spark):
    biased_draws = [(n, pack([*range(11, 25), 1 + n % 10])) for n in range(100)]
    draws_df = create_df(spark, biased_draws, "contest_nbr bigint, ball_set int")
    assert models.ball_prediction(draws_df).score >= 14
