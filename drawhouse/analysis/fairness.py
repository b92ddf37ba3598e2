"""Draw fairness tests that compare observed and expected counts.

All functions take complete draws. Every possible outcome gets a row, observed or not, and every
p-value comes with a multiple-testing correction. Window functions in this module run over those
outcomes, whose cardinality is bounded by the game rules or the calendar.
"""

from collections import Counter
from fractions import Fraction
from math import comb

from pyspark.sql import DataFrame

from drawhouse.functions.ball_sets import ALL_BALLS_ARRAY, ball_set_to_array
from drawhouse.functions.tails import bonferroni, chi_square_tail, two_sided_normal_tail
from drawhouse.game import (
    BALL_COUNT,
    BALLS,
    DRAW_SIZE,
    POSSIBLE_DRAWS,
    QUINTET_SIZE,
    hit_probability,
)
from drawhouse.operators.frames import create_literal_df, project, aggregate_by
from drawhouse.operators.lattice import count_subsets
from drawhouse.operators.multiple_testing import adjust_benjamini_hochberg, adjust_holm
from drawhouse.plans.gold import with_quintet_columns

_UNDRAWN_COUNT = BALL_COUNT - DRAW_SIZE


def compare_with_expected(
    observed: DataFrame,
    outcome_col: str,
    probabilities: dict[int, float],
    **measures: str,
) -> DataFrame:
    """Return `draw_qtty`, `probability` and `expected_qtty` per possible `outcome_col` value."""
    outcomes = create_literal_df(
        observed.sparkSession,
        probabilities.items(),
        **{outcome_col: "int"},
        probability="double",
    )
    observed_counts = aggregate_by(observed, outcome_col, draws="count(*)", **measures)
    outcome_counts = outcomes.join(observed_counts, outcome_col, "left")
    return project(
        outcome_counts,
        outcome_col,
        draw_qtty="coalesce(draws, 0)",
        probability="probability",
        expected_qtty="probability * sum(coalesce(draws, 0)) OVER ()",
        **{name: name for name in measures},
    )


def _binomial_test(
    counts: DataFrame, observed_col: str, probability: Fraction
) -> DataFrame:
    """Run a two-sided binomial z-test against `probability`, dropping rows with no `trials`."""
    numerator = probability.numerator
    denominator = probability.denominator
    scaled_stddev = f"sqrt({numerator * (denominator - numerator)} * trials)"
    z_scores = project(
        counts.where("trials > 0"),
        "* EXCEPT (trials)",
        expected_qtty=f"{numerator} * trials / {denominator}",
        z_score=f"({denominator} * {observed_col} - {numerator} * trials) / {scaled_stddev}",
    )
    return project(z_scores, "*", p_value=two_sided_normal_tail("z_score"))


def chi_square_by_year(draws: DataFrame) -> DataFrame:
    """Test ball frequencies for uniformity, per year and overall (reported as year 0)."""
    balls = draws.selectExpr("year(draw_date) AS drawn_in", "explode(balls) AS ball")
    yearly_hits = aggregate_by(balls, "drawn_in", "ball", hits="count(*)")
    periods = yearly_hits.selectExpr(
        "*", "explode(array_compact(array(0, drawn_in))) AS year_nbr"
    )
    period_hits = aggregate_by(
        periods, "year_nbr", "ball", hits="cast(sum(hits) AS decimal(16,0))"
    )

    # Pearson's statistic, expanded so that it is exact and needs no row for an undrawn ball. The
    # scale factor corrects for sampling without replacement, which reduces the variance.
    pearson = f"double({BALL_COUNT} * sum(hits * hits) - sum(hits) * sum(hits)) / double(sum(hits))"
    statistics = aggregate_by(
        period_hits,
        "year_nbr",
        draw_qtty=f"sum(hits) DIV {DRAW_SIZE}",
        chi_square=f"{pearson} * {BALL_COUNT - 1} / {_UNDRAWN_COUNT}",
    )
    test_results = project(
        statistics,
        "*",
        p_value=chi_square_tail("chi_square", BALL_COUNT - 1),
        test_qtty="int(count(*) OVER ())",
    )
    return project(
        test_results, "*", adjusted_p_value=bonferroni("p_value", "test_qtty")
    )


def position_bias(draws: DataFrame) -> DataFrame:
    """Test each ball for bias at each draw position."""
    observed = draws.selectExpr("posexplode(balls) AS (index, ball_nbr)", "1 AS seen")
    outcomes = draws.sparkSession.range(DRAW_SIZE, numPartitions=1).selectExpr(
        "int(id) AS index", f"explode({ALL_BALLS_ARRAY}) AS ball_nbr", "0 AS seen"
    )
    counts = aggregate_by(
        observed.union(outcomes),
        "index + 1 AS draw_position_nbr",
        "ball_nbr",
        draw_qtty="sum(seen)",
    )
    trials = "sum(draw_qtty) OVER (PARTITION BY draw_position_nbr)"
    with_trials = project(counts, "*", trials=trials)
    test_results = _binomial_test(with_trials, "draw_qtty", Fraction(1, BALL_COUNT))
    return project(
        test_results,
        "*",
        adjusted_p_value=bonferroni("p_value", BALL_COUNT * DRAW_SIZE),
    )


def _cooccurrence_tests(draws: DataFrame, size: int) -> DataFrame:
    counts = count_subsets(project(draws, "ball_set", weight="1L"), size)
    subsets_per_draw = comb(DRAW_SIZE, size)
    with_trials = project(
        counts, "*", trials=f"sum(together_qtty) OVER () DIV {subsets_per_draw}"
    )
    return _binomial_test(
        with_trials, "together_qtty", Fraction(subsets_per_draw, comb(BALL_COUNT, size))
    )


def pair_tests(draws: DataFrame) -> DataFrame:
    """Test whether each pair of balls co-occurs more or less often than expected."""
    test_results = adjust_holm(
        _cooccurrence_tests(draws, 2), comb(BALL_COUNT, 2), "adjusted_p_value"
    )
    pair = ball_set_to_array("subset")
    return test_results.selectExpr(
        f"{pair}[0] AS ball_a_nbr", f"{pair}[1] AS ball_b_nbr", "* EXCEPT (subset)"
    )


def quintet_outliers(draws: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Flag five-ball combinations that deviate significantly from their expected count."""
    test_results = _cooccurrence_tests(draws, QUINTET_SIZE).drop("expected_qtty")
    adjusted = adjust_benjamini_hochberg(
        test_results, comb(BALL_COUNT, QUINTET_SIZE), "q_value"
    )
    flagged = project(adjusted, "*", outlier_flg=f"q_value < {false_discovery_rate}")
    return with_quintet_columns(flagged)


def _count_draws_by_sum() -> Counter:
    """Count all possible draws by ball sum, using dynamic programming over the balls."""
    by_size = [Counter({0: 1}), *(Counter() for _ in range(DRAW_SIZE))]
    for ball in BALLS:
        for size in range(DRAW_SIZE, 0, -1):
            by_size[size].update(
                {total + ball: count for total, count in by_size[size - 1].items()}
            )
    return by_size[DRAW_SIZE]


def sum_distribution(draws: DataFrame) -> DataFrame:
    """Compare the observed ball sums with their exact distribution."""
    probabilities = {
        total: count / POSSIBLE_DRAWS for total, count in _count_draws_by_sum().items()
    }
    sums = project(draws, ball_sum="aggregate(balls, 0, (sum, ball) -> sum + ball)")
    return project(
        compare_with_expected(sums, "ball_sum", probabilities),
        "ball_sum",
        "draw_qtty",
        combination_qtty=f"bigint(round(probability * {POSSIBLE_DRAWS}))",
        expected_qtty="expected_qtty",
        cumulative_draw_qtty="sum(draw_qtty) OVER (ORDER BY ball_sum)",
    )


def even_odd_split(draws: DataFrame) -> DataFrame:
    """Compare the observed even/odd split with its hypergeometric distribution."""
    even_ball_count = BALL_COUNT // 2
    probabilities = {
        even_count: hit_probability(even_count, marked=even_ball_count)
        for even_count in range(even_ball_count - _UNDRAWN_COUNT, even_ball_count + 1)
    }
    even_counts = project(draws, even_qtty="size(filter(balls, ball -> ball % 2 = 0))")
    return compare_with_expected(even_counts, "even_qtty", probabilities).selectExpr(
        "even_qtty", f"{DRAW_SIZE} - even_qtty AS odd_qtty", "* EXCEPT (even_qtty)"
    )


def consecutive_run_distribution(draws: DataFrame) -> DataFrame:
    """Compare the count of consecutive-number runs per draw with its exact distribution."""
    # Split the drawn balls into r runs, then place those in r of the gaps around undrawn balls.
    probabilities = {
        runs: comb(DRAW_SIZE - 1, runs - 1)
        * comb(_UNDRAWN_COUNT + 1, runs)
        / POSSIBLE_DRAWS
        for runs in range(1, _UNDRAWN_COUNT + 2)
    }
    run_stats = project(
        draws,
        run_qtty="bit_count(ball_set & ~shiftleft(ball_set, 1))",
        longest_run="length(array_max(split(bin(ball_set), '0')))",
    )
    measures = {
        "longest_run_avg": "avg(longest_run)",
        "longest_run_max": "max(longest_run)",
    }
    return compare_with_expected(run_stats, "run_qtty", probabilities, **measures).drop(
        "probability"
    )
