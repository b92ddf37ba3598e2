"""Draw fairness report combining seven statistical tests."""

from pyspark.sql import DataFrame

from drawhouse.analysis import fairness, sequences
from drawhouse.functions.literals import literal
from drawhouse.functions.tails import bonferroni, chi_square_tail_dynamic
from drawhouse.operators.frames import evaluate_once, project, aggregate_by, union_all
from drawhouse.sources.scratch import materialize_with_metrics

SIGNIFICANCE_LEVEL = 0.05

# Each bin needs an expected count of at least five. The tolerance absorbs floating-point error.
_MIN_EXPECTED_COUNT = "(5 - 1e-9)"
_BALL_DEGREES_OF_FREEDOM = 24


def fairness_report(draws: DataFrame) -> DataFrame:
    """Return each test's p-value, Bonferroni-adjusted for the number of non-null p-values.

    `draws` must hold complete draws with `balls` and `draw_date`. Empty input yields no rows.
    """
    draws, metrics = materialize_with_metrics(draws, draw_qtty="count(*)")
    overall = fairness.chi_square_by_year(draws).where("year_nbr = 0")
    results_by_test = {
        "fairness_chi_square": project(
            overall, "*", freedom_qtty=str(_BALL_DEGREES_OF_FREEDOM)
        ),
        "ball_pair_tests": _min_adjusted_p_value(fairness.pair_tests(draws)),
        "ball_streak_tests": _min_adjusted_p_value(sequences.streak_tests(draws)),
        "draw_sum_distribution": goodness_of_fit(
            fairness.sum_distribution(draws), "ball_sum"
        ),
        "even_odd_split": goodness_of_fit(fairness.even_odd_split(draws), "even_qtty"),
        "consecutive_number_runs": goodness_of_fit(
            fairness.consecutive_run_distribution(draws), "run_qtty"
        ),
        "repeats_from_previous_draw": goodness_of_fit(
            sequences.repeats_from_previous(draws), "repeated_qtty"
        ),
    }
    test_results = union_all(
        df.selectExpr(
            f"{literal(name)} AS test_nm", "chi_square", "freedom_qtty", "p_value"
        )
        for name, df in results_by_test.items()
    )
    with_test_count = project(
        test_results, "*", test_qtty="int(count(p_value) OVER ())"
    )
    adjusted_p = bonferroni("p_value", "test_qtty")
    report = project(
        with_test_count,
        "*",
        adjusted_p_value=adjusted_p,
        significant_flg=f"{adjusted_p} < {SIGNIFICANCE_LEVEL}D",
    )
    return report.where(literal(metrics["draw_qtty"] > 0))


def goodness_of_fit(distribution: DataFrame, outcome_col: str) -> DataFrame:
    """Run Pearson's chi-square test of `draw_qtty` against `expected_qtty`.

    Adjacent outcomes (at most 151 in this game) are pooled in ascending order into bins with an
    expected count of at least five. Any remainder is merged into the last bin. The results are
    null if there are fewer than two bins.
    """
    cell_expr = (
        f"struct({outcome_col}, double(draw_qtty) AS seen, expected_qtty AS due)"
    )
    cells = aggregate_by(distribution, cells=f"sort_array(collect_list({cell_expr}))")

    def merge_into_first_bin(bins: str, counts: str) -> str:
        sums = (
            f"{bins}[0].{name} + {counts}.{name} AS {name}" for name in ("seen", "due")
        )
        return (
            f"concat(array(struct({', '.join(sums)})), slice({bins}, 2, size({bins})))"
        )

    # New bins are prepended, so the bin being filled is always at index 0.
    is_underfilled = f"get(pooled, 0).due < {_MIN_EXPECTED_COUNT}"
    pooled_expr = f"""aggregate(cells, cast(array() AS array<struct<seen: double, due: double>>),
        (pooled, cell) -> if({is_underfilled}, {merge_into_first_bin("pooled", "cell")},
                             concat(array(struct(cell.seen, cell.due)), pooled)))"""
    merge_remainder_expr = merge_into_first_bin(
        "slice(pooled, 2, size(pooled))", "pooled[0]"
    )
    binned = evaluate_once(
        evaluate_once(cells, pooled=pooled_expr),
        classes=f"if({is_underfilled} AND size(pooled) > 1, {merge_remainder_expr}, pooled)",
    )
    statistic = (
        "aggregate(classes, 0D, (total, c) -> total + pow(c.seen - c.due, 2) / c.due)"
    )
    test_stats = evaluate_once(
        binned,
        chi_square=f"if(size(classes) > 1, {statistic}, NULL)",
        freedom_qtty="if(size(classes) > 1, size(classes) - 1, NULL)",
    )
    p_value = chi_square_tail_dynamic("chi_square", "freedom_qtty")
    return project(test_stats, "chi_square", "freedom_qtty", p_value=p_value)


def _min_adjusted_p_value(test_results: DataFrame) -> DataFrame:
    min_p_value = aggregate_by(test_results, p_value="min(adjusted_p_value)")
    return project(
        min_p_value, "p_value", chi_square="double(NULL)", freedom_qtty="int(NULL)"
    )
