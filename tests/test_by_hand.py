"""Tests against hand-computed values and types, independent of any reference implementation."""

import hashlib
import math
from datetime import date
from decimal import Decimal

import pytest

from drawhouse.analysis import queries as studies
from drawhouse.analysis.report import goodness_of_fit
from drawhouse.functions.tails import chi_square_tail_dynamic
from drawhouse.plans import queries
from tests.building import create_df, landed, write_tables
from tests.comparing import assert_rows


def hash_key(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("three"),
        landed_draws=[
            landed(12, range(1, 16), dataApuracao="2/3/2021"),
            landed(15, range(11, 26), dataApuracao="28/02/2023"),
            landed(19, range(16, 1, -1), dataApuracao="29/02/2024"),
        ],
    )


def assert_row(df, condition: str, **expected: tuple) -> None:
    """Assert that exactly one row matches and that each named column has the expected (type, value)."""
    (row,), dtypes = df.where(condition).collect(), dict(df.dtypes)
    assert {name: (dtypes[name], row[name]) for name in expected} == expected


def test_dimensions(spark, data_dir):
    assert_row(
        queries.dim_date(spark, data_dir),
        "dim_date_id = 20210302",
        date_dt=("date", date(2021, 3, 2)),
        year_nbr=("int", 2021),
        holiday_flg=("boolean", False),
    )
    assert_row(
        queries.dim_contest(spark, data_dir),
        "contest_nbr = 12",
        next_draw_dim_date_id=("int", 20210304),
        dim_location_id=("bigint", hash_key("GALPAO LUNAR|VILA UNICA|ZZ")),
        independence_day_flg=("boolean", False),
    )


def test_facts(spark, data_dir):
    assert_row(
        queries.fact_ball_draws(spark, data_dir),
        "dim_contest_id = 12 AND dim_draw_position_id = 3",
        fact_ball_draw_id=("bigint", hash_key("12|3")),
        dim_ball_id=("int", 3),
    )
    assert_row(
        queries.fact_prize_tiers(spark, data_dir),
        "dim_contest_id = 19 AND dim_prize_tier_id = 14",
        fact_prize_tier_id=("bigint", hash_key("19|14")),
        prize_amt=("decimal(18,2)", Decimal("10.50")),
    )


def test_one_year_lookback_from_leap_day_starts_on_february_28(spark, data_dir):
    frequency_df = queries.ball_frequency(spark, data_dir).where("ball_nbr IN (1, 25)")
    result = frequency_df.selectExpr(
        "ball_nbr", "double(last_1_year_pct)", "double(total_pct)"
    )
    assert_rows(result, [(1, 0.0, 2.2222), (25, 3.3333, 2.2222)])


def test_gaps_count_contests_not_contest_number_differences(spark, data_dir):
    gaps_df = queries.ball_gap(spark, data_dir).where("ball_nbr <= 2")
    result = gaps_df.select(
        "ball_nbr", "last_contest_nbr", "current_gap_qtty", "max_gap_qtty"
    )
    assert_rows(result, [(1, 12, 2, None), (2, 19, 0, 1)])


def test_chi_square_tail_matches_published_five_percent_critical_values(spark):
    critical_values = [
        (3.841459, 1),
        (5.991465, 2),
        (7.814728, 3),
        (37.652484, 25),
        (124.342113, 100),
    ]
    input_df = create_df(
        spark, [*critical_values, (0.0, 3), (1e6, 7), (None, None)], "x double, df int"
    )
    p_values = [
        p for (p,) in input_df.selectExpr(chi_square_tail_dynamic("x", "df")).collect()
    ]
    assert p_values == pytest.approx([0.05] * 5 + [1, 0, None], abs=1e-7)


def test_pools_low_expected_counts_and_merges_remainder_into_last_bin(spark):
    cells = [(1, 2, 1.0), (2, 5, 4.0), (3, 10, 10.0), (4, 3, 6.0), (5, 3, 2.0)]
    distribution = create_df(
        spark, cells[::-1], "outcome int, draw_qtty long, expected_qtty double"
    )
    statistic = 2**2 / 5 + 2**2 / 8
    result = goodness_of_fit(distribution, "outcome")
    assert_rows(result, [(statistic, 2, math.exp(-statistic / 2))])
    assert_rows(
        goodness_of_fit(distribution.where("outcome > 3"), "outcome"), [(None,) * 3]
    )


def test_fairness_report_applies_bonferroni_correction_over_non_null_p_values(
    spark, data_dir
):
    report = {
        row.test_nm: row for row in studies.fairness_report(spark, data_dir).collect()
    }
    tested_rows = [row for row in report.values() if row.p_value is not None]
    assert len(report) == 7 and report["fairness_chi_square"].freedom_qtty == 24
    assert report["even_odd_split"][1:] == (
        None,
        None,
        None,
        len(tested_rows),
        None,
        None,
    )
    assert all(
        row.adjusted_p_value == min(1, row.p_value * len(tested_rows))
        for row in tested_rows
    )
