import warnings

import pytest

from drawhouse.operators import rules
from drawhouse.operators.check_result import CheckFailed, run_check
from drawhouse.plans.catalog import TABLES
from tests.building import create_df
from tests.comparing import assert_rows


def test_null_handling_per_rule_type(spark):
    rows = [
        (1, "a|b", "c"),
        (2, "a", "b|c"),
        (3, None, "c"),
        (3, None, "c"),
        (None, "a", None),
    ]
    tables = {
        "child": create_df(spark, rows, "id int, x string, y string"),
        "parent": create_df(spark, [(1,), (1,), (9,), (None,)], "id bigint"),
    }
    table_rules = [
        rules.unique("child", "x"),
        rules.unique("child", "x", "y"),
        rules.not_null("child", "x", ["id"]),
        rules.accepted_values("child", "y", ["c"]),
        rules.foreign_key("child", "id", "parent", "id"),
    ]
    assert_rows(
        rules.find_violations(tables, table_rules).drop("table_nm"),
        [
            ("x", "unique", "a", 2),
            ("x, y", "unique", "<null>|c", 2),
            ("x", "not_null", "3", 2),
            ("y", "accepted_values", "b|c", 1),
            ("id", "foreign_key", "2", 1),
            ("id", "foreign_key", "3", 2),
        ],
    )


def test_numeric_keys_preserve_precision_and_match_string_parent_keys(spark):
    max_bigint = 2**63 - 1
    rows = [
        (max_bigint, None),
        (max_bigint, None),
        (max_bigint - 1, None),
        (1, 23),
        (12, 3),
    ]
    tables = {
        "child": create_df(spark, rows, "a bigint, b int"),
        "parent": create_df(spark, [("23",), ("three",)], "code string"),
    }
    key_rules = [
        rules.unique("child", "a", "b"),
        rules.foreign_key("child", "b", "parent", "code"),
    ]
    assert_rows(
        rules.find_violations(tables, key_rules).drop("table_nm"),
        [("a, b", "unique", f"{max_bigint}|<null>", 2), ("b", "foreign_key", "3", 1)],
    )


def test_key_rules_prefilter_pairs_without_missing_violations(spark):
    valid_pairs = [(a, b) for a in range(1, 30) for b in range(a + 1, 31)]
    invalid_pairs = [
        (3, 30),
        (29, 30),
        (29, 30),
        (5, 99),
        (None, 4),
        (None, 4),
        (7, None),
    ]
    tables = {
        "similar_contests": create_df(
            spark, valid_pairs + invalid_pairs, "contest_a_nbr long, contest_b_nbr long"
        ),
        "dim_contest": spark.range(1, 31).toDF("contest_nbr"),
    }
    key_rules = TABLES["similar_contests"].key_rules()
    assert all(rule.screened for rule in key_rules)
    candidates_df = (
        rules.find_candidate_violations(tables, key_rules[0])
        .select("contest_a_nbr")
        .distinct()
    )
    assert_rows(candidates_df, [(3,), (29,), (None,)])
    assert_rows(
        rules.find_violations(tables, key_rules).select(
            "check_cd", "key_desc", "row_qtty"
        ),
        [
            ("unique", "3|30", 2),
            ("unique", "29|30", 3),
            ("unique", "<null>|4", 2),
            ("not_null", "<null>|4", 2),
            ("not_null", "7|<null>", 1),
            ("foreign_key", "99", 1),
        ],
    )


def test_value_rules_prefilter_to_pairs_with_invalid_values(spark):
    rows = [(1, 2, 13), (1, 3, 12), (2, 3, None)]
    pairs_df = create_df(
        spark, rows, "contest_a_nbr long, contest_b_nbr long, shared_ball_qtty int"
    )
    tables = {"similar_contests": pairs_df}
    spec = TABLES["similar_contests"]
    value_rules = [
        rule for rule in spec.value_rules() if rule.columns[0] in pairs_df.columns
    ]
    assert [
        r.screened and rules.find_candidate_violations(tables, r).count()
        for r in value_rules
    ] == [1, 1]
    assert_rows(
        rules.find_violations(tables, value_rules).select(
            "check_cd", "key_desc", "row_qtty"
        ),
        [("not_null", "2|3", 1), ("accepted_values", "12", 1)],
    )


def test_failed_check_warns_and_returns_rows(spark):
    results_df = create_df(spark, [(True,), (False,)], "passed_flg boolean")
    with pytest.warns(CheckFailed, match="demo: 1 failure"):
        assert run_check("demo", results_df).signal().count() == 2
    with warnings.catch_warnings():
        warnings.simplefilter("error", CheckFailed)
        run_check("demo", results_df.where("passed_flg")).signal()
        run_check("demo", spark.range(0)).signal()
        with pytest.raises(CheckFailed):
            run_check("demo", spark.range(1)).signal()
