"""Tests for execution plan properties that matter at scale but are not visible in small results."""

import random
from itertools import combinations

import pytest
from pyspark import TaskContext

from drawhouse.operators import ball_similarity, rules
from drawhouse.operators.ball_similarity import similar_pairs
from drawhouse.operators.basket_similarity import (
    find_large_basket_candidates,
    find_similar_baskets,
)
from drawhouse.operators.skew import salted_join
from drawhouse.plans import queries
from drawhouse.plans.catalog import TABLES
from drawhouse.session import temporary_settings
from drawhouse.sources import scratch
from drawhouse.sources.draw_folder import write_draw_folder
from drawhouse.sources.saves import get_current_files, find_superseded_file_names
from drawhouse.sources.tables import read_saves
from tests.building import FIRST_FIFTEEN, create_df, pack
from tests.comparing import assert_rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_contest_summary,
        queries.fact_ball_draws,
        queries.fact_prize_tiers,
        queries.fact_winning_municipalities,
    ],
)
def test_fact_query_parses_once_with_pruned_schema_and_no_shuffle(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert plan.count("StructField(dataApuracao") == 1
    assert "observacao" not in plan and "fetched_at" not in plan
    assert "hashpartitioning" not in plan


def test_skewed_file_name_is_deduplicated_before_shuffle(spark, awkward_dir, plan_of):
    _, pre_shuffle_plan = plan_of(
        get_current_files(read_saves(spark, awkward_dir))
    ).split("Exchange")
    assert (
        "WindowGroupLimit" in pre_shuffle_plan and "from_json" not in pre_shuffle_plan
    )


def test_pairs_of_frequent_draw_are_distributed_across_tasks(spark):
    duplicate_draws_df = spark.range(1000).selectExpr(
        f"{pack(FIRST_FIFTEEN)} AS ball_set", "struct(id) member"
    )
    pairs_df = similar_pairs(duplicate_draws_df, 13).selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [row["count"] for row in pairs_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 1000 * 999 // 2
    assert max(rows_per_task) < 0.6 * sum(rows_per_task)


def test_similar_pairs_shuffles_only_input_draws(unaided, plan_of, monkeypatch):
    monkeypatch.setattr(ball_similarity, "BLOCK_SUBSETS", 105 * 50)
    rng = random.Random(0)
    ball_sets = {
        n**7 - 99: pack(rng.sample(range(1, 19), rng.randint(12, 15)))
        for n in range(400)
    }
    draws_df = create_df(unaided, ball_sets.items(), "id bigint, ball_set int")
    pairs_df = similar_pairs(
        draws_df.selectExpr("*", "struct(id) AS member"), 13, settled="id % 3 = 0"
    )
    assert plan_of(pairs_df).count("Exchange") == 1
    expected = [
        (a, b, ball_sets[a] & ball_sets[b])
        for a, b in combinations(ball_sets, 2)
        if (ball_sets[a] & ball_sets[b]).bit_count() >= 13 and (a % 3 or b % 3)
    ]
    assert_rows(pairs_df.select("a.id", "b.id", "shared"), expected)
    assert max(count_rows_per_task(pairs_df)) < 0.15 * len(expected)


def test_null_check_on_locations_array_does_not_read_city_names(spark, plan_of):
    locations_col = "contest_a_tier_15_winning_locations"
    location_arrays = [
        None,
        [],
        [None],
        [("NATAL", None)],
        [(None, 2), ("BELEM", 1)],
        None,
    ]
    schema = (
        "contest_a_nbr long, contest_b_nbr long, "
        f"{locations_col} array<struct<city_nm: string, winner_qtty: int>>"
    )
    pairs_df = scratch.stage(
        create_df(
            spark,
            [(n, 9, locations) for n, locations in enumerate(location_arrays)],
            schema,
        )
    )
    value_rules = [
        rule
        for rule in TABLES["similar_contests"].value_rules()
        if locations_col in rule.columns
    ]
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        violations_df = rules.find_violations(
            {"similar_contests": pairs_df}, value_rules
        )
        plan = plan_of(violations_df)
    assert "winner_qtty" in plan and "city_nm" not in plan
    assert_rows(
        violations_df.select("column_nm", "key_desc"),
        [(locations_col, "0|9"), (locations_col, "5|9")],
    )


def test_join_side_is_broadcast_only_within_row_threshold(spark, plan_of, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    for row_count, strategy in [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]:
        right_df = scratch.materialize_for_join(session.range(row_count))
        assert strategy in plan_of(session.range(99).join(right_df, "id"))


@pytest.fixture
def unaided(spark):
    """Yield the session with AQE and auto-broadcast disabled so Spark cannot mitigate join skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with temporary_settings(spark, settings):
        yield spark


def count_rows_per_task(df) -> list[int]:
    partition_ids_df = df.selectExpr("spark_partition_id() AS task")
    return [row["count"] for row in partition_ids_df.groupBy("task").count().collect()]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_across_tasks(unaided, how):
    skewed_df = unaided.range(20_000).selectExpr("nullif(id % 2 * id, 1) AS key", "id")
    lookup_df = unaided.range(9000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert_rows(
        joined_df,
        [tuple(row) for row in skewed_df.join(lookup_df, "key", how).collect()],
    )
    rows_per_task = count_rows_per_task(joined_df)
    assert max(rows_per_task) < 0.25 * sum(rows_per_task)


def test_two_skewed_items_produce_no_false_large_basket_candidates(unaided):
    baskets = {n: {-1, -2, *range(n * 100, n * 100 + 100)} for n in range(12)}
    baskets |= {
        n: {-1, -2} if n % 2 else {-1 - n % 4 // 2, n * 1000} for n in range(100, 6100)
    }
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    basket_items_df = create_df(unaided, rows, "basket long, item long")
    candidates_df, _ = find_large_basket_candidates(
        basket_items_df.selectExpr("*", "basket < 12 AS is_large"), 2
    )
    rows_per_task = count_rows_per_task(candidates_df)
    assert sum(rows_per_task) == 66 + 12 * 3000 and max(rows_per_task) < 0.4 * sum(
        rows_per_task
    )

    known_baskets = [basket for basket in baskets if basket < 140]
    shared_items = {
        (a, b): sorted(baskets[a] & baskets[b])
        for a, b in combinations(known_baskets, 2)
    }
    expected = [
        (*pair, items) for pair, items in shared_items.items() if len(items) > 1
    ]
    assert_rows(
        find_similar_baskets(
            basket_items_df, 2, known=unaided.range(140).toDF("basket")
        ),
        expected,
    )


@pytest.mark.parametrize("query", [queries.cube_contest, queries.dim_contest])
def test_first_draw_date_does_not_reparse_payload(spark, awkward_dir, plan_of, query):
    assert "payload" not in plan_of(query(spark, awkward_dir))


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it yields all batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retry_does_not_duplicate_metrics_or_output(spark, tmp_path):
    saves_df = fail_first_task_attempt(
        spark.range(20).selectExpr("id AS contest_number", "'{}' AS body")
    )
    materialized_df, metrics = scratch.materialize_with_metrics(
        saves_df, row_qtty="count(*)"
    )
    assert materialized_df.count() == metrics["row_qtty"] == 20
    assert (
        write_draw_folder(saves_df, str(tmp_path))
        == len(list(tmp_path.glob("*.json")))
        == 20
    )


def test_finds_superseded_files_without_reading_body_column(spark, plan_of):
    files_df = create_df(
        spark,
        [
            ("a.json", 1, None, "x"),
            ("b.json", 1, None, "y"),
            ("c.json", None, "empty_file", ""),
        ],
        "file_name string, contest_number bigint, reason_cd string, body string",
    )
    superseded_df = find_superseded_file_names(scratch.stage(files_df))
    assert "body" not in plan_of(superseded_df)
    assert_rows(superseded_df, [("a.json",)])
