import json

import pytest

from drawhouse.plans import queries
from drawhouse.plans.landing import Landing
from tests.building import timestamp_at_hour, landed, save, table
from tests.comparing import collect_rows, assert_rows
from tests.stopping import stopped_before_commit_of


@pytest.fixture
def landing(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.adopt(table(spark, "landed_draws", [landed(1), landed(5)]))
    return landing


def get_save_ids_by_contest(landing):
    return dict(collect_rows(landing.table.read().select("contest_number", "save_id")))


def test_load_recovers_from_interruption_and_is_idempotent(spark, landing):
    saves_df = table(
        spark,
        "draw_files",
        [
            save(1, 9, 0, name="9.json"),
            save(2, 9, 1, name="10.json"),
            save(3, 5, 0),
            save(4, 1, 0),
            # Synthetic case: a truncated download that overwrote the valid file.
            (5, "1.json", timestamp_at_hour(1), '{"numero": 1, "acumul'),
        ],
    )
    with stopped_before_commit_of("raw"):
        landing.load(saves_df)
    assert get_save_ids_by_contest(landing) == {1: None, 5: None}

    for _ in range(2):
        landing.load(saves_df)
        assert get_save_ids_by_contest(landing) == {1: None, 5: 3, 9: 1}
    assert_rows(
        landing.rejected.read().select("save_id", "reason_cd"),
        [(5, "not_a_json_object")],
    )
    assert landing.table.read().schema["payload"].metadata["comment"]


def test_sync_stops_at_first_gap_and_is_idempotent(spark, landing, tmp_path):
    saves_df = table(spark, "draw_files", [save(n, n, 0) for n in (3, 5, 6, 7, 9)])
    export_dir = tmp_path / "exported"
    assert landing.sync(
        saves_df, load=False, export_to=str(export_dir)
    ).numbers == range(6, 8)
    assert sorted(file.name for file in export_dir.iterdir()) == ["6.json", "7.json"]
    assert get_save_ids_by_contest(landing) == {1: None, 5: None}

    assert str(landing.sync(saves_df)) == "2 new contest(s), 6 to 7"
    assert str(landing.sync(saves_df)) == "no new contests"
    assert get_save_ids_by_contest(landing) == {1: None, 5: None, 6: 6, 7: 7}


def test_backfill_loads_only_missing_contests(spark, landing):
    saves_df = table(spark, "draw_files", [save(n, n, 0) for n in (2, 3, 5, 7, 9)])
    missing = [(4, 4, "missing", 1), (6, 6, "missing", 1), (8, 8, "missing", 1)]
    filled = [(3, 3, "filled", 1), (7, 7, "filled", 1)]
    assert_rows(
        landing.backfill(saves_df, 3, 8).drop("collected_amt"), missing + filled
    )
    assert_rows(landing.backfill(saves_df, 3, 8).drop("collected_amt"), missing)
    assert get_save_ids_by_contest(landing) == {1: None, 3: 3, 5: None, 7: 7}
