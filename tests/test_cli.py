"""End-to-end CLI tests of the operator workflow, from raw JSON files to a validated warehouse."""

import random

import pytest

from drawhouse.cli import main
from tests.building import make_document, save, write_table, write_tables
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces `{}` with `tmp_path` and returns (exit code, stdout)."""
    write_tables(
        tmp_path / "data",
        holiday_feed=[
            ("2021-05-01", "Dia B"),
            ("2021-01-01", "Dia A"),
            ("2022-01-01", "Dia C"),
        ],
        venue_aliases=[("GALPAO LUNRA", "GALPAO LUNAR")],
        draw_files=[save(n, n, n) for n in (1, 2, 4)],
    )

    def run_command(command, *extra_args):
        exit_code = main(
            [*(arg.format(tmp_path) for arg in command.split()), *extra_args], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_checks_pass_for_valid_files_and_fail_for_unknown_venue(spark, run, tmp_path):
    rng, raw_dir = random.Random(0), tmp_path / "raw"
    raw_dir.mkdir()
    for contest_number in range(1, 21):
        (raw_dir / f"{contest_number}.json").write_text(
            make_document(contest_number, rng.sample(range(1, 26), 15))
        )
    assert run("rebuild --warehouse {}/w --data {}/data --saves {}/raw --json")[0] == 0

    (raw_dir / "21.json").write_text(make_document(21, localSorteio="Tenda Nova"))
    run("load --warehouse {}/w --saves {}/raw --json")
    assert run("build --warehouse {}/w --data {}/data --select dim_location")[0] == 0
    exit_code, output = run("test --warehouse {}/w --data {}/data")
    assert exit_code == 1 and "accepted_values" in output and "reaches_star" in output

    run(
        "sql --warehouse {}/w --output {}/answer",
        "SELECT count(*) AS n FROM cube_contest",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [(20,)])


def test_ingestion_commands(run, tmp_path):
    path_args = "--warehouse {}/w --saves {}/data/draw_files.parquet"
    assert run("init --warehouse {}/w") == (0, "")
    assert run(f"sync {path_args} --skip-load") == (0, "2 new contest(s), 1 to 2\n")
    assert "missing" in run(f"backfill {path_args} --start 2 --end 3")[1]
    assert run(f"load {path_args}") == (0, "3 contest(s) landed, 0 file(s) rejected\n")

    write_table(tmp_path / "arriving" / "1.parquet", "draw_files", [save(9, 77, 9)])
    assert "77.json" in run("stream landing --warehouse {}/w --saves {}/arriving")[1]
    assert len(run("unused --table {}/w/landing/raw")[1].splitlines()) == 1

    run("export --saves {}/data/draw_files.parquet --to {}/latest --latest")
    assert [file.name for file in (tmp_path / "latest").iterdir()] == ["4.json"]


def test_holiday_file_is_overwritten_and_sorted(run, tmp_path):
    for year in (2022, 2021):
        assert (
            run("holidays --data {}/data --to {}/holidays --last-year", str(year))[0]
            == 0
        )
    (file,) = (tmp_path / "holidays").glob("*.csv")
    assert file.name == "holidays.csv"
    assert (
        file.read_text()
        == "holiday_date,holiday_name\n2021-01-01,DIA A\n2021-05-01,DIA B\n"
    )


def test_check_query_sets_exit_code(run, awkward_dir):
    assert "check_unique_keys" in run("list")[1]
    assert run("query check_unique_keys --data {}/data")[0] == 0
    assert run("query check_unique_keys --data", awkward_dir)[0] == 1


def test_missing_input_exit_code_differs_from_failed_check(run, tmp_path):
    assert run("build --warehouse {}/w --data {}/data")[0] == 2
    assert run("query ball_gap --data {}/nowhere")[0] == 2
    assert not (tmp_path / "w").exists()
