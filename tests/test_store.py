from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from drawhouse.sources.scratch import get_scratch_root
from drawhouse.sources.store import MAX_PATCHES, RANGE_BITS, CsvTable, KeyedTable, Table
from tests.building import create_df
from tests.comparing import assert_rows

DISTANT_RANGE_START = 5 << RANGE_BITS


def rows(spark, *values):
    return create_df(spark, values, "id bigint, version int")


def test_every_version_uses_zstd_compression(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (1, 2):
        table.replace(rows(spark, (1, version)).coalesce(1))
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, (1, 1)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('stopped'), 2) AS v"
            )
        )
    assert_rows(table.read(), [(1, 1)])


def test_replace_preserves_reader_snapshot_and_old_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, 1)), purpose="first")
    snapshot_df = table.read()
    table.replace(rows(spark))
    assert_rows(table.read(), [])
    assert_rows(snapshot_df, [(1, 1)])
    assert table.version().notes == {"purpose": "first"}
    assert [Path(folder).name for folder in table.unused_folders()] == table.version(
        1
    ).folders


def test_version_numbers_are_sequential(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 10):
        table.replace(rows(spark, (1, version)))
        assert table.version().number == version


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    values = list(
        enumerate(['a, "b"', " padded ", "two\nlines", "", None, "back\\slash", "pão"])
    )
    table = CsvTable(spark, str(tmp_path))
    table.replace(create_df(spark, values, "id int, name string"))
    assert_rows(table.read(), values)


def test_upsert_rewrites_only_affected_key_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(
        rows(
            spark,
            (-1, 1),
            (1, 1),
            (DISTANT_RANGE_START, 1),
            (DISTANT_RANGE_START + 1, 1),
        )
    )
    table.upsert(rows(spark, (DISTANT_RANGE_START, 2), (DISTANT_RANGE_START + 2, 2)))
    assert_rows(
        table.read(),
        [
            (-1, 1),
            (1, 1),
            (DISTANT_RANGE_START, 2),
            (DISTANT_RANGE_START + 1, 1),
            (DISTANT_RANGE_START + 2, 2),
        ],
    )

    before_df, after_df = table.changes(table.version(1), table.version(2))
    assert_rows(before_df, [(DISTANT_RANGE_START, 1), (DISTANT_RANGE_START + 1, 1)])
    assert_rows(
        after_df,
        [
            (DISTANT_RANGE_START, 2),
            (DISTANT_RANGE_START + 1, 1),
            (DISTANT_RANGE_START + 2, 2),
        ],
    )


def test_upsert_with_version_column_keeps_latest_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(rows(spark, (1, 5), (2, 5), (3, None)))
    table.upsert(rows(spark, (1, 4), (2, 6), (3, 1)), newer=["version"])
    assert_rows(table.read(), [(1, 5), (2, 6), (3, 1)])


def test_patch_writes_only_changed_rows_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.patch(
        rows(spark, (1, 5), (2, 5), (DISTANT_RANGE_START, 5)), newer=["version"]
    )
    for step in range(1, MAX_PATCHES + 2):
        table.patch(rows(spark, (1, 5 + step), (2, 4)), newer=["version"])
        assert_rows(table.read(), [(1, 5 + step), (2, 5), (DISTANT_RANGE_START, 5)])
        written_df = spark.read.parquet(str(tmp_path / table.version().folders[-1]))
        assert written_df.count() == (1 if step <= MAX_PATCHES else 2)
    assert len(table.version().folders) == 2
    before_df, after_df = table.changes(table.version(2), table.version(3))
    assert_rows(before_df, [(1, 6), (2, 5)])
    assert_rows(after_df, [(1, 7), (2, 5)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
