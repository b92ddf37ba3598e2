"""The landing table (one raw JSON document per contest) and its load, sync and backfill jobs.

Each job commits once, at the end. An interrupted job therefore leaves the table unchanged and only
needs to be rerun.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drawhouse.operators.frames import create_literal_df, project
from drawhouse.operators.ordering import (
    find_consecutive_runs,
    find_missing_runs,
    order_by_key,
)
from drawhouse.plans.catalog import LANDING
from drawhouse.sources.documents import parse_typed_fields
from drawhouse.sources.draw_folder import write_draw_folder
from drawhouse.sources.saves import (
    classify_saves,
    get_current_files,
    get_latest_readable,
    filter_readable,
    find_superseded_file_names,
    unreadable,
    deduplicate_files,
    with_payload,
)
from drawhouse.sources.scratch import cached, materialize_for_join, materialize
from drawhouse.sources.store import KeyedTable, Table, Version

log = logging.getLogger(__name__)

_SCHEMA = (
    "contest_number bigint, payload string, fetched_at timestamp, "
    "file_name string, save_id bigint, saved_at timestamp"
)


@dataclass(frozen=True)
class SyncedRange:
    """The result of a sync: a range of consecutive contest `numbers` and their saves."""

    saves: DataFrame
    numbers: range

    def __str__(self) -> str:
        if not self.numbers:
            return "no new contests"
        return f"{len(self.numbers)} new contest(s), {self.numbers[0]} to {self.numbers[-1]}"


def to_landing_rows(saves: DataFrame) -> DataFrame:
    """Convert readable saves to landing table rows, adding the load timestamp."""
    return with_payload(saves).selectExpr(
        "contest_number",
        "payload",
        "current_timestamp() AS fetched_at",
        "file_name",
        "save_id",
        "saved_at",
    )


def get_documents_to_load(saves: DataFrame) -> DataFrame:
    """Return the `contest_number` and `payload` of each document `Landing.load` would ingest."""
    return with_payload(deduplicate_files(get_current_files(saves))).select(
        "contest_number", "payload"
    )


class Landing:
    """Manages a folder's landing `table`, latest `rejected` files and `last_sync` summary."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/raw", "contest_number")
        self.rejected = Table(spark, f"{folder}/rejected_files")
        self.last_sync = Table(spark, f"{folder}/last_sync")

    def create(self) -> None:
        """Create the table if it does not exist."""
        schema = LANDING.documented(StructType.fromDDL(_SCHEMA))
        self.table.create(schema, description=LANDING.description)

    def adopt(self, landed: DataFrame) -> None:
        """Upsert rows from an external landing table, preserving their load timestamps."""
        self.create()
        null_lineage_columns = {
            "file_name": "string(NULL)",
            "save_id": "bigint(NULL)",
            "saved_at": "timestamp(NULL)",
        }
        rows = project(
            landed, "contest_number", "payload", "fetched_at", **null_lineage_columns
        )
        self.table.upsert(rows)

    def documents(self) -> DataFrame:
        """Read the current version of the table."""
        return self.table.read()

    def high_water_mark(self) -> int:
        """Return the highest landed contest number, or 0 if there is none."""
        if not self.table.exists():
            return 0
        return (
            self.table.read().selectExpr("coalesce(max(contest_number), 0)").first()[0]
        )

    def load(self, saves: DataFrame, keep_existing: bool = True) -> None:
        """Upsert the contests from the download folder.

        If `keep_existing` is false, overwrite the table with the folder's contests instead.
        """
        self.create()
        with cached(get_current_files(saves)) as files:
            self.rejected.replace(unreadable(files))
            superseded = materialize_for_join(find_superseded_file_names(files))
            documents = to_landing_rows(
                filter_readable(files).join(superseded, "file_name", "anti")
            )
            if keep_existing:
                self.table.upsert(documents)
            else:
                self.table.replace(documents, LANDING.documented(documents.schema))

    def changed_documents(
        self, old_version: Version, new_version: Version
    ) -> DataFrame:
        """Return the `contest_number` and new `payload` of rows that changed between two versions.

        Only the rewritten key ranges are read. Deleted contests get an empty document.
        """
        before, after = self.table.changes(old_version, new_version)
        old_hashes = project(before, "contest_number", known="md5(payload)")
        joined = after.join(old_hashes, "contest_number", "full")
        changed = joined.where("md5(payload) IS DISTINCT FROM known")
        return project(changed, "contest_number", payload="coalesce(payload, '{}')")

    def sync(
        self, saves: DataFrame, load: bool = True, export_to: str | None = None
    ) -> SyncedRange:
        """Ingest consecutive contests above the high-water mark, stopping at the first gap.

        If `export_to` is set, they are first written as files to that folder.
        """
        high_water_mark = self.high_water_mark()
        candidates = classify_saves(saves).where(f"contest_number > {high_water_mark}")
        new_saves = materialize(get_latest_readable(candidates))

        # The range ends at the lowest number with no successor, which may be the high-water mark.
        contest_numbers = new_saves.select("contest_number").union(
            self.spark.sql(f"SELECT bigint({high_water_mark})")
        )
        predecessors = project(new_saves, contest_number="contest_number - 1")
        run_ends = contest_numbers.join(predecessors, "contest_number", "anti")
        last_contest = run_ends.selectExpr("min(contest_number)").first()[0]

        synced = SyncedRange(
            new_saves.where(f"contest_number <= {last_contest}"),
            range(high_water_mark + 1, last_contest + 1),
        )
        if export_to:
            write_draw_folder(synced.saves, export_to)
        if load and synced.numbers:
            self.create()
            self.table.upsert(to_landing_rows(synced.saves))
        summary = [(high_water_mark, len(synced.numbers), load)]
        column_types = {
            "high_water_nbr": "bigint",
            "contest_qtty": "bigint",
            "loaded_flg": "boolean",
        }
        self.last_sync.replace(create_literal_df(self.spark, summary, **column_types))
        log.info("sync: %s", synced)
        return synced

    def backfill(self, saves: DataFrame, start: int, end: int) -> DataFrame:
        """Backfill missing contests from `start` to `end` inclusive, leaving existing rows intact.

        Returns the ranges of contest numbers that were 'filled' and those still 'missing'.
        """
        self.create()
        in_range = f"contest_number >= {start} AND contest_number <= {end}"
        existing_keys = self.table.read().select("contest_number").where(in_range)
        candidates = classify_saves(saves).where(in_range)
        new_rows = materialize(
            to_landing_rows(
                get_latest_readable(candidates).join(
                    existing_keys, "contest_number", "anti"
                )
            )
        )
        self.table.upsert(new_rows)

        sales = parse_typed_fields(
            new_rows.select("contest_number", "payload"), "collected_amount"
        )
        filled_runs = find_consecutive_runs(
            order_by_key(sales, "contest_number"),
            status="'filled'",
            collected_amt="cast(sum(collected_amount) AS decimal(28,2))",
        )
        gaps = find_missing_runs(self.table.read(), "contest_number", start, end)
        missing_runs = project(gaps, "*", status="'missing'", collected_amt="NULL")
        runs = filled_runs.unionByName(missing_runs)
        return runs.selectExpr(
            "first_nbr",
            "last_nbr",
            "status",
            "run_qtty AS contest_qtty",
            "collected_amt",
        )
