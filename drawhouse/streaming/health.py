"""Download health metrics, computed with Spark's built-in stateful operators.

Both jobs deduplicate saves and aggregate by UTC day in the state store. In update mode, each
micro-batch contains the updated totals for only the days that changed.
"""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.dates import utc_day
from drawhouse.functions.literals import struct_of
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.sources.saves import IS_READABLE, classify_saves
from drawhouse.sources.scratch import cached
from drawhouse.sources.store import RANGE_BITS, KeyedTable, Table
from drawhouse.streaming.job import StreamJob

# A longer gap ends a burst. It is at least one day, so a day's saves always fall in one burst.
_BURST_PAUSE_MICROS = 24 * 3600 * 1_000_000


class DailyIntake(StreamJob):
    """Count total, unreadable and misnamed saves and distinct contests per day."""

    output_mode = "update"

    _COUNTS = {
        "save_qtty": "count_if(kind != 'contest')",
        "unreadable_qtty": "count_if(kind = 'unreadable')",
        "misnamed_qtty": "count_if(kind = 'misnamed')",
        "contest_qtty": "count_if(kind = 'contest')",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = Table(spark, f"{folder}/days")

    def transform(self, saves: DataFrame) -> DataFrame:
        # Streaming does not support count(DISTINCT), so each save emits a save event and a
        # contest event. Deduplicating the events once gives both distinct counts.
        kind_expr = f"""CASE WHEN NOT ({IS_READABLE}) THEN 'unreadable'
            WHEN file_name != concat(contest_number, '.json') THEN 'misnamed' ELSE 'sound' END"""
        save_event = struct_of({"kind": kind_expr, "id": "save_id"})
        contest_event = struct_of({"kind": "'contest'", "id": "contest_number"})
        events = classify_saves(saves).selectExpr(
            f"{utc_day('saved_at')} AS save_dt",
            f"inline(array({save_event}, {contest_event}))",
        )
        return aggregate_by(
            events.where("id IS NOT NULL").distinct(), "save_dt", **self._COUNTS
        )

    def write_batch(self, batch: DataFrame) -> None:
        # Daily counts never decrease, so the maximum is the latest value.
        combined = batch.unionByName(self.days.read()) if self.days.exists() else batch
        max_exprs = {name: f"max({name})" for name in self._COUNTS}
        self.days.replace(aggregate_by(combined, "save_dt", **max_exprs))

    def result(self) -> DataFrame:
        return self.days.read()


class RefetchBursts(StreamJob):
    """Detect bursts of two or more saves of a file, with at most a day between consecutive saves.

    Session windows would either drop late saves or re-emit all bursts in every batch. Instead,
    saves are aggregated per file and day, and the days are sessionized into bursts on read. A late
    save can therefore merge two bursts, and even the most fetched file has only one row per day.
    """

    output_mode = "update"

    # Maps 64 consecutive days to one key range.
    _DAY_KEY = f"shiftleft(bigint(unix_date(day)), {RANGE_BITS - 6})"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(spark, f"{folder}/file_days", "day_key")

    def transform(self, saves: DataFrame) -> DataFrame:
        return aggregate_by(
            saves.select("save_id", "file_name", "saved_at").dropDuplicates(
                ["save_id"]
            ),
            "file_name",
            f"{utc_day('saved_at')} AS day",
            first_at="min(saved_at)",
            last_at="max(saved_at)",
            saves="count(*)",
        )

    def write_batch(self, batch: DataFrame) -> None:
        with cached(project(batch, "*", day_key=self._DAY_KEY)) as updates:
            affected_ranges = self.days.ranges_of(updates)
            self.days.create(updates.schema)
            # Merge with min/max so that stale or duplicate rows have no effect.
            days = aggregate_by(
                updates.unionByName(self.days.read_ranges(affected_ranges)),
                "file_name",
                "day",
                "day_key",
                first_at="min(first_at)",
                last_at="max(last_at)",
                saves="max(saves)",
            )
            self.days.replace_ranges(affected_ranges, days)

    def result(self) -> DataFrame:
        days = self.days.read()
        window = "OVER (PARTITION BY file_name ORDER BY day)"
        gap_micros = f"unix_micros(first_at) - unix_micros(lag(last_at) {window})"
        flagged = project(
            days, "*", after_pause=f"{gap_micros} > {_BURST_PAUSE_MICROS}"
        )
        bursts = aggregate_by(
            project(flagged, "*", burst=f"count_if(after_pause) {window}"),
            "file_name",
            "burst",
            first_saved_at="min(first_at)",
            last_saved_at="max(last_at)",
            save_qtty="sum(saves)",
        )
        return bursts.where("save_qtty > 1").drop("burst")
