"""Streaming upserts of saves into the landing table."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.plans.landing import Landing, to_landing_rows
from drawhouse.sources.saves import (
    SAVE_ORDER,
    classify_saves,
    get_latest_readable,
    unreadable,
)
from drawhouse.sources.scratch import cached
from drawhouse.sources.store import KeyedTable
from drawhouse.streaming.job import StreamJob


class LandingStream(StreamJob):
    """Upsert each contest's latest readable save. An older save never overwrites a newer one.

    `folder` can be a warehouse's landing folder. Unreadable saves are quarantined with a reason.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.landing = Landing(spark, folder)
        self.unreadable = KeyedTable(spark, f"{folder}/unreadable_saves", "save_id")

    def transform(self, saves: DataFrame) -> DataFrame:
        return classify_saves(saves)

    def write_batch(self, batch: DataFrame) -> None:
        self.landing.create()
        with cached(batch):
            self.unreadable.patch(unreadable(batch).distinct())
            self.landing.table.patch(
                to_landing_rows(get_latest_readable(batch)), newer=SAVE_ORDER
            )

    def result(self) -> DataFrame:
        return self.landing.table.read()
