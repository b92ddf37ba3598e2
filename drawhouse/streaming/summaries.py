"""Incremental contest summaries in which a correction retracts the contest's previous values.

Streaming aggregations do not support retractions, so each contest's latest values are stored in a
narrow table, with partial aggregates per segment of contest numbers. Each batch rewrites only the
affected key ranges, recomputes their partial aggregates, and combines all partials.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.ball_sets import ALL_BALLS_ARRAY, holds
from drawhouse.functions.dates import month_id
from drawhouse.functions.numbers import money_total, percentage
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.latest import get_latest_per_key
from drawhouse.sources.documents import with_ball_set
from drawhouse.sources.saves import SAVE_ORDER, parse_typed_saves
from drawhouse.sources.scratch import cached
from drawhouse.sources.store import RANGE_BITS, KeyedTable, Table
from drawhouse.streaming.job import StreamJob

_SAVE_COLUMNS = ("contest_number", *SAVE_ORDER)

# A segment is keyed by its lowest contest number, so its partials share its contests' key range.
_SEGMENT_EXPR = f"shiftleft(shiftright(contest_number, {RANGE_BITS}), {RANGE_BITS})"


class ContestSummary(StreamJob):
    """Base summary job. `transform` returns the contest, time, id and values of each readable save."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.contests = KeyedTable(spark, f"{folder}/contests", "contest_number")
        self.parts = KeyedTable(spark, f"{folder}/parts", "segment")
        self.summary = Table(spark, f"{folder}/summary")

    @abstractmethod
    def summarize_segments(self, contests: DataFrame) -> DataFrame:
        """Compute partial aggregates by `segment` from the current rows of entire segments."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Combine all partial aggregates into the final summary."""

    def write_batch(self, batch: DataFrame) -> None:
        with cached(
            get_latest_per_key(batch, ["contest_number"], SAVE_ORDER)
        ) as updates:
            affected_ranges = self.contests.ranges_of(updates)
            self.contests.upsert(updates, newer=SAVE_ORDER)
        current = project(
            self.contests.read_ranges(affected_ranges), "*", segment=_SEGMENT_EXPR
        )
        self.parts.replace_ranges(affected_ranges, self.summarize_segments(current))
        self.summary.replace(self.combine(self.parts.read()))

    def result(self) -> DataFrame:
        return self.summary.read()


class BallCounts(ContestSummary):
    """Track each ball's hits, share and current gap across contests whose latest draw is complete."""

    def transform(self, saves: DataFrame) -> DataFrame:
        draws = with_ball_set(parse_typed_saves(saves, "balls"))
        return draws.select(*_SAVE_COLUMNS, "ball_set")

    def summarize_segments(self, contests: DataFrame) -> DataFrame:
        later_draws_expr = (
            "row_number() OVER (PARTITION BY segment ORDER BY contest_number DESC) - 1"
        )
        draws = project(
            contests.where("ball_set IS NOT NULL"), "*", later_draws=later_draws_expr
        )
        hit_filter = f"FILTER (WHERE {holds('ball_set', 'ball_nbr')})"
        return aggregate_by(
            draws.selectExpr("*", f"explode({ALL_BALLS_ARRAY}) AS ball_nbr"),
            "segment",
            "ball_nbr",
            hits=f"count(*) {hit_filter}",
            last_hit=f"max(contest_number) {hit_filter}",
            closing_misses=f"coalesce(min(later_draws) {hit_filter}, count(*))",
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        last_hit_segment = (
            "max(if(hits > 0, segment, NULL)) OVER (PARTITION BY ball_nbr)"
        )
        totals = aggregate_by(
            project(partials, "*", last_hit_in=last_hit_segment),
            "ball_nbr",
            hits="sum(hits)",
            last_contest_nbr="max(last_hit)",
            current_gap_qtty="sum(closing_misses) FILTER (WHERE segment >= last_hit_in)",
        )
        balls = self.spark.sql(f"SELECT explode({ALL_BALLS_ARRAY}) AS ball_nbr")
        ball_counts = project(
            balls.join(totals, "ball_nbr", "left"), "*", all_hits="sum(hits) OVER ()"
        )
        return ball_counts.selectExpr(
            "ball_nbr",
            "coalesce(hits, 0) AS hit_qtty",
            f"{percentage('coalesce(hits, 0)', 'all_hits')} AS total_pct",
            "last_contest_nbr",
            "current_gap_qtty",
        )


class MonthlySales(ContestSummary):
    """Track contests, rollovers and sales by draw month, using each contest's latest draw date."""

    def transform(self, saves: DataFrame) -> DataFrame:
        fields = ("draw_date", "is_accumulated", "collected_amount")
        return parse_typed_saves(saves, *fields).select(*_SAVE_COLUMNS, *fields)

    def summarize_segments(self, contests: DataFrame) -> DataFrame:
        return aggregate_by(
            contests.where("draw_date IS NOT NULL"),
            "segment",
            f"{month_id('draw_date')} AS year_month_nbr",
            contest_qtty="count(*)",
            rollover_qtty="count_if(is_accumulated)",
            collected_amt="sum(collected_amount)",
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return aggregate_by(
            partials,
            "year_month_nbr",
            contest_qtty="sum(contest_qtty)",
            rollover_qtty="sum(rollover_qtty)",
            collected_amt=money_total("sum(collected_amt)"),
        )
