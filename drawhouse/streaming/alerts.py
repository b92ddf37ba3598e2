"""Alerts for incoming draws that match a landed contest exactly or differ by one ball."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from drawhouse.game import DRAW_SIZE
from drawhouse.operators.ball_similarity import deduplicate_draws
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.lattice import explode_near_subsets
from drawhouse.operators.skew import salted_join, count_rows_per_key
from drawhouse.sources.documents import with_ball_set
from drawhouse.sources.saves import parse_typed_saves
from drawhouse.sources.scratch import broadcast_if_few, cached, materialize
from drawhouse.sources.store import KeyedTable
from drawhouse.streaming.job import StreamJob


def _two_earliest_expr(condition: str = "true") -> str:
    collected_expr = f"flatten(collect_list(earliest) FILTER (WHERE {condition}))"
    return f"slice(sort_array(array_distinct({collected_expr})), 1, 2)"


class SimilarDrawAlerts(StreamJob):
    """Emit one alert per save that matches a landed contest other than its own.

    Each landed draw is indexed once by its full ball set and its fifteen 14-ball subsets. Each
    incoming set then needs 16 lookups, regardless of how many contests match it.
    """

    def __init__(self, spark: SparkSession, folder: str, landed_draws: DataFrame):
        super().__init__(spark, folder)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", "save_id")
        self._landed = materialize(landed_draws.select("contest_nbr", "ball_set"))
        self._index = materialize(
            explode_near_subsets(deduplicate_draws(self._landed), "ball_set", 1).drop(
                "ball_set"
            )
        )

    def transform(self, saves: DataFrame) -> DataFrame:
        draws = with_ball_set(parse_typed_saves(saves, "balls")).where(
            "ball_set IS NOT NULL"
        )
        return draws.select("save_id", "contest_number", "ball_set")

    def write_batch(self, batch: DataFrame) -> None:
        join_keys = ["contest_number", "ball_set"]
        with cached(batch.distinct()) as saves, cached(
            count_rows_per_key(saves, *join_keys)
        ) as draws:
            matches = _exclude_self_matches(self._looked_up(draws))
            alerts = salted_join(
                saves, matches, join_keys, spread_by="save_id", counts=draws
            )
            self.alerts.patch(
                alerts.selectExpr("save_id", "* EXCEPT (save_id, ball_set)")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _looked_up(self, draws: DataFrame) -> DataFrame:
        """Join each distinct (contest, ball set) to its matches and the contest's landed `own_set`."""
        # Broadcast small batches so that the landed side is scanned but not shuffled.
        maybe_broadcast = partial(
            broadcast_if_few, row_qtty=draws.count() * (DRAW_SIZE + 1)
        )
        set_counts = count_rows_per_key(draws, "ball_set")
        contest_counts = count_rows_per_key(draws, "contest_number")
        matches = self._matches(
            maybe_broadcast(
                explode_near_subsets(set_counts.select("ball_set"), "ball_set", 1)
            )
        )
        matched = salted_join(
            draws, matches, ["ball_set"], spread_by="contest_number", counts=set_counts
        )

        landed = project(self._landed, contest_number="contest_nbr", own_set="ball_set")
        own_sets = landed.join(
            maybe_broadcast(contest_counts), "contest_number", "semi"
        )
        return salted_join(
            matched,
            own_sets,
            ["contest_number"],
            "left",
            spread_by="ball_set",
            counts=contest_counts,
        )

    def _matches(self, probes: DataFrame) -> DataFrame:
        # Force a sort-merge join: Catalyst ignores the subset fan-out and might broadcast the index.
        index_hits = probes.join(self._index.hint("merge"), "subset")
        # An exact match joins on the full set and all 15 subsets; a near match joins only once.
        return aggregate_by(
            index_hits,
            "ball_set",
            matches=f"sum(copy_qtty * if(subset = ball_set, 1 - {DRAW_SIZE}, 1))",
            earliest_equal=_two_earliest_expr("subset = ball_set"),
            earliest_near=_two_earliest_expr(),
        )


def _exclude_self_matches(matched: DataFrame) -> DataFrame:
    is_self_match = f"(bit_count(own_set & ball_set) >= {DRAW_SIZE - 1}) IS TRUE"
    exact_match, near_match = (
        f"get(array_remove({column}, contest_number), 0)"
        for column in ("earliest_equal", "earliest_near")
    )
    alerts = project(
        matched,
        "contest_number",
        "ball_set",
        match_qtty=f"matches - int({is_self_match})",
        best_match_nbr=f"coalesce({exact_match}, {near_match})",
        shared_ball_qtty=f"if({exact_match} IS NULL, {DRAW_SIZE - 1}, {DRAW_SIZE})",
    )
    return alerts.where("match_qtty > 0")
