"""Backtest user picks against complete historical draws without a pick-to-draw join."""

from pyspark.sql import DataFrame

from drawhouse.functions.ball_sets import ALL_BALLS_MASK, is_ball, to_ball_set
from drawhouse.functions.counting import inversion_weight
from drawhouse.functions.literals import literal_list
from drawhouse.functions.numbers import money_total
from drawhouse.game import DRAW_SIZE, PRIZE_TIERS
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.lattice import explode_near_subsets, with_superset_aggregates
from drawhouse.operators.periods import join_period
from drawhouse.plans.bronze import tier_expr
from drawhouse.sources.scratch import materialize, materialize_with_metrics

# Prizes are summed as cents in two 64-bit parts, so that the sums stay exact beyond 64 bits.
_CENTS_SPLIT = 100_000_000


def _encode_picks(picks: DataFrame) -> DataFrame:
    """Return `pick_id` and the `pick` bitmask, which is null for empty or invalid ball lists."""
    is_valid = f"size(picked) > 0 AND forall(picked, number -> {is_ball('number')})"
    return project(
        picks, "pick_id", pick=f"if({is_valid}, {to_ball_set('picked')}, NULL)"
    )


def contests_with_balls(draws: DataFrame, picks: DataFrame) -> DataFrame:
    """Count the draws containing all balls of each pick, and find the first and last match."""
    set_stats = aggregate_by(
        draws,
        "ball_set",
        found="count(*)",
        first="min(contest_nbr)",
        last="max(contest_nbr)",
        last_draw_dt="max_by(draw_date, contest_nbr)",
    )
    ball_sets = materialize(set_stats)
    totals = with_superset_aggregates(
        ball_sets,
        project(_encode_picks(picks), "*", subset=f"coalesce(pick, {ALL_BALLS_MASK})"),
        {"found": "sum", "first": "min", "last": "max"},
    )
    pick_stats = project(
        totals,
        "pick_id",
        ball_qtty="bit_count(pick)",
        contest_qtty="if(pick IS NULL, NULL, found)",
        first_contest_nbr="if(found > 0, first, NULL)",
        last_contest_nbr="if(found > 0, last, NULL)",
    )
    draw_dates = project(ball_sets, "last_draw_dt", last_contest_nbr="last")
    return pick_stats.join(draw_dates, "last_contest_nbr", "left").select(
        *pick_stats.columns, "last_draw_dt"
    )


def pick_returns(
    draws: DataFrame, picks: DataFrame, bet_prices: DataFrame
) -> DataFrame:
    """Compute each 15-ball pick's cost and winnings if bet in every contest with a known price.

    Draw counts and prizes are aggregated for each of a pick's 1,941 subsets of 11 or more balls.
    Inclusion-exclusion then gives the totals for exactly 11 to 15 hits.
    """
    prize_cents = {
        f"cents_{k}": f"nvl(bigint({tier_expr(k)}.prize_amount * 100), 0)"
        for k in PRIZE_TIERS
    }
    priced_draws, metrics = materialize_with_metrics(
        project(
            join_period(draws, "draw_date", bet_prices),
            "ball_set",
            "bet_price",
            **prize_cents,
        ),
        contest_qtty="count(*)",
        spent_amt="string(coalesce(sum(bet_price), 0))",
    )
    measures = {"found": "1L"}
    for k in PRIZE_TIERS:
        measures[f"high_{k}"] = f"cents_{k} DIV {_CENTS_SPLIT}"
        measures[f"low_{k}"] = f"cents_{k} % {_CENTS_SPLIT}"
    bets = repartition_for_compute(
        _encode_picks(picks).where(f"bit_count(pick) = {DRAW_SIZE}"), "pick_id"
    )
    totals = with_superset_aggregates(
        project(priced_draws, "ball_set", **measures),
        explode_near_subsets(bets, "pick", DRAW_SIZE - PRIZE_TIERS.start).drop("pick"),
        dict.fromkeys(measures, "sum"),
    )

    def sum_for_exact_hits(hits: int, measure: str) -> str:
        weights = literal_list(
            inversion_weight(size, hits) for size in range(DRAW_SIZE + 1)
        )
        return f"sum(array({weights})[bit_count(subset)] * {measure})"

    won_cents = " + ".join(
        sum_for_exact_hits(
            k, f"(cast(high_{k} AS decimal(19,0)) * {_CENTS_SPLIT} + low_{k})"
        )
        for k in PRIZE_TIERS
    )
    return aggregate_by(
        totals,
        "pick_id",
        contest_qtty=f"bigint({metrics['contest_qtty']})",
        spent_amt=money_total(metrics["spent_amt"]),
        **{f"hits_{k}_qtty": sum_for_exact_hits(k, "found") for k in PRIZE_TIERS},
        won_amt=money_total(f"({won_cents}) / 100"),
    )
