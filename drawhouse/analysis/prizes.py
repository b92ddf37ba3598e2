"""Prize analysis: observed vs. expected winners, payout shares, expected values and rollovers."""

from pyspark.sql import DataFrame

from drawhouse.analysis.sales import with_previous_contest
from drawhouse.functions.literals import literal_list
from drawhouse.functions.numbers import money_total
from drawhouse.game import PRIZE_TIERS, hit_probability
from drawhouse.operators.frames import evaluate_once, project, aggregate_by
from drawhouse.operators.ordering import find_consecutive_runs, order_by_key
from drawhouse.operators.periods import join_period, with_valid_to
from drawhouse.plans.bronze import DEDUPLICATED_TIERS, tier_expr

# The approximate rank error is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 2000


def _extract_paying_tiers(documents: DataFrame) -> DataFrame:
    tiers = documents.selectExpr("* EXCEPT (tiers)", f"inline({DEDUPLICATED_TIERS})")
    valid_tiers = tiers.where(
        f"prize_tier_number IN ({literal_list(PRIZE_TIERS)}) AND draw_date IS NOT NULL"
    )
    return project(
        valid_tiers, "*", year_nbr="year(draw_date)", prize_tier_nbr="prize_tier_number"
    )


def _get_settled_contests(documents: DataFrame) -> DataFrame:
    """Return contests with sales and complete data for all five tiers, adding `paid_amt`."""
    tiers_expr = (
        f"transform(array({literal_list(PRIZE_TIERS)}), hits -> {tier_expr('hits')})"
    )
    merge_expr = (
        "cast(sum + paying.winner_count * paying.prize_amount AS decimal(28,2))"
    )
    payout_expr = f"aggregate({tiers_expr}, cast(0 AS decimal(28,2)), (sum, paying) -> {merge_expr})"
    with_sales = documents.where("collected_amount > 0")
    return (
        evaluate_once(with_sales, paid_amt=payout_expr)
        .where("paid_amt IS NOT NULL")
        .drop("tiers")
    )


def compare_winners_with_odds(documents: DataFrame, bet_prices: DataFrame) -> DataFrame:
    """Compare winner counts per year and tier with those expected from the odds and bets sold."""
    with_prices = join_period(
        documents.where("collected_amount > 0"), "draw_date", bet_prices
    )
    probabilities = f"array({literal_list(map(hit_probability, PRIZE_TIERS))})"
    # Sum sales exactly per price before dividing, to avoid accumulating floating-point error.
    totals_by_price = aggregate_by(
        _extract_paying_tiers(with_prices).where("winner_count IS NOT NULL"),
        "year_nbr",
        "prize_tier_nbr",
        "bet_price",
        contests="count(*)",
        sales="sum(collected_amount)",
        winners="sum(winner_count)",
    )
    totals = aggregate_by(
        totals_by_price,
        "year_nbr",
        "prize_tier_nbr",
        contest_qtty="sum(contests)",
        bet_qtty="sum(double(sales) / double(bet_price))",
        winner_qtty="sum(winners)",
        probability=f"{probabilities}[prize_tier_nbr - {PRIZE_TIERS.start}]",
    )
    return project(
        totals,
        "*",
        expected_winner_qtty="bet_qtty * probability",
        observed_ratio="winner_qtty / (bet_qtty * probability)",
    )


def payout_share(documents: DataFrame) -> DataFrame:
    """Compute the percentage of sales paid out as prizes, per contest and cumulatively."""
    settled_contests = _get_settled_contests(documents).selectExpr(
        "contest_number AS contest_nbr", "collected_amount AS collected_amt", "paid_amt"
    )
    running_totals = order_by_key(settled_contests, "contest_nbr").with_preceding(
        sums={"collected_before": "collected_amt", "paid_before": "paid_amt"}
    )
    return project(
        running_totals,
        *settled_contests.columns,
        payout_pct="100 * double(paid_amt) / double(collected_amt)",
        cumulative_payout_pct="100 * double(paid_before + paid_amt) "
        "/ double(collected_before + collected_amt)",
    )


def expected_value(documents: DataFrame, bet_prices: DataFrame) -> DataFrame:
    """Compute the average return per bet for each price's validity period."""
    totals = aggregate_by(
        join_period(_get_settled_contests(documents), "draw_date", bet_prices),
        "valid_from",
        contests="count(*)",
        collected="sum(collected_amount)",
        paid="sum(paid_amt)",
    )
    return_per_bet = "double(bet_price) * double(paid) / double(collected)"
    return project(
        with_valid_to(bet_prices).join(totals, "valid_from", "left"),
        "valid_from",
        "valid_to",
        "bet_price",
        contest_qtty="coalesce(contests, 0)",
        collected_amt=money_total("collected"),
        paid_amt=money_total("paid"),
        expected_return=return_per_bet,
        expected_gain=f"{return_per_bet} - double(bet_price)",
    )


def rollover_streaks(documents: DataFrame) -> DataFrame:
    """Find each run of consecutive contests with no top-prize winner, and the win that ended it."""
    sorted_contests = order_by_key(documents, "contest_number")
    streaks = find_consecutive_runs(
        sorted_contests.where("is_accumulated"),
        peak_carried_amt="max(next_accumulated_amount)",
        collected_amt="cast(sum(collected_amount) AS decimal(28,2))",
    )
    wins = project(
        sorted_contests.rows.where("NOT is_accumulated"),
        last_nbr="try_subtract(contest_number, 1)",
        won_contest_nbr="contest_number",
        won_prize_amt="total_prize_tier_one_amount",
    )
    return streaks.join(wins, "last_nbr", "left").selectExpr(
        "first_nbr AS first_contest_nbr",
        "last_nbr AS last_contest_nbr",
        "run_qtty AS contest_qtty",
        "* EXCEPT (first_nbr, last_nbr, run_qtty)",
    )


def prize_quantiles(documents: DataFrame) -> DataFrame:
    """Compute the min, max and sketch-based percentiles of prizes won, per year and tier."""
    percentiles = (50, 90, 99)
    fractions = f"array({literal_list(percentile / 100 for percentile in percentiles)})"
    prize_stats = aggregate_by(
        _extract_paying_tiers(documents).where(
            "winner_count > 0 AND prize_amount IS NOT NULL"
        ),
        "year_nbr",
        "prize_tier_nbr",
        contest_qtty="count(*)",
        min_prize_amt="min(prize_amount)",
        max_prize_amt="max(prize_amount)",
        cents=f"percentile_approx(bigint(prize_amount * 100), {fractions}, {_QUANTILE_ACCURACY})",
    )
    # Clamp to the exact bounds: the sketch's doubles can round a 17-digit amount just past them.
    estimates = {
        f"p{percentile}_prize_amt": "cast(least(greatest("
        f"cents[{index}] * 0.01, min_prize_amt), max_prize_amt) AS decimal(18,2))"
        for index, percentile in enumerate(percentiles)
    }
    return project(
        prize_stats,
        "* EXCEPT (cents, max_prize_amt)",
        **estimates,
        max_prize_amt="max_prize_amt",
    )


def estimate_accuracy(documents: DataFrame) -> DataFrame:
    """Compare top prizes paid with the previous contest's estimates, aggregated by year.

    `documents` is scanned twice, so it should be cheap to read.
    """
    wins = project(
        documents.where("draw_date IS NOT NULL AND total_prize_tier_one_amount > 0"),
        "contest_number",
        year_nbr="year(draw_date)",
        paid="total_prize_tier_one_amount",
    )
    with_estimates = with_previous_contest(
        wins, documents, announced="next_estimated_prize"
    )
    return aggregate_by(
        with_estimates.where("announced > 0"),
        "year_nbr",
        contest_qtty="count(*)",
        overstated_qtty="count_if(announced > paid)",
        announced_amt=money_total("sum(announced)"),
        paid_amt=money_total("sum(paid)"),
        absolute_error_amt=money_total("sum(abs(announced - paid))"),
    )
