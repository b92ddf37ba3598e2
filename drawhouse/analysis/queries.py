"""Analysis queries, each taking a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.analysis import (
    combinations,
    fairness,
    models,
    orders,
    overlaps,
    picks,
    prizes,
    report,
    sales,
    sequences,
    winners,
)
from drawhouse.operators.ball_similarity import count_neighbours
from drawhouse.operators.frames import create_literal_df
from drawhouse.plans.contests import DATE_AND_LOCATION_FIELDS, SPECIAL_DRAW_FIELDS
from drawhouse.plans.dictionaries import read_holidays
from drawhouse.plans.gold import MIN_SHARED_BALLS
from drawhouse.sources.documents import read_complete_draws, read_documents
from drawhouse.sources.scratch import materialize, new_scratch_folder
from drawhouse.sources.store import Table
from drawhouse.sources.tables import read_table


def fairness_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the 25 balls are drawn uniformly, overall and per year."""
    return fairness.chi_square_by_year(
        read_complete_draws(spark, data_dir, "balls", "draw_date")
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven fairness tests with a Bonferroni correction for multiple comparisons."""
    return report.fairness_report(
        read_complete_draws(spark, data_dir, "balls", "draw_date")
    )


def ball_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ball for bias towards any position in the draw."""
    return fairness.position_bias(read_complete_draws(spark, data_dir, "balls"))


def ball_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each pair of balls co-occurs more or less often than expected."""
    return fairness.pair_tests(read_complete_draws(spark, data_dir))


def quintet_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequency outliers among the 53,130 five-ball combinations."""
    return fairness.quintet_outliers(read_complete_draws(spark, data_dir))


def draw_sum_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sums of the drawn balls with their exact distribution."""
    return fairness.sum_distribution(read_complete_draws(spark, data_dir, "balls"))


def even_odd_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the even/odd split of the drawn balls with its exact distribution."""
    return fairness.even_odd_split(read_complete_draws(spark, data_dir, "balls"))


def consecutive_number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the runs of consecutive numbers per draw with their exact distribution."""
    return fairness.consecutive_run_distribution(read_complete_draws(spark, data_dir))


def ball_streak_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ball's hit and miss streaks are consistent with independent draws."""
    return sequences.streak_tests(read_complete_draws(spark, data_dir))


def repeats_from_previous_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected counts of balls repeated from the previous draw."""
    return sequences.repeats_from_previous(read_complete_draws(spark, data_dir))


def ball_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's running frequency and current gap after every contest."""
    return sequences.ball_history(read_complete_draws(spark, data_dir))


def ball_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gaps between ball appearances with those expected under independence."""
    return sequences.gap_distribution(read_complete_draws(spark, data_dir))


def top_quintets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most drawn five-ball combinations and their next-year results."""
    return combinations.top_quintets_per_year(
        read_complete_draws(spark, data_dir, "draw_date")
    )


def frequent_ball_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent ball sets of any size with a minimum support of 3 percent."""
    return combinations.frequent_sets(read_complete_draws(spark, data_dir))


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected contest pair counts by number of shared balls."""
    return overlaps.count_pairs_by_overlap(read_complete_draws(spark, data_dir)).drop(
        "all_pair_qtty"
    )


def approx_similar_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the similarity mart at each threshold without building it."""
    return overlaps.similarity_mart_sizes(read_complete_draws(spark, data_dir))


def similar_contest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's number of similar contests and its nearest neighbour."""
    return count_neighbours(read_complete_draws(spark, data_dir), MIN_SHARED_BALLS)


def repeated_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of 15 balls that were drawn more than once."""
    return overlaps.repeated_draws(read_complete_draws(spark, data_dir, "draw_date"))


def repeated_draw_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repeated draws with one row per contest, for groups too large for one array."""
    return overlaps.repeated_draw_members(
        read_complete_draws(spark, data_dir, "draw_date")
    )


def similar_contest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contests into connected components of near-identical draws."""
    return overlaps.cluster_similar_draws(read_complete_draws(spark, data_dir))


def contests_with_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and latest of the draws containing all balls of each user pick."""
    draws = read_complete_draws(spark, data_dir, "draw_date")
    return picks.contests_with_balls(draws, read_table(spark, data_dir, "ball_picks"))


def pick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cost and winnings of betting each 15-ball pick in every contest."""
    return picks.pick_returns(
        read_complete_draws(spark, data_dir, "draw_date", "tiers"),
        read_table(spark, data_dir, "ball_picks"),
        read_table(spark, data_dir, "bet_prices"),
    )


def tier_odds_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winners per tier and year with the count expected from the odds and bets sold."""
    documents = read_documents(
        spark, data_dir, "draw_date", "collected_amount", "tiers"
    )
    return prizes.compare_winners_with_odds(
        documents, read_table(spark, data_dir, "bet_prices")
    )


def payout_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sales paid out as prizes, per contest and cumulatively."""
    return prizes.payout_share(
        read_documents(spark, data_dir, "collected_amount", "tiers")
    )


def bet_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average return per bet in each price period."""
    documents = read_documents(
        spark, data_dir, "draw_date", "collected_amount", "tiers"
    )
    return prizes.expected_value(documents, read_table(spark, data_dir, "bet_prices"))


def rollover_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of contests without a top-prize winner and the win that ended it."""
    amount_fields = (
        "collected_amount",
        "next_accumulated_amount",
        "total_prize_tier_one_amount",
    )
    return prizes.rollover_streaks(
        read_documents(spark, data_dir, "is_accumulated", *amount_fields)
    )


def prize_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the announced top-prize estimates with the actual payouts, per year."""
    fields = ("draw_date", "next_estimated_prize", "total_prize_tier_one_amount")
    return prizes.estimate_accuracy(
        materialize(read_documents(spark, data_dir, *fields))
    )


def approx_prize_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate prize quantiles per year and tier."""
    return prizes.prize_quantiles(read_documents(spark, data_dir, "draw_date", "tiers"))


def sales_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by weekday, holiday and special draw, with all subtotals."""
    fields = (*DATE_AND_LOCATION_FIELDS, *SPECIAL_DRAW_FIELDS, "collected_amount")
    documents = read_documents(spark, data_dir, *fields)
    return sales.by_calendar(documents, read_holidays(spark, data_dir))


def sales_by_carried_prize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales uplift by the prize carried over from the previous contest."""
    fields = ("draw_date", "collected_amount", "next_accumulated_amount")
    return sales.by_carried_prize(materialize(read_documents(spark, data_dir, *fields)))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales with trailing 12-month totals and year-over-year growth."""
    return sales.monthly_trend(
        read_documents(spark, data_dir, "draw_date", "collected_amount")
    )


def winners_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-prize winners by city, by state and overall."""
    return winners.by_place(
        read_documents(spark, data_dir, *DATE_AND_LOCATION_FIELDS, "municipalities")
    )


def top_winning_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten cities by top-prize winnings."""
    documents = read_documents(
        spark, data_dir, *DATE_AND_LOCATION_FIELDS, "municipalities", "tiers"
    )
    return winners.top_cities(documents)


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ball sets and winning locations, per year and overall."""
    documents = read_documents(spark, data_dir, "draw_date", "balls", "municipalities")
    return winners.distinct_by_year(documents)


def _sales_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_documents(spark, data_dir, *models.SALES_FIELDS)
    return models.sales_observations(documents, read_holidays(spark, data_dir))


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on the carried-over prize, year, holidays, special draws and weekdays."""
    return models.sales_regression(_sales_observations(spark, data_dir))


def _persist_and_attach_score(
    spark: SparkSession, measure: str, scored: models.ScoredPredictions
) -> DataFrame:
    """Write the score to a table and attach it as metadata to the predictions' last column."""
    score_table = Table(spark, new_scratch_folder(spark, measure))
    score_table.replace(
        create_literal_df(spark, [(scored.score,)], **{measure: "double"})
    )
    metadata = {measure: scored.score, "report": score_table.path}
    return scored.rows.withMetadata(scored.rows.columns[-1], metadata)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast contest sales from 2021 onwards with a model trained on earlier years."""
    prices = read_table(spark, data_dir, "bet_prices")
    forecast = models.sales_forecast(_sales_observations(spark, data_dir), prices)
    return _persist_and_attach_score(spark, "mean_absolute_log_error", forecast)


def ball_prediction_at_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 20 percent of draws; the model should do no better than chance."""
    prediction = models.ball_prediction(read_complete_draws(spark, data_dir))
    return _persist_and_attach_score(spark, "hits_per_draw", prediction)


def _read_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("orders", "lineitem", "part")
    ]


def order_brand_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency mart for orders: each brand's share over recent windows."""
    return orders.brand_frequency(*_read_order_tables(spark, data_dir))


def order_part_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap mart for orders: the number of orders between each part's appearances."""
    return orders.part_gaps(*_read_order_tables(spark, data_dir))


def order_brand_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combination mart for orders: the order count for each brand triple."""
    return orders.brand_combinations(*_read_order_tables(spark, data_dir), size=3)


def similar_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similarity mart for orders: all pairs that share at least two parts."""
    lineitem = read_table(spark, data_dir, "lineitem")
    return orders.similar_orders(
        read_table(spark, data_dir, "orders"), lineitem, min_shared=2
    )
