"""Sequence analysis of complete draws in contest order: streaks, repeats and per-ball history.

Missing contest numbers and incomplete draws are skipped and take up no position in the sequence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from drawhouse.analysis.fairness import compare_with_expected
from drawhouse.functions.ball_sets import ALL_BALLS_ARRAY, ball_set_to_array, holds
from drawhouse.functions.literals import literal
from drawhouse.functions.tails import bonferroni, two_sided_normal_tail
from drawhouse.game import BALL_COUNT, DRAW_SIZE, OVERLAPS, hit_probability
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.gaps import explode_appearances, summarize_gaps
from drawhouse.operators.ordering import order_by_key

RECENT_DRAWS = 25

# Ball history windows are partitioned into segments of this many consecutive draws.
SEGMENT_DRAWS = 4096


def add_draw_sequence(draws: DataFrame) -> tuple[DataFrame, int]:
    """Return the draws with a 1-based sequence number `contest_seq`, and the draw count."""
    ordered = order_by_key(draws.select("contest_nbr", "ball_set"), "contest_nbr")
    return ordered.numbered("contest_seq"), ordered.row_qtty


def _explode_balls(draws: DataFrame) -> DataFrame:
    balls = draws.selectExpr("*", f"explode({ALL_BALLS_ARRAY}) AS ball_nbr")
    return project(balls, "*", drawn_flg=holds("ball_set", "ball_nbr"))


def repeats_from_previous(draws: DataFrame) -> DataFrame:
    """Compare ball repeats from the previous draw with those expected under independence."""
    paired = order_by_key(draws, "contest_nbr").with_previous("ball_set")
    repeats = project(
        paired.where("previous IS NOT NULL"),
        repeated_qtty="bit_count(ball_set & previous.ball_set)",
    )
    probabilities = {overlap: hit_probability(overlap) for overlap in OVERLAPS}
    return compare_with_expected(repeats, "repeated_qtty", probabilities).drop(
        "probability"
    )


def streak_tests(draws: DataFrame) -> DataFrame:
    """Apply the Wald-Wolfowitz runs test to each ball's hits and misses.

    Hit streaks are derived from the gaps between a ball's misses, plus any leading and trailing hits.
    """
    numbered_draws, n = add_draw_sequence(draws)
    positions = numbered_draws.withColumnRenamed("contest_seq", "position")
    misses = explode_appearances(positions, ball_set_to_array("~ball_set"))
    balls = draws.sparkSession.sql(f"SELECT explode({ALL_BALLS_ARRAY}) AS item")
    leading_hits = "(first_position - 1)"
    trailing_hits = f"({n} - last_position)"
    streak_count = (
        f"2 * break_qtty + 1 + least({leading_hits}, 1) + least({trailing_hits}, 1)"
    )
    streak_stats = project(
        balls.join(summarize_gaps(misses), "item", "left"),
        ball_nbr="item",
        hit_qtty=f"{n} - coalesce(appearance_qtty, 0)",
        miss_qtty="coalesce(appearance_qtty, 0)",
        streak_qtty=f"coalesce({streak_count}, {min(n, 1)})",
        longest_hit_streak_qtty=f"coalesce(greatest(max_gap, {leading_hits}, {trailing_hits}), {n})",
    )
    mean = f"try_divide(2D * hit_qtty * miss_qtty, {n})"
    variance = f"try_divide({mean} * ({mean} - 1), {n - 1})"
    z_score = f"if({variance} > 0, (streak_qtty - {mean} - 1) / sqrt({variance}), NULL)"
    test_results = project(
        project(streak_stats, "*", z_score=z_score),
        "* EXCEPT (z_score)",
        p_value=two_sided_normal_tail("z_score"),
    )
    return project(
        test_results, "*", adjusted_p_value=bonferroni("p_value", BALL_COUNT)
    )


def build_history_features(
    numbered_draws: DataFrame, lookbacks: Sequence[int], positions: range
) -> DataFrame:
    """Return `drawn_flg` and features from prior draws for each ball and draw in `positions`.

    The features are `earlier_hits`, `last_hit_seq`, and `hits_in_<k>` for the previous k draws.
    Each segment is processed independently, using a copy of its lookback draws and the 25 per-ball
    totals from prior segments. Draws are shuffled before being exploded into 25 rows each.
    """
    max_lookback = max(lookbacks, default=0)
    segmented = project(
        numbered_draws, "*", own_segment=f"contest_seq DIV {SEGMENT_DRAWS}"
    )
    target_segments = (
        f"sequence(own_segment, (contest_seq + {max_lookback}) DIV {SEGMENT_DRAWS})"
    )
    replicated = segmented.selectExpr(
        "*", f"explode({target_segments}) AS segment"
    ).where(
        f"segment >= {positions.start // SEGMENT_DRAWS} AND contest_seq < {positions.stop}"
    )
    prior_totals = _prior_segment_totals(segmented).hint("shuffle_hash")
    balls = _explode_balls(
        repartition_for_compute(replicated, "segment").join(prior_totals, "segment")
    )

    window_spec = "PARTITION BY ball_nbr, segment ORDER BY contest_seq"
    prior_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    running_totals = project(
        project(
            balls,
            "* EXCEPT (carried)",
            is_copy="segment != own_segment",
            carried_hits="coalesce(carried[ball_nbr - 1].hits, 0)",
            carried_seq="carried[ball_nbr - 1].last_seq",
        ),
        "*",
        seen_hits=f"count_if(drawn_flg) {prior_window}",
        earlier_hits=f"carried_hits + count_if(drawn_flg AND NOT is_copy) {prior_window}",
        last_hit_seq=f"greatest(carried_seq, max(if(drawn_flg, contest_seq, NULL)) {prior_window})",
    )
    lookback_exprs = {
        f"hits_in_{k}": f"seen_hits - lag(seen_hits, {k}, 0) OVER ({window_spec})"
        for k in lookbacks
    }
    output_filter = f"NOT is_copy AND contest_seq >= {positions.start}"
    features = project(running_totals, "*", **lookback_exprs).where(output_filter)
    return features.select(
        "contest_nbr",
        "ball_nbr",
        "contest_seq",
        "drawn_flg",
        "earlier_hits",
        "last_hit_seq",
        *lookback_exprs,
    )


def _prior_segment_totals(draws: DataFrame) -> DataFrame:
    """Return one array per segment with each ball's `hits` and `last_seq` over all prior segments."""
    segment_totals = aggregate_by(
        _explode_balls(draws),
        "own_segment AS segment",
        "ball_nbr",
        hits="count_if(drawn_flg)",
        last_seq="max(if(drawn_flg, contest_seq, NULL))",
    )
    prior_window = (
        "OVER (PARTITION BY ball_nbr ORDER BY segment "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prior_totals = project(
        segment_totals,
        "segment",
        "ball_nbr",
        hits=f"sum(hits) {prior_window}",
        last_seq=f"max(last_seq) {prior_window}",
    )
    return aggregate_by(
        prior_totals,
        "segment",
        carried="sort_array(collect_list(struct(ball_nbr, hits, last_seq)))",
    )


def ball_history(draws: DataFrame) -> DataFrame:
    """Return each ball's running frequency and current gap after every draw."""
    numbered_draws, draw_count = add_draw_sequence(draws)
    return project(
        build_history_features(
            numbered_draws, [RECENT_DRAWS - 1], range(1, draw_count + 1)
        ),
        "contest_nbr",
        "ball_nbr",
        "contest_seq",
        "drawn_flg",
        total_hit_qtty="earlier_hits + int(drawn_flg)",
        **{
            f"last_{RECENT_DRAWS}_hit_qtty": f"int(hits_in_{RECENT_DRAWS - 1} + int(drawn_flg))"
        },
        current_gap_qtty="if(drawn_flg, 0, contest_seq - last_hit_seq)",
    )


def gap_distribution(draws: DataFrame) -> DataFrame:
    """Count closed gaps by length, up to the longest, with the counts expected under independence."""
    numbered_draws, draw_count = add_draw_sequence(draws)
    features = build_history_features(numbered_draws, [], range(1, draw_count + 1))
    observed = aggregate_by(
        features.where("drawn_flg AND last_hit_seq IS NOT NULL"),
        "contest_seq - last_hit_seq - 1 AS length",
        gaps="count(*)",
    )
    # Gap lengths sum to at most 25 * draws, so this unpartitioned window sorts fewer than
    # sqrt(50 * draws) distinct lengths.
    with_prev_length = project(
        observed, "*", shorter="lag(length, 1, -1) OVER (ORDER BY length)"
    )
    lengths = with_prev_length.selectExpr(
        "*", "explode(sequence(shorter + 1, length)) AS gap_length_qtty"
    )
    # A gap of length k is a hit, k misses and a hit, starting at any position where all k + 2 fit.
    hit_prob = literal(DRAW_SIZE / BALL_COUNT)
    start_count = f"{BALL_COUNT} * ({draw_count} - gap_length_qtty - 1)"
    return project(
        lengths,
        "gap_length_qtty",
        gap_qtty="if(gap_length_qtty = length, gaps, 0)",
        expected_qtty=f"{start_count} * pow({hit_prob}, 2) * pow(1 - {hit_prob}, gap_length_qtty)",
    )
