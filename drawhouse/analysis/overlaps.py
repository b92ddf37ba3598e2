"""Similarity between complete draws, computed without enumerating draw pairs."""

from pyspark.sql import DataFrame

from drawhouse.functions.ball_sets import ball_set_to_array
from drawhouse.functions.counting import inversion_weight
from drawhouse.game import DRAW_SIZE, OVERLAPS, PRIZE_TIERS, hit_probability
from drawhouse.operators.ball_similarity import join_on_ball_set
from drawhouse.operators.components import connected_components
from drawhouse.operators.frames import (
    create_literal_df,
    project,
    repartition_for_compute,
    aggregate_by,
)
from drawhouse.operators.lattice import explode_near_subsets, count_shared_subsets
from drawhouse.operators.ordering import BLOCK_BITS
from drawhouse.operators.skew import count_rows_per_key
from drawhouse.sources.scratch import materialize


def count_pairs_by_overlap(
    draws: DataFrame, min_shared: int = OVERLAPS.start
) -> DataFrame:
    """Return the exact number of draw pairs for each overlap of at least `min_shared` balls."""
    overlaps = range(min_shared, DRAW_SIZE + 1)
    # Every pair shares the empty set once, so size 0 counts all pairs.
    sizes = [0, *overlaps]
    shared_counts = count_shared_subsets(project(draws, "ball_set", weight="1L"), sizes)
    weights = create_literal_df(
        draws.sparkSession,
        [
            (k, hit_probability(k), n, inversion_weight(n, k))
            for k in overlaps
            for n in sizes
        ],
        shared_ball_qtty="int",
        probability="double",
        size="int",
        weight="int",
    )
    pair_counts = aggregate_by(
        weights.join(shared_counts, "size", "left"),
        "shared_ball_qtty",
        "probability",
        pair_qtty="bigint(coalesce(sum(weight * shared_qtty), 0))",
        all_pair_qtty="bigint(coalesce(sum(shared_qtty) FILTER (WHERE size = 0), 0))",
    )
    return project(
        pair_counts,
        "* EXCEPT (probability)",
        at_least_pair_qtty="sum(pair_qtty) OVER (ORDER BY shared_ball_qtty DESC)",
        expected_pair_qtty="all_pair_qtty * probability",
    )


def similarity_mart_sizes(
    draws: DataFrame, min_shared: int = PRIZE_TIERS.start
) -> DataFrame:
    """Compute the similarity mart's row count for each threshold of at least `min_shared`.

    Counting takes one aggregation over the draws, which is cheaper than sampling enough pairs for
    rarely met thresholds. The estimate is therefore exact, whether or not the draws are fair.
    """
    return project(
        count_pairs_by_overlap(draws, min_shared),
        min_shared_qtty="shared_ball_qtty",
        all_pair_qtty="all_pair_qtty",
        pair_estimate="at_least_pair_qtty",
    )


def repeated_draws(draws: DataFrame) -> DataFrame:
    """Return the ball sets drawn more than once, each with an array of its contests.

    Sets drawn once are filtered out first, and arrays are sorted per block of contest numbers. The
    final array must fit in a single row; `repeated_draw_members` has no such limit.
    """
    draws = materialize(draws)
    blocks = aggregate_by(
        join_on_ball_set(
            draws, count_rows_per_key(draws, "ball_set").where("row_qtty > 1")
        ),
        "ball_set",
        "row_qtty",
        f"shiftright(contest_nbr, {BLOCK_BITS}) AS block",
        numbers="sort_array(collect_list(contest_nbr))",
        first_day="min(draw_date)",
        last_day="max(draw_date)",
    )
    repeated_sets = aggregate_by(
        blocks,
        "ball_set",
        "row_qtty AS contest_qtty",
        contest_nbrs="flatten(sort_array(collect_list(numbers)))",
        first_draw_dt="min(first_day)",
        last_draw_dt="max(last_day)",
    )
    return repeated_sets.selectExpr(
        "contest_nbrs[0] AS first_contest_nbr",
        f"{ball_set_to_array('ball_set')} AS balls_sorted",
        "* EXCEPT (ball_set)",
    )


def repeated_draw_members(draws: DataFrame) -> DataFrame:
    """Return one row per contest with a repeated ball set, with the first contest to draw it."""
    draws = materialize(draws)
    ball_sets = aggregate_by(
        draws, "ball_set", first_contest_nbr="min(contest_nbr)", contest_qtty="count(*)"
    )
    return project(
        join_on_ball_set(draws, ball_sets.where("contest_qtty > 1")),
        "contest_nbr",
        "first_contest_nbr",
        "contest_qtty",
        draw_dt="draw_date",
        balls_sorted=ball_set_to_array("ball_set"),
    )


def cluster_similar_draws(
    draws: DataFrame, min_shared: int = DRAW_SIZE - 1
) -> DataFrame:
    """Cluster contests into connected components, linking draws that share `min_shared` balls.

    The nodes are the distinct ball sets. Sets containing the same subset form a clique, so linking
    each one to the smallest yields the same components.
    """
    draws = materialize(draws.select("contest_nbr", "ball_set"))
    ball_sets = aggregate_by(
        draws, "ball_set", first_nbr="min(contest_nbr)", contest_qtty="count(*)"
    )
    subsets = explode_near_subsets(
        repartition_for_compute(ball_sets), "ball_set", DRAW_SIZE - min_shared
    )
    edges = project(
        subsets.where(f"bit_count(subset) = {min_shared}"),
        a="min(ball_set) OVER (PARTITION BY subset)",
        b="ball_set",
    )
    components = connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "ball_set"
    )
    members = materialize(
        project(
            ball_sets.join(components, "ball_set", "left"),
            "*",
            family="coalesce(component, ball_set)",
        )
    )
    clusters = aggregate_by(
        members,
        "family",
        cluster_nbr="min(first_nbr)",
        cluster_contest_qtty="sum(contest_qtty)",
        cluster_ball_set_qtty="count(*)",
    )
    assignments = (
        members.select("ball_set", "family").join(clusters, "family").drop("family")
    )
    return join_on_ball_set(draws, assignments).drop("ball_set")
