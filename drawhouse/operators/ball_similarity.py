"""Set similarity joins on ball sets.

With only 25 balls, joining on the ball would compare almost all pairs of draws. Two draws share k
balls if and only if they have a k-ball subset in common, so that subset is the join key and every
joined row is a true match.

A fair draw shares 13 balls with one in 670 others, so a long history has far more pairs than draws.
Only draws are therefore shuffled; the task that finds a pair emits it as a final output row.
"""

from collections.abc import Iterator
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame

from drawhouse.functions.counting import exact_overlap_count
from drawhouse.game import DRAW_SIZE
from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.latest import get_top_n_per_key
from drawhouse.operators.lattice import find_subset_neighbours
from drawhouse.operators.pairs import partition_block_pairs
from drawhouse.operators.skew import salted_join
from drawhouse.operators.subset_join import find_tile_pairs
from drawhouse.sources.scratch import materialize

# A task indexes about this many subsets, 8 bytes each: 57,000 draws at 13 shared balls.
BLOCK_SUBSETS = 6_000_000


def similar_pairs(
    draws: DataFrame, min_shared: int, settled: str | None = None
) -> DataFrame:
    """Return all row pairs sharing at least `min_shared` balls, as `a`, `b` and the `shared` set.

    `draws` has a `ball_set` of at most 15 balls and a struct `member` with a unique field `id`.
    Pairs where both rows satisfy the `settled` predicate are already known and are skipped.
    Within a task, each `a`'s pairs are contiguous and sorted by `b.id`, which helps Parquet compress.
    """

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from find_tile_pairs(pa.Table.from_batches(batches), min_shared)

    members = project(
        draws.where(f"bit_count(ball_set) BETWEEN {min_shared} AND {DRAW_SIZE}"),
        "member",
        ball_set="int(ball_set)",
        is_settled=f"({settled or 'false'}) IS TRUE",
    )
    tiles = partition_block_pairs(
        members, BLOCK_SUBSETS // max(1, comb(DRAW_SIZE, min_shared))
    )
    schema = project(members, a="member", b="member", shared="ball_set").schema
    return tiles.groupBy("tile").applyInArrow(match_tile, schema)


def deduplicate_draws(draws: DataFrame) -> DataFrame:
    """Return each distinct `ball_set` with its `copy_qtty` and up to two `earliest` contests.

    The two smallest `contest_nbr` are kept so a contest can find its earliest other duplicate.
    """
    copies = project(draws, "ball_set", copies="1", contest_nbr="NULL")
    earliest_draws = get_top_n_per_key(draws, ["ball_set"], ["contest_nbr"], 2)
    return aggregate_by(
        copies.unionByName(
            project(earliest_draws, "ball_set", "contest_nbr", copies="0")
        ),
        "ball_set",
        copy_qtty="sum(copies)",
        earliest="sort_array(collect_list(contest_nbr))",
    )


def count_neighbours(draws: DataFrame, min_shared: int) -> DataFrame:
    """For each complete draw, count the others sharing exactly k balls and find the best match.

    Pairs are never enumerated. Summing the draws that contain each k-ball subset of a draw counts
    every neighbour once per common subset, and inclusion-exclusion turns the sums into exact counts.
    """
    draws = materialize(draws.select("contest_nbr", "ball_set"))
    distinct_sets = materialize(deduplicate_draws(draws))
    sizes = range(min_shared, DRAW_SIZE)
    neighbours = find_subset_neighbours(
        project(distinct_sets, "ball_set", weight="copy_qtty", id="earliest[0]"), sizes
    )
    subset_match_counts = {size: f"coalesce(met_{size}, 0)" for size in sizes}
    counts = {
        f"shared_{size}_qtty": exact_overlap_count(size, subset_match_counts)
        for size in sizes
    }
    counts[f"shared_{DRAW_SIZE}_qtty"] = "copy_qtty - 1"
    nearest_columns = ", ".join(f"nearest_{size}" for size in reversed(sizes))
    set_stats = project(
        distinct_sets.join(neighbours, "ball_set", "left"),
        "ball_set",
        first_nbr="earliest[0]",
        match_of_first=f"coalesce(get(earliest, 1), {nearest_columns})",
        **counts,
    )
    return project(
        join_on_ball_set(draws, set_stats),
        "contest_nbr",
        *counts,
        best_match_nbr="if(contest_nbr = first_nbr, match_of_first, first_nbr)",
    )


def join_on_ball_set(draws: DataFrame, set_attributes: DataFrame) -> DataFrame:
    """Join per-set attributes to `draws` on `ball_set`, salting the key to handle skew."""
    return salted_join(draws, set_attributes, ["ball_set"], spread_by="contest_nbr")
