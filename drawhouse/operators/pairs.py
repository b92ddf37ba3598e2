"""Skew-resistant expansion of links between keys into pairs of rows.

Identical baskets match each other and share all other matches, so the output can be quadratic in
their number. The rows of a hot key are therefore salted into tiles, and both joins use key and tile
to distribute the output across the cluster. When every row has many matches,
`partition_block_pairs` co-locates the rows instead, so the pairs are never shuffled.
"""

from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.ranges import sample_range_boundaries
from drawhouse.sources.scratch import materialize_with_metrics

TILE_ROWS = 64


def compute_key_sizes(members: DataFrame) -> DataFrame:
    """Return the row count (`member_qtty`) and number of salt buckets (`tiles`) per `key`."""
    return aggregate_by(
        members, "key", member_qtty="count(*)", tiles=f"ceil(count(*) / {TILE_ROWS})"
    )


def join_linked_pairs(links_df: DataFrame, members: DataFrame) -> DataFrame:
    """Return the pairs of members `a` and `b` whose keys are linked, with a.id < b.id.

    `members` has a `key`, that key's `tiles`, and a `member` struct with an `id` field. `links_df`
    has `key_a`, `tiles_a`, `key_b` and `tiles_b`, in one direction only. Self-links are allowed.
    """
    salted_df = project(
        members, "key", "member", tile="pmod(xxhash64(member.id), tiles)"
    )

    def explode_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0L, tiles_{side} - 1)) AS tile_{side}"
        )

    def join_members(df: DataFrame, side: str) -> DataFrame:
        key_col, tile_col = f"key_{side}", f"tile_{side}"
        return df.join(
            salted_df.toDF(key_col, f"member_{side}", tile_col), [key_col, tile_col]
        )

    # A shuffle join would repartition this way anyway. Do it explicitly in case Spark broadcasts
    # the members, which would expand a hot key's self-link into all its pairs in a single task.
    partitioned_df = repartition_for_compute(
        explode_tiles(links_df, "a"), "key_a", "tile_a"
    )
    pairs_df = join_members(explode_tiles(join_members(partitioned_df, "a"), "b"), "b")
    is_ascending = "member_a.id < member_b.id"
    return project(
        pairs_df.where(f"key_a != key_b OR {is_ascending}"),
        "key_a",
        "key_b",
        a=f"if({is_ascending}, member_a, member_b)",
        b=f"if({is_ascending}, member_b, member_a)",
    )


def partition_block_pairs(members: DataFrame, rows_per_block: int) -> DataFrame:
    """Split rows into blocks by `member.id` and assign each block pair a `tile` and partition.

    `is_lower` and `is_upper` flag a row's side of the tile; both are true when a block is paired
    with itself. Blocks hold up to about `rows_per_block` rows, or fewer to avoid idle cores.
    """
    members, metrics = materialize_with_metrics(members, row_qtty="count(*)")
    row_count = metrics["row_qtty"]
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    target_block_count = max(
        ceil(row_count / rows_per_block),
        min(row_count // TILE_ROWS, isqrt(4 * parallelism)),
    )
    boundaries = sample_range_boundaries(
        members, "member.id", row_count, target_block_count
    )
    block_count = len(boundaries) + 1

    lower_bounds = F.filter(
        lit(boundaries), lambda boundary: boundary <= col("member.id")
    )
    blocks_df = members.withColumn(
        "block", size(lower_bounds) if boundaries else lit(0)
    )
    lower_block = "least(block, other)"
    upper_block = "greatest(block, other)"
    tiled_df = project(
        project(blocks_df, "*", other=f"explode(sequence(0, {block_count - 1}))"),
        *members.columns,
        tile=f"int({upper_block} * ({upper_block} + 1) DIV 2 + {lower_block})",
        is_lower="block <= other",
        is_upper="block >= other",
    )
    return tiled_df.repartitionById(block_count * (block_count + 1) // 2, "tile")
