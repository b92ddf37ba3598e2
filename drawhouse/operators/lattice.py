"""Aggregations over the draws that contain a ball set, for any number of sets at once.

Exploding each draw into subsets produces 3,003 rows per draw for five balls and 32,768 for all
sizes. Here, the only step that scales with the input is one aggregation by ball set, which yields
at most 2^25 rows. The 2^25 subsets are then split into 32 shards by `head`, the first five balls.
Each draw is replicated to the shards whose head it contains, and each task aggregates over the
other twenty balls, the `tail`, in an 8 MB array.

Inputs have a `ball_set` bitmask and, unless stated otherwise, a `weight`: the number of draws that
the row represents. Negative weights retract draws.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from drawhouse.functions.ball_sets import ALL_BALLS_MASK
from drawhouse.functions.literals import literal_list
from drawhouse.game import BALL_COUNT
from drawhouse.operators.frames import (
    create_literal_df,
    project,
    repartition_for_compute,
    aggregate_by,
)
from drawhouse.operators.kernels import (
    TAIL_BITS,
    aggregate_supersets,
    aggregate_subset_neighbours,
    popcount_table,
    sum_pair_counts,
)

_HEAD_COUNT = 1 << (BALL_COUNT - TAIL_BITS)
_TAIL_MASK = (1 << TAIL_BITS) - 1
_NEIGHBOUR_AGGREGATES = {"met": "sum", "nearest": "min"}


def explode_near_subsets(
    df: DataFrame, ball_set_expr: str, max_dropped: int
) -> DataFrame:
    """Explode each ball set to one row per `subset` that omits at most `max_dropped` balls."""
    # Balls are dropped in ascending bit order; a sentinel bit above the highest ball stops this.
    stop_bit = ALL_BALLS_MASK + 1
    bit_literals = literal_list(1 << bit for bit in range(BALL_COUNT + 1))
    df = project(df, "*", subset=ball_set_expr, dropped="0")
    for _ in range(max_dropped):
        candidates_df = df.selectExpr("*", f"explode(array({bit_literals})) AS choice")
        valid_df = candidates_df.where(
            f"choice = {stop_bit} OR (choice > dropped AND (subset & choice) != 0)"
        )
        passthrough_cols = "* EXCEPT (subset, dropped, choice)"
        df = project(
            valid_df, passthrough_cols, subset="subset & ~choice", dropped="choice"
        )
    return df.drop("dropped")


def count_subsets(draws_df: DataFrame, size: int) -> DataFrame:
    """Return every `subset` of `size` balls with its draw count `together_qtty`, including zeros."""
    # A zero-weight draw of all balls is replicated to every shard, so all appear in the result.
    padding_df = create_literal_df(
        draws_df.sparkSession, [(ALL_BALLS_MASK, 0)], ball_set="int", weight="bigint"
    )
    padded_df = project(
        draws_df.select("ball_set", "weight").union(padding_df), "*", whole="0"
    )
    return count_subsets_by_group(padded_df, "whole", size).drop("whole")


def count_subsets_by_group(draws_df: DataFrame, group_col: str, size: int) -> DataFrame:
    """Like `count_subsets`, but grouped by the int column `group_col`. May omit zero counts."""

    def count_shard(key, shard):
        head = key[1].as_py()
        query_masks = np.flatnonzero(popcount_table() == size - head.bit_count())
        counts = aggregate_supersets(
            shard["tail"].to_numpy(), shard["weight"].to_numpy(), query_masks, "sum"
        )
        subsets = (head << TAIL_BITS | query_masks).astype(np.int32)
        groups = pa.repeat(key[0], len(query_masks))
        return pa.table({group_col: groups, "subset": subsets, "together_qtty": counts})

    shards = _group_into_shards(draws_df, {"weight": "sum"}, [group_col])
    return shards.applyInArrow(
        count_shard, f"{group_col} int, subset int, together_qtty bigint"
    )


def find_frequent_subsets(draws_df: DataFrame, min_count: int) -> DataFrame:
    """Return each non-empty `subset` with `together_qtty` >= `min_count`, which must be positive."""

    def count_shard(key, shard):
        tails = np.arange(_TAIL_MASK + 1)
        counts = aggregate_supersets(
            shard["tail"].to_numpy(), shard["weight"].to_numpy(), tails, "sum"
        )
        frequent_tails = np.flatnonzero(counts >= min_count)
        subsets = (key[0].as_py() << TAIL_BITS | frequent_tails).astype(np.int32)
        return pa.table({"subset": subsets, "together_qtty": counts[frequent_tails]})

    shards = _group_into_shards(draws_df, {"weight": "sum"})
    return shards.applyInArrow(count_shard, "subset int, together_qtty bigint").where(
        "subset != 0"
    )


def count_shared_subsets(draws_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count the subsets shared by pairs of draws, for each `size` in `sizes`.

    A pair with k balls in common contributes C(k, size) to `shared_qtty`.
    """

    def count_shard(key, shard):
        subset_sizes = popcount_table() + key[0].as_py().bit_count()
        query_masks = np.flatnonzero(np.isin(subset_sizes, sizes))
        counts = aggregate_supersets(
            shard["tail"].to_numpy(), shard["weight"].to_numpy(), query_masks, "sum"
        )
        subset_sizes, counts = subset_sizes[query_masks[counts > 1]], counts[counts > 1]
        shared_counts = [
            sum_pair_counts(counts[subset_sizes == size]) for size in sizes
        ]
        columns = [
            pa.array(sizes, pa.int32()),
            pa.array(shared_counts, pa.decimal128(38, 0)),
        ]
        return pa.table(columns, ["size", "shared_qtty"])

    shards = _group_into_shards(draws_df, {"weight": "sum"})
    partial_df = shards.applyInArrow(count_shard, "size int, shared_qtty decimal(38,0)")
    return aggregate_by(partial_df, "size", shared_qtty="sum(shared_qtty)")


def with_superset_aggregates(
    draws_df: DataFrame, queries_df: DataFrame, aggs: Mapping[str, str]
) -> DataFrame:
    """Enrich each row of `queries_df` with aggregates over the draws that contain its `subset`.

    `aggs` maps non-null bigint columns of `draws_df` to 'sum', 'min' or 'max'. If no draw contains
    the subset, the sum is 0 and the min and max are undefined.
    """
    aggs = dict(aggs)

    def aggregate_shard(shard, queries):
        tails = shard["tail"].to_numpy()
        query_masks = queries["subset"].to_numpy() & _TAIL_MASK
        for name, agg_func in aggs.items():
            totals = aggregate_supersets(
                tails, shard[name].to_numpy(), query_masks, agg_func
            )
            queries = queries.append_column(name, pa.array(totals))
        return queries

    keyed_queries_df = project(queries_df, "*", head=f"shiftright(subset, {TAIL_BITS})")
    schema = project(
        keyed_queries_df, "*", **dict.fromkeys(aggs, "cast(NULL AS bigint)")
    ).schema
    cogrouped = _group_into_shards(draws_df, aggs).cogroup(
        repartition_for_compute(keyed_queries_df, "head").groupBy("head")
    )
    return cogrouped.applyInArrow(aggregate_shard, schema).drop("head")


def find_subset_neighbours(
    distinct_sets_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """For each set, aggregate the other sets that share a subset of each given size.

    Input sets must be distinct and have a unique `id`. `met_<size>` sums the neighbours' weights
    once per shared subset, and `nearest_<size>` is their minimum id. Sets with no neighbours are
    omitted.
    """

    def find_shard_neighbours(key, shard):
        tails, weights, ids = (
            shard[name].to_numpy() for name in ("tail", "weight", "id")
        )
        columns = {"ball_set": shard["ball_set"]}
        has_neighbour = False
        for size in sizes:
            weight_sums, min_ids = aggregate_subset_neighbours(
                tails, weights, ids, size - key[0].as_py().bit_count()
            )
            columns |= {
                f"met_{size}": weight_sums,
                f"nearest_{size}": pa.array(min_ids, mask=weight_sums == 0),
            }
            has_neighbour |= weight_sums > 0
        return pa.table(columns).filter(has_neighbour)

    aggs = {
        f"{name}_{size}": agg_func
        for size in sizes
        for name, agg_func in _NEIGHBOUR_AGGREGATES.items()
    }
    candidates_df = _explode_heads(distinct_sets_df).where(
        f"bit_count(head) + bit_count(tail) >= {min(sizes)}"
    )
    schema = ", ".join(["ball_set int", *(f"{name} bigint" for name in aggs)])
    partial_df = (
        repartition_for_compute(candidates_df, "head")
        .groupBy("head")
        .applyInArrow(find_shard_neighbours, schema)
    )
    return aggregate_by(partial_df, "ball_set", **_aggregate_exprs(aggs))


def _aggregate_exprs(aggs: Mapping[str, str]) -> dict[str, str]:
    return {name: f"{agg_func}({name})" for name, agg_func in aggs.items()}


def _explode_heads(sets_df: DataFrame) -> DataFrame:
    """Explode each set to one row per `head` that it contains, and add the set's `tail`."""
    heads_df = sets_df.selectExpr(
        "*", f"explode(sequence(0, {_HEAD_COUNT - 1})) AS head"
    )
    matched_df = heads_df.where(f"(shiftright(ball_set, {TAIL_BITS}) & head) = head")
    return project(matched_df, "*", tail=f"ball_set & {_TAIL_MASK}")


def _group_into_shards(
    draws_df: DataFrame, aggs: Mapping[str, str], by: Sequence[str] = ()
) -> GroupedData:
    agg_exprs = _aggregate_exprs(aggs)
    exploded_df = _explode_heads(aggregate_by(draws_df, *by, "ball_set", **agg_exprs))
    # Aggregating by tail needs no extra shuffle and caps each shard at 2^20 rows.
    return aggregate_by(
        repartition_for_compute(exploded_df, *by, "head"),
        *by,
        "head",
        "tail",
        **agg_exprs,
    ).groupBy(*by, "head")
