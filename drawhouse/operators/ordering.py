"""Global row numbers, running totals and lag values without a single-partition window.

Rows are split into ordered blocks of bounded size. A window runs within each block, and offsets
from the preceding blocks are joined in from a table with one row per block. If that table is too
large for a single window, it is split into blocks recursively.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from drawhouse.operators.frames import project, aggregate_by
from drawhouse.sources.scratch import materialize_with_metrics

# A block spans 2^16 consecutive keys, or 2^16 consecutive blocks of the level below.
BLOCK_BITS = 16

_BLOCK_COLUMN = "block_nbr"
_COMBINE_TEMPLATES = {"sum": "{0} + {1}", "max": "greatest({0}, {1})"}
_IDENTITY_VALUES = {"sum": "0", "max": "NULL"}


@dataclass(frozen=True)
class Ordered:
    """Materialized `rows` split into blocks by `order`. See `order_by_key` and `order_by_range`."""

    rows: DataFrame
    order: Sequence[str]
    row_qtty: int
    block_span: int

    def where(self, condition: str) -> "Ordered":
        """Filter the rows, preserving their blocks. `row_qtty` remains the unfiltered count."""
        return replace(self, rows=self.rows.where(condition))

    def with_preceding(
        self,
        *,
        by: Sequence[str] = (),
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima of expressions over the preceding rows of each `by` group.

        The current row is excluded, so the first row has sums of 0 and null maxima.
        """
        sums, maxima = sums or {}, maxima or {}
        aggs = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
        df = project(self.rows, "*", **sums, **maxima)
        return _scan(df, aggs, by, self.order, _BLOCK_COLUMN, self.block_span)

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number as `output_col`."""
        indexed_df = self.with_preceding(sums={output_col: "1L"})
        return indexed_df.selectExpr(
            f"* EXCEPT ({output_col}, {_BLOCK_COLUMN})",
            f"{output_col} + 1 AS {output_col}",
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a `previous` struct of the prior row's sort keys and `columns`, null for the first."""
        struct_expr = f"struct({', '.join((*self.order, *columns))})"
        return self.with_preceding(maxima={"previous": struct_expr})


def order_by_key(df: DataFrame, key_col: str) -> Ordered:
    """Order by a unique integer key, deriving each row's block directly from the key."""
    return _materialize_blocks(df, [key_col], f"shiftright({key_col}, {BLOCK_BITS})")


def order_by_range(df: DataFrame, *order_by: str) -> Ordered:
    """Order by any columns using balanced range partitions, which can split a skewed leading key."""
    return _materialize_blocks(
        df.repartitionByRange(*order_by), order_by, "spark_partition_id()"
    )


def _materialize_blocks(
    df: DataFrame, order_by: Sequence[str], block_expr: str
) -> Ordered:
    materialized_df, metrics = materialize_with_metrics(
        df.selectExpr("*", f"{block_expr} AS {_BLOCK_COLUMN}"),
        row_qtty="count(*)",
        block_span=f"coalesce(max({_BLOCK_COLUMN}) - min({_BLOCK_COLUMN}), 0)",
    )
    return Ordered(materialized_df, order_by, **metrics)


def _scan(
    df: DataFrame,
    aggs: Mapping[str, str],
    by: Sequence[str],
    order_by: Sequence[str],
    block_col: str,
    block_span: int,
) -> DataFrame:
    key_cols = [*by, block_col]
    local_df = _aggregate_preceding(df, aggs, key_cols, order_by)
    if block_span == 0:
        return local_df

    block_totals_df = aggregate_by(
        df,
        *key_cols,
        **{name: f"{agg_func}({name})" for name, agg_func in aggs.items()},
    )
    if parent_span := block_span >> BLOCK_BITS:
        parent_col = f"upper_{block_col}"
        parent_df = block_totals_df.selectExpr(
            "*", f"shiftright({block_col}, {BLOCK_BITS}) AS {parent_col}"
        )
        preceding_df = _scan(
            parent_df, aggs, by, [block_col], parent_col, parent_span + 1
        )
    else:
        preceding_df = _aggregate_preceding(block_totals_df, aggs, by, [block_col])

    offsets_df = project(preceding_df, *key_cols, carried=f"struct({', '.join(aggs)})")
    if not parent_span and not by:
        # Small enough to broadcast: one row per block, with at most 2^16 blocks.
        offsets_df = broadcast(offsets_df)
    combine_exprs = {
        name: _COMBINE_TEMPLATES[agg_func].format(name, f"carried.{name}")
        for name, agg_func in aggs.items()
    }
    return project(
        local_df.join(offsets_df, key_cols),
        f"* EXCEPT (carried, {', '.join(aggs)})",
        **combine_exprs,
    )


def _aggregate_preceding(
    df: DataFrame,
    aggs: Mapping[str, str],
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(key_cols)}" if key_cols else ""
    frame_clause = f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_exprs = {
        name: f"coalesce({agg_func}({name}) OVER ({partition_clause} {frame_clause}), {_IDENTITY_VALUES[agg_func]})"
        for name, agg_func in aggs.items()
    }
    return project(df, f"* EXCEPT ({', '.join(aggs)})", **window_exprs)


def find_consecutive_runs(ordered: Ordered, **agg_exprs: str) -> DataFrame:
    """Return `first_nbr`, `last_nbr`, `run_qtty` and `agg_exprs` per maximal run of consecutive keys."""
    (key_col,) = ordered.order
    # Gaps and islands: key minus position is constant within a run, so it identifies the run.
    run_id_expr = f"cast({key_col} AS decimal(20,0)) - position AS run"
    bounds = {
        "first_nbr": f"min({key_col})",
        "last_nbr": f"max({key_col})",
        "run_qtty": "count(*)",
    }
    return aggregate_by(
        ordered.numbered("position"), run_id_expr, **bounds, **agg_exprs
    ).drop("run")


def find_missing_runs(df: DataFrame, key_col: str, start: int, end: int) -> DataFrame:
    """Return the runs of missing keys in [`start`, `end`], in the `find_consecutive_runs` schema.

    Gaps are derived from adjacent keys, so the full range is never generated.
    """
    in_range_df = df.select(key_col).where(
        f"{key_col} >= {start} AND {key_col} <= {end}"
    )
    with_sentinel_df = in_range_df.union(
        df.sparkSession.sql(f"SELECT bigint({end + 1})")
    )
    gaps_df = project(
        order_by_key(with_sentinel_df, key_col).with_previous(),
        first_nbr=f"coalesce(previous.{key_col} + 1, {start})",
        last_nbr=f"{key_col} - 1",
    )
    return project(
        gaps_df.where("first_nbr <= last_nbr"), "*", run_qtty="last_nbr - first_nbr + 1"
    )
