"""Helper functions for building DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from drawhouse.functions.literals import (
    Value,
    alias_expressions,
    literal_list,
    struct_of,
)


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the columns in `kept`, followed by the named SQL expressions."""
    return rows.selectExpr(*kept, *alias_expressions(columns))


def aggregate_by(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, alias_expressions(measures)))


def scalar_aggregate(rows: DataFrame, measure: str) -> Column:
    """Return a global aggregate of `rows` as a scalar subquery for use in another DataFrame."""
    return rows.selectExpr(measure).scalar()


def evaluate_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst inlines a projected expression into each filter that it pushes below the projection,
    which would parse a document once per predicate. It never does so with a generator's output.
    """
    return rows.selectExpr("*", f"inline(array({struct_of(columns)}))")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, or round-robin, before a step that is expensive for its input size.

    Adaptive query execution sizes tasks by input bytes and would run such a step in a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Value]], /, **types: str
) -> DataFrame:
    """Create a small DataFrame of literal rows with the given column names and types.

    The rows are embedded in the query plan, so no Spark job is needed.
    """
    values = ", ".join(f"({literal_list(row)})" for row in rows)
    columns = ", ".join(
        f"cast({name} AS {data_type}) AS {name}" for name, data_type in types.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS constants({', '.join(types)})"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune whatever depends on it."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df)
    return result
