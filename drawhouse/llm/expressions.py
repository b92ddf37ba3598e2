"""Column expression helpers for row-level operators, using only built-in Spark array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative numbers.

    Each pass doubles the stride (Hillis and Steele, 1986), which avoids the quadratic cost of
    appending to an array one element at a time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)
