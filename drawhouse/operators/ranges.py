"""Range boundaries that split a column into partitions with roughly equal row counts."""

from pyspark.sql import DataFrame

_SAMPLES_PER_RANGE = 200


def sample_range_boundaries(
    df: DataFrame, column: str, row_qtty: int, range_count: int
) -> list:
    """Return the sorted lower bounds of every range but the first, given `row_qtty` total rows.

    As in `repartitionByRange`, the bounds are sampled, which affects only how balanced ranges are.
    """
    if range_count < 2:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * range_count / row_qtty)
    sample = df.selectExpr(column).sample(fraction, seed=0).collect()
    values = sorted(value for (value,) in sample if value is not None)
    return sorted(
        {
            values[len(values) * n // range_count]
            for n in range(1, range_count)
            if values
        }
    )
