"""Multiple-testing corrections for a `p_value` column.

The size of a test family is fixed by the game (at most 53,130 quintets) and does not grow with the
number of contests. Unlike the other operators, these can therefore use an unpartitioned window.
"""

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project


def adjust_holm(tests_df: DataFrame, test_count: int, output_col: str) -> DataFrame:
    """Add Holm's step-down adjusted p-value, which controls the family-wise error rate."""
    rank_expr = "rank() OVER (ORDER BY p_value)"
    scaled_df = project(
        tests_df, "*", scaled=f"({test_count + 1} - {rank_expr}) * p_value"
    )
    adjusted_expr = "least(1D, max(scaled) OVER (ORDER BY p_value))"
    return scaled_df.selectExpr("* EXCEPT (scaled)", f"{adjusted_expr} AS {output_col}")


def adjust_benjamini_hochberg(
    tests_df: DataFrame, test_count: int, output_col: str
) -> DataFrame:
    """Add the Benjamini-Hochberg q-value, which controls the false discovery rate."""
    rank_expr = f"({test_count + 1} - rank() OVER (ORDER BY p_value DESC))"
    scaled_df = project(tests_df, "*", scaled=f"{test_count} * p_value / {rank_expr}")
    adjusted_expr = "min(scaled) OVER (ORDER BY p_value DESC)"
    return scaled_df.selectExpr("* EXCEPT (scaled)", f"{adjusted_expr} AS {output_col}")
