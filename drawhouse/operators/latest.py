"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered in `rank_nbr`.

    Spark applies the row_number limit within each input partition before the shuffle, so even a
    heavily skewed key shuffles at most `n` rows per partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS rank_nbr").where(f"rank_nbr <= {n}")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `order_by` columns."""
    return get_top_n_per_key(
        df, key_cols, [f"{column} DESC" for column in order_by], 1
    ).drop("rank_nbr")
