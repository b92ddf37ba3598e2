"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from drawhouse.operators.frames import project, get_shuffle_partitions, aggregate_by

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT = 256

# Caps the broadcast size. Any hot key beyond this limit holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def count_rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count of each key as `row_qtty`."""
    return aggregate_by(df, *keys, row_qtty="count(*)")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `left_df` to `right_df`, salting hot keys to spread them across tasks.

    Left rows with a hot key are assigned a salt by hashing the `spread_by` expression, and the
    matching right rows are replicated once per salt. Other keys use a single salt. Only the list of
    hot keys is broadcast. Pass `counts`, with the schema of `count_rows_per_key`, if that is cheaper
    than counting `left_df`; the counts only affect salting and never change the result.
    """
    counts = count_rows_per_key(left_df, *keys) if counts is None else counts
    hot_counts_df = counts.where(f"row_qtty > {ROWS_PER_SALT}").orderBy(
        desc("row_qtty"), *keys
    )
    max_salts = 4 * get_shuffle_partitions(left_df.sparkSession)
    num_salts_expr = f"least(ceil(row_qtty / {ROWS_PER_SALT}), {max_salts})"
    hot_keys_df = broadcast(
        project(hot_counts_df.limit(MAX_HOT_KEYS), *keys, key_shares=num_salts_expr)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, list(keys), "left")
        return project(joined_df, "* EXCEPT (key_shares)", key_share=salt_expr)

    salted_df = add_salt(
        left_df, f"pmod(xxhash64({spread_by}), coalesce(key_shares, 1))"
    )
    replicated_df = add_salt(
        right_df, "explode(sequence(0L, coalesce(key_shares, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "key_share"], how).drop("key_share")
