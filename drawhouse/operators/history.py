"""Slowly changing dimension (SCD Type 2) history built from an observation log."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.ordering import order_by_range
from drawhouse.sources.scratch import materialize


def build_version_history(
    log_df: DataFrame,
    key_col: str,
    time_col: str,
    tie_breaker: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive observations with equal `tracked_cols` into one version.

    Returns a 1-based `version_nbr`, `valid_from`, `valid_to` (null for the current version) and
    `observation_qtty`. `time_col` and `tie_breaker` must define a total order within each key.
    Skewed keys are split across multiple tasks.
    """
    states_df = project(
        log_df,
        key_col,
        time_col,
        tie_breaker,
        state=f"struct({', '.join(tracked_cols)})",
    )
    ordered = order_by_range(states_df, key_col, time_col, tie_breaker)

    has_changed = f"previous.{key_col} IS DISTINCT FROM {key_col} OR previous.state IS DISTINCT FROM state"
    lagged_df = ordered.with_previous("state")
    flagged_df = project(lagged_df, "* EXCEPT (previous)", starts=f"int({has_changed})")
    ordered = replace(ordered, rows=materialize(flagged_df))
    numbered_df = ordered.with_preceding(
        by=[key_col], sums={"earlier_versions": "starts"}
    )

    # Duplicate the first observation of each version so that it also closes the previous version.
    exploded_df = numbered_df.selectExpr("*", "explode(sequence(0, starts)) AS ends")
    versions_df = aggregate_by(
        exploded_df,
        key_col,
        "cast(earlier_versions + starts - ends AS int) AS version_nbr",
        valid_from=f"min({time_col})",
        valid_to=f"max({time_col}) FILTER (WHERE ends = 1)",
        observation_qtty="count_if(ends = 0)",
        state="first(state) FILTER (WHERE ends = 0)",
    )
    return versions_df.where("version_nbr > 0").selectExpr(
        "* EXCEPT (state)", "state.*"
    )
