"""Group exact duplicates so near-duplicate operators compare only one representative per group."""

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import materialize


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Map each `id` to the smallest id with the same `digest` (`node`) and group size (`copies`).

    Rows with a null digest are treated as unique.
    """
    keyed_df = project(df, "id", digest="struct(digest, if(digest IS NULL, id, NULL))")
    groups_df = aggregate_by(keyed_df, "digest", node="min(id)", row_qtty="count(*)")
    groups_df = materialize(groups_df.where("row_qtty > 1"))
    joined_df = salted_join(
        keyed_df, groups_df, ["digest"], "left", spread_by="id", counts=groups_df
    )
    members_df = project(
        joined_df, "id", node="coalesce(node, id)", copies="coalesce(row_qtty, 1)"
    )
    return materialize(members_df)


def select_representatives(members_df: DataFrame) -> DataFrame:
    """Return the `id` and number of `copies` for each group's representative row."""
    return members_df.where("id = node").select("id", "copies")


def propagate_to_duplicates(members_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join the results for each `node`, including its `component`, to all members of its group.

    Adds `component_id` and `kept`. A node with no results forms its own component.
    """
    counts_df = select_representatives(members_df).toDF("node", "row_qtty")
    joined_df = salted_join(
        members_df, results_df, ["node"], "left", spread_by="id", counts=counts_df
    )
    component_expr = "coalesce(component, node)"
    return project(
        joined_df, "*", component_id=component_expr, kept=f"id = {component_expr}"
    )
