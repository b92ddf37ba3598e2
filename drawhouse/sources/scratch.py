"""Intermediate results, kept in the folder that the cluster shares through spark.checkpoint.dir."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from drawhouse.functions.literals import alias_expressions
from drawhouse.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BROADCAST_ROWS = 1_000_000


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder in the shared checkpoint directory.

    If no directory is configured, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="drawhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics in the same pass, avoiding a second job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *map(expr, alias_expressions(metric_exprs)))
    )
    return materialized_df, observation.get


def broadcast_if_few(rows: DataFrame, row_qtty: int) -> DataFrame:
    """Add a broadcast hint for up to `BROADCAST_ROWS` rows. Assumes a few numeric columns."""
    return broadcast(rows) if row_qtty <= BROADCAST_ROWS else rows


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the observed row count is small enough."""
    materialized_df, metrics = materialize_with_metrics(rows, row_qtty="count(*)")
    return broadcast_if_few(materialized_df, metrics["row_qtty"])


def stage(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet, which costs more to write but allows column pruning on read."""
    folder = new_scratch_folder(rows.sparkSession, "staged")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_step(rows: DataFrame) -> DataFrame:
    """Stage one of many large steps, and have Spark clean up its shuffle files immediately.

    Otherwise, shuffle files would fill the executors' disks until garbage collection runs.
    """
    with temporary_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return stage(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block for reuse across writes. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
