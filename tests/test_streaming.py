"""Test that streaming results are independent of batching, arrival order, duplicates and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from drawhouse.sources.documents import read_complete_draws, parse_typed_fields
from drawhouse.streaming import job as stream_job
from drawhouse.streaming.alerts import SimilarDrawAlerts
from drawhouse.streaming.health import DailyIntake, RefetchBursts
from drawhouse.streaming.job import read_save_stream
from drawhouse.streaming.landing import LandingStream
from drawhouse.streaming.summaries import BallCounts, MonthlySales
from tests.building import make_edge_case_tables, save, write_table
from tests.comparing import assert_matches_sql, assert_rows

JOBS = {
    "stream_landing_upsert": LandingStream,
    "stream_ball_counts": BallCounts,
    "stream_monthly_sales": MonthlySales,
    "stream_similar_alerts": SimilarDrawAlerts,
    "stream_daily_intake": DailyIntake,
    "stream_refetch_bursts": RefetchBursts,
}


def inject_failure_after_write(job):
    """Patch the job to fail after writing a batch, so Spark replays that batch on restart."""
    write_batch = job.write_batch

    def write_then_fail(batch_df):
        write_batch(batch_df)
        raise RuntimeError("stopped by the test")

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent_with_late_and_duplicate_saves(
    spark, awkward_dir, tmp_path, name
):
    source_dir = tmp_path / "saves"
    saves = make_edge_case_tables()["draw_files"]
    inputs = (
        [read_complete_draws(spark, awkward_dir)]
        if JOBS[name] is SimilarDrawAlerts
        else []
    )

    def create_job():
        return JOBS[name](spark, str(tmp_path / "job"), *inputs)

    write_table(source_dir / "1.parquet", "draw_files", saves[:100])
    create_job().catch_up(read_save_stream(spark, str(source_dir)))
    write_table(source_dir / "2.parquet", "draw_files", saves[80:])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inject_failure_after_write(create_job()).catch_up(
            read_save_stream(spark, str(source_dir))
        )
    job = create_job()
    result_df = job.catch_up(read_save_stream(spark, str(source_dir)))

    if isinstance(job, LandingStream):
        assert_rows(
            job.unreadable.read().select("save_id"), [(n,) for n in range(302, 309)]
        )
        raw_df = result_df.select("contest_number", "save_id", "saved_at", "payload")
        result_df = parse_typed_fields(
            raw_df, "draw_date", "collected_amount", "remarks"
        )
    assert_matches_sql(result_df, name, awkward_dir)


def test_monthly_sales_drops_month_emptied_by_correction(spark, tmp_path):
    source_dir = tmp_path / "saves"
    source_dir.mkdir()
    job = MonthlySales(spark, str(tmp_path / "job"))
    assert job.catch_up(read_save_stream(spark, str(source_dir))).isEmpty()
    for save_id, (draw_date, expected_months) in enumerate(
        [("1/1/2020", [(202001,)]), (None, [])]
    ):
        correction = save(save_id, 7, save_id, dataApuracao=draw_date)
        write_table(source_dir / f"{save_id}.parquet", "draw_files", [correction])
        result_df = job.catch_up(
            read_save_stream(spark, str(source_dir), files_per_batch=1)
        )
        assert_rows(result_df.select("year_month_nbr"), expected_months)


def test_late_save_merges_two_bursts_in_running_job(spark, tmp_path):
    def ingest_saves(filename, *hours):
        saves = [save(hour, 1, hour) for hour in hours]
        write_table(tmp_path / filename, "draw_files", saves)
        (tmp_path / filename).rename(source_dir / filename)
        query.processAllAvailable()
        return job.result().select("save_qtty")

    source_dir = tmp_path / "saves"
    source_dir.mkdir()
    job = RefetchBursts(spark, str(tmp_path / "job"))
    query = job.start(
        read_save_stream(spark, str(source_dir)), interval="200 milliseconds"
    )
    try:
        assert_rows(ingest_saves("early.parquet", 0, 1, 49, 50), [(2,), (2,)])
        assert_rows(ingest_saves("late.parquet", 25), [(5,)])
    finally:
        query.stop()


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "BATCH_BYTES", 1)
    for n in range(2):
        write_table(tmp_path / "saves" / f"{n}.parquet", "draw_files", [save(n, 1, n)])
    job = RefetchBursts(spark, str(tmp_path / "job"))
    query = job.start(read_save_stream(spark, str(tmp_path / "saves")))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)
    assert_rows(job.result().select("save_qtty"), [(2,)])
