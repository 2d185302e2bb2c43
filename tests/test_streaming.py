"""Tests for streaming jobs: checkpoint recovery and updates to previously emitted results."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from forecourt import REGULAR, ModelError, schemas
from forecourt.operators.joins import filter_to_matching_keys, bloom_semi_join
from forecourt.queries import streams, streams_sql
from forecourt.queries.segments_sql import SEGMENT_CENTROIDS
from forecourt.streaming.aggregates import DistrictPrices, UsageCounters
from forecourt.streaming.batch_log import BatchLog
from forecourt.streaming.centres import SegmentRefresh
from forecourt.streaming.feeds import read_file_stream, replay
from forecourt.streaming.ingest import ApprovalIngest
from forecourt.streaming.newly_eligible import EligibilityTracker
from forecourt.streaming.scoring import LoyalShare, UsageScoring
from tests.builders import (
    approvals,
    make_payment,
    get_physical_plan,
    make_stump_forest,
    usage,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


def inject_failure_after_write(job, failing_batch: int):
    """Make the job fail at the worst point: after a batch is written, before Spark commits it."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch:
            raise InterruptedError("stopped by the test")

    job.write_batch = write_then_fail
    return job


@pytest.fixture(autouse=True)
def two_state_partitions(configure):
    """Use two shuffle partitions, since each state partition writes several files per batch."""
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one input file and resumes a job from its checkpoint."""

    def append_and_run(job, df):
        source_dir = str(tmp_path / "feed")
        df.coalesce(1).write.parquet(source_dir, mode="append")
        return job.catch_up(
            read_file_stream(spark, source_dir, dict(df.dtypes), files_per_batch=1)
        )

    return append_and_run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (ApprovalIngest, "approvals", streams_sql.STREAM_APPROVAL_INGEST),
        (UsageCounters, "approvals", streams_sql.STREAM_USAGE_COUNTERS),
        (DistrictPrices, "approvals", streams_sql.STREAM_DISTRICT_DAILY_PRICE),
        (EligibilityTracker, "approvals", streams_sql.STREAM_NEWLY_ELIGIBLE),
        (UsageScoring, "usage", streams_sql.STREAM_SCORE_USAGE),
        (LoyalShare, "usage", streams_sql.STREAM_LOYAL_SHARE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_checkpoint_recovery_is_exactly_once(
    spark, small, forests, tmp_path, job, table, sql
):
    extra_args = {
        DistrictPrices: [small.stations],
        UsageScoring: [forests[1:]],
        LoyalShare: forests[:1],
    }
    job_args = (spark, str(tmp_path / "job"), *extra_args.get(job, []))
    stream_df = replay(getattr(small, table), str(tmp_path / "feed"))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inject_failure_after_write(job(*job_args), failing_batch=1).catch_up(stream_df)
    assert_tables_equal(job(*job_args).catch_up(stream_df), run_sql(sql, small.folder))


def test_ingest_deduplicates_without_state_store(spark, tmp_path, deliver):
    job = ApprovalIngest(spark, str(tmp_path / "job"))
    old_row = make_payment(1, "2020-01-01")
    null_ts_row = make_payment(2, "2021-07-01", received_at=None)
    deliver(job, approvals(spark, *[old_row] * 5000, null_ts_row))
    deliver(job, approvals(spark, make_payment(3, "2021-07-01"), old_row, null_ts_row))
    assert_rows_equal(job.accepted.read().select("approval_id"), [(1,), (2,), (3,)])
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_batch_log_is_compacted_and_read_by_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("forecourt.streaming.batch_log.FAN_IN", 2)
    log = BatchLog(spark, str(tmp_path), {"id": "bigint"}, col("id") % 3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(spark.range(4 * batch_id, 4 * batch_id + 4), batch_id)
    df = log.before(5, like=spark.range(1))
    assert_rows_equal(df, [(n,) for n in range(0, 20, 3)])
    assert (
        get_physical_plan(df).count("FileScan") == 2
        and (tmp_path / "0-3" / "part=0").exists()
    )
    assert log.before(0, like=spark.range(1)).isEmpty()


def test_semi_joins_filter_to_matching_keys_without_broadcast(spark, no_broadcast):
    history_df = spark.range(100_000).selectExpr("id % 50000 AS id", "id AS n")
    keys_df = spark.range(500)
    assert bloom_semi_join(history_df, keys_df, xxhash64("id")).count() <= 1010
    assert_tables_equal(
        filter_to_matching_keys(history_df, keys_df, ["id"], "n"),
        history_df.where("id < 500"),
    )


def test_late_visit_updates_or_retracts_eligibility(spark, tmp_path, deliver):
    job = EligibilityTracker(spark, str(tmp_path / "job"))
    visits = [make_payment(day, f"2021-07-0{day}") for day in range(1, 7)]
    expired_visit = make_payment(10, "2021-01-31 23:59:59")
    assert_rows_equal(
        deliver(job, approvals(spark, *visits, expired_visit)),
        [("001", "m1", 6, datetime(2021, 7, 6), 6)],
    )
    late_df = approvals(spark, make_payment(11, "2021-02-01"), visits[0])
    assert_rows_equal(
        deliver(job, late_df), [("001", "m1", 5, datetime(2021, 7, 5), 6)]
    )
    assert deliver(
        job, approvals(spark, make_payment(12, "2021-03-01", oil_ml=900_000))
    ).isEmpty()


def test_usage_at_one_station_updates_loyalty_at_another(spark, tmp_path, deliver):
    job = LoyalShare(spark, str(tmp_path / "job"), make_stump_forest(REGULAR, 0.8))
    assert_rows_equal(
        deliver(job, usage(spark, {}, {"member_no": "m2"})), [("001", 0, 2, 1.0)]
    )
    assert_rows_equal(
        deliver(job, usage(spark, {"reg_no": None, "app_cnt": 5})), [("001", 1, 1, 0.5)]
    )
    cancellations_df = usage(
        spark, {"app_cnt": -15}, {"member_no": "m2", "app_cnt": -10}
    )
    assert deliver(job, cancellations_df).isEmpty()


def test_row_level_scoring_rejects_loyalty_forest(spark, tmp_path, forests):
    with pytest.raises(ModelError, match="other rows"):
        UsageScoring(spark, str(tmp_path), forests)


def test_centroids_update_with_exponential_decay(spark, tmp_path, deliver):
    def make_usage(*litres):
        return usage(spark, *({"avg_oil_amt": value} for value in litres))

    def make_job():
        return SegmentRefresh(spark, str(tmp_path / "job"), decay=0.5)

    assert deliver(make_job(), make_usage(30)).isEmpty()
    deliver(make_job(), make_usage(10, 14, 60, 64))
    with pytest.raises(StreamingQueryException):
        deliver(inject_failure_after_write(make_job(), failing_batch=2), make_usage(20))
    centroids_df = make_job().catch_up(
        read_file_stream(spark, str(tmp_path / "feed"), schemas.USAGE, 1)
    )
    litres_df = centroids_df.where("feature = 'avg_oil_amt'")
    assert_rows_equal(
        litres_df.select("batch_no", "cluster_no", "centre", "weight", "n_rows"),
        [
            (1, 0, (30 / 2 + 10 + 14) / 2.5, 2.5, 3),
            (1, 1, 62.0, 2.0, 2),
            (2, 0, (30 / 4 + (10 + 14) / 2 + 20) / 2.25, 2.25, 4),
            (2, 1, 62.0, 1.0, 2),
        ],
    )


def test_streaming_centroids_approximate_batch_centroids(spark, medium_dir):
    history = streams.stream_segment_refresh(spark, medium_dir).toPandas()
    expected = run_sql(SEGMENT_CENTROIDS, medium_dir).to_pandas()
    assert history.batch_no.nunique() > 1
    latest = history[history.batch_no == history.batch_no.max()]
    assert len(latest) == 26 and latest.n_rows.sum() == expected.n_rows.sum()
    joined = latest.merge(expected, on=["axis", "cluster_no", "feature"])
    assert (
        (joined.centre - joined.mean_value).abs()
        < 0.02 * (joined.max_value - joined.min_value)
    ).all()


@pytest.mark.parametrize("cut_by", ["reg_no", "member_no"])
def test_loyalty_centroids_are_independent_of_batching(
    spark, small, tmp_path, deliver, cut_by
):
    job = SegmentRefresh(spark, str(tmp_path / "job"), decay=1)
    for bucket in range(2):
        centroids_df = deliver(
            job, small.usage.where(pmod(F.hash(cut_by), 2) == bucket)
        )
    centroids_df = centroids_df.where("batch_no = 1 AND axis = 'regular'")
    columns = "cluster_no, feature, mean_value AS centre, n_rows"
    sql = f"SELECT {columns} FROM ({SEGMENT_CENTROIDS}) WHERE axis = 'regular'"
    expected = run_sql(sql, small.folder)
    assert_tables_equal(centroids_df.select(expected.column_names), expected)
