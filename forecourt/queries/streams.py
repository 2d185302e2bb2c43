"""Streaming queries, each of which replays a stored table in micro-batches until it is fully processed."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.axes import REGULAR, ROW_AXES
from forecourt.queries.defaults import CURRENT_VERSION
from forecourt.runtime import make_scratch_path
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests
from forecourt.streaming.aggregates import DistrictPrices, UsageCounters
from forecourt.streaming.centres import SegmentRefresh
from forecourt.streaming.feeds import replay, replay_deliveries
from forecourt.streaming.ingest import ApprovalIngest
from forecourt.streaming.newly_eligible import EligibilityTracker
from forecourt.streaming.scoring import LoyalShare, UsageScoring


def stream_approval_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each approval exactly once and return daily totals by status."""
    job = ApprovalIngest(spark, make_scratch_path(spark, "ingest"))
    return job.catch_up(_replay_as_stream(Inputs(spark, data_dir).approvals))


def stream_usage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly visit counters per station and member."""
    job = UsageCounters(spark, make_scratch_path(spark, "usage-counters"))
    return job.catch_up(_replay_as_stream(Inputs(spark, data_dir).approvals))


def stream_district_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each district's daily price per litre."""
    inputs = Inputs(spark, data_dir)
    job = DistrictPrices(
        spark, make_scratch_path(spark, "district-prices"), inputs.stations
    )
    return job.catch_up(_replay_as_stream(inputs.approvals))


def stream_newly_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit at which each member became a repeat customer of a station."""
    job = EligibilityTracker(spark, make_scratch_path(spark, "newly-eligible"))
    return job.catch_up(_replay_as_stream(Inputs(spark, data_dir).approvals))


def stream_score_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming usage rows on the commute, full-tank and weekend axes."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION, ROW_AXES)
    job = UsageScoring(spark, make_scratch_path(spark, "usage-scores"), forests)
    return job.catch_up(_replay_as_stream(inputs.usage))


def stream_loyal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's loyal share as members' visit totals grow."""
    inputs = Inputs(spark, data_dir)
    (forest,) = read_forests(inputs.trees, CURRENT_VERSION, [REGULAR])
    job = LoyalShare(spark, make_scratch_path(spark, "loyal-share"), forest)
    return job.catch_up(_replay_as_stream(inputs.usage))


def stream_segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both centroids of each axis after every micro-batch, decaying the weight of older rows."""
    job = SegmentRefresh(spark, make_scratch_path(spark, "centres"))
    return job.catch_up(_replay_as_stream(Inputs(spark, data_dir).usage))


def stream_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the centroids over the numbered usage deliveries, in which behaviour drifts and prices rise."""
    job = SegmentRefresh(spark, make_scratch_path(spark, "centres"))
    deliveries_df = Inputs(spark, data_dir).usage_deliveries
    for stream_df in replay_deliveries(deliveries_df, make_scratch_path(spark, "feed")):
        job.catch_up(stream_df)
    return job.read()


def _replay_as_stream(table: DataFrame) -> DataFrame:
    return replay(table, make_scratch_path(table.sparkSession, "feed"))
