"""Queries built on individual card payments and station master change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.dates import month_start_timestamp
from forecourt.months import Month
from forecourt.operators import trends
from forecourt.plans.archive import ApprovalArchive
from forecourt.plans.monthly import publish_usage
from forecourt.plans.share_history import ShareHistory
from forecourt.plans.station_master import StationMaster
from forecourt.plans.usage_window import UsageWindow
from forecourt.queries.defaults import (
    CURRENT_VERSION,
    FIRST_PAYMENT_MONTH,
    FIRST_FULL_WINDOW_MONTH,
    LAST_PAYMENT_MONTH,
    create_scratch_table,
)
from forecourt.runtime import make_scratch_path
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests


def usage_from_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage table for the latest six months."""
    inputs = Inputs(spark, data_dir)
    target = create_scratch_table(spark, "usage")
    return publish_usage(inputs.approvals, inputs.stations, LAST_PAYMENT_MONTH, target)


def usage_window_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous month's window as of its month end, roll it forward, and return the changes."""
    approvals = Inputs(spark, data_dir).approvals
    previous_month = Month.parse(LAST_PAYMENT_MONTH) - 1
    window = UsageWindow(spark, make_scratch_path(spark, "usage-window"))
    window.start(
        _filter_received_by_month_end(previous_month, approvals), str(previous_month)
    )
    window.roll(approvals, LAST_PAYMENT_MONTH)
    return window.changes(LAST_PAYMENT_MONTH)


def archive_approvals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive payments by month, overwrite March 2021, and return control totals per partition."""
    approvals = Inputs(spark, data_dir).approvals
    archive = ApprovalArchive(spark, make_scratch_path(spark, "archive"))
    archive.write(approvals)
    archive.write_month(approvals, "202103")
    return archive.summary()


def station_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly and trailing six-month sales for all months with payments."""
    approvals = Inputs(spark, data_dir).approvals
    return trends.compute_monthly_sales(
        approvals, FIRST_PAYMENT_MONTH, LAST_PAYMENT_MONTH
    )


def station_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first month as of its month end, then restate it and add the remaining months."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    first_month = Month.parse(FIRST_FULL_WINDOW_MONTH)
    months = [
        str(month) for month in first_month.through(Month.parse(LAST_PAYMENT_MONTH))
    ]
    history = ShareHistory(spark, make_scratch_path(spark, "share-history"))
    history.publish(
        _filter_received_by_month_end(first_month, inputs.approvals),
        inputs.stations,
        forests,
        months[:1],
    )
    history.publish(inputs.approvals, inputs.stations, forests, months)
    return history.read()


def customer_type_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer type transitions between the first complete window and the latest one."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    return trends.compute_type_migration(
        inputs.approvals,
        inputs.stations,
        forests,
        FIRST_FULL_WINDOW_MONTH,
        LAST_PAYMENT_MONTH,
    )


def station_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the station master, merge all change events into it, and read it back."""
    inputs = Inputs(spark, data_dir)
    master = StationMaster(spark, make_scratch_path(spark, "station-master"))
    master.start(inputs.stations)
    master.apply(inputs.station_changes)
    return master.read()


def district_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by district, using each station's district as of the payment time."""
    inputs = Inputs(spark, data_dir)
    return trends.district_sales_as_of(
        inputs.approvals, inputs.stations, inputs.station_changes
    )


def _filter_received_by_month_end(month: Month, approvals: DataFrame) -> DataFrame:
    return approvals.filter(col("received_at") < month_start_timestamp(month + 1))
