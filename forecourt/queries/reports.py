"""Station report variants and other station and customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.axes import REGULAR, ROW_AXES
from forecourt.operators import report, sales, shares
from forecourt.operators.peer_groups import assign_peer_groups
from forecourt.operators.rivals import find_top_rivals
from forecourt.plans.monthly import publish_report, publish_report_from_approvals
from forecourt.plans.training import ensure_models
from forecourt.queries.defaults import (
    CURRENT_VERSION,
    LAST_PAYMENT_MONTH,
    USAGE_MONTH,
    create_catalog_table,
    create_model_store,
    create_scratch_table,
)
from forecourt.runtime import run_in_parallel
from forecourt.sources.csv_export import STATION_LAYOUT, USAGE_LAYOUT, load_export
from forecourt.sources.inputs import Inputs
from forecourt.sources.models import read_forests


def monthly_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers with the published forests and overwrite the station report."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    target = create_scratch_table(spark, "report")
    return publish_report(inputs.usage, inputs.stations, forests, USAGE_MONTH, target)


def monthly_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station report from the valid rows of both CSV exports and save it as a catalog table."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    usage_df, stations_df = run_in_parallel(
        spark,
        lambda export: load_export(
            *export, quarantine=create_scratch_table(spark, "bad-lines")
        ),
        [(inputs.usage_lines, USAGE_LAYOUT), (inputs.station_lines, STATION_LAYOUT)],
    )
    target = create_catalog_table(spark, "station_report")
    return publish_report(usage_df, stations_df, forests, USAGE_MONTH, target)


def report_from_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest month's station report from raw card approvals."""
    inputs = Inputs(spark, data_dir)
    forests = read_forests(inputs.trees, CURRENT_VERSION)
    return publish_report_from_approvals(
        inputs.approvals,
        inputs.stations,
        forests,
        LAST_PAYMENT_MONTH,
        create_scratch_table(spark, "report"),
    )


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the four forests, then use them to publish the report."""
    inputs = Inputs(spark, data_dir)
    forests = ensure_models(inputs.usage, create_model_store(spark), USAGE_MONTH)
    target = create_scratch_table(spark, "report")
    return publish_report(inputs.usage, inputs.stations, forests, USAGE_MONTH, target)


def report_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station report from hand labels instead of model predictions."""
    inputs = Inputs(spark, data_dir)
    return report.station_report(
        inputs.usage, inputs.labels, inputs.stations, USAGE_MONTH
    )


def station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and district for each station in the station master."""
    inputs = Inputs(spark, data_dir)
    return report.sales_report(inputs.usage, inputs.stations, USAGE_MONTH)


def preview_station_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for the first five stations by station code, as a spot check."""
    return sales.preview(sales.station_sales(Inputs(spark, data_dir).usage))


def area_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, station counts and customer counts by district, province and grand total."""
    inputs = Inputs(spark, data_dir)
    return sales.area_rollup(inputs.usage, inputs.stations)


def station_loyal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct loyal and ordinary member counts and the loyal share per station, from hand labels."""
    return shares.compute_station_shares(
        Inputs(spark, data_dir).labels, [REGULAR]
    ).dropna()


def station_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and shares per station for the three row-level axes, from hand labels."""
    return shares.compute_station_shares(Inputs(spark, data_dir).labels, ROW_AXES)


def district_share_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's shares with the district and overall medians."""
    inputs = Inputs(spark, data_dir)
    return shares.compute_district_benchmarks(inputs.labels, inputs.stations)


def top_stations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations by share for each district and customer type."""
    inputs = Inputs(spark, data_dir)
    return shares.top_stations_by_district(inputs.labels, inputs.stations)


def station_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four peer groups by customer mix."""
    return assign_peer_groups(Inputs(spark, data_dir).labels)


def station_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top three rivals, ranked by how many of its repeat customers use them."""
    return find_top_rivals(Inputs(spark, data_dir).usage)
