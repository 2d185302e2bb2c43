"""Rolling six-month usage totals, updated incrementally each month."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when, zeroifnull

from forecourt import schemas
from forecourt.errors import InputError
from forecourt.functions.dates import is_in_month_range, month_start_timestamp
from forecourt.months import Month
from forecourt.operators.visits import in_usage_window, visits
from forecourt.schemas import PAIR
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import PartitionedTable

OVERLAP = timedelta(days=31)

_METRIC_COLUMNS = ("app_cnt", "app_amt", "oil_ml")
_TOTALS_SCHEMA = dict.fromkeys(PAIR, "string") | dict.fromkeys(
    _METRIC_COLUMNS, "bigint"
)


class UsageWindow:
    """Visit count, amount and volume (ml) per station and member, versioned by month.

    Every counted visit is logged. Only logged visits are subtracted and only unlogged visits are
    added, so none is double-counted and no total goes negative. To pick up late-arriving visits,
    a roll looks back ``overlap`` from the latest counted ``received_at``, so deliveries may be
    out of order by that much. If ``overlap`` is None, a roll reconciles all six months against
    the log. That is exact for any delivery order and backfills visits that earlier rolls missed.
    """

    def __init__(
        self, spark: SparkSession, path: str, overlap: timedelta | None = OVERLAP
    ):
        self._totals = KeyedTable(spark, f"{path}/totals", _TOTALS_SCHEMA, PAIR)
        log_schema = {**schemas.VISITS, "counted_in": "string"}
        self._counted = PartitionedTable(
            spark, f"{path}/counted", log_schema, "counted_in"
        )
        self._overlap = overlap

    def exists(self) -> bool:
        return bool(self._totals.versions())

    def start(self, approvals: DataFrame, month: str) -> None:
        """Run the initial full load for the window ending in ``month``."""
        first_month = Month.parse(month)
        if set(self._totals.versions()) - {first_month.number}:
            raise InputError("the usage window has been started with another month")
        new_visits = visits(
            approvals.filter(in_usage_window(first_month)), keep=["received_at"]
        )
        new_visits = self._counted.partition(first_month).replace(new_visits)
        self._totals.merge(
            _compute_signed_totals(new_visits.withColumn("sign", lit(1))),
            first_month.number,
        )

    def roll(self, approvals: DataFrame, month: str) -> None:
        """Advance the window to ``month``; a no-op if that month is already stored.

        Only new and expired visits are aggregated, and only the affected pairs are written.
        """
        target_month = Month.parse(month)
        if target_month.number in self._totals.versions():
            return
        new_visits = self._counted.partition(target_month).replace(
            self.uncounted(approvals, month)
        )
        expired_month = target_month.window[0] - 1
        expired_visits = self._counted_in(target_month - 1).filter(
            is_in_month_range("approved_at", expired_month, expired_month)
        )
        signed_visits = new_visits.withColumn("sign", lit(1)).union(
            expired_visits.withColumn("sign", lit(-1))
        )
        self._totals.add(_compute_signed_totals(signed_visits), target_month.number)

    def uncounted(self, approvals: DataFrame, month: str) -> DataFrame:
        """Return the visits a roll to ``month`` would add, using date filters that can be pushed down."""
        target_month = Month.parse(month)
        self._require(target_month - 1)
        counted_visits = self._counted_in(target_month - 1)
        in_lookback = self._may_be_late(counted_visits, target_month)
        candidates = approvals.filter(
            in_usage_window(target_month)
            & (
                in_lookback
                | is_in_month_range("approved_at", target_month, target_month)
            )
        )
        counted_ids = counted_visits.filter(in_lookback).select("approval_id")
        return visits(candidates, keep=["received_at"]).join(
            counted_ids, "approval_id", "left_anti"
        )

    def read(self, month: str) -> DataFrame:
        target_month = Month.parse(month)
        self._require(target_month)
        return self._totals.read(as_of=target_month.number)

    def changes(self, month: str) -> DataFrame:
        """Diff ``month`` against the prior month, returning each pair's new metrics and ``change_kind``."""
        previous, current = (
            self.read(str(ym)).select(*PAIR, struct(*_METRIC_COLUMNS).alias(side))
            for side, ym in (("old", Month.parse(month) - 1), ("new", month))
        )
        change_kind = (
            when(col("old").isNull(), "inserted")
            .when(col("new").isNull(), "deleted")
            .when(col("old") != col("new"), "updated")
            .otherwise("unchanged")
        )
        metrics = [zeroifnull(col("new")[name]).alias(name) for name in _METRIC_COLUMNS]
        return previous.join(current, list(PAIR), "full").select(
            *PAIR, *metrics, change_kind.alias("change_kind")
        )

    def _may_be_late(self, counted_visits: DataFrame, target_month: Month) -> Column:
        """Build a predicate for payments received recently enough that the last run may have missed them."""
        if self._overlap is None:
            return lit(True)
        (watermark,) = counted_visits.agg(
            (
                least(F.max("received_at"), month_start_timestamp(target_month))
                - self._overlap
            ).cast("string")
        ).first()
        received_at = col("received_at")
        return received_at.isNull() | (
            received_at >= lit(watermark).cast("timestamp_ntz")
        )

    def _require(self, month: Month) -> None:
        if month.number not in self._totals.versions():
            raise InputError(f"the usage window of {month} has not been stored")

    def _counted_in(self, month: Month) -> DataFrame:
        """Return the visits counted in the totals of ``month``. Partitions before its window hold none."""
        versions = self._totals.versions()
        visit_log = self._counted.read(
            [run_month for run_month in month.window if run_month.number in versions]
        )
        return visit_log.filter(in_usage_window(month)).drop("counted_in")


def _compute_signed_totals(signed_visits: DataFrame) -> DataFrame:
    """Sum the visit metrics per station-member pair, weighting each visit by ``sign``."""
    return signed_visits.groupBy(*PAIR).agg(
        F.sum("sign").alias("app_cnt"),
        *(F.sum(col("sign") * col(name)).alias(name) for name in ("app_amt", "oil_ml")),
    )
