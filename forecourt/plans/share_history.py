"""Monthly history of each station's customer type shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, to_date

from forecourt.functions.dates import month_number
from forecourt.operators.forest import Forest
from forecourt.operators.scoring import score_by_axis
from forecourt.operators.trends import compute_counters_for_windows
from forecourt.operators.visits import usage_from_counters
from forecourt.runtime import run_in_parallel, materialize
from forecourt.sources.tables import PartitionedTable

_HISTORY_SCHEMA = {
    "md_yearmonth": "string",
    "reg_no": "string",
    "axis": "string",
    "n_rows": "bigint",
    "share": "double",
}


class ShareHistory:
    """A table with one row per month, station and axis, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _HISTORY_SCHEMA, "md_yearmonth")

    def publish(
        self,
        approvals: DataFrame,
        stations: DataFrame,
        forests: Sequence[Forest],
        months: Sequence[str],
    ) -> None:
        """Write ``months`` to the history, restating any that already exist.

        Each month is recomputed in full, so overwriting its partition applies inserts, updates and
        deletes in one step. Other months are unaffected, even if the run fails partway through.
        """
        monthly_counters = compute_counters_for_windows(approvals, months)

        def publish_month(month: str) -> None:
            usage = usage_from_counters(monthly_counters, stations, month)
            shares = materialize(
                score_by_axis(usage, forests, keep=["reg_no"])
                .groupBy("reg_no", "axis")
                .agg(count("*").alias("n_rows"), avg("predicted").alias("share"))
            )
            self._table.partition(month).replace(shares)

        run_in_parallel(
            monthly_counters.sparkSession, publish_month, sorted(set(months))
        )

    def read(self) -> DataFrame:
        """Read the history, deriving ``prev_share`` at read time so that it reflects restatements."""
        prev_month_window = (
            Window.partitionBy("reg_no", "axis")
            .orderBy(month_number(to_date("md_yearmonth", "yyyyMM")))
            .rangeBetween(-1, -1)
        )
        return self._table.read().withColumn(
            "prev_share", F.max("share").over(prev_month_window)
        )
