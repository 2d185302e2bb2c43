"""Running totals over the payment stream.

New visits in each micro-batch are aggregated by key and added to the stored totals. There is no
watermark, so late-arriving visits are always counted.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from forecourt.functions.numeric import total
from forecourt.operators.stations import with_district
from forecourt.operators.visits import (
    COUNTER_COLUMNS,
    is_late,
    compute_monthly_counters,
    price_per_litre,
    visits,
)
from forecourt.schemas import PAIR, Schema
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.job import PaymentJob


class RunningTotals(PaymentJob):
    """Maintains a table of running sums of the ``values`` columns, grouped by ``keys``."""

    keys: Schema
    values: Schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", {**self.keys, **self.values}, self.keys
        )

    @abstractmethod
    def amounts(self, payments_df: DataFrame) -> DataFrame:
        """Aggregate a batch of payments into per-key counter increments."""

    def write_payments(self, payments_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.amounts(payments_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class UsageCounters(RunningTotals):
    """Visit counters per month, station and member, used as input to ``usage_from_counters``."""

    keys = dict.fromkeys(("ym", *PAIR), "string")
    values = dict.fromkeys(COUNTER_COLUMNS, "bigint")

    def amounts(self, payments_df: DataFrame) -> DataFrame:
        return compute_monthly_counters(payments_df)


class DistrictPrices(RunningTotals):
    """Daily average price per district. Late visits are counted but excluded from the price."""

    keys = {"gungu_cd": "string", "sale_date": "date"}
    values = dict.fromkeys(("app_cnt", "n_late", "app_amt", "oil_ml"), "bigint")

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        self.stations = stations

    def amounts(self, payments_df: DataFrame) -> DataFrame:
        visits_df = visits(
            payments_df.withColumn("is_late", is_late()), keep=["is_late"]
        )
        is_on_time = ~col("is_late")
        return (
            with_district(visits_df, self.stations, spread_by="approval_id")
            .groupBy("gungu_cd", col("approved_at").cast("date").alias("sale_date"))
            .agg(
                count_if(is_on_time).alias("app_cnt"),
                count_if("is_late").alias("n_late"),
                *(
                    total(when(is_on_time, col(c))).alias(c)
                    for c in ("app_amt", "oil_ml")
                ),
            )
        )

    def read(self) -> DataFrame:
        avg_price = price_per_litre(col("app_amt"), col("oil_ml")).alias(
            "gungu_avg_prc"
        )
        return self.table.read().select(*self.keys, "app_cnt", "n_late", avg_price)
