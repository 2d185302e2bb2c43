"""Card payment archive, partitioned by month so that a run reads only its usage window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from forecourt import schemas
from forecourt.functions.dates import is_in_month_range, format_year_month
from forecourt.functions.numeric import total
from forecourt.months import Month
from forecourt.sources.files import list_partition_values

UNKNOWN_MONTH = "unknown"


@dataclass(frozen=True)
class ApprovalArchive:
    """Deduplicated payments, including invalid ones, partitioned by approval month (``ym``)."""

    spark: SparkSession
    path: str

    def write(self, approvals: DataFrame) -> None:
        """Merge payments into the archive, rewriting each affected partition with its existing rows."""
        to_write = _with_month_partition(approvals)
        if list_partition_values(self.spark, self.path, "ym"):
            months = [row.ym for row in to_write.select("ym").distinct().collect()]
            to_write = to_write.union(self.read().filter(col("ym").isin(months)))
        self._replace_months(to_write)

    def write_month(self, approvals: DataFrame, month: str) -> None:
        """Overwrite the partition for ``month`` with that month's rows from ``approvals``."""
        parsed_month = Month.parse(month)
        self._replace_months(
            _with_month_partition(approvals).filter(
                is_in_month_range("approved_at", parsed_month, parsed_month)
            )
        )

    def read(self) -> DataFrame:
        schema = schemas.to_ddl({**schemas.APPROVALS, "ym": "string"})
        return self.spark.read.schema(schema).parquet(self.path)

    def read_window(self, month: str) -> DataFrame:
        """Read payments in the usage window ending in ``month``, pruning all other partitions."""
        return self.read().filter(col("ym").isin(*map(str, Month.parse(month).window)))

    def summary(self) -> DataFrame:
        """Return control totals for each partition."""
        return (
            self.read()
            .groupBy("ym")
            .agg(
                count("*").alias("n_approvals"),
                count_distinct("card_no").alias("n_cards"),
                total("app_amt").alias("app_amt"),
                total(length("memo")).alias("memo_chars"),
            )
        )

    def _replace_months(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``. Spark stages them and commits once all are written."""
        writer = df.distinct().write.partitionBy("ym")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )


def _with_month_partition(approvals: DataFrame) -> DataFrame:
    ym = coalesce(format_year_month("approved_at"), lit(UNKNOWN_MONTH))
    return schemas.conform(approvals, schemas.APPROVALS, "approvals").withColumn(
        "ym", ym
    )
