"""Streaming ingestion of card payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from forecourt import schemas
from forecourt.functions.numeric import total
from forecourt.operators.visits import rejection_reason, is_late
from forecourt.sources.tables import PartitionedTable
from forecourt.streaming.job import PaymentJob

_OUTPUT_SCHEMA = {**schemas.APPROVALS, "status": "string", "batch_no": "bigint"}


class ApprovalIngest(PaymentJob):
    """Appends each payment exactly once, with its ``status``, to ``accepted`` or ``quarantine``."""

    columns = schemas.APPROVALS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = PartitionedTable(
            spark, f"{folder}/accepted", _OUTPUT_SCHEMA, "batch_no"
        )
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", _OUTPUT_SCHEMA, "batch_no"
        )

    def write_payments(self, payments_df: DataFrame, batch_no: int) -> None:
        status = coalesce(
            rejection_reason(), when(is_late(), "late").otherwise("on_time")
        )
        status_df = payments_df.withColumn("status", status)
        self.accepted.partition(batch_no).replace(
            status_df.filter(rejection_reason().isNull())
        )
        self.quarantine.partition(batch_no).replace(
            status_df.filter(rejection_reason().isNotNull())
        )

    def read(self) -> DataFrame:
        """Return payment counts and amounts by received date and status, across both tables."""
        return (
            self.accepted.read()
            .union(self.quarantine.read())
            .groupBy(col("received_at").cast("date").alias("received_date"), "status")
            .agg(count("*").alias("n_approvals"), total("app_amt").alias("app_amt"))
        )
