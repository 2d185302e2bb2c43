"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.runtime import cached
from forecourt.streaming.batch_log import BatchLog


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one shared ``folder``.

    After a restart, Spark retries the unfinished batch with the same batch number. Writes are
    idempotent: every job writes a batch to directories named by that number, using only that batch
    and earlier ones, so a retry overwrites any partial output and no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger at an ``interval`` such as ``"5 minutes"``, or run until input is exhausted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class PaymentJob(StreamJob):
    """A job that deduplicates payments across batches, however late the duplicates arrive.

    Processed ids are stored in a log rather than in streaming state. A duplicate has the same
    ``received_at`` as its original, so a batch reads only the days on which its own payments were
    received.
    """

    columns = schemas.VISITS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        log_schema = {
            name: schemas.APPROVALS[name] for name in ("approval_id", "received_at")
        }
        received_day = zeroifnull(unix_date(col("received_at").cast("date")))
        self._seen = BatchLog(spark, f"{folder}/seen", log_schema, received_day)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return schemas.conform(stream_df, self.columns, "approvals")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        seen_ids_df = self._seen.before(batch_no, like=batch_df).select("approval_id")
        with cached(
            batch_df.distinct().join(seen_ids_df, "approval_id", "left_anti")
        ) as payments_df:
            self._seen.append(payments_df, batch_no)
            self.write_payments(payments_df, batch_no)

    @abstractmethod
    def write_payments(self, payments_df: DataFrame, batch_no: int) -> None:
        """Update the tables with payments not seen in any earlier batch."""
