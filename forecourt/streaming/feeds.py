"""File stream sources, and helpers to replay a stored table as a file stream."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import Schema, to_ddl

REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 20_000
_MAX_ROWS_PER_FILE = 4_000_000


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder``, oldest first, by default with no per-batch limit."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(folder)


def replay(df: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a table as several micro-batches to backfill a streaming job.

    The table is split, without a shuffle, into enough files for each batch to utilize the cluster.
    """
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / n_batches) or 1
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
    )
    rows_per_file = min(math.ceil(rows_per_batch / parallelism), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_file_stream(
        spark, folder, dict(df.dtypes), math.ceil(n_files / n_batches)
    )


def replay_deliveries(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Replay a table in ``delivery_no`` order, yielding the stream after each delivery."""
    for (delivery_no,) in sorted(df.select("delivery_no").distinct().collect()):
        delivery_df = df.filter(df.delivery_no == delivery_no).drop("delivery_no")
        delivery_df.write.parquet(folder, mode="append")
        yield read_file_stream(df.sparkSession, folder, dict(delivery_df.dtypes))
