"""Intermediate tables on shared storage that survive executor loss and last for one operator run."""

import itertools
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import make_scratch_path
from forecourt.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for an operator run's scratch directory, which is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = make_scratch_path(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        file_system, scratch_dir = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_dir, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage and give Spark size statistics.

        Its shuffle files are not needed after the write, so Spark is configured to delete them
        immediately instead of waiting for garbage collection.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)
