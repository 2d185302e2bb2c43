"""Output tables that jobs overwrite in full or one partition at a time.

Spark's overwrite mode deletes the existing data before computing the new rows. When a table
already exists, the new rows are therefore staged in the shared directory first. A failed
computation leaves the old table intact, and the new rows can be derived from the old ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import InputError
from forecourt.runtime import snapshot
from forecourt.schemas import Schema, to_ddl
from forecourt.sources.files import (
    SUCCESS_MARKER_CONF,
    is_complete,
    list_partition_values,
)


class Table(Protocol):
    """A job's output target: a directory, a catalog table or a database table."""

    def read(self) -> DataFrame:
        """Read the table."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory. After an incomplete write, reads fail until it is overwritten."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            raise InputError(f"no complete table at {self.path}")
        return self.spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        staged_df = snapshot(df) if self.exists() else df
        staged_df.write.option(SUCCESS_MARKER_CONF, True).parquet(
            self.path, mode="overwrite"
        )
        return self.spark.read.schema(df.schema).parquet(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the session catalog, stored at ``path`` or in the warehouse."""

    spark: SparkSession
    name: str
    path: str | None = None

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> DataFrame:
        options = {"path": self.path} if self.path else {}
        staged_df = snapshot(df) if self.spark.catalog.tableExists(self.name) else df
        staged_df.write.saveAsTable(
            self.name, format="parquet", mode="overwrite", **options
        )
        return self.read()


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose partitions are written independently, each to its own directory.

    Overwriting a partition, even with no rows, does not affect the others. Incomplete partitions
    are skipped on read until they are rewritten. ``schema`` includes the partition column ``key``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: str

    def partitions(self, predicate: Callable[[str], bool] | None = None) -> list[str]:
        """List the values of the complete partitions, optionally filtered by ``predicate``."""
        candidates = filter(
            predicate, list_partition_values(self.spark, self.path, self.key)
        )
        return [value for value in candidates if self.partition(value).exists()]

    def partition(self, value: object) -> ParquetTable:
        """Return a single partition as a table without the partition column."""
        return ParquetTable(self.spark, f"{self.path}/{self.key}={value}")

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        values = self.partitions() if partitions is None else partitions
        paths = [self.partition(value).path for value in values]
        reader = self.spark.read.schema(to_ddl(self.schema))
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema)
