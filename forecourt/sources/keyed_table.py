"""Upserts and deletes on plain Parquet."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, xxhash64

from forecourt.operators.joins import bloom_semi_join
from forecourt.runtime import cached
from forecourt.schemas import Schema
from forecourt.sources.tables import PartitionedTable

# Compact into a full snapshot after this many versions, to limit read amplification.
COMPACT_AFTER = 16


class KeyedTable:
    """A versioned merge-on-read table with one row per key.

    Each merge writes only the changed rows to its own partition, and reads keep the latest row
    per key. Merges are therefore atomic and idempotent per version, and their cost scales with
    the size of the change. Earlier versions remain readable; old files are never removed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.columns = list(schema)
        self.values = [name for name in schema if name not in self.keys]
        storage_schema = {**schema, "is_deleted": "boolean", "version": "bigint"}
        self._changes = PartitionedTable(
            spark, f"{path}/changes", storage_schema, "version"
        )
        self._compacted = PartitionedTable(
            spark, f"{path}/compacted", storage_schema, "version"
        )

    def versions(self) -> list[int]:
        return _list_versions(self._changes)

    def merge(
        self, df: DataFrame, version: int, delete_when: Column | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key, deleting rows that match ``delete_when``."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        self._write(self._changes, df.withColumn("is_deleted", is_deleted), version)
        _, change_versions = self._needed_for(version)
        if len(change_versions) >= COMPACT_AFTER:
            snapshot_df = self.read(as_of=version - 1).withColumn(
                "is_deleted", lit(False)
            )
            self._write(self._compacted, snapshot_df, version - 1)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add ``increments_df`` to the stored counters, deleting rows that become all zero.

        A Bloom filter is applied while scanning stored rows, so few unaffected keys are shuffled.
        """
        updates_df = increments_df.select(*self.columns, lit(True).alias("is_touched"))
        aggs = [
            F.max("is_touched").alias("is_touched"),
            *(F.sum(c).alias(c) for c in self.values),
        ]
        with cached(updates_df.filter(~self._is_all_zero())) as updates_df:
            existing_df = self._read(version - 1, near=updates_df)
            totals = updates_df.unionByName(
                existing_df, allowMissingColumns=True
            ).groupBy(*self.keys)
            totals = totals.agg(*aggs).filter("is_touched")
            self.merge(totals, version, delete_when=self._is_all_zero())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of version ``as_of``, defaulting to the latest version."""
        return self._read(as_of)

    def _read(self, as_of: int | None, near: DataFrame | None = None) -> DataFrame:
        base_versions, change_versions = self._needed_for(as_of)
        df = self._changes.read(change_versions)
        if base_versions:
            df = df.unionByName(self._compacted.read(base_versions))
        if near is not None and (base_versions or change_versions):
            df = bloom_semi_join(df, near, xxhash64(*self.keys))
        if len(base_versions) + len(change_versions) > 1:
            latest_values = [
                max_by(c, "version").alias(c) for c in [*self.values, "is_deleted"]
            ]
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.filter(~col("is_deleted")).select(*self.columns)

    def _is_all_zero(self) -> Column:
        return expr(" AND ".join(f"`{name}` = 0" for name in self.values))

    def _needed_for(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the latest compacted version, if any, and later changes, up to ``as_of``."""
        up_to = math.inf if as_of is None else as_of
        base_versions = _list_versions(self._compacted, up_to=up_to)[-1:]
        return base_versions, _list_versions(
            self._changes, after=max(base_versions, default=-1), up_to=up_to
        )

    def _write(self, table: PartitionedTable, df: DataFrame, version: int) -> None:
        table.partition(version).replace(df.select(*self.columns, "is_deleted"))


def _list_versions(
    table: PartitionedTable, after: int = -1, up_to: float = math.inf
) -> list[int]:
    return sorted(
        map(int, table.partitions(lambda version: after < int(version) <= up_to))
    )
