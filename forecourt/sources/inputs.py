"""Input tables, each read from ``<name>.parquet`` in a common data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas


@dataclass(frozen=True)
class Inputs:
    """Loads each input table on first access and validates its schema."""

    spark: SparkSession
    folder: str

    @cached_property
    def usage(self) -> DataFrame:
        """Six-month totals per station and member."""
        return self._open("station_usage", schemas.USAGE)

    @cached_property
    def usage_deliveries(self) -> DataFrame:
        """Usage as received, in append-only batches numbered by ``delivery_no``."""
        return self._open("usage_deliveries", {"delivery_no": "int", **schemas.USAGE})

    @cached_property
    def stations(self) -> DataFrame:
        """Station master data. May contain multiple rows per station."""
        return self._open("fuel_stations", schemas.STATIONS)

    @cached_property
    def station_changes(self) -> DataFrame:
        """Change log of station openings, closures and area changes."""
        return self._open("station_changes", schemas.STATION_CHANGES)

    @cached_property
    def approvals(self) -> DataFrame:
        """Individual card payments. Rows with the same ``approval_id`` are duplicates."""
        return self._open("card_approvals", schemas.APPROVALS)

    @cached_property
    def labels(self) -> DataFrame:
        """Manually assigned customer type labels."""
        return self._open("type_labels", schemas.LABELS)

    @cached_property
    def trees(self) -> DataFrame:
        """Published forest models, one row per tree."""
        return self._open("forest_trees", schemas.TREES)

    @cached_property
    def usage_lines(self) -> DataFrame:
        """Raw usage CSV export, one row per line."""
        return self._open("usage_csv_lines", schemas.CSV_LINES)

    @cached_property
    def station_lines(self) -> DataFrame:
        """Raw station master CSV export, one row per line."""
        return self._open("station_csv_lines", schemas.CSV_LINES)

    @cached_property
    def branch_lines(self) -> DataFrame:
        """Raw usage CSV exports from branch offices. The layout varies by file."""
        return self._open("branch_csv_lines", schemas.CSV_LINES)

    def _open(self, name: str, schema: schemas.Schema) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return schemas.conform(df, schema, name)
