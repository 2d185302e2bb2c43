"""Resolve table locations given on the command line.

``PATH`` is Parquet, ``csv:PATH`` a CSV export, ``table:NAME`` a catalog table, ``db:NAME`` a JDBC
table and ``sql:STATEMENT`` the result of a JDBC query. ``db:NAME@COLUMN`` is read in parallel,
range-partitioned on that numeric column.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.errors import InputError
from forecourt.runtime import make_scratch_path, snapshot
from forecourt.sources import csv_export
from forecourt.sources.database import (
    STATION_CODE_COLUMNS,
    Database,
    DatabaseTable,
    query_stations,
    read_stations,
)
from forecourt.sources.tables import CatalogTable, ParquetTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LocationResolver:
    """Resolves location strings to DataFrames and output tables.

    JDBC reads of usage are partitioned on ``split_by`` unless the location specifies a column.
    """

    spark: SparkSession
    database: Database | None = None
    split_by: str | None = None
    station_columns: Sequence[str] = STATION_CODE_COLUMNS

    def usage(
        self, location: str, layout: csv_export.Layout = csv_export.USAGE_LAYOUT
    ) -> DataFrame:
        scheme, name = _parse_location(location)
        if scheme == "csv":
            return self._export(name, layout)
        return self.read(location, schemas.USAGE, self.split_by).select(*layout.kept)

    def stations(self, location: str) -> DataFrame:
        scheme, name = _parse_location(location)
        if scheme == "csv":
            return self._export(name, csv_export.STATION_LAYOUT)
        if scheme == "db":
            return snapshot(
                read_stations(self._database_table(name), self.station_columns)
            )
        if scheme == "sql":
            return snapshot(query_stations(self._connected(), name))
        return self.read(location, schemas.STATIONS)

    def read(
        self,
        location: str,
        schema: schemas.Schema | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a non-CSV location and validate it against ``schema``, if given.

        JDBC sources are snapshotted so that the database is read only once.
        """
        scheme, name = _parse_location(location)
        if scheme == "csv":
            raise InputError(
                f"only usage and stations can be read from CSV, not {name}"
            )
        if scheme == "db":
            df = snapshot(self._database_table(name, split_by).read())
        elif scheme == "sql":
            df = snapshot(self._connected().query(name))
        else:
            df = (
                self.spark.table(name)
                if scheme == "table"
                else self.spark.read.parquet(name)
            )
        return schemas.conform(df, schema, name) if schema else df

    def target(self, location: str) -> Table:
        scheme, name = _parse_location(location)
        if scheme in ("csv", "sql"):
            raise InputError(
                "results are written to Parquet, a catalog table or a database"
            )
        if scheme == "db":
            return self._database_table(name)
        return (CatalogTable if scheme == "table" else ParquetTable)(self.spark, name)

    def _export(self, path: str, layout: csv_export.Layout) -> DataFrame:
        quarantine = ParquetTable(
            self.spark, make_scratch_path(self.spark, "bad-lines")
        )
        df = csv_export.read_typed(self.spark, path, layout, quarantine)
        n_invalid = quarantine.read().count()
        if n_invalid:
            log.warning(
                "%d bad lines of %s were set aside in %s",
                n_invalid,
                path,
                quarantine.path,
            )
        return df

    def _database_table(self, name: str, split_by: str | None = None) -> DatabaseTable:
        table_name, _, partition_column = name.partition("@")
        return self._connected().table(table_name, partition_column or split_by)

    def _connected(self) -> Database:
        if self.database is None:
            raise InputError("a db: or sql: location needs --jdbc-url")
        return self.database


def _parse_location(location: str) -> tuple[str, str]:
    scheme, separator, name = location.partition(":")
    has_scheme = separator and scheme in ("csv", "table", "db", "sql")
    return (scheme, name) if has_scheme else ("parquet", location)
