"""Maintain the station master table from change events that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from forecourt import schemas
from forecourt.errors import InputError
from forecourt.functions.codes import district_code
from forecourt.operators.joins import lookup
from forecourt.operators.stations import get_station_listings, get_station_areas
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import PartitionedTable

_MASTER_SCHEMA = {
    "reg_no": "string",
    "h_code": "string",
    "gungu_cd": "string",
    "changed_at": "timestamp_ntz",
    "n_changes": "bigint",
}


class StationMaster:
    """A table with one row per open station, plus a log of applied changes.

    The log deduplicates redelivered changes and stops late changes from overwriting newer ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stations = KeyedTable(
            spark, f"{path}/stations", _MASTER_SCHEMA, ["reg_no"]
        )
        log_schema = {**schemas.STATION_CHANGES, "version": "bigint"}
        self._log = PartitionedTable(spark, f"{path}/applied", log_schema, "version")

    def exists(self) -> bool:
        return bool(self._stations.versions())

    def start(self, stations: DataFrame) -> None:
        """Write the initial snapshot of the station master as version 0."""
        listings = get_station_listings(
            get_station_areas(schemas.conform(stations, schemas.STATIONS, "stations"))
        )
        audit_columns = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "n_changes": lit(0).cast("bigint"),
        }
        self._stations.merge(listings.withColumns(audit_columns), version=0)

    def apply(self, changes: DataFrame) -> None:
        """Upsert or delete the stations that have unapplied events in ``changes``.

        Each station takes its latest change by ``changed_at``; the highest ``change_id`` breaks ties.
        """
        if not self.exists():
            raise InputError("the station master has not been stored yet")
        version = self._stations.versions()[-1] + 1
        prior_versions = list(range(1, version))
        deduplicated = schemas.conform(
            changes, schemas.STATION_CHANGES, "station changes"
        ).distinct()
        new_changes = deduplicated.join(
            self._log.read(prior_versions), "change_id", "left_anti"
        )
        affected_keys = (
            self._log.partition(version)
            .replace(new_changes)
            .select("reg_no")
            .distinct()
        )

        change_log = self._log.read([*prior_versions, version])
        latest_change = F.max(struct("changed_at", "change_id", "is_closed", "h_code"))
        updates = (
            lookup(
                change_log,
                affected_keys,
                ["reg_no"],
                spread_by="change_id",
                how="inner",
            )
            .groupBy("reg_no")
            .agg(latest_change.alias("last"), count("*").alias("n_changes"))
            .select("reg_no", "last.*", "n_changes")
            .withColumn("gungu_cd", district_code("h_code"))
        )
        self._stations.merge(updates, version, delete_when=col("is_closed"))

    def read(self) -> DataFrame:
        return self._stations.read()
