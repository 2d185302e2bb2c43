"""Tests for CSV exports, database tables and keyed tables."""

import math
import os
import uuid

import pytest
from pyspark.sql.functions import col
from forecourt.queries.reports import monthly_report_from_csv
from forecourt.queries.reports_sql import MONTHLY_STATION_REPORT
from forecourt.runtime import create_small_df
from forecourt.sources import keyed_table
from forecourt.sources.tables import ParquetTable
from tests.compare import assert_rows_equal

COLUMN_TYPES = {"code": "string", "visits": "bigint", "litres": "double"}


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "quarantine"))


def test_monthly_report_from_csv_is_idempotent(spark, small_dir):
    first_count, second_count = (
        monthly_report_from_csv(spark, small_dir).count() for _ in range(2)
    )
    tables = spark.catalog.listTables(pattern="station_report*")
    assert [table.name for table in tables] == ["station_report"]
    assert spark.table("station_report").count() == first_count == second_count


def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), {"key": "string", "n": "bigint"}, ["key"]
    )
    assert table.read().isEmpty()
    change_batches = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"b": -1, "x": -1},
        {},
        {"b": 5, "c": -1},
    ]
    expected_snapshots = [{}]
    for version, changes in enumerate(change_batches):
        changes_df = create_small_df(spark, changes.items(), "key string, n bigint")
        table.merge(changes_df, version, delete_when=col("n") < 0)
        expected_snapshots.append(
            {key: n for key, n in (expected_snapshots[-1] | changes).items() if n != -1}
        )
    table.merge(changes_df, version, delete_when=col("n") < 0)
    assert (tmp_path / "compacted").exists()

    uncommitted_dir = tmp_path / "changes" / "version=9"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file, made up for the test")
    assert_rows_equal(table.read(), list(expected_snapshots[-1].items()))
    for version, snapshot in enumerate(expected_snapshots[1:]):
        assert_rows_equal(table.read(as_of=version), list(snapshot.items()))
