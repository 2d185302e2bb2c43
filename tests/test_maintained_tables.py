"""Test that jobs maintaining stored tables are idempotent and safe to interrupt."""

from datetime import datetime

import pytest

from forecourt import COMMUTE, InputError, schemas
from forecourt.plans.archive import ApprovalArchive
from forecourt.plans.share_history import ShareHistory
from forecourt.plans.station_master import StationMaster
from forecourt.plans.usage_window import UsageWindow
from forecourt.plans.validation import validate_usage
from forecourt.runtime import create_small_df
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import ParquetTable
from tests.builders import approvals, make_payment, get_physical_plan, make_stump_forest
from tests.compare import assert_rows_equal, assert_tables_equal


def interrupt_before_merge(action) -> None:
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", raise_interrupted)
        action()


def test_validation_writes_each_row_to_exactly_one_table(spark, small, tmp_path):
    clean_table, quarantine_table = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("clean", "flagged")
    )
    flagged_df = validate_usage(small.usage, clean_table, quarantine_table)
    assert_tables_equal(
        clean_table.read().union(flagged_df.drop("reasons")), small.usage
    )


def test_window_roll_counts_new_and_late_arriving_visits_once(spark, tmp_path):
    initial_payments = [
        make_payment(1, "2021-01-05"),
        make_payment(2, "2021-02-05"),
        make_payment(3, "2021-01-06", member_no="gone"),
        make_payment(4, "2021-07-01", received="2021-06-30", member_no="early"),
        make_payment(5, "2021-03-01", member_no="same"),
    ]
    incoming_payments = [
        make_payment(6, "2021-06-20", received="2021-07-10"),
        make_payment(7, "2021-01-20", received="2021-07-10"),
        make_payment(8, "2021-07-31"),
        initial_payments[1],
    ]
    july_df = approvals(spark, *initial_payments, *incoming_payments)
    window = UsageWindow(spark, str(tmp_path))
    window.start(approvals(spark, *initial_payments), "202106")
    with pytest.raises(InputError, match="202107 has not been stored"):
        window.roll(july_df, "202108")

    interrupt_before_merge(lambda: window.roll(july_df, "202107"))
    window.roll(july_df, "202107")
    window.roll(july_df, "202107")
    assert_rows_equal(
        window.changes("202107").select("member_no", "app_cnt", "change_kind"),
        [
            ("m1", 3, "updated"),
            ("gone", 0, "deleted"),
            ("early", 1, "inserted"),
            ("same", 1, "unchanged"),
        ],
    )

    late_payment = make_payment(
        9, "2021-03-02", received="2021-08-09", member_no="same"
    )
    window.roll(july_df.union(approvals(spark, late_payment)), "202108")
    assert_rows_equal(
        window.read("202108").select("member_no", "app_cnt"),
        [("m1", 2), ("early", 1), ("same", 2)],
    )


def test_late_payments_at_watermark_are_counted_once(spark, tmp_path, configure):
    watermark = "2021-06-30 12:00"
    first_batch = [
        make_payment(1, "2021-06-01", watermark),
        make_payment(2, "2021-01-02"),
    ]
    second_batch = [
        make_payment(3, "2021-06-02", watermark),
        make_payment(4, "2021-01-03", watermark, member_no="m2"),
    ]
    window = UsageWindow(spark, str(tmp_path / "window"))
    window.start(approvals(spark, *first_batch), "202106")
    stored_df = ParquetTable(spark, str(tmp_path / "all")).replace(
        approvals(spark, *first_batch, *second_batch)
    )

    configure("spark.sql.maxMetadataStringLength", 2000)
    (scan,) = (
        line
        for line in get_physical_plan(
            window.uncounted(stored_df, "202107")
        ).splitlines()
        if "/all" in line
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(received_at" in pushed_filters
        and "LessThan(approved_at" in pushed_filters
    )
    window.roll(stored_df, "202107")
    assert_rows_equal(window.read("202107").select("member_no", "app_cnt"), [("m1", 2)])


def test_window_roll_with_overlap_none_includes_out_of_order_payments(spark, tmp_path):
    initial_payments = [
        make_payment(1, "2021-06-29", "2021-06-30"),
        make_payment(2, "2021-03-01", "2021-03-01"),
    ]
    late_payment = make_payment(3, "2021-03-02", "2021-03-02", member_no="m2")
    UsageWindow(spark, str(tmp_path)).start(
        approvals(spark, *initial_payments), "202106"
    )
    window = UsageWindow(spark, str(tmp_path), overlap=None)
    window.roll(
        approvals(spark, *initial_payments, late_payment, late_payment), "202107"
    )
    assert_rows_equal(
        window.read("202107").select("member_no", "app_cnt"), [("m1", 2), ("m2", 1)]
    )


def test_archive_deduplicates_overlapping_batches(spark, small, tmp_path):
    archive = ApprovalArchive(spark, str(tmp_path))
    archive.write(small.approvals.filter("received_at < '2021-07-01'"))
    archive.write(small.approvals.filter("received_at >= '2021-06-28'"))
    assert_tables_equal(archive.read().drop("ym"), small.approvals.distinct())


def test_station_master_ignores_duplicate_and_stale_changes(spark, tmp_path):
    def make_changes_df(*rows):
        dated_rows = [
            (change_id, reg_no, datetime(2021, 1, day), is_closed, area_code)
            for change_id, reg_no, day, is_closed, area_code in rows
        ]
        return create_small_df(
            spark, dated_rows, schemas.to_ddl(schemas.STATION_CHANGES)
        )

    master = StationMaster(spark, str(tmp_path))
    initial_stations = [
        ("kept", "3"),
        ("kept", "2"),
        ("moved", "1"),
        ("closed", "1"),
        ("back", "1"),
        (None, "1"),
    ]
    master.start(
        create_small_df(spark, initial_stations, schemas.to_ddl(schemas.STATIONS))
    )
    first_batch_df = make_changes_df(
        (1, "moved", 9, False, "7777788"),
        (2, "closed", 9, True, None),
        (3, "back", 2, True, None),
    )
    second_batch_df = make_changes_df(
        (4, "moved", 1, False, "5"),
        (5, "closed", 1, False, "5"),
        (6, "back", 2, False, None),
    )
    master.apply(first_batch_df)
    interrupt_before_merge(lambda: master.apply(second_batch_df))
    master.apply(second_batch_df)
    master.apply(first_batch_df.union(second_batch_df))
    assert_rows_equal(
        master.read(),
        [
            ("kept", "2", "2", None, 0),
            ("moved", "7777788", "77777", datetime(2021, 1, 9), 2),
            ("back", None, None, datetime(2021, 1, 2), 2),
        ],
    )


def test_overwriting_archived_month_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*.parquet")
            if "ym=202103" not in path.parts
        }

    archive = ApprovalArchive(spark, str(tmp_path))
    old_payment = make_payment(1, "2020-01-01")
    undated_payment = make_payment(2, "2021-01-01", approved_at=None)
    archive.write(
        approvals(
            spark,
            old_payment,
            old_payment,
            undated_payment,
            make_payment(3, "2021-03-01"),
        )
    )
    mtimes_before = get_other_partition_mtimes()
    march_payments = [
        make_payment(4, "2021-03-31 23:59:59"),
        make_payment(5, "2021-03-02"),
    ]
    archive.write_month(
        approvals(
            spark, *march_payments, *march_payments, make_payment(6, "2021-04-01")
        ),
        "202103",
    )
    assert get_other_partition_mtimes() == mtimes_before
    assert_rows_equal(
        archive.summary().select("ym", "n_approvals"),
        [("202001", 1), ("unknown", 1), ("202103", 2)],
    )
    assert_rows_equal(archive.read_window("202106").select("approval_id"), [(4,), (5,)])


def test_republishing_month_replaces_only_its_rows(spark, tmp_path):
    stations_df = create_small_df(spark, [], schemas.to_ddl(schemas.STATIONS))
    forests = [make_stump_forest(COMMUTE, 0.5)]
    visits = [
        make_payment(n, "2021-04-01 07:30", reg_no="ab"[n % 2]) for n in range(12)
    ]
    history = ShareHistory(spark, str(tmp_path))
    history.publish(
        approvals(spark, *visits), stations_df, forests, ["202104", "202105", "202107"]
    )

    # Late-arriving visits push station a's only customer above the maximum eligible average
    # fill volume and change the label of station b's customer.
    late_visits = [make_payment(20, "2021-04-02", reg_no="a", oil_ml=900_000)]
    late_visits += [
        make_payment(n, "2021-04-02 12:00", reg_no="b") for n in range(30, 37)
    ]
    history.publish(
        approvals(spark, *visits, *late_visits), stations_df, forests, ["202104"]
    )
    assert_rows_equal(
        history.read().select("md_yearmonth", "reg_no", "share", "prev_share"),
        [
            ("202104", "b", 0.0, None),
            ("202105", "a", 1.0, None),
            ("202105", "b", 1.0, 0.0),
            ("202107", "a", 1.0, None),
            ("202107", "b", 1.0, None),
        ],
    )
