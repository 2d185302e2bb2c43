"""Test the station report on a dataset small enough to verify by hand."""

import math

import pytest

from forecourt import AXES, COMMUTE, FULL, REGULAR, WEEKEND, schemas
from forecourt.functions.labels import reaches_cutoff
from forecourt.operators.scoring import score
from forecourt.operators.shares import summarize_type_combinations
from forecourt.runtime import create_small_df
from tests import builders
from tests.compare import assert_rows_equal

USAGE_ROWS = [
    ("001", "m1", 6, 48000, 48, 8000, 8, 1000, 1050, -50, 3, 6, 0, 6, 2, 6),
    ("001", "m2", 10, 800000, 800, 80000, 80, 1000, 1050, -50, 9, 10, 1, 9, 1, 10),
    ("001", "m3", 5, 200000, 200, 40000, 40, math.nan, 1050, -50, 4, 5, 4, 1, 2, 15),
    ("002", "m1", 2, 44000, 40, 22000, 20, 1100, 1050, 50, 0, 2, 1, 1, 2, 6),
    ("002", "m4", 8, 440000, 400, 55000, 50, 1100, 1050, 50, 1, 8, 8, 0, 1, 8),
    ("002", "m5", 6, 49500, 45, 8250, 7.5, 1100, 1050, 50, 2, 6, 3, 3, 1, 6),
    ("003", "m6", 12, 360000, 360, 30000, 30, 1000, 1000, 0, 0, 12, 10, 2, 1, 12),
    ("004", "m7", 6, 483000, 483, 80500, 80.5, 1000, 1000, 0, 1, 6, 5, 1, 1, 6),
    ("005", "m3", 15, 450000, 375, 30000, 25, 1200, 1200, 0, 15, 15, 11, 4, 2, 15),
]
STATION_ROWS = [
    ("001", "1111051500"),
    ("002", "1111053000"),
    ("004", "2611051000"),
    ("005", "0411"),
    ("005", None),
]
PROBABILITY_ROWS = [
    ("001", "m1", 0.9, 0.89, 0, 1),
    ("001", "m2", 0.5, 0.95, 1, 0.91),
    ("002", "m4", 1, 0.1, 0.9, 0),
    ("003", "m6", 0, 0, 0, 0),
    ("005", "m3", 0.95, 1, 0.2, 0.3),
    (None, "m8", 1, 1, 1, 1),
]
FORESTS = [
    builders.make_stump_forest(axis, threshold)
    for axis, threshold in ((REGULAR, 0.8), (COMMUTE, 0.6), (FULL, 40), (WEEKEND, 0.6))
]


@pytest.fixture
def usage(spark):
    return create_small_df(spark, USAGE_ROWS, schemas.to_ddl(schemas.USAGE))


@pytest.fixture
def stations(spark):
    return create_small_df(spark, STATION_ROWS, schemas.to_ddl(schemas.STATIONS))


def make_labelled_df(spark, rows):
    probability_ddl = ", ".join(f"{axis.probability_column} double" for axis in AXES)
    scored_df = create_small_df(
        spark, rows, f"reg_no string, member_no string, {probability_ddl}"
    )
    return scored_df.withColumns(
        {axis.label_column: reaches_cutoff(axis.probability_column) for axis in AXES}
    )


def test_member_totals_include_ineligible_rows(usage):
    row = score(usage, FORESTS).filter("member_no = 'm1'").first()
    assert (row.total_app_cnt, row.max_reg_use_rto, row.is_regular) == (8, 0.75, 0)


def test_invalid_feature_nulls_only_the_affected_axis_label(spark):
    usage_df = builders.usage(
        spark, {"all_day": 0}, {"member_no": None, "oil_prc_diff": math.inf}
    )
    labels_df = score(usage_df, FORESTS).select(*(axis.label_column for axis in AXES))
    assert_rows_equal(labels_df, [(1, None, 0, 0), (None, 0, None, 0)])


def test_scoring_pushes_down_filters_and_evaluates_udfs_in_one_pass(small, forests):
    plan = builders.get_physical_plan(
        summarize_type_combinations(score(small.usage, forests))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert (
        "PushedFilters: [IsNotNull(app_cnt), IsNotNull(avg_oil_amt), GreaterThanOrEqual"
        in plan
    )
    assert "gungu_avg_prc" not in plan


def test_axes_without_member_totals_need_no_shuffle(small, forests):
    assert "Exchange" not in builders.get_physical_plan(score(small.usage, forests[1:]))
