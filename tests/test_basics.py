"""Tests for month handling, schema validation and column functions."""

import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from forecourt import InputError, Month, schemas
from forecourt.functions import dates, labels, numeric
from forecourt.operators.eligibility import (
    EligibilityRule,
    filter_eligible_rows,
    select_training_columns,
)
from forecourt.runtime import (
    run_in_parallel,
    materialize,
    make_scratch_path,
    get_shared_dir,
    create_small_df,
)
from tests import builders
from tests.compare import assert_rows_equal, to_row_tuples


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2020",
        "202013",
        "202000",
        "2020-11",
        "202011\n",
        "\uff12\uff1020211",
        202011,
        None,
    ],
)
def test_month_parse_rejects_malformed_input(text):
    with pytest.raises(InputError):
        Month.parse(text)


def test_month_arithmetic_crosses_years():
    window = [str(month) for month in Month.parse("202102").window]
    assert window == ["202009", "202010", "202011", "202012", "202101", "202102"]
    assert str(Month.parse("202012") + 1) == "202101"


def test_date_functions_do_not_convert_time_zones(spark):
    timestamps = [
        datetime(2021, 1, 31, 23, 59),
        datetime(2021, 3, 14, 7),
        datetime(2021, 3, 12, 20),
    ]
    result_df = create_small_df(spark, zip(timestamps), "t timestamp_ntz").select(
        dates.format_year_month("t"),
        dates.is_commute_hour("t"),
        dates.is_weekend("t"),
        dates.month_number("t"),
    )
    january = Month.parse("202101").number
    march = Month.parse("202103").number
    assert to_row_tuples(result_df) == [
        ("202101", False, True, january),
        ("202103", True, True, march),
        ("202103", False, False, march),
    ]


def test_numeric_functions_handle_null_nan_and_infinity(spark):
    values_df = create_small_df(
        spark, zip([1.5, None, math.nan, math.inf, -math.inf]), "v double"
    )
    cleaned_df = values_df.select(
        numeric.nan_to_null("v"),
        numeric.finite_or_null("v"),
        numeric.infinite_to_zero("v"),
    )
    assert_rows_equal(
        cleaned_df,
        [
            (1.5, 1.5, 1.5),
            (None, None, None),
            (None, None, math.nan),
            (math.inf, None, 0.0),
            (-math.inf, None, 0.0),
        ],
    )


def test_cutoff_is_inclusive_for_publishing_and_exclusive_for_evaluation(spark):
    scores_df = create_small_df(
        spark, zip([0.89, 90 / 100, 27 / 30, 0.91, None]), "p double"
    )
    labels_df = scores_df.select(labels.reaches_cutoff("p"), labels.exceeds_cutoff("p"))
    assert to_row_tuples(labels_df) == [(0, 0), (1, 0), (1, 0), (1, 1), (None, None)]


def test_eligibility_bounds_are_inclusive_and_configurable(spark):
    cases = [
        (6, 8),
        (6, 80),
        (5, 40),
        (6, 7.99),
        (6, 80.01),
        (None, 40),
        (6, None),
        (6, math.nan),
    ]
    usage_df = builders.usage(
        spark, *({"app_cnt": n, "avg_oil_amt": litres} for n, litres in cases)
    )

    def collect_eligible_rows(*rule):
        return to_row_tuples(
            filter_eligible_rows(usage_df, *rule).select("app_cnt", "avg_oil_amt")
        )

    assert collect_eligible_rows() == [(6, 8), (6, 80)]
    assert collect_eligible_rows(EligibilityRule(5, 10, 90)) == [
        (6, 80),
        (5, 40),
        (6, 80.01),
    ]


def test_conform_normalizes_column_case_and_casts_numeric_types(spark):
    df = spark.sql(
        "SELECT 1 AS other, '007' AS REG_NO, 3BD AS APP_CNT, 2.5BD AS Oil_Amt"
    )
    schema = {"reg_no": "string", "app_cnt": "bigint", "oil_amt": "double"}
    conformed_df = schemas.conform(df, schema, "usage")
    assert (conformed_df.dtypes, to_row_tuples(conformed_df)) == (
        list(schema.items()),
        [("007", 3, 2.5)],
    )


def test_conform_reports_all_schema_errors(spark):
    usage_df = (
        builders.usage(spark)
        .drop("oil_amt")
        .withColumns({"reg_no": lit(1), "app_cnt": lit(1.5)})
    )
    with pytest.raises(
        InputError, match="reg_no is int.*app_cnt is double.*oil_amt is missing"
    ):
        select_training_columns(usage_df)


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    first_path = make_scratch_path(spark, "a")
    second_path = make_scratch_path(spark, "a")
    assert first_path != second_path and first_path.startswith(get_shared_dir(spark))
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_must_be_configured_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [1, 0])
