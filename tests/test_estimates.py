"""Test that approximate queries match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from forecourt.queries import estimates
from forecourt.queries.common_sql import DISTRICTS, ELIGIBLE, LABEL_SHARES, VISITS
from forecourt.queries.scoring_sql import WITH_SCORES
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_with_exact_result(approx_df, sql: str, data_dir: str):
    """Join approximate and exact results on their shared columns, asserting every row matches."""
    joined_pdf = approx_df.toPandas().merge(
        run_sql(sql, data_dir).to_pandas(), how="outer", indicator=True
    )
    assert len(joined_pdf) and (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def assert_close_counts(estimated, exact) -> None:
    abs_error = (estimated - exact).abs()
    assert (estimated[exact == 0] == 0).all()
    assert (abs_error <= np.maximum(0.05 * exact, 1)).all()


def assert_ranks_within_tolerance(
    quantiles_pdf, group_cols: list[str], tolerance: float
) -> None:
    for row in quantiles_pdf.itertuples():
        values = np.array(row.all_values)
        quantile = row.pct / 100
        assert (values < row.estimate).sum() <= (quantile + tolerance) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - tolerance) * len(
            values
        ) - 1
        assert values.min() <= row.estimate <= values.max()
    assert (
        quantiles_pdf.sort_values("pct")
        .groupby(group_cols)
        .estimate.is_monotonic_increasing.all()
    )


def test_approx_station_members_within_tolerance(spark, data_dir):
    sql = f"""
    SELECT reg_no, count(*) AS n_rows, count(DISTINCT member_no) AS everyone,
        count(DISTINCT member_no) FILTER ({ELIGIBLE}) AS repeaters
    FROM station_usage WHERE reg_no NOTNULL GROUP BY reg_no"""
    joined_pdf = join_with_exact_result(
        estimates.approx_station_members(spark, data_dir), sql, data_dir
    )
    assert_close_counts(joined_pdf.n_members, joined_pdf.everyone)
    assert_close_counts(joined_pdf.n_repeat_members, joined_pdf.repeaters)


def test_approx_share_quartiles_within_tolerance(spark, data_dir):
    sql = f"""WITH {LABEL_SHARES}
    SELECT axis, count(*) AS n_stations, list(share) AS all_values, unnest([25, 50, 75]) AS pct
    FROM label_shares GROUP BY axis"""
    joined_pdf = join_with_exact_result(
        estimates.approx_share_medians(spark, data_dir), sql, data_dir
    )
    assert_ranks_within_tolerance(joined_pdf, ["axis"], 0.01)


def test_approx_district_quantiles_within_tolerance(spark, data_dir):
    sql = f"""WITH {DISTRICTS}
    SELECT gungu_cd, measure, count(*) AS n_values, list(v) AS all_values,
        unnest([1, 25, 50, 75, 99]) AS pct
    FROM (UNPIVOT station_usage ON app_cnt, avg_app_amt, avg_oil_amt, avg_oil_prc
          INTO NAME measure VALUE v) JOIN districts USING (reg_no)
    WHERE isfinite(v) GROUP BY gungu_cd, measure"""
    joined_pdf = join_with_exact_result(
        estimates.approx_feature_quantiles(spark, data_dir), sql, data_dir
    )
    assert_ranks_within_tolerance(joined_pdf, ["gungu_cd", "measure"], 0.005)


def test_approx_rolling_district_members_within_tolerance(spark, data_dir):
    sql = f"""WITH {VISITS}, {DISTRICTS}, located AS (FROM visits JOIN districts USING (reg_no))
    SELECT gungu_cd, m.ym, count(*) AS app_cnt, count(DISTINCT member_no) AS exact
    FROM (SELECT DISTINCT gungu_cd, ym, month_no FROM located) m JOIN located v USING (gungu_cd)
    WHERE m.month_no - v.month_no BETWEEN 0 AND 5 GROUP BY ALL"""
    joined_pdf = join_with_exact_result(
        estimates.approx_rolling_district_members(spark, data_dir), sql, data_dir
    )
    assert_close_counts(joined_pdf.n_members, joined_pdf.exact)


def test_approx_shares_from_sample_within_tolerance(spark, data_dir):
    sql = f"""{WITH_SCORES}
    SELECT axis, count(DISTINCT member_no) AS n_members, avg(label) AS exact
    FROM scores WHERE member_no NOTNULL GROUP BY axis"""
    joined_pdf = join_with_exact_result(
        estimates.approx_shares_from_sample(spark, data_dir), sql, data_dir
    )
    for row in joined_pdf.itertuples():
        assert abs(row.n_sampled - 0.1 * row.n_members) <= 2 * math.sqrt(row.n_members)
        assert abs(row.estimate - row.exact) <= 3 / math.sqrt(row.n_sampled)
