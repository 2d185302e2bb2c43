"""DuckDB reference SQL for the customer queries."""

from forecourt.queries.common_sql import (
    AXIS_NAMES,
    DELIVERED_USAGE,
    ELIGIBLE,
    FEATURES,
    usage_from_visits_cte,
    count_if,
    finite_or_null,
    nan_to_null,
    sum_or_zero,
)

ELIGIBLE_TRAINING_ROWS = f"""
SELECT reg_no, member_no, app_cnt, {nan_to_null("avg_app_amt")} AS avg_app_amt, avg_oil_amt,
    {nan_to_null("avg_oil_prc")} AS avg_oil_prc, {nan_to_null("oil_prc_diff")} AS oil_prc_diff,
    commute, all_day, weekday, weekend, use_reg_cnt, max_reg_use_cnt
FROM station_usage WHERE {ELIGIBLE}"""

ELIGIBILITY_FUNNEL = f"""
SELECT reg_no, count(*) AS n_rows, {count_if("stage = 1")} AS n_unknown,
    {count_if("stage = 2")} AS n_few_visits, {count_if("stage = 3")} AS n_small_fill,
    {count_if("stage = 4")} AS n_large_fill, {count_if("stage = 5")} AS n_eligible,
    {sum_or_zero("if(stage = 5, app_amt, 0)")} / nullif(sum(app_amt), 0) AS eligible_amt_share
FROM (
    SELECT *, CASE WHEN app_cnt IS NULL OR {nan_to_null("avg_oil_amt")} IS NULL THEN 1
        WHEN app_cnt < 6 THEN 2 WHEN avg_oil_amt < 8 THEN 3 WHEN avg_oil_amt > 80 THEN 4
        ELSE 5 END AS stage
    FROM station_usage)
WHERE reg_no IS NOT NULL GROUP BY reg_no"""

ELIGIBILITY_THRESHOLD_SWEEP = f"""
SELECT min_visits, max_fill, count(app_cnt) AS n_rows, count(DISTINCT member_no) AS n_members,
    count(DISTINCT reg_no) AS n_stations, {sum_or_zero("app_amt")} AS app_amt
FROM (SELECT *, unnest([60, 80, 100]) AS max_fill FROM unnest([2, 4, 6, 8, 12]) AS v(min_visits))
LEFT JOIN station_usage ON app_cnt >= min_visits AND avg_oil_amt BETWEEN 8 AND max_fill
GROUP BY min_visits, max_fill"""

MEMBER_VISIT_TOTALS = f"""
SELECT member_no, {sum_or_zero("n")} AS total_app_cnt, count(reg_no) AS n_stations,
    first(reg_no ORDER BY n DESC, reg_no) FILTER (reg_no IS NOT NULL) AS main_reg_no,
    max(n) FILTER (reg_no IS NOT NULL) AS main_app_cnt
FROM (SELECT member_no, reg_no, {sum_or_zero("app_cnt")} AS n FROM station_usage GROUP BY ALL)
WHERE member_no IS NOT NULL GROUP BY member_no"""

AXIS_FEATURES = f"""
WITH {DELIVERED_USAGE}, {FEATURES}
SELECT reg_no, member_no, total_app_cnt, use_reg_cnt, max_reg_use_cnt, max_reg_use_rto,
    commute, all_day, commute_rto, {finite_or_null("avg_app_amt")} AS avg_app_amt, avg_oil_amt,
    {finite_or_null("oil_prc_diff")} AS oil_prc_diff, {finite_or_null("avg_oil_prc")} AS avg_oil_prc,
    weekday, weekend, holy_rto
FROM features"""

LOYALTY_RATIO_FORMS = f"""
WITH {DELIVERED_USAGE}, {FEATURES}
SELECT use_reg_cnt, count(*) AS n_rows,
    {count_if("max_reg_use_cnt / app_cnt <> max_reg_use_rto")} AS n_different,
    avg(max_reg_use_cnt / app_cnt) AS mean_pair_rto, max(max_reg_use_cnt / app_cnt) AS max_pair_rto,
    avg(max_reg_use_rto) AS mean_member_rto, max(max_reg_use_rto) AS max_member_rto
FROM features WHERE use_reg_cnt IS NOT NULL AND max_reg_use_rto IS NOT NULL GROUP BY use_reg_cnt"""

_SCALED_COLUMNS = ", ".join(
    f"(x[{s}] - min(x[{s}]) OVER w)"
    f" / coalesce(nullif(max(x[{s}]) OVER w - min(x[{s}]) OVER w, 0), 1) AS x{s}"
    for s in (1, 2, 3, 4)
)

SCALED_AXIS_FEATURES = f"""
WITH {DELIVERED_USAGE}, {FEATURES}
SELECT axis, reg_no, member_no, {_SCALED_COLUMNS} FROM matrix WINDOW w AS (PARTITION BY axis)"""


def _histogram_sql(usage_cte: str) -> str:
    return f"""(
    WITH {usage_cte}, {FEATURES}
    SELECT axis, least(greatest(floor(v), 0), 9)::INT AS bin_no, count(*) AS n FROM (
        SELECT unnest(['regular', 'commute', 'full', 'weekend']) AS axis,
            unnest([10 * max_reg_use_rto, 10 * commute_rto, avg_oil_amt / 8, 10 * holy_rto]) AS v
        FROM features)
    WHERE v IS NOT NULL GROUP BY ALL)"""


FEATURE_DRIFT = f"""
WITH {AXIS_NAMES}, bins AS (
    SELECT axis, bin_no, coalesce(earlier.n, 0) AS n_old, coalesce(later.n, 0) AS n_new,
        (n_old + 1) / (sum(n_old) OVER w + 10) AS p, (n_new + 1) / (sum(n_new) OVER w + 10) AS q
    FROM (SELECT axis, unnest(range(10))::INT AS bin_no FROM axes)
    LEFT JOIN {_histogram_sql(DELIVERED_USAGE)} AS earlier USING (axis, bin_no)
    LEFT JOIN {_histogram_sql(usage_from_visits_cte("202102", "202107"))} AS later USING (axis, bin_no)
    WINDOW w AS (PARTITION BY axis))
SELECT axis, bin_no, n_old, n_new, (q - p) * ln(q / p) AS psi_term FROM bins"""
