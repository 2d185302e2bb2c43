"""DuckDB reference SQL for the report queries."""

from forecourt.queries.common_sql import (
    DELIVERED_USAGE,
    DISTRICTS,
    ELIGIBLE,
    FEATURES,
    HAND_LABELS,
    LABEL_SHARES,
    SALES,
    usage_from_visits_cte,
    count_if,
    report,
    scores,
    shares_cte,
    sum_or_zero,
)
from forecourt.queries.intake_sql import READ_STATION_CSV, READ_USAGE_CSV

MONTHLY_STATION_REPORT = f"""
WITH {DELIVERED_USAGE}, {FEATURES}, {scores("202011")}, {report("scores", "202011")}"""

MONTHLY_REPORT_FROM_CSV = f"""
WITH usage AS MATERIALIZED ({READ_USAGE_CSV}), stations AS ({READ_STATION_CSV}),
{FEATURES}, {scores("202011")}, {report("scores", "202011", "stations")}"""

REPORT_FROM_APPROVALS = f"""
WITH {usage_from_visits_cte("202102", "202107")}, {FEATURES}, {scores("202011")},
{report("scores", "202107")}"""

REPORT_FROM_LABELS = (
    f"WITH {DELIVERED_USAGE}, {HAND_LABELS}, {report('hand_labels', '202011')}"
)

STATION_SALES = f"""
WITH {DELIVERED_USAGE}, {SALES}
SELECT '202011' AS md_yearmonth, reg_no, left(h_code, 5) AS gungu_cd, sales.* EXCLUDE (reg_no)
FROM sales JOIN fuel_stations USING (reg_no)"""

PREVIEW_STATION_SALES = f"""
WITH {DELIVERED_USAGE}, {SALES}
SELECT (row_number() OVER (ORDER BY reg_no))::INT AS row_no, * FROM sales QUALIFY row_no <= 5"""

_AREA_AGGREGATES = f"""count(DISTINCT reg_no) AS n_stations, count(DISTINCT member_no) AS n_members,
    {sum_or_zero("app_cnt")} AS app_cnt, {sum_or_zero("app_amt")} AS app_amt,
    {sum_or_zero("app_amt")} / nullif(sum(app_cnt), 0) AS amt_per_visit"""

AREA_SALES_ROLLUP = f"""
WITH {DISTRICTS}, located AS (SELECT * FROM station_usage JOIN districts USING (reg_no))
SELECT 'all' AS area_level, 'all' AS area_code, {_AREA_AGGREGATES} FROM station_usage
UNION ALL SELECT 'province', left(gungu_cd, 2), {_AREA_AGGREGATES} FROM located GROUP BY 2
UNION ALL SELECT 'district', gungu_cd, {_AREA_AGGREGATES} FROM located GROUP BY 2"""

STATION_LOYAL_SHARE = f"""
WITH {HAND_LABELS}, {shares_cte("hand_labels")}
SELECT reg_no, n0 AS regular_n, n1 AS regular_y, share AS regular_rto
FROM class_counts WHERE axis = 'regular' AND share IS NOT NULL"""

STATION_TYPE_SHARES = f"""
SELECT reg_no,
    {count_if("is_commute = 0")} AS n_all_day, {count_if("is_commute = 1")} AS n_commute,
    n_commute / nullif(n_all_day + n_commute, 0) AS commute_rto,
    {count_if("is_full = 0")} AS n_chip, {count_if("is_full = 1")} AS n_full,
    n_full / nullif(n_chip + n_full, 0) AS full_rto,
    {count_if("is_weekend = 0")} AS n_weekday, {count_if("is_weekend = 1")} AS n_weekend,
    n_weekend / nullif(n_weekday + n_weekend, 0) AS week_end_rto
FROM type_labels WHERE reg_no IS NOT NULL GROUP BY reg_no"""

DISTRICT_SHARE_BENCHMARKS = f"""
WITH {LABEL_SHARES}, {DISTRICTS}
SELECT reg_no, axis, gungu_cd, n_labels, share,
    if(gungu_cd IS NULL, NULL, count(*) OVER d) AS n_peers,
    if(gungu_cd IS NULL, NULL, median(share) OVER d) AS district_median,
    median(share) OVER (PARTITION BY axis) AS overall_median
FROM label_shares LEFT JOIN districts USING (reg_no) WINDOW d AS (PARTITION BY gungu_cd, axis)"""

TOP_STATIONS_BY_TYPE = f"""
WITH {LABEL_SHARES}, {DISTRICTS}
SELECT gungu_cd, axis,
    (row_number() OVER (PARTITION BY gungu_cd, axis
                        ORDER BY share DESC, n_labels DESC, reg_no))::INT AS rank_no,
    reg_no, n_labels, share
FROM label_shares JOIN districts USING (reg_no) WHERE n_labels >= 10 QUALIFY rank_no <= 3"""

STATION_SHARED_CUSTOMERS = f"""
WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY reg_no) AS n_repeat FROM (
        SELECT DISTINCT reg_no, member_no FROM station_usage
        WHERE member_no IS NOT NULL AND {ELIGIBLE})),
shared AS (
    SELECT c.reg_no, n_repeat, u.reg_no AS rival_reg_no, count(DISTINCT member_no) AS n_shared,
        {sum_or_zero("app_cnt")} AS rival_visits
    FROM customers c JOIN station_usage u USING (member_no) WHERE c.reg_no <> u.reg_no GROUP BY ALL)
SELECT reg_no,
    (row_number() OVER (PARTITION BY reg_no
                        ORDER BY n_shared DESC, rival_visits DESC, rival_reg_no))::INT AS rank_no,
    rival_reg_no, n_shared, rival_visits, n_shared / n_repeat AS shared_rto
FROM shared QUALIFY rank_no <= 3"""
