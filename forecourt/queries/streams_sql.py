"""Batch DuckDB SQL queries that define the expected final output of the streaming queries."""

from forecourt.queries.common_sql import (
    DISTRICTS,
    VISITS,
    count_if,
    shares_cte,
    sum_or_zero,
)
from forecourt.queries.scoring_sql import WITH_SCORES

_IS_LATE = "received_at > approved_at + INTERVAL 72 HOURS"

STREAM_APPROVAL_INGEST = f"""
SELECT received_at::DATE AS received_date,
    CASE WHEN reg_no IS NULL OR member_no IS NULL THEN 'missing_key'
        WHEN approved_at IS NULL THEN 'missing_time'
        WHEN (app_amt > 0 AND oil_ml > 0) IS NOT TRUE THEN 'bad_amount'
        WHEN {_IS_LATE} THEN 'late' ELSE 'on_time' END AS status,
    count(*) AS n_approvals, {sum_or_zero("app_amt")} AS app_amt
FROM (SELECT DISTINCT * FROM card_approvals) GROUP BY 1, 2"""

STREAM_USAGE_COUNTERS = f"""
WITH {VISITS}
SELECT ym, reg_no, member_no, count(*) AS app_cnt, {sum_or_zero("app_amt")} AS app_amt,
    {sum_or_zero("oil_ml")} AS oil_ml, {count_if("hour(approved_at) IN (7, 8, 18, 19)")} AS commute,
    {count_if("isodow(approved_at) < 6")} AS weekday,
    {count_if("isodow(approved_at) >= 6")} AS weekend
FROM visits GROUP BY ALL"""

STREAM_DISTRICT_DAILY_PRICE = f"""
WITH {VISITS}, {DISTRICTS}
SELECT gungu_cd, approved_at::DATE AS sale_date, {count_if(f"NOT {_IS_LATE}")} AS app_cnt,
    {count_if(_IS_LATE)} AS n_late,
    sum(app_amt) FILTER (NOT {_IS_LATE}) / (sum(oil_ml) FILTER (NOT {_IS_LATE}) / 1000) AS gungu_avg_prc
FROM visits JOIN districts USING (reg_no) GROUP BY ALL"""

STREAM_NEWLY_ELIGIBLE = f"""
WITH {VISITS}, qualifying AS (
    SELECT reg_no, member_no, v.approval_id, v.approved_at, count(*) AS app_cnt
    FROM visits v JOIN visits past USING (reg_no, member_no)
    WHERE (past.approved_at, past.approval_id) <= (v.approved_at, v.approval_id)
        AND past.month_no >= v.month_no - 5
    GROUP BY ALL HAVING count(*) >= 6 AND avg(past.oil_ml) BETWEEN 8000 AND 80000)
SELECT * FROM qualifying
QUALIFY row_number() OVER (PARTITION BY reg_no, member_no ORDER BY approved_at, approval_id) = 1"""

STREAM_SCORE_USAGE = f"""
{WITH_SCORES}
SELECT reg_no, member_no, axis, probability, label AS predicted
FROM scores WHERE axis <> 'regular'"""

STREAM_LOYAL_SHARE = f"""
{WITH_SCORES}, {shares_cte("scores")}
SELECT reg_no, n0 AS regular_n, n1 AS regular_y, share AS regular_rto
FROM class_counts WHERE axis = 'regular'"""
