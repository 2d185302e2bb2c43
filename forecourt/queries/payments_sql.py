"""DuckDB reference SQL for the payment queries."""

from forecourt.queries.common_sql import (
    DISTRICTS,
    FEATURES,
    VISITS,
    usage_from_visits_cte,
    scores,
    sum_or_zero,
)


def _window_scores_sql(first_month: str, last_month: str) -> str:
    return f"""(WITH {usage_from_visits_cte(first_month, last_month)}, {FEATURES}, {scores("202011")}
    SELECT '{last_month}' AS md_yearmonth, reg_no, member_no, axis, label FROM scores)"""


USAGE_FROM_APPROVALS = (
    f"WITH {usage_from_visits_cte('202102', '202107')} SELECT * FROM usage"
)

_PAIR_TOTALS = (
    f"reg_no, member_no, [count(*), {sum_or_zero('app_amt')}, {sum_or_zero('oil_ml')}]"
)

USAGE_WINDOW_ROLL = f"""
WITH {VISITS}, earlier AS (
    SELECT {_PAIR_TOTALS} AS was FROM visits
    WHERE ym BETWEEN '202101' AND '202106' AND received_at < '2021-07-01' GROUP BY ALL),
later AS (
    SELECT {_PAIR_TOTALS} AS now FROM visits WHERE ym BETWEEN '202102' AND '202107' GROUP BY ALL)
SELECT reg_no, member_no, coalesce(now[1], 0) AS app_cnt, coalesce(now[2], 0) AS app_amt,
    coalesce(now[3], 0) AS oil_ml,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
        WHEN was <> now THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM earlier FULL JOIN later USING (reg_no, member_no)"""

ARCHIVE_APPROVALS_BY_MONTH = f"""
SELECT coalesce(strftime(approved_at, '%Y%m'), 'unknown') AS ym, count(*) AS n_approvals,
    count(DISTINCT card_no) AS n_cards, {sum_or_zero("app_amt")} AS app_amt,
    {sum_or_zero("length(memo)")} AS memo_chars
FROM (SELECT DISTINCT * FROM card_approvals) GROUP BY ALL"""

STATION_SALES_BACKFILL = f"""
WITH {VISITS}, grid AS (
    SELECT reg_no,
        unnest(generate_series(DATE '2020-12-01', DATE '2021-07-01', INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT reg_no FROM visits))
SELECT strftime(first_day, '%Y%m') AS md_yearmonth, grid.reg_no,
    count(*) FILTER (approved_at >= first_day) AS month_cnt,
    {sum_or_zero("if(approved_at >= first_day, app_amt, 0)")} AS month_amt, count(ym) AS app_cnt,
    {sum_or_zero("app_amt")} AS app_amt, count(DISTINCT member_no) AS n_members
FROM grid LEFT JOIN visits ON grid.reg_no = visits.reg_no
    AND year(first_day) * 12 + month(first_day) - month_no BETWEEN 0 AND 5
GROUP BY ALL"""

STATION_SHARE_HISTORY = f"""
WITH history AS MATERIALIZED (
    SELECT md_yearmonth, reg_no, axis, count(*) AS n_rows, avg(label) AS share
    FROM ({_window_scores_sql("202012", "202105")} UNION ALL {_window_scores_sql("202101", "202106")}
          UNION ALL {_window_scores_sql("202102", "202107")}) GROUP BY ALL)
SELECT h.*, p.share AS prev_share FROM history h LEFT JOIN history p
    ON h.reg_no = p.reg_no AND h.axis = p.axis AND h.md_yearmonth::INT = p.md_yearmonth::INT + 1"""

CUSTOMER_TYPE_MIGRATION = f"""
SELECT axis, coalesce(o.label::TEXT, 'none') AS old_class,
    coalesce(n.label::TEXT, 'none') AS new_class, count(*) AS n_pairs,
    count(DISTINCT member_no) AS n_members
FROM {_window_scores_sql("202012", "202105")} AS o
FULL JOIN {_window_scores_sql("202102", "202107")} AS n USING (reg_no, member_no, axis) GROUP BY ALL"""

STATION_MASTER_MERGE = """
WITH listed AS (
    SELECT reg_no, min(h_code) AS first_code FROM fuel_stations
    WHERE reg_no IS NOT NULL GROUP BY reg_no),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY reg_no) AS n FROM (SELECT DISTINCT * FROM station_changes)
    QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT reg_no, if(n IS NULL, first_code, h_code) AS h_code,
    left(if(n IS NULL, first_code, h_code), 5) AS gungu_cd, changed_at, coalesce(n, 0) AS n_changes
FROM listed FULL JOIN latest USING (reg_no) WHERE is_closed IS NOT TRUE"""

DISTRICT_SALES_AS_OF = f"""
WITH {VISITS}, {DISTRICTS}, credited AS (
    SELECT ym, v.reg_no, app_amt,
        CASE WHEN change_id IS NULL THEN gungu_cd
            WHEN NOT is_closed THEN left(h_code, 5) END AS code
    FROM visits v LEFT JOIN districts USING (reg_no)
    LEFT JOIN station_changes c ON c.reg_no = v.reg_no AND changed_at <= approved_at
    QUALIFY row_number() OVER (PARTITION BY approval_id
                               ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT ym, coalesce(code, 'unknown') AS gungu_cd, count(*) AS app_cnt,
    {sum_or_zero("app_amt")} AS app_amt, count(DISTINCT reg_no) AS n_stations
FROM credited GROUP BY ALL"""
