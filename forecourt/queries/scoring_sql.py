"""DuckDB reference SQL for the scoring queries."""

from forecourt.queries.common_sql import (
    AXIS_NAMES,
    DELIVERED_USAGE,
    FEATURES,
    HAND_LABELS,
    VISITS,
    clusters,
    count_if,
    scores,
    shares_cte,
    sum_or_zero,
    tree_traversal_cte,
)

WITH_SCORES = f"WITH {DELIVERED_USAGE}, {FEATURES}, {scores('202011')}"

_PREDICTION_COLUMNS = ", ".join(
    f"max({column}) FILTER (axis = '{axis}') AS {prefix}_{axis}"
    for prefix, column in (("p", "probability"), ("is", "label"))
    for axis in ("regular", "commute", "full", "weekend")
)

SCORE_CUSTOMER_TYPES = f"""
{WITH_SCORES}
SELECT f.reg_no, f.member_no, {_PREDICTION_COLUMNS}
FROM features f LEFT JOIN scores USING (row_id) GROUP BY row_id, f.reg_no, f.member_no"""

SCORE_LEAF_PROBABILITIES = f"""
WITH RECURSIVE {DELIVERED_USAGE}, {FEATURES}, {HAND_LABELS}, {tree_traversal_cte("202011")},
judged AS (
    SELECT row_id, axis, reg_no, member_no, max(label) AS label
    FROM matrix LEFT JOIN hand_labels USING (reg_no, member_no, axis) GROUP BY ALL),
reached AS (
    SELECT *, coalesce(avg(label) OVER (PARTITION BY tree_id, node), vote) AS chance
    FROM walk JOIN tree_nodes USING (tree_id, node)
        JOIN (SELECT tree_id, axis FROM forest) USING (tree_id) JOIN judged USING (row_id, axis)
    WHERE feature IS NULL)
SELECT axis, reg_no, member_no, label, avg(chance) AS probability, avg(vote) AS vote_share
FROM reached GROUP BY row_id, axis, reg_no, member_no, label"""

CUSTOMER_TYPE_BACKTEST = f"""
{WITH_SCORES}, {VISITS},
later AS (SELECT * FROM visits WHERE ym BETWEEN '202012' AND '202105'),
pairs AS (
    SELECT reg_no, member_no, axis, max(label) AS class_no FROM scores
    WHERE reg_no IS NOT NULL AND member_no IN (SELECT member_no FROM card_approvals) GROUP BY ALL),
there AS (
    SELECT reg_no, member_no, count(*) AS n, sum(oil_ml) AS ml,
        {count_if("hour(approved_at) IN (7, 8, 18, 19)")} AS n_commute,
        {count_if("isodow(approved_at) >= 6")} AS n_weekend
    FROM later GROUP BY ALL),
anywhere AS (SELECT member_no, count(*) AS n_anywhere FROM later GROUP BY ALL)
SELECT axis, class_no, count(*) AS n_pairs, count(n) AS n_returned, {sum_or_zero("n")} AS app_cnt,
    {sum_or_zero("n")} / sum(n_anywhere) AS station_rto, sum(n_commute) / sum(n) AS commute_rto,
    sum(ml) / 1000 / sum(n) AS avg_oil_amt, sum(n_weekend) / sum(n) AS holy_rto
FROM pairs LEFT JOIN there USING (reg_no, member_no) LEFT JOIN anywhere USING (member_no)
GROUP BY axis, class_no"""

CUSTOMER_TYPE_COMBINATIONS = f"""
{WITH_SCORES}, typed AS (SELECT row_id, {_PREDICTION_COLUMNS} FROM scores GROUP BY row_id HAVING count(*) = 4)
SELECT *, app_amt / nullif(sum(app_amt) OVER (PARTITION BY reg_no), 0) AS amt_share FROM (
    SELECT reg_no, concat(is_regular, is_commute, is_full, is_weekend) AS type_code,
        count(DISTINCT member_no) AS n_members, {sum_or_zero("app_cnt")} AS app_cnt,
        {sum_or_zero("app_amt")} AS app_amt
    FROM features JOIN typed USING (row_id) WHERE reg_no IS NOT NULL GROUP BY ALL)"""

STATION_SHARE_STANDING = f"""
{WITH_SCORES}, {shares_cte("scores")}, reported AS (
    SELECT *, n0 + n1 AS n, median(share) OVER (PARTITION BY axis) AS median,
        1.96 * sqrt(1.96 ^ 2 + 4 * n0 * n1 / n) AS root
    FROM class_counts JOIN shares USING (reg_no))
SELECT reg_no, axis, n AS n_customers, share, median,
    if(n1 = 0, 0, (2 * n1 + 1.96 ^ 2 - root) / (2 * (n + 1.96 ^ 2))) AS share_low,
    if(n0 = 0, 1, (2 * n1 + 1.96 ^ 2 + root) / (2 * (n + 1.96 ^ 2))) AS share_high,
    CASE WHEN share_low > median THEN 'above' WHEN share_high < median THEN 'below'
        ELSE 'typical' END AS standing
FROM reported"""

STORED_FOREST_CONFUSION = f"""
{WITH_SCORES}, {HAND_LABELS}, {AXIS_NAMES}, judged AS (
    SELECT axis, (votes * 10 > trees * 9)::INT AS predicted, actual
    FROM scores JOIN (
        SELECT reg_no, member_no, axis, max(label) AS actual FROM hand_labels GROUP BY ALL
    ) USING (reg_no, member_no, axis))
SELECT axis, predicted, {count_if("actual = 1")} AS actual_1, {count_if("actual = 0")} AS actual_0
FROM (SELECT axis, unnest([0, 1]) AS predicted FROM axes)
LEFT JOIN judged USING (axis, predicted) GROUP BY ALL"""

CUTOFF_SWEEP = f"""
{WITH_SCORES}, {AXIS_NAMES},
cases AS (SELECT axis, unnest([50, 60, 70, 80, 90, 95, 100]) AS cutoff_pct FROM axes),
per_station AS (
    SELECT axis, cutoff_pct, reg_no, count(*) AS n,
        {count_if("votes * 100 >= cutoff_pct * trees")} AS reached,
        {count_if("votes * 100 = cutoff_pct * trees")} AS exactly
    FROM scores JOIN cases USING (axis) GROUP BY ALL)
SELECT axis, cutoff_pct, {sum_or_zero("n")} AS n_rows, {sum_or_zero("reached")} AS n_class_1,
    {sum_or_zero("exactly")} AS n_on_cutoff,
    median(reached / n) FILTER (reg_no IS NOT NULL) AS median_share
FROM cases LEFT JOIN per_station USING (axis, cutoff_pct) GROUP BY ALL"""

MODEL_VERSION_COMPARISON = f"""
{WITH_SCORES}, {scores("202005", "earlier")}
SELECT n.reg_no, axis, count(*) AS n_rows, {sum_or_zero("o.label")} AS n_old,
    {sum_or_zero("n.label")} AS n_new, {count_if("n.label > o.label")} AS n_gained,
    {count_if("n.label < o.label")} AS n_lost,
    avg(abs(n.probability - o.probability)) AS mean_abs_shift
FROM scores n JOIN earlier o USING (row_id, axis) WHERE n.reg_no IS NOT NULL GROUP BY ALL"""

FOREST_CLUSTER_AGREEMENT = f"""
{WITH_SCORES}, {scores("202005", "earlier")}, {clusters()}
SELECT model_ym, axis, count(*) AS n_rows, {count_if("label < cluster_no")} AS n_missed,
    {count_if("label > cluster_no")} AS n_extra, avg((label = cluster_no)::INT) AS agreement
FROM (SELECT '202011' AS model_ym, * FROM scores UNION ALL SELECT '202005', * FROM earlier)
JOIN clusters USING (row_id, axis) GROUP BY ALL"""
