"""DuckDB reference SQL for the segment queries that use deterministic initialization."""

from forecourt.axes import COMMUTE, FULL, REGULAR, WEEKEND, Axis
from forecourt.queries.common_sql import (
    DELIVERED_USAGE,
    DISTRICTS,
    FEATURE_SLOTS,
    FEATURES,
    clusters,
    count_if,
)

_WITH_CLUSTERS = f"WITH {DELIVERED_USAGE}, {FEATURES}, {clusters()}"


def _segment_sql(axis: Axis) -> str:
    return f"""
WITH {DELIVERED_USAGE}, {FEATURES},
own AS (SELECT * FROM matrix WHERE axis = '{axis.name}'), {clusters("own")}
SELECT f.reg_no, f.member_no, {", ".join(axis.features)}, cluster_no
FROM clusters JOIN features f USING (row_id)"""


SEGMENT_REGULAR = _segment_sql(REGULAR)
SEGMENT_COMMUTE = _segment_sql(COMMUTE)
SEGMENT_FULL = _segment_sql(FULL)
SEGMENT_WEEKEND = _segment_sql(WEEKEND)

SEGMENT_CENTROIDS = f"""
{_WITH_CLUSTERS}, {FEATURE_SLOTS}
SELECT axis, cluster_no, feature, count(*) AS n_rows, avg(z[slot]) AS scaled_mean,
    avg(x[slot]) AS mean_value, stddev_pop(x[slot]) AS std_value
FROM clusters JOIN slots USING (axis) GROUP BY ALL"""

SEGMENT_SILHOUETTE = f"""
{_WITH_CLUSTERS}, cells AS (
    SELECT axis, row_id, cluster_no, unnest(z) AS v, generate_subscripts(z, 1) AS slot
    FROM clusters),
moments AS (
    SELECT axis, cluster_no AS class, slot, count(*) AS n, avg(v) AS mean, var_pop(v) AS variance
    FROM cells GROUP BY ALL),
rated AS (
    SELECT axis, cluster_no,
        sum(((v - mean) ^ 2 + variance) * n / nullif(n - 1, 0)) FILTER (class = cluster_no) AS a,
        sum((v - mean) ^ 2 + variance) FILTER (class <> cluster_no) AS b,
        coalesce((b - a) / greatest(a, b), 0) AS s
    FROM cells JOIN moments USING (axis, slot) GROUP BY axis, cluster_no, row_id)
SELECT axis, cluster_no, count(*) AS n_rows, avg(s) AS mean_silhouette,
    {count_if("s < 0.25")} AS n_borderline
FROM rated GROUP BY ALL"""

SEGMENT_PER_DISTRICT = f"""
WITH {DELIVERED_USAGE}, {FEATURES}, {DISTRICTS},
located AS (SELECT * FROM matrix JOIN districts USING (reg_no) WHERE axis = 'full'),
{clusters("located", "gungu_cd")}
SELECT gungu_cd, cluster_no, count(*) AS n_rows, avg(x[1]) AS avg_app_amt,
    avg(x[2]) AS avg_oil_amt, avg(x[3]) AS oil_prc_diff, avg(x[4]) AS avg_oil_prc
FROM clusters GROUP BY ALL"""
