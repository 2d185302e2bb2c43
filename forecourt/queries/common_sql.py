"""Shared common table expressions (CTEs) used to build the DuckDB reference queries."""

ELIGIBLE = "app_cnt >= 6 AND avg_oil_amt BETWEEN 8 AND 80"

AXIS_NAMES = "axes(axis) AS (VALUES ('regular'), ('commute'), ('full'), ('weekend'))"

DELIVERED_USAGE = "usage AS (SELECT * FROM station_usage)"

DISTRICTS = """districts AS (
    SELECT reg_no, left(min(h_code), 5) AS gungu_cd FROM fuel_stations
    WHERE reg_no IS NOT NULL AND h_code IS NOT NULL GROUP BY reg_no)"""

VISITS = """visits AS (
    SELECT DISTINCT *, strftime(approved_at, '%Y%m') AS ym,
        year(approved_at) * 12 + month(approved_at) AS month_no
    FROM card_approvals
    WHERE reg_no IS NOT NULL AND member_no IS NOT NULL AND approved_at IS NOT NULL
        AND app_amt > 0 AND oil_ml > 0)"""

HAND_LABELS = """hand_labels AS (
    SELECT reg_no, member_no, substr(name, 4) AS axis, label
    FROM (UNPIVOT type_labels ON is_regular, is_commute, is_full, is_weekend
          INTO NAME name VALUE label)
    WHERE label IN (0, 1))"""

LABEL_SHARES = f"""{HAND_LABELS}, label_shares AS (
    SELECT reg_no, axis, count(*) AS n_labels, sum(label) / count(*) AS share
    FROM hand_labels WHERE reg_no IS NOT NULL GROUP BY ALL)"""

FEATURE_SLOTS = """slots AS (
    SELECT axis, unnest(names) AS feature, generate_subscripts(names, 1) AS slot FROM (VALUES
        ('regular', ['use_reg_cnt', 'max_reg_use_cnt', 'max_reg_use_rto']),
        ('commute', ['commute', 'all_day', 'commute_rto']),
        ('full', ['avg_app_amt', 'avg_oil_amt', 'oil_prc_diff', 'avg_oil_prc']),
        ('weekend', ['weekday', 'weekend', 'holy_rto'])) AS named(axis, names))"""


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"


def sum_or_zero(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)::BIGINT"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


SALES = f"""sales AS (
    SELECT reg_no, {sum_or_zero("app_amt")} AS app_amt, {sum_or_zero("app_cnt")} AS app_cnt,
        avg({nan_to_null("avg_app_amt")}) AS avg_app_amt, avg(app_cnt) AS avg_app_cnt,
        avg({nan_to_null("avg_oil_amt")}) AS avg_oil_amt, avg({nan_to_null("avg_oil_prc")}) AS avg_oil_prc,
        avg({nan_to_null("oil_prc_diff")}) AS oil_prc_diff
    FROM usage WHERE reg_no IS NOT NULL GROUP BY reg_no)"""

# `features` holds the eligible `usage` rows; `matrix` repeats each per axis whose features are all finite.
FEATURES = f"""features AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
        max_reg_use_cnt / nullif(total_app_cnt, 0) AS max_reg_use_rto,
        commute / nullif(all_day, 0) AS commute_rto,
        weekend / nullif(weekend + weekday, 0) AS holy_rto
    FROM (SELECT *, CASE WHEN member_no IS NOT NULL
            THEN sum(app_cnt) OVER (PARTITION BY member_no) END::BIGINT AS total_app_cnt FROM usage)
    WHERE {ELIGIBLE}),
matrix AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_id, reg_no, member_no, unnest(['regular', 'commute', 'full', 'weekend']) AS axis,
            unnest([3, 3, 2, 3]) AS anchor,
            unnest([[use_reg_cnt, max_reg_use_cnt, max_reg_use_rto],
                    [commute, all_day, commute_rto],
                    [avg_app_amt, avg_oil_amt, oil_prc_diff, avg_oil_prc],
                    [weekday, weekend, holy_rto]]::DOUBLE[][]) AS x
        FROM features)
    WHERE len(list_filter(x, lambda v: isfinite(v))) = len(x))"""


def tree_traversal_cte(version: str) -> str:
    """Build the recursive CTE ``walk``, listing the nodes each ``matrix`` row visits in each tree."""
    return f"""{FEATURE_SLOTS},
    forest AS (SELECT * FROM forest_trees WHERE model_ym = '{version}'),
    tree_nodes AS MATERIALIZED (
        SELECT * EXCLUDE (axis) FROM (
            SELECT tree_id, axis, generate_subscripts(nodes, 1) - 1 AS node,
                unnest(nodes, recursive := true) FROM forest)
        LEFT JOIN slots USING (axis, feature)),
    walk AS (
        SELECT row_id, x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, tree_id, 0 AS node
        FROM matrix JOIN forest USING (axis)
        UNION ALL
        SELECT row_id, x1, x2, x3, x4, tree_id,
            if([x1, x2, x3, x4][slot] <= threshold, left_node, right_node)
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NOT NULL)"""


def scores(version: str, cte_name: str = "scores") -> str:
    """Build a CTE that scores ``matrix``, adding ``votes``, ``trees``, ``probability`` and ``label``."""
    return f"""{cte_name} AS MATERIALIZED (
    WITH RECURSIVE {tree_traversal_cte(version)},
    tally AS (
        SELECT row_id, axis, sum(vote) AS votes, count(*) AS trees
        FROM walk JOIN tree_nodes USING (tree_id, node) JOIN forest USING (tree_id)
        WHERE feature IS NULL GROUP BY ALL)
    SELECT *, votes / trees AS probability, (votes * 10 >= trees * 9)::INT AS label
    FROM matrix JOIN tally USING (row_id, axis))"""


def clusters(source: str = "matrix", group_key: str = "axis") -> str:
    """Build a CTE that runs k-means (k=2) per group, adding scaled features ``z`` and ``cluster_no``."""
    assignment = (
        "if(c0 IS NULL, z[anchor] >= 0.5, list_distance(z, c1) < list_distance(z, c0))"
    )

    def centroid_sql(condition: str) -> str:
        return f"[{', '.join(f'avg(z[{slot}]) FILTER ({condition})' for slot in (1, 2, 3, 4))}]"

    scaled_features = ", ".join(
        f"coalesce((x[{s}] - min(x[{s}]) OVER w)"
        f" / nullif(max(x[{s}]) OVER w - min(x[{s}]) OVER w, 0), 0)"
        for s in (1, 2, 3, 4)
    )
    return f"""clusters AS MATERIALIZED (
    WITH RECURSIVE scaled AS MATERIALIZED (
        SELECT *, [{scaled_features}] AS z FROM {source} WINDOW w AS (PARTITION BY {group_key})
        QUALIFY max(x[anchor]) OVER w > min(x[anchor]) OVER w),
    steps({group_key}, step, c0, c1, members, moved) AS (
        SELECT DISTINCT {group_key}, 0, NULL::DOUBLE[], NULL::DOUBLE[], 0::UBIGINT, true FROM scaled
        UNION ALL
        SELECT {group_key}, step + 1, {centroid_sql("NOT side")}, {centroid_sql("side")},
            bit_xor(hash(row_id)) FILTER (side), bit_xor(hash(row_id)) FILTER (side) <> members
        FROM (SELECT *, {assignment} AS side FROM scaled JOIN steps USING ({group_key})
              WHERE moved AND step < 300)
        GROUP BY {group_key}, step, members),
    sides AS (
        SELECT scaled.*, {assignment} AS side FROM scaled JOIN (
            SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY {group_key})
        ) USING ({group_key}))
    SELECT *, (side = (avg(z[anchor]) FILTER (side) OVER w
                       >= avg(z[anchor]) FILTER (NOT side) OVER w))::INT AS cluster_no
    FROM sides WINDOW w AS (PARTITION BY {group_key}))"""


def shares_cte(labelled_table: str) -> str:
    """Build ``class_counts`` per station and axis, and ``shares`` for stations with all four axes."""
    count_template = "if(axis = 'regular', count(DISTINCT member_no) FILTER ({0}), count(*) FILTER ({0}))"
    return f"""class_counts AS (
    SELECT reg_no, axis, {count_template.format("label = 0")} AS n0, {count_template.format("label = 1")} AS n1,
        n1 / nullif(n0 + n1, 0) AS share
    FROM {labelled_table} WHERE reg_no IS NOT NULL GROUP BY reg_no, axis),
shares AS (
    SELECT reg_no, max(share) FILTER (axis = 'commute') AS commute_rto,
        max(share) FILTER (axis = 'full') AS full_rto,
        max(share) FILTER (axis = 'weekend') AS week_end_rto,
        max(share) FILTER (axis = 'regular') AS regular_rto
    FROM class_counts GROUP BY reg_no HAVING count(share) = 4)"""


WITH_MEDIANS = """SELECT *, median(commute_rto) OVER () AS commute_std_rto,
    median(full_rto) OVER () AS full_std_rto, median(week_end_rto) OVER () AS weekend_std_rto,
    median(regular_rto) OVER () AS regular_std_rto FROM shares"""


def report(
    labelled_table: str, month: str, stations_table: str = "fuel_stations"
) -> str:
    """Build the final CTEs and SELECT of the station report from ``usage`` and labelled rows."""
    return f"""{shares_cte(labelled_table)}, {SALES}, profile AS MATERIALIZED ({WITH_MEDIANS})
SELECT '{month}' AS md_yearmonth, reg_no, left(h_code, 5) AS gungu_cd,
    sales.* EXCLUDE (reg_no), profile.* EXCLUDE (reg_no)
FROM profile JOIN {stations_table} USING (reg_no) LEFT JOIN sales USING (reg_no)"""


def usage_from_visits_cte(first_month: str, last_month: str) -> str:
    """Build the ``usage`` CTE by aggregating visits over an inclusive range of months."""
    return f"""usage AS MATERIALIZED (
    WITH {VISITS}, {DISTRICTS}, pairs AS (
        SELECT reg_no, member_no, count(*) AS app_cnt, {sum_or_zero("app_amt")} AS app_amt,
            {sum_or_zero("oil_ml")} AS ml, {count_if("hour(approved_at) IN (7, 8, 18, 19)")} AS commute,
            {count_if("isodow(approved_at) >= 6")} AS weekend
        FROM visits WHERE ym BETWEEN '{first_month}' AND '{last_month}' GROUP BY ALL)
    SELECT reg_no, member_no, app_cnt, app_amt, ml / 1000 AS oil_amt,
        app_amt / app_cnt AS avg_app_amt, oil_amt / app_cnt AS avg_oil_amt,
        app_amt / oil_amt AS avg_oil_prc,
        if(gungu_cd IS NULL, NULL, sum(app_amt) OVER d / (sum(ml) OVER d / 1000)) AS gungu_avg_prc,
        avg_oil_prc - gungu_avg_prc AS oil_prc_diff, commute, app_cnt AS all_day,
        app_cnt - weekend AS weekday, weekend, count(*) OVER m AS use_reg_cnt,
        max(app_cnt) OVER m AS max_reg_use_cnt
    FROM pairs LEFT JOIN districts USING (reg_no)
    WINDOW d AS (PARTITION BY gungu_cd), m AS (PARTITION BY member_no))"""
