"""DuckDB reference SQL for the intake queries."""

from forecourt.queries.common_sql import (
    ELIGIBLE,
    count_if,
    finite_or_null,
    nan_to_null,
    sum_or_zero,
)
from forecourt.schemas import USAGE, USAGE_MEASURES, Schema
from forecourt.sources.csv_export import USAGE_HEADER

_TYPE_PATTERNS = {"bigint": "-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}


def _split_fields_sql(lines_table: str) -> str:
    """Build a subquery that splits each CSV line into a list of fields, ``f``."""
    return f"""(
    SELECT *, len(regexp_extract_all(line_text, '"')) % 2 = 0 AS is_closed,
        list_transform(
            regexp_extract_all(',' || line_text, ',\ufeff?((?:[^",]|"[^"]*(?:"|$))*)', 1),
            lambda v: nullif(if(v LIKE '"%"', replace(v[2:-2], '""', '"'), v), '')) AS f
    FROM {lines_table})"""


def _records_sql(lines_table: str, n_fields: int) -> str:
    """Build a subquery that selects the non-header CSV lines with exactly ``n_fields`` fields."""
    return f"(FROM {_split_fields_sql(lines_table)} WHERE len(f) = {n_fields} AND f[1] IS DISTINCT FROM 'reg_no')"


def _cast_fields_sql(records_sql: str, schema: Schema, fields: dict[str, str]) -> str:
    type_checks = [
        f"({field} IS NULL OR regexp_full_match({field}, '{_TYPE_PATTERNS[schema[name]]}')"
        f" AND {name} IS NOT NULL)"
        for name, field in fields.items()
        if schema[name] in _TYPE_PATTERNS
    ]
    casts = [
        f"TRY_CAST({field} AS {schema[name]}) AS {name}"
        for name, field in fields.items()
    ]
    return f"SELECT {', '.join(casts)} FROM {records_sql} WHERE is_closed AND {' AND '.join(type_checks)}"


def parse_usage_lines_sql(schema: Schema) -> str:
    fields = {name: f"f[{USAGE_HEADER.index(name) + 1}]" for name in schema}
    return _cast_fields_sql(_records_sql("usage_csv_lines", 17), schema, fields)


READ_USAGE_CSV = parse_usage_lines_sql(USAGE)

_BRANCH_RECORDS = f"""(
    SELECT *, list_transform(arg_min(f, line_id) OVER file, lambda v: lower(v)) AS names
    FROM {_split_fields_sql("branch_csv_lines")} WINDOW file AS (PARTITION BY file_name)
    QUALIFY line_id > min(line_id) OVER file AND len(f) = len(names)
        AND list_sort(list_filter(names, lambda v: v IN {list(USAGE)})) = {sorted(USAGE)})"""

READ_BRANCH_CSV = _cast_fields_sql(
    _BRANCH_RECORDS,
    USAGE,
    {name: f"f[list_position(names, '{name}')]" for name in USAGE},
)

READ_STATION_CSV = f"""
SELECT f[1] AS reg_no, f[3] AS h_code, left(f[3], 5) AS gungu_cd
FROM {_records_sql("station_csv_lines", 3)} WHERE is_closed"""

INFER_USAGE_CSV_SCHEMA = f"""
WITH cells AS (
    SELECT unnest(f) AS v, generate_subscripts(f, 1) AS field_no
    FROM {_records_sql("usage_csv_lines", 17)})
SELECT {list(USAGE_HEADER)}[place] AS column_name, place::INT AS column_no,
    CASE WHEN bool_and(regexp_full_match(v, '{_TYPE_PATTERNS["bigint"]}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(v, '{_TYPE_PATTERNS["double"]}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(field_no) AS n_rows, count(field_no) - count(v) AS n_empty,
    {count_if("regexp_matches(v, '^0[0-9]')")} AS n_leading_zero
FROM range(1, 17) AS places(place) LEFT JOIN cells ON field_no = place GROUP BY place"""

_ANY_MEASURE_MISSING = " OR ".join(
    f"{finite_or_null(name)} IS NULL" for name in USAGE_MEASURES
)
_ANY_MEASURE_NEGATIVE = " OR ".join(
    f"{name} < 0" for name in USAGE_MEASURES if name != "oil_prc_diff"
)

VALIDATE_USAGE = f"""
SELECT reg_no, member_no, app_cnt, concat_ws(',',
    CASE WHEN reg_no IS NULL OR member_no IS NULL THEN 'missing_key' END,
    CASE WHEN {_ANY_MEASURE_MISSING} THEN 'missing_measure' END,
    CASE WHEN {_ANY_MEASURE_NEGATIVE} THEN 'negative_measure' END,
    CASE WHEN all_day = 0 OR weekday + weekend = 0 THEN 'zero_divisor' END,
    CASE WHEN weekday + weekend <> app_cnt THEN 'day_mismatch' END,
    CASE WHEN count(reg_no || member_no) OVER (PARTITION BY reg_no, member_no) > 1
        THEN 'repeated_pair' END) AS reasons
FROM station_usage QUALIFY reasons <> ''"""


def _column_profile_sql(name: str, dtype: str) -> str:
    value_expr = f"({nan_to_null(name)} + 0)" if dtype == "double" else name
    numeric_expr = (
        "NULL::DOUBLE" if dtype == "string" else f"{finite_or_null(name)}::DOUBLE"
    )
    return f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, 16 AS n_columns,
    count(*) - count({value_expr}) AS n_missing, count(DISTINCT {value_expr}) AS n_distinct,
    min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value
FROM station_usage"""


PROFILE_USAGE_COLUMNS = " UNION ALL ".join(
    _column_profile_sql(name, dtype) for name, dtype in USAGE.items()
)

RECONCILE_MEMBER_COUNTERS = f"""
WITH paired AS (
    SELECT *, sum(coalesce(app_cnt, 0)) OVER (PARTITION BY member_no, reg_no) AS at_station
    FROM station_usage WHERE reg_no IS NOT NULL AND member_no IS NOT NULL),
checked AS (
    SELECT *, count(DISTINCT reg_no) OVER m AS n_stations,
        (max(at_station) OVER m)::BIGINT AS top_visits
    FROM paired WINDOW m AS (PARTITION BY member_no))
SELECT member_no, count(*) AS n_rows, n_stations, top_visits,
    {count_if("use_reg_cnt IS DISTINCT FROM n_stations")} AS bad_station_counts,
    {count_if("max_reg_use_cnt IS DISTINCT FROM top_visits")} AS bad_top_counts
FROM checked GROUP BY ALL HAVING bad_station_counts + bad_top_counts > 0"""

NAN_TO_NULL_COLUMNS = ", ".join(
    f"{nan_to_null(name)} AS {name}"
    for name, dtype in USAGE.items()
    if dtype == "double"
)

CONSOLIDATE_CARD_ROWS = f"""
SELECT reg_no, member_no, count(*) AS n_rows, sum(app_cnt)::BIGINT AS app_cnt,
    sum(app_amt)::BIGINT AS app_amt, sum(oil_amt) AS oil_amt, sum(commute)::BIGINT AS commute,
    sum(all_day)::BIGINT AS all_day, sum(weekday)::BIGINT AS weekday,
    sum(weekend)::BIGINT AS weekend, sum(app_amt) / nullif(sum(app_cnt), 0) AS avg_app_amt,
    sum(oil_amt) / nullif(sum(app_cnt), 0) AS avg_oil_amt,
    sum(app_amt) / nullif(sum(oil_amt), 0) AS avg_oil_prc
FROM (SELECT DISTINCT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM station_usage)
WHERE reg_no IS NOT NULL AND member_no IS NOT NULL GROUP BY reg_no, member_no"""

STATION_COVERAGE_AUDIT = f"""
WITH used AS (
    SELECT reg_no, count(*) AS n, {count_if(ELIGIBLE)} AS eligible, {sum_or_zero("app_amt")} AS amount
    FROM station_usage GROUP BY reg_no),
listed AS (SELECT reg_no, count(*) AS times FROM fuel_stations GROUP BY reg_no)
SELECT reg_no, coalesce(times, 0) AS n_listings, coalesce(n, 0) AS n_rows,
    coalesce(eligible, 0) AS n_eligible, coalesce(amount, 0) AS app_amt,
    CASE WHEN times IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_usage'
        WHEN eligible = 0 THEN 'none_eligible' WHEN times > 1 THEN 'repeated'
        ELSE 'ok' END AS status
FROM used FULL JOIN listed USING (reg_no) WHERE reg_no IS NOT NULL"""

STATION_CODE_REPAIRS = f"""
SELECT u.reg_no, min(s.reg_no) AS listed_reg_no, n_rows, n_eligible, app_amt
FROM ({STATION_COVERAGE_AUDIT}) u
JOIN fuel_stations s ON ltrim(trim(u.reg_no), '0') = nullif(ltrim(trim(s.reg_no), '0'), '')
WHERE n_listings = 0 GROUP BY ALL HAVING count(DISTINCT s.reg_no) = 1"""
