"""DuckDB reference SQL for the individual pipeline steps."""

from forecourt.axes import COMMUTE, FULL, REGULAR, WEEKEND, Axis
from forecourt.queries.common_sql import (
    DELIVERED_USAGE,
    ELIGIBLE,
    FEATURES,
    HAND_LABELS,
    SALES,
    WITH_MEDIANS,
    finite_or_null,
    shares_cte,
)
from forecourt.queries.intake_sql import NAN_TO_NULL_COLUMNS
from forecourt.queries.reports_sql import (
    STATION_LOYAL_SHARE,
    STATION_SALES,
    STATION_TYPE_SHARES,
)
from forecourt.queries.scoring_sql import WITH_SCORES, STORED_FOREST_CONFUSION

_WITH_FEATURES = f"WITH {DELIVERED_USAGE}, {FEATURES}"
_WITH_SHARES = f"WITH {HAND_LABELS}, {shares_cte('hand_labels')}"


def _inputs(axis: Axis) -> str:
    return ", ".join(f"{finite_or_null(name)} AS {name}" for name in axis.features)


def _features_sql(axis: Axis) -> str:
    return f"{_WITH_FEATURES} SELECT reg_no, member_no, {_inputs(axis)} FROM features"


def _scores_sql(axis: Axis) -> str:
    return f"""{WITH_SCORES}
SELECT f.reg_no, f.member_no, {_inputs(axis)}, probability AS p_{axis.name}, label AS is_{axis.name}
FROM features f LEFT JOIN scores s ON f.row_id = s.row_id AND axis = '{axis.name}'"""


def _share(axis: Axis) -> str:
    return f"""{WITH_SCORES}, {shares_cte("scores")}
SELECT reg_no, n0 AS {axis.count_columns[0]}, n1 AS {axis.count_columns[1]},
    share AS {axis.share_column}
FROM class_counts WHERE axis = '{axis.name}'"""


def _class_counts_sql(condition: str) -> str:
    return f"""{_WITH_SHARES}
SELECT * FROM (
    SELECT reg_no, axis, unnest([0, 1]) AS result, unnest([n0, n1]) AS n FROM class_counts)
WHERE n > 0 AND {condition}"""


TABLE_SHAPE = "SELECT count(*) AS n_rows, 16 AS n_columns FROM station_usage"
PROJECT_TRAINING_COLUMNS = (
    "SELECT * EXCLUDE (app_amt, oil_amt, gungu_avg_prc) FROM station_usage"
)
FILTER_ELIGIBLE = (
    f"SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM station_usage WHERE {ELIGIBLE}"
)
DISTRICT_CODE = "SELECT reg_no, h_code, left(h_code, 5) AS gungu_cd FROM fuel_stations"
MONTH_TAG = (
    "SELECT approval_id, strftime(approved_at, '%Y%m') AS ym FROM card_approvals"
)

JOIN_MEMBER_TOTALS = f"""{_WITH_FEATURES}
SELECT reg_no, member_no, app_cnt, total_app_cnt FROM features"""

FEATURES_REGULAR = _features_sql(REGULAR)
FEATURES_COMMUTE = _features_sql(COMMUTE)
FEATURES_FULL = _features_sql(FULL)
FEATURES_WEEKEND = _features_sql(WEEKEND)

FEATURES_REGULAR_PAIR = f"""
SELECT reg_no, member_no, use_reg_cnt, max_reg_use_cnt, max_reg_use_cnt / app_cnt AS max_reg_use_rto
FROM station_usage WHERE {ELIGIBLE}"""

ASSEMBLE_FEATURES = f"""{_WITH_FEATURES}
SELECT reg_no, member_no, axis, x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4 FROM matrix"""

_MAX_LABEL_COLUMNS = ", ".join(
    f"max(label) FILTER (axis = '{name}') AS is_{name}"
    for name in ("regular", "commute", "full", "weekend")
)

ATTACH_BY_KEY = f"""{_WITH_FEATURES}, {HAND_LABELS}
SELECT reg_no, member_no, app_cnt, {_MAX_LABEL_COLUMNS}
FROM features LEFT JOIN hand_labels USING (reg_no, member_no)
GROUP BY row_id, reg_no, member_no, app_cnt"""

THRESHOLD_INCLUSIVE = f"""{WITH_SCORES}
SELECT reg_no, member_no, axis, probability, label AS predicted FROM scores"""

THRESHOLD_STRICT = f"""{WITH_SCORES}
SELECT reg_no, member_no, axis, probability, (votes * 10 > trees * 9)::INT AS predicted
FROM scores"""

SCORE_REGULAR = _scores_sql(REGULAR)
SCORE_COMMUTE = _scores_sql(COMMUTE)
SCORE_FULL = _scores_sql(FULL)
SCORE_WEEKEND = _scores_sql(WEEKEND)

CONFUSION_COUNTS = f"""
SELECT axis, unnest([1, 0]) AS actual, predicted, unnest([actual_1, actual_0]) AS n_rows
FROM ({STORED_FOREST_CONFUSION})"""

COUNT_MEMBERS_BY_CLASS = _class_counts_sql("axis = 'regular'")
COUNT_ROWS_BY_CLASS = _class_counts_sql("axis <> 'regular'")

PIVOT_CLASS_COUNTS = f"""
SELECT reg_no, coalesce(regular_n, 0) AS regular_n, coalesce(regular_y, 0) AS regular_y,
    n_all_day, n_commute, n_chip, n_full, n_weekday, n_weekend
FROM ({STATION_TYPE_SHARES}) LEFT JOIN ({STATION_LOYAL_SHARE}) USING (reg_no)"""

SHARE_REGULAR = _share(REGULAR)
SHARE_COMMUTE = _share(COMMUTE)
SHARE_FULL = _share(FULL)
SHARE_WEEKEND = _share(WEEKEND)

JOIN_AXIS_SHARES = f"{_WITH_SHARES} SELECT * FROM shares"

SHARE_MEDIANS = f"""{_WITH_SHARES}
SELECT axis, count(*) AS n_values, median(share) AS median
FROM class_counts JOIN shares USING (reg_no) GROUP BY axis"""

ATTACH_MEDIANS = f"{_WITH_SHARES} {WITH_MEDIANS}"

JOIN_STATION_DISTRICT = f"""{_WITH_SHARES}
SELECT shares.*, left(h_code, 5) AS gungu_cd FROM shares JOIN fuel_stations USING (reg_no)"""

JOIN_STATION_SALES = f"""{_WITH_SHARES}, {DELIVERED_USAGE}, {SALES}
SELECT * FROM shares LEFT JOIN sales USING (reg_no)"""

SINK_TABLE_REPLACE = STATION_SALES
