"""Builders for small, synthetic test tables. Rows specify only the fields relevant to a test."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.axes import Axis
from forecourt.operators.forest import Forest, Node
from forecourt.runtime import create_small_df

_USAGE_ROW = {
    "reg_no": "001",
    "member_no": "m1",
    "app_cnt": 10,
    "app_amt": 400_000,
    "oil_amt": 400.0,
    "avg_app_amt": 40_000.0,
    "avg_oil_amt": 40.0,
    "avg_oil_prc": 1000.0,
    "gungu_avg_prc": 1000.0,
    "oil_prc_diff": 0.0,
    "commute": 5,
    "all_day": 10,
    "weekday": 5,
    "weekend": 5,
    "use_reg_cnt": 1,
    "max_reg_use_cnt": 10,
}
_PAYMENT_DEFAULTS = {
    "reg_no": "001",
    "member_no": "m1",
    "app_amt": 40_000,
    "oil_ml": 40_000,
}


def table(spark: SparkSession, schema: schemas.Schema, rows: list[dict]) -> DataFrame:
    return create_small_df(
        spark,
        [[row.get(name) for name in schema] for row in rows],
        schemas.to_ddl(schema),
    )


def usage(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.USAGE, [_USAGE_ROW | row for row in rows])


def make_payment(
    approval_id: int, approved: str, received: str | None = None, **overrides
) -> dict:
    iso_times = {"approved_at": approved, "received_at": received or approved}
    timestamps = {
        name: datetime.fromisoformat(text) for name, text in iso_times.items()
    }
    return {"approval_id": approval_id, **_PAYMENT_DEFAULTS, **timestamps, **overrides}


def approvals(spark: SparkSession, *payments: dict) -> DataFrame:
    return table(spark, schemas.APPROVALS, list(payments))


def make_stump_forest(axis: Axis, *thresholds: float) -> Forest:
    """Build one decision stump per threshold, voting 1 when the anchor feature exceeds it."""
    return Forest(
        axis,
        [[Node(axis.anchor, t, 1, 2), Node(vote=0), Node(vote=1)] for t in thresholds],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
