"""Table schemas and input schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from forecourt.errors import InputError

Schema = Mapping[str, str]

# Composite key identifying a station-customer pair.
PAIR = ("reg_no", "member_no")

USAGE: Schema = {
    "reg_no": "string",
    "member_no": "string",
    "app_cnt": "bigint",
    "app_amt": "bigint",
    "oil_amt": "double",
    "avg_app_amt": "double",
    "avg_oil_amt": "double",
    "avg_oil_prc": "double",
    "gungu_avg_prc": "double",
    "oil_prc_diff": "double",
    "commute": "bigint",
    "all_day": "bigint",
    "weekday": "bigint",
    "weekend": "bigint",
    "use_reg_cnt": "bigint",
    "max_reg_use_cnt": "bigint",
}
USAGE_MEASURES = tuple(name for name in USAGE if name not in PAIR)
UNUSED_IN_TRAINING = ("app_amt", "oil_amt", "gungu_avg_prc")
TRAINING: Schema = {
    name: dtype for name, dtype in USAGE.items() if name not in UNUSED_IN_TRAINING
}

STATIONS: Schema = {"reg_no": "string", "h_code": "string"}

STATION_CHANGES: Schema = {
    "change_id": "bigint",
    "reg_no": "string",
    "changed_at": "timestamp_ntz",
    "is_closed": "boolean",
    "h_code": "string",
}

APPROVALS: Schema = {
    "approval_id": "bigint",
    "reg_no": "string",
    "member_no": "string",
    "card_no": "string",
    "approved_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "app_amt": "bigint",
    "oil_ml": "bigint",
    "memo": "string",
}

# The payment columns required to derive visits.
VISITS: Schema = {
    name: APPROVALS[name]
    for name in (
        "approval_id",
        *PAIR,
        "approved_at",
        "app_amt",
        "oil_ml",
        "received_at",
    )
}

LABELS: Schema = {
    "reg_no": "string",
    "member_no": "string",
    "is_regular": "int",
    "is_commute": "int",
    "is_full": "int",
    "is_weekend": "int",
}

CSV_LINES: Schema = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

TREES: Schema = {
    "tree_id": "bigint",
    "model_ym": "string",
    "axis": "string",
    "nodes": "array<struct<feature:string,threshold:double,left_node:int,right_node:int,vote:int>>",
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``, or raise listing each missing or mistyped one.

    Column names are matched case-insensitively, since databases often change their case. Numeric
    columns are cast to the declared type. A numeric column is rejected where a string code is
    expected, because its leading zeros have already been lost.
    """
    fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for name, dtype in schema.items():
        if name not in fields:
            errors.append(f"column {name} is missing")
        elif not _is_castable(fields[name].dataType, dtype):
            errors.append(
                f"column {name} is {fields[name].dataType.simpleString()}, not {dtype}"
            )
    if errors:
        raise InputError(f"{table_name}: {'; '.join(errors)}")
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST(`{fields[name].name}` AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def _is_castable(actual_type: DataType, expected_type: str) -> bool:
    if expected_type == "double":
        return isinstance(actual_type, NumericType)
    if expected_type in ("int", "bigint"):
        is_integral_decimal = (
            isinstance(actual_type, DecimalType) and actual_type.scale == 0
        )
        return is_integral_decimal or isinstance(actual_type, IntegralType)
    return actual_type.simpleString() == expected_type
