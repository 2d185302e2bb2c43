"""Copies of the small tables with the edge cases that their data contracts allow.

All corrupted values and added rows, including the malformed CSV lines, are synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The last two sort differently by code point than by UTF-16 code unit.
_CODES = [None, "", " ", "0", "00", "a", "A", "\uff5e", "\U0001f600"]
_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 8.0, 80.0]
_COUNTS = [None, 0, -3, 6]

_TIMESTAMPS = [
    datetime(2020, 11, 30, 23, 59, 59, 999999),
    datetime(2021, 1, 31, 23, 59, 59, 999999),
    datetime(2021, 2, 1),
    datetime(2021, 3, 11, 2, 30),
    datetime(
        2021, 3, 14, 2, 30
    ),  # falls in the DST gap of the test session's time zone
    datetime(2021, 6, 30, 23, 59, 59),
    datetime(2021, 7, 1),
    datetime(2021, 8, 1),
]
_DELAYS = [
    timedelta(hours=-30),
    timedelta(),
    timedelta(hours=72),
    timedelta(hours=72, seconds=1),
]

_USAGE_LINE_SUFFIX = "6,4,31000,23.46,1321.68,6,1336.98,21,234.55,-15.3,3"
_USAGE_LINES = [
    f'"0,1",310000,10,10," m ""x"" ",{_USAGE_LINE_SUFFIX},anything',
    f'"",-0,010,"10",\\,{_USAGE_LINE_SUFFIX},',
    f"#1,9223372036854775808,10,10,m,{_USAGE_LINE_SUFFIX},1",
    f"#1,1,10,10,m,{_USAGE_LINE_SUFFIX},1",
    *(
        f"1,{bad},10,10,m,{_USAGE_LINE_SUFFIX},1"
        for bad in ("+5", " 5", "5 ", "5.0", "1e3", "-", "\uff15")
    ),
    *(
        f"1,5,10,10,m,6,4,{bad},23,1,6,1,21,2,1,3,1"
        for bad in ("NaN", ".5", "5.", "1d", "Infinity")
    ),
    f'1,5,10,10,m,{_USAGE_LINE_SUFFIX},"1',
    f'1,"5,10,10,m,{_USAGE_LINE_SUFFIX},1',
    f'"reg_no",5,10,10,m,{_USAGE_LINE_SUFFIX},1',
    f"reg_no2,5,10,10,m,{_USAGE_LINE_SUFFIX},1",
    "," * 16,
    "," * 17,
    " ",
    "reg_no",
]
_STATION_LINES = [
    '"0,1","a ""b"", c"," 12345"',
    '#1,say "so" twice,',
    "reg_no2,back\\slash,\U0001f600123456",
    '1,"name\\",""',
    ",,",
    '1,name,"12',
    '"',
    "1,name",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    draw = random.Random(5)
    transforms = {
        "station_usage": _add_usage_edge_cases,
        "fuel_stations": _stations,
        "type_labels": _labels,
        "card_approvals": _add_approval_edge_cases,
        "station_changes": _changes,
        "forest_trees": lambda rows, *_: draw.sample(rows, len(rows) * 3 // 4),
        "usage_csv_lines": lambda rows, *_: rows + _make_csv_line_rows(_USAGE_LINES),
        "station_csv_lines": lambda rows, *_: rows
        + _make_csv_line_rows(_STATION_LINES),
        "branch_csv_lines": lambda rows, *_: rows,
    }
    station_ids = (
        pq.read_table(source_dir / "fuel_stations.parquet")["reg_no"]
        .drop_null()
        .to_pylist()
    )
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(table.to_pylist(), station_ids, draw)
        draw.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _make_corrupted_rows(
    rows: list[dict], edge_values: dict[str, list], draw: random.Random
) -> list[dict]:
    """Return copies of random rows, each with one column set to an edge-case value."""
    return [
        {**draw.choice(rows), name: value}
        for name, choices in edge_values.items()
        for value in choices * 3
    ]


def _add_usage_edge_cases(
    rows: list[dict], stations: list[str], draw: random.Random
) -> list[dict]:
    values_by_type = {str: _CODES, float: _DOUBLES, int: _COUNTS}
    complete_row = next(row for row in rows if None not in row.values())
    corrupted_rows = _make_corrupted_rows(
        rows,
        {name: values_by_type[type(value)] for name, value in complete_row.items()},
        draw,
    )
    hot_key_rows = [
        {**row, "member_no": "fleet"} for row in draw.sample(rows, len(rows) // 2)
    ]
    zero_total_rows = [
        {**complete_row, "member_no": "nil", "app_cnt": n, "avg_oil_amt": 30.0}
        for n in (7, -7)
    ]
    return rows + corrupted_rows + corrupted_rows[::4] + hot_key_rows + zero_total_rows


def _stations(rows: list[dict], stations: list[str], draw: random.Random) -> list[dict]:
    return (
        rows
        + _make_corrupted_rows(rows, {"reg_no": _CODES, "h_code": _CODES}, draw)[::2]
        + [rows[0]] * 20
    )


def _labels(rows: list[dict], stations: list[str], draw: random.Random) -> list[dict]:
    edge_values = {
        name: [None, 2, -1] if name.startswith("is_") else _CODES for name in rows[0]
    }
    return (
        rows
        + _make_corrupted_rows(rows, edge_values, draw)
        + [{**r, "member_no": "fleet"} for r in rows[::2]]
    )


def _add_approval_edge_cases(
    rows: list[dict], stations: list[str], draw: random.Random
) -> list[dict]:
    edge_values = {
        **dict.fromkeys(("reg_no", "member_no", "card_no"), _CODES),
        **dict.fromkeys(("app_amt", "oil_ml"), _COUNTS),
        "approved_at": [None],
        "memo": ["", "two\r\nlines \U0001f600"],
    }
    hot_key = {"reg_no": stations[0], "member_no": "fleet"}
    new_rows = _make_corrupted_rows(rows, edge_values, draw) + [
        {**row, **hot_key} for row in rows[::2]
    ]
    new_rows += [
        {
            **draw.choice(rows),
            **pair,
            "approved_at": timestamp,
            "received_at": timestamp + delay,
        }
        for timestamp in _TIMESTAMPS
        for delay in _DELAYS
        for pair in (hot_key, {}, {**hot_key, "member_no": "punctual"})
    ]
    new_rows = [{**row, "approval_id": i} for i, row in enumerate(new_rows)]
    return rows + new_rows + new_rows[::3] + [new_rows[-1]] * 500


def _changes(rows: list[dict], stations: list[str], draw: random.Random) -> list[dict]:
    new_rows = [
        {
            "reg_no": reg_no,
            "changed_at": timestamp
            + timedelta(microseconds=draw.choice([0, 0, 1, -1])),
            "is_closed": draw.random() < 0.3,
            "h_code": draw.choice([*_CODES, "1111100000", "2222200000"]),
        }
        for timestamp in _TIMESTAMPS[:-1]
        for reg_no in [stations[0]] * 3 + [draw.choice(stations), "", "new"]
    ]
    draw.shuffle(new_rows)
    new_rows = [{**row, "change_id": i} for i, row in enumerate(new_rows)]
    return rows + new_rows + new_rows[::2]


def _make_csv_line_rows(lines: list[str]) -> list[dict]:
    return [
        {"line_id": i, "file_name": "odd.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]
