"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, json_columns: bool = False):
    """A hashable, order-comparable form of one cell."""
    if value is None:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return ("~list",) + tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return ("~dict",) + tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return ("~bool", value)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, str) and json_columns:
        try:
            return ("~json", canon_json(json.loads(value)))
        except ValueError:
            return value
    return value


def canon_json(v):
    if isinstance(v, dict):
        return tuple(sorted((k, canon_json(x)) for k, x in v.items() if x is not None))
    if isinstance(v, list):
        return tuple(canon_json(x) for x in v)
    if isinstance(v, float):
        return ("~nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return ("~bool", v)
    if isinstance(v, int):
        return float(v)
    if v == "NaN":
        return ("~nan",)
    return v


def rows_of(columns: list[str], records, json_cols: set[str] = frozenset()) -> list[tuple]:
    out = [tuple(canon(v, c in json_cols) for c, v in zip(columns, rec)) for rec in records]
    return sorted(out, key=repr)


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def spark_records(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def duck_records(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, con, sql: str, json_cols: set[str] = frozenset()) -> None:
    ecols, erecs = duck_records(con, sql)
    acols = list(spark_df.columns)
    assert acols == ecols, (acols, ecols)
    a, e = rows_of(acols, spark_records(spark_df), json_cols), rows_of(ecols, erecs, json_cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n spark  {x}\n duckdb {y}"
