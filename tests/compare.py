"""Comparison of Spark query results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["app_log", "db_changes", "base_province", "cdc_routes", "item_searches"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_col=False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(cols, rows, json_cols=()):
    return Counter(
        tuple(_norm(r[i], c in json_cols) for i, c in enumerate(cols)) for r in rows
    )


def spark_rows(df):
    """Collect with timestamps as UTC text, independent of the Python process zone."""
    from pyspark.sql import functions as F

    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def diff(spark_df, data_dir, sql, json_cols=()):
    """(spark-only rows, duckdb-only rows) as Counters; both empty means equal."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = normalise(s_cols, s_rows, json_cols)
    b = normalise(d_cols, d_rows, json_cols)
    return a - b, b - a
