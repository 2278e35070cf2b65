"""Compare a Spark DataFrame with DuckDB rows as multisets.

Spark writes its rows to a Parquet folder; DuckDB reads them next to the
expected result and counts the rows found on one side only (``EXCEPT ALL``).
Timestamps are compared as epoch microseconds and floating-point values rounded
to six decimals.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import tempfile
import uuid

_EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(spark_rows, other_rows, limit=5):
    a = collections.Counter(spark_rows)
    b = collections.Counter(other_rows)
    return list((a - b).elements())[:limit], list((b - a).elements())[:limit]


def _normalised(con, relation_sql, columns):
    rel = con.sql(relation_sql)
    types = dict(zip(rel.columns, [str(t).upper() for t in rel.types]))
    exprs = []
    for c in columns:
        kind = types[c]
        q = f'"{c}"'
        if kind.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif kind in ("DOUBLE", "FLOAT", "REAL") or kind.startswith("DECIMAL"):
            exprs.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        else:
            exprs.append(q)
    return f"SELECT {', '.join(exprs)} FROM ({relation_sql})"


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    folder = f"{tempfile.gettempdir()}/compare-{uuid.uuid4().hex}"
    df.select(*columns).write.parquet(folder)
    ours = _normalised(con, f"SELECT * FROM read_parquet('{folder}/*.parquet')", columns)
    expected = _normalised(con, sql, columns)
    only_ours = con.sql(f"({ours}) EXCEPT ALL ({expected})").limit(5).fetchall()
    only_expected = con.sql(f"({expected}) EXCEPT ALL ({ours})").limit(5).fetchall()
    n_ours = con.sql(f"SELECT count(*) FROM ({ours})").fetchall()[0][0]
    n_expected = con.sql(f"SELECT count(*) FROM ({expected})").fetchall()[0][0]
    assert not only_ours and not only_expected and n_ours == n_expected, (
        f"{n_ours} rows vs {n_expected} expected rows\n"
        f"only in ours: {only_ours}\nonly expected: {only_expected}"
    )
