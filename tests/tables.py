"""Test tables, and rows of Spark and DuckDB results in a comparable form."""

import datetime as dt
import decimal
import json
import os

from pyspark.sql import Row

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def norm(v):
    """A JSON-comparable form of one value from Spark or DuckDB."""
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def spark_rows(df) -> list[str]:
    cols = df.columns
    return sorted(json.dumps({c: norm(r[c]) for c in cols}, sort_keys=True) for r in df.collect())


def duck_rows(cur) -> list[str]:
    cols = [d[0] for d in cur.description]
    return sorted(json.dumps({c: norm(v) for c, v in zip(cols, r)}, sort_keys=True) for r in cur.fetchall())
