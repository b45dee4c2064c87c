"""What the tests share: paths of the test tables and comparison of rows."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False):
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in oracle_rows]
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        missing = list((cb - ca).elements())[:5]
        extra = list((ca - cb).elements())[:5]
        assert ca == cb, f"missing {missing} extra {extra} ({len(a)} vs {len(b)} rows)"
