"""Comparison helpers: run equivalent SQL in DuckDB over the same Parquet files and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL with every Parquet file of ``folder`` registered as a view named by its stem."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row
    )


def same_bag(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Assert two bags of rows are equal, floats within a tolerance."""
    a = sorted((tuple(_canon(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_canon(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                ok = x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
                ok = ok or (x is None and y is None)
            else:
                ok = x == y
            assert ok, f"row {i} col {j}: {x!r} != {y!r}\nactual   {ra}\nexpected {re_}"


def assert_matches_sql(df, folder: str, sql: str, **tol) -> None:
    """Compare a Spark DataFrame with equivalent SQL run by DuckDB; column names must agree."""
    cols, expected = duck(folder, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    same_bag([tuple(r) for r in df.collect()], expected, **tol)
