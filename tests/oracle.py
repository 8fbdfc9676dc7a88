"""Run expected-result SQL in DuckDB over a table folder and compare with Spark."""

import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def _key(row, n):
    return tuple((v is None, str(_norm(v))) for v in row[:n])


def assert_matches(spark_df, folder: str, sql: str, key_cols=None, rel=1e-9, abs_=1e-6):
    """Spark rows equal DuckDB rows (same columns, same multiset of rows;
    floats within tolerance).  Rows are matched after sorting on all columns
    in the order given (key columns first)."""
    cols = spark_df.columns
    con = duck(folder)
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    expected = [tuple(r) for r in rel_.fetchall()]
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = list(range(len(cols)))
    if key_cols:
        ks = [cols.index(k) for k in key_cols]
        order = ks + [i for i in order if i not in ks]

    def sort(rows):
        return sorted(rows, key=lambda r: tuple((r[i] is None, str(_norm(r[i])) if not isinstance(r[i], float) else round(r[i], 4)) for i in order))

    bad = []
    for a, e in zip(sort(actual), sort(expected)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
