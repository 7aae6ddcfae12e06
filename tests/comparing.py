"""Compare Spark results with DuckDB results row by row."""

import math
import os


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", round(v, 4))
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    if v is None:
        return ("n",)
    return ("v", repr(v))


def _sorted(rows):
    return sorted(rows, key=_key)


def rows_of_spark(df):
    return _sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql):
    return _sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_views(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[:-8]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def assert_same_rows(spark_df, con, sql):
    got = rows_of_spark(spark_df)
    want = rows_of_duckdb(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g} != {w}"
