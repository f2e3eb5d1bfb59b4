"""Compare a Spark result with a DuckDB query over the same Parquet sources."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCES = ("lookup_table", "countries", "life_expectancy", "economies", "religions",
           "weather", "covid19_basic_differences", "covid19_tests")


def duckdb_rows(source_dir: str, sql: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for name in (*SOURCES, "weather_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    for name, frame in (extra_views or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 9,
                     check_columns: bool = True, extra_views: dict | None = None):
    """Multiset equality of rows (floats compared to ``digits`` significant digits)."""
    cols, expected = duckdb_rows(source_dir, sql, extra_views)
    got = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
            spark_df.columns, cols)
    a, b = normalize(got, digits), normalize(expected, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; only in spark {only_spark}; "
            f"only in sql {only_sql}")
