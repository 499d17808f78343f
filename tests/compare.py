"""Compare Spark results with DuckDB results as multisets of normalised rows."""

import datetime
import decimal

import duckdb

TABLES = ["pitch_events", "pitch_redeliveries", "players", "sequence_searches"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str):
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(got, expected, label=""):
    if got != expected:
        exp_set, got_set = set(expected), set(got)
        only_got = [r for r in got if r not in exp_set][:3]
        only_exp = [r for r in expected if r not in got_set][:3]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; "
                             f"only in result {only_got}; only expected {only_exp}")
