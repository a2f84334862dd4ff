"""Shared helpers and small fixtures for the tests."""

import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("view_history", "history_backfill", "view_stream", "request_log")


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(value, places: int = 9):
    if isinstance(value, float):
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def as_multiset(rows):
    from collections import Counter
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


SMALL_HISTORY = [("C1", "P101"), ("C1", "P121"), ("C1", "P131"), ("C1", "P201"),
      ("C2", "P101"), ("C2", "P201"), ("C3", "P121"), ("C3", "P201")]

SMALL_MODEL = {
    ("P101", "P121"): 0.5,
    ("P101", "P131"): 0.707106781187,
    ("P101", "P201"): 0.816496580928,
    ("P121", "P131"): 0.707106781187,
    ("P121", "P201"): 0.816496580928,
    ("P131", "P201"): 0.577350269190,
}


def interactions(spark, rows):
    return spark.createDataFrame(rows, "customer STRING, product STRING")


def model_df(spark, rows):
    return spark.createDataFrame(rows, "p1 STRING, p2 STRING, value DOUBLE")
