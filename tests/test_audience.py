"""Daily audience summaries against exact counts."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from covisit.operators.audience import all_periods, audience_in_periods, read_days, write_days
from covisit.sources import fs

DAY = dt.date(2025, 3, 3)


def periods_of(spark, days):
    return all_periods(spark, str(DAY), str(DAY + dt.timedelta(days=days - 1)))


def test_small_audiences_are_exact(spark):
    at = lambda day, hour=12: dt.datetime(2025, 3, 3 + day, hour)
    rows = [("C1", "A", at(0)), ("C1", "A", at(0, 13)), ("C1", "A", at(1)), ("C2", "A", at(2)), ("C1", "X", at(2)),
            ("C2", "X", at(0)), ("", "X", at(1)), ("", "A", at(1)), (None, "A", at(0)), ("C3", None, at(0)), ("C3", "B", at(1, 23))]
    views = spark.createDataFrame(rows, "customer STRING, product STRING, arrived_at TIMESTAMP")
    path = fs.new_run_dir(spark, "test-audience")
    write_days(views, path)
    got = {(r["first_day"], r["last_day"], r["product"]): (r["n"], r["co"])
           for r in audience_in_periods(read_days(spark, path), periods_of(spark, 3), "X").collect()}
    expected = {}
    for a in range(3):
        for b in range(a, 3):
            people = defaultdict(set)
            for c, p, t in rows:
                if c is not None and p is not None and a <= t.day - 3 <= b:
                    people[p].add(c)
            for p, group in people.items():
                expected[DAY + dt.timedelta(a), DAY + dt.timedelta(b), p] = (len(group), len(group & people["X"]))
    assert got == expected


def test_a_day_is_added_or_replaced_alone(spark):
    path = fs.new_run_dir(spark, "test-audience-days")
    view = lambda c, day: spark.createDataFrame(
        [(c, "A", dt.datetime(2025, 3, day))], "customer STRING, product STRING, arrived_at TIMESTAMP")
    write_days(view("C1", 3), path)
    write_days(view("C2", 4), path)
    write_days(view("C3", 4).union(view("C4", 4)), path)
    rows = audience_in_periods(read_days(spark, path), periods_of(spark, 2), "none").collect()
    assert sorted((r["first_day"].day, r["last_day"].day, r["n"], r["co"]) for r in rows) == [
        (3, 3, 1, 0), (3, 4, 3, 0), (4, 4, 2, 0)]


def test_large_audiences_are_close(spark):
    """40,000 customers over two days; those of A and X overlap by half."""
    views = spark.range(40000).select(
        F.col("id").cast("string").alias("customer"),
        F.explode(F.when(F.col("id") < 10000, F.array(F.lit("A"))).when(
            F.col("id") < 20000, F.array(F.lit("A"), F.lit("X"))).otherwise(F.array(F.lit("X")))).alias("product"),
        F.timestamp_add("DAY", F.col("id") % 2, F.lit(dt.datetime(2025, 3, 3, 1))).alias("arrived_at"))
    path = fs.new_run_dir(spark, "test-audience-large")
    write_days(views, path)
    got = {r["product"]: r for r in audience_in_periods(read_days(spark, path), periods_of(spark, 2), "X")
           .where("first_day < last_day").collect()}
    assert abs(got["A"]["n"] - 20000) < 1000 and abs(got["X"]["n"] - 30000) < 1500
    assert abs(got["A"]["co"] - 10000) < 0.05 * (10000 * 40000) ** 0.5
