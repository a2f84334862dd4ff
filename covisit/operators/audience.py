"""Small daily summaries of who viewed a product, which answer any period later.

A summary is a theta sketch: a bounded sample of the hashes of a product's customers on one
day. Sketches of several days unite to one of the whole period, in which a customer
who came on several days counts once, and the sketches of two products intersect. Up to ``2^size``
customers are counted exactly; beyond that the standard error is about ``1 / sqrt(2^size)``.

Summaries are stored in one folder for each day, so a new day is added, or a day with late views is
written again, without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of the customers that a summary counts exactly.
SIZE = 13
DAYS_SCHEMA = "product STRING, audience BINARY, day DATE"


def daily_audience(views: DataFrame, size: int = SIZE) -> DataFrame:
    """``product, audience, day`` from ``customer, product, arrived_at``; views with a null key don't count.

    Days are those of the session's time zone. Repeated views change nothing.
    """
    counted = F.concat(F.lit("="), "customer")  # a sketch would skip the empty text
    return views.where("customer is not null and product is not null").groupBy(
        "product", F.to_date(F.col("arrived_at").cast("timestamp")).alias("day")).agg(
        F.theta_sketch_agg(counted, F.lit(size)).alias("audience")).select("product", "audience", "day")


def write_days(views: DataFrame, path: str, size: int = SIZE) -> None:
    """Write the summaries of all days in ``views``, replacing these days only.

    ``views`` has to hold all views of its days.
    """
    (daily_audience(views, size).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAYS_SCHEMA).parquet(path)


def all_periods(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """``first_day, last_day`` of every run of consecutive days within two days, both included."""
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("first_day"))
    return days.select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day"))


def audience_in_periods(daily: DataFrame, periods: DataFrame, product: str, size: int = SIZE) -> DataFrame:
    """``first_day, last_day, product, n, co`` for every period and each product viewed in it.

    ``n`` estimates the product's distinct customers in the period, and ``co`` those who also viewed
    ``product`` in it, on whatever days. Only the summaries ``daily`` are read.
    """
    dated = periods.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    whole = daily.join(dated, "day").groupBy("first_day", "last_day", "product").agg(
        F.theta_union_agg("audience", F.lit(size)).alias("audience"))
    given = daily.where(F.col("product") == F.lit(product)).join(dated, "day").groupBy("first_day", "last_day").agg(
        F.theta_union_agg("audience", F.lit(size)).alias("given"))
    both = F.theta_sketch_estimate(F.theta_intersection("audience", "given"))
    return whole.join(given, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", "product", F.theta_sketch_estimate("audience").alias("n"),
        F.coalesce(both, F.lit(0)).alias("co"))
