"""Dense integer coding of keys and the integer-coded route to the model.

``dense_index`` gives gap-free, zero-based indices without a global window:
keys are hashed into buckets, ranked within each bucket, and shifted by the
sizes of the buckets before them. The ranked keys are written once, so ranks and
sizes come from one pass over the input. Only the bucket sizes (one row per bucket)
ever meet in one place, and the result is deterministic, so a recomputed
partition gets the same indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.operators.similarity import DEFAULT_BLOCK_SIZE, item_similarity
from covisit.sources.fs import materialize


def _default_buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dense_index(keys: DataFrame, key: str, idx: str = "idx",
                buckets: int | None = None) -> DataFrame:
    """One row per distinct non-null ``key`` with ``idx`` in ``0 .. n-1``."""
    nb = buckets or _default_buckets(keys.sparkSession)
    distinct = (keys.select(key).where(F.col(key).isNotNull()).distinct()
                .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(nb)).cast("int")))
    local = materialize(distinct.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)).cast("long") - 1), "keys")
    sizes = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``nb`` rows: a single-partition running sum is bounded by design.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .select(key, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("long").alias(idx)))


def encode_interactions(views: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Matrix cells ``customer, product, i, j, value = 1.0`` of distinct views.

    ``customers`` is ``customer, idx`` and ``products`` is ``product, idx``.
    The customer join is a shuffle join; the product dictionary is product-sized
    and adaptive execution broadcasts it once measured.
    """
    c = customers.select("customer", F.col("idx").alias("i"))
    p = products.select("product", F.col("idx").alias("j"))
    return (views.join(c, "customer").join(p, "product")
            .select("customer", "product", "i", "j", F.lit(1.0).alias("value")))


def decode_similarity(cells: DataFrame, products: DataFrame,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The model computed on integer cells ``i, j`` and mapped back to names.

    Pairs are made and counted on 64-bit codes (cheaper to shuffle and hash
    than long strings), then both codes are decoded through the product
    dictionary and oriented so that ``p1 < p2`` by name.
    """
    coded = item_similarity(cells.select("i", "j").distinct(), customer="i", product="j",
                            block_size=block_size)
    d1 = products.select(F.col("idx").alias("p1"), F.col("product").alias("name1"))
    d2 = products.select(F.col("idx").alias("p2"), F.col("product").alias("name2"))
    named = coded.join(d1, "p1").join(d2, "p2")
    return named.select(F.least("name1", "name2").alias("p1"),
                        F.greatest("name1", "name2").alias("p2"), "value")
