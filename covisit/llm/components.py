"""Connected components of an edge table, by alternating large and small stars.

Every step is a grouped minimum and a join, so a hub with millions of
neighbours is spread over tasks, and nothing is gathered on the driver but two
numbers per round. Each round's edges are written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.sources import fs


def _pull_to_least(edges: DataFrame) -> DataFrame:
    """Join each ``u``'s neighbours ``v`` to the least of them, or to ``u`` if that is less."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least reachable id) for every id of ``edges``.

    ``edges`` has two columns of ids of one type; direction, repeats and loops
    make no difference. Rows with a null id are ignored. An empty table gives an
    empty table.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = fs.materialize(edges, "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pull_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        pulled = _pull_to_least(large)
        small = pulled.select("u", F.col("m").alias("v")).union(
            pulled.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        edges = fs.materialize(small, "edges")
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
