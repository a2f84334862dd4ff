"""Vectors of whole numbers, compared in blocks with a stated set of queries.

``floor(scale * x)`` of every component makes inner products exact. Vectors and
queries are dealt out to blocks by their ids, and every block of vectors meets
every block of queries in one group of bounded size, whatever the data's skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.sources import fs

#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0 ** 53


def whole(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with ``values``, the floors of the scaled components, for ``embedding``.

    Rows are left out whose id or vector is null, or that hold a null or non-finite component.
    """
    good = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(good).withColumn(
        "values", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).drop("embedding")


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists as rows of ``size`` whole numbers; short lists are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def exactly(*sides: np.ndarray) -> list[np.ndarray]:
    """The sides of an inner product in the fastest type that keeps it exact.

    Scores have to fit in 64 bits, as their column does; larger ones raise an error.
    """
    largest = sides[0].shape[-1] * np.prod([max(1.0, float(np.abs(x).max(initial=0))) for x in sides])
    if largest >= 2.0 ** 63:
        raise ValueError("inner products of these vectors do not fit in 64 bits")
    return [x.astype(np.float64 if largest < EXACT else np.int64) for x in sides]


def width(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the size of the largest one."""
    rows, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    return rows, max(size or 1, 1)


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str, rows: int, block: int = 16384, queries_block: int = 2048) -> DataFrame:
    """``search(block of vectors, block of queries)`` for all pairs of blocks.

    Both tables have a unique ``vec_id``; ``rows`` counts ``vectors``. The queries are
    written once, since they are counted and may come from the vectors themselves.
    """
    queries = fs.materialize(queries, "queries")
    shards = max(1, -(-rows // block))
    parts = max(1, -(-queries.count() // queries_block))
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("*", own(shards).alias("_shard"), others(parts).alias("_part"))
    right = queries.select("*", others(shards).alias("_shard"), own(parts).alias("_part"))
    return left.groupBy("_shard", "_part").cogroup(right.groupBy("_shard", "_part")).applyInArrow(search, schema)
