"""Exact top-k search by inner product over an impact-ordered index.

A posting is one component of one vector, and its impact is its size, quantised
to the number of its binary digits. The index holds the postings in segments of
falling impact. A search adds one segment at a time to the scores of all
vectors. What the later segments can still add to a score is bounded by the
length of the rest of the vector times the length of the query. A query leaves
the loop only when these bounds prove that few vectors can still be among its
``k`` best; those are scored again, exactly. So the result is exact.

Vectors and queries meet in blocks of bounded size; each block gives its ``k``
best, and these are ranked per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.whole_vectors import exactly, matrix, search_blocks, whole, width

QUERIES_AT_ONCE = 256


class ImpactIndex:
    """The postings of vectors (rows of whole numbers) in segments of falling impact."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        member, dimension = np.nonzero(rows)
        value = rows[member, dimension]
        impact = np.frexp(np.abs(value).astype(np.float64))[1]
        order = np.argsort(-impact, kind="stable")
        self.member, self.dimension, self.value = member[order], dimension[order], value[order]
        self.ends = np.flatnonzero(np.diff(impact[order], append=-1))  # the last posting of each segment

    def segments(self):
        """Each segment as a table of vectors by dimensions, with the length of every vector's rest."""
        begin, rest = 0, (self.rows.astype(np.float64) ** 2).sum(axis=1)
        for end in self.ends + 1:
            part = np.zeros_like(self.rows)
            part[self.member[begin:end], self.dimension[begin:end]] = self.value[begin:end]
            rest = np.maximum(rest - (part.astype(np.float64) ** 2).sum(axis=1), 0)
            begin = end
            yield part, np.sqrt(rest) if end < len(self.member) else np.zeros(len(rest))

    def search(self, queries: np.ndarray, k: int, skip: np.ndarray,
               few: float = 1 / 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of all that may be among a query's ``k`` best.

        ``skip`` marks pairs that take no part. A query's segments end once at most the
        share ``few`` of the vectors is left.
        """
        n = len(self.rows)
        scores = np.where(skip, -np.inf, 0.0)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        waiting, found = np.arange(len(queries)), []
        for part, rest in self.segments():
            scores += queries[waiting] @ part.T
            slack = lengths[waiting, None] * rest * (1 + 1e-9)
            least = np.partition(scores - slack, n - k, axis=1)[:, n - k] if n > k else np.full(len(waiting), -np.inf)
            possible = (scores + slack >= least[:, None]) & (scores > -np.inf)
            proven = (possible.sum(axis=1) <= max(k, few * n)) | (not rest.any())
            query, vector = np.nonzero(possible & proven[:, None])
            found.append((waiting[query], vector))
            waiting, scores = waiting[~proven], scores[~proven]
            if not len(waiting):
                break
        else:
            query, vector = np.nonzero(scores > -np.inf)  # no posting at all: every score is 0
            found.append((waiting[query], vector))
        query, vector = (np.concatenate(x) for x in zip(*found))
        return query, vector, np.einsum("ij,ij->i", queries[query], self.rows[vector])


def first_k(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores; ties go to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    begins = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(begins, np.diff(begins, append=len(query)))
    return order[place < k]


def _best_of_block(size: int, k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        rows, wanted = exactly(matrix(vectors["values"], size), matrix(queries["values"], size))
        index, out = ImpactIndex(rows), []
        for at in range(0, len(asked) if len(ids) else 0, QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            query, vector, score = index.search(wanted[part], k, asked[part, None] == ids)
            best = first_k(query, score, ids[vector], k)
            out.append(pa.table({"query_id": asked[part][query[best]], "vec_id": ids[vector[best]],
                                 "score": score[best].astype(np.int64)}))
        return pa.concat_tables(out) if out else pa.table({
            "query_id": asked[:0], "vec_id": ids[:0], "score": np.empty(0, np.int64)})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner products with each query.

    Both tables have ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. Components are scaled and rounded down to whole numbers. A vector is never a
    result of the query with its own id. Ties go to the smaller id; fewer vectors
    give fewer rows, and equal vectors are rows of their own. Null vectors and
    those with a null or non-finite component take no part, and shorter ones
    count as filled up with zeros. An empty table on either side gives no rows.
    """
    vectors, queries = (whole(x.select("vec_id", "embedding"), scale) for x in (vectors, queries))
    rows, size = width(vectors)
    size = max(size, width(queries)[1])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    best = search_blocks(vectors, queries, _best_of_block(size, k),
                         f"query_id {kind}, vec_id {kind}, score long", rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
