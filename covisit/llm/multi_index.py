"""Hard negatives from an inverted multi-index.

Vectors are cut into two halves, and each half has its own codebook of k-means
centres. A pair of codewords, one for each half, is a cell. No member of a cell
scores higher with an anchor than the sum of two bounds: for each half, the
anchor's inner product with the centre plus the anchor's length times the
codeword's radius. A heap visits the cells in falling order of these sums (the
multi-sequence walk), and every member of a visited cell is scored exactly. The
walk stops when no cell left can reach the worst result of any score window,
or its floor, so the results are exact, however well the codebooks fit.

The codebooks are fitted on a bounded sample, but every vector is indexed and
the radii cover all of them. Vectors and anchors meet in blocks of bounded
size; each block gives its best, and these are ranked per anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.impact_index import first_k
from covisit.llm.whole_vectors import exactly, matrix, search_blocks, whole, width
from covisit.sources import fs

MEMBERS_AT_ONCE = 1024


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centre."""
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def codebook(rows: np.ndarray, words: int, turns: int = 8) -> np.ndarray:
    """K-means centres of ``rows``, at most ``words``; a centre without rows stays where it is."""
    centres = rows[np.random.default_rng(3).permutation(len(rows))[:words]].astype(np.float64)
    for _ in range(turns if len(rows) else 0):
        word = nearest(rows, centres)
        counts = np.bincount(word, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, word, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codewords with the sums of their bounds, highest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(-x[0] - y[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(y):
            heapq.heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (-x[i + 1] - y[0], i + 1, 0))


class MultiIndex:
    """Vectors (rows of whole numbers) in cells of two half-space codebooks."""

    def __init__(self, rows: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.radii, words = codebooks, [], []
        for half, centres in zip(self.halves(rows), codebooks):
            word = nearest(half, centres)
            radius = np.full(len(centres), -np.inf)  # stays so for a codeword without members
            np.maximum.at(radius, word, np.sqrt(((half - centres[word]) ** 2).sum(axis=1)))
            self.radii.append(radius)
            words.append(word)
        cell = words[0] * len(codebooks[1]) + words[1]
        self.order = np.argsort(cell, kind="stable")
        self.rows = rows[self.order]
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    @staticmethod
    def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[..., :rows.shape[-1] // 2], rows[..., rows.shape[-1] // 2:]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The cells with members as ranges of rows, with bounds that no member's score exceeds."""
        bounds = []
        for half, centres, radius in zip(self.halves(anchor.astype(np.float64)), self.codebooks, self.radii):
            length = np.sqrt((half ** 2).sum()) + 1e-9
            bounds.append(centres @ half + length * radius)
        for bound, i, j in walk(*bounds):
            if bound == -np.inf:
                return  # all codewords left are without members
            cell = i * len(self.codebooks[1]) + j
            if self.starts[cell] < self.starts[cell + 1]:
                yield bound + 1e-6 * abs(bound) + 1e-3, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, floors: np.ndarray, ceilings: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of allowed vectors, with the ``k`` highest of every score window among them.

        Window i holds the scores from ``floors[i]`` to ``ceilings[i]``. ``allowed`` is by row in cell order.
        """
        cells = self.cells(anchor)
        bound, start, end = next(cells, (-np.inf, 0, 0))
        found, scores = [np.empty(0, np.int64)], [np.empty(0, self.rows.dtype)]
        worst = np.where(floors <= ceilings, floors, np.inf)  # what a vector must reach to enter each window
        while bound >= worst.min():
            members = []
            while bound > -np.inf and sum(map(len, members)) < MEMBERS_AT_ONCE:
                members.append(np.arange(start, end))
                bound, start, end = next(cells, (-np.inf, 0, 0))
            members = np.concatenate(members)
            members = members[allowed[members]]
            found.append(members)
            scores.append(self.rows[members] @ anchor)
            every = np.concatenate(scores)
            for i, (low, high) in enumerate(zip(floors, ceilings)):
                inside = every[(every >= low) & (every <= high)]
                if len(inside) >= k:
                    worst[i] = np.partition(inside, len(inside) - k)[len(inside) - k]
            if bound == -np.inf:
                break
        return np.concatenate(found), np.concatenate(scores)


def _search(size: int, codebooks: list[np.ndarray], k: int, same_label: bool, low: int, high: int):
    """For each anchor and positive, the ``k`` best rows of a block with a score in its window.

    The window goes from ``low`` to ``high`` per cent of the positive's score. With
    ``same_label`` the rows are of the anchor's label and there is one open window.
    """
    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        rows, asked = exactly(matrix(vectors["values"], size), matrix(anchors["values"], size))
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")}
        index = MultiIndex(rows, codebooks) if len(ids) else None
        if index:
            ids, labels = ids[index.order], labels[index.order]
        for anchor, name, label, positives in zip(asked, anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                  anchors["positives"].to_pylist()) if index else ():
            allowed = (ids != name) & (labels == label) if same_label else labels != label
            theirs = np.array([p["score"] for p in positives], np.int64)
            floors = np.array([-np.inf]) if same_label else -(-low * theirs // 100)
            ceilings = np.array([np.inf]) if same_label else high * theirs // 100
            members, scores = index.search(anchor, allowed, floors, ceilings, k)
            for positive, floor, ceiling in zip(positives or [{"vec_id": None, "score": None}], floors, ceilings):
                inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
                best = inside[first_k(np.zeros(len(inside), int), scores[inside], ids[members[inside]], k)]
                out["anchor_id"] += [name] * len(best)
                out["positive_id"] += [positive["vec_id"]] * len(best)
                out["positive_score"] += [positive["score"]] * len(best)
                out["vec_id"] += ids[members[best]].tolist()
                out["score"] += scores[best].astype(np.int64).tolist()
        kind = vectors.schema.field("vec_id").type
        return pa.table({name: pa.array(x, pa.int64() if "score" in name else kind) for name, x in out.items()})

    return run


def _fit_codebooks(vectors: DataFrame, size: int, words: int, sample: int) -> list[np.ndarray]:
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("values").toArrow()
    return [codebook(half, words) if len(half) else np.zeros((1, half.shape[1]))
            for half in MultiIndex.halves(matrix(chosen["values"], size).astype(np.float64))]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, words: int = 16,
                   sample: int = 8192) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id`` (unique), ``label`` and ``embedding``; ``anchors`` has the
    ``vec_id`` of some of them. Other columns are ignored. Scores are inner products of
    the components, scaled and rounded down to whole numbers. An anchor's positives are the
    ``positives`` best other rows of its label. For each anchor and positive come the
    ``negatives`` best rows of other labels with a score of ``low`` to ``high`` per cent of
    the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Ties go to the smaller id; fewer rows give fewer results.

    Rows with a null label or vector, or with a null or non-finite component, take no part,
    and shorter vectors count as filled up with zeros. An empty table gives no rows.
    The codebooks have up to ``words`` centres each and are fitted on at most ``sample`` vectors.
    """
    usable = fs.materialize(
        whole(vectors.select("vec_id", "label", "embedding"), scale).where("label is not null"), "vectors")
    rows, size = width(usable)
    codebooks = _fit_codebooks(usable, size, words, sample)
    kind = usable.schema["vec_id"].dataType.simpleString()
    schema = f"anchor_id {kind}, positive_id {kind}, positive_score long, vec_id {kind}, score long"
    asked = usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    none = F.array().cast(f"array<struct<vec_id:{kind},score:bigint>>")

    def best(queries: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
        found = search_blocks(usable, queries, _search(size, codebooks, k, same_label, low, high), schema, rows)
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    chosen = fs.materialize(
        best(asked.withColumn("positives", none), ["anchor_id"], positives, True)
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")),
        "positives")
    return best(asked.join(chosen, "vec_id"), ["anchor_id", "positive_id"], negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
