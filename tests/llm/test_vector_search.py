"""Exact vector searches against brute force over small, partly odd vectors."""

import math

import numpy as np
import pytest

from covisit.llm import impact_index, multi_index
from covisit.llm.impact_index import ImpactIndex, top_k
from covisit.llm.multi_index import hard_negatives, walk

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>, score STRING, values STRING, rank INT"


def made_up(n, size=12, seed=1):
    """Clustered vectors with repeated ones, ties, nulls, non-finite, short, zero and empty ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, size))
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 4))
        x = (centres[i % 5] + 0.5 * rng.standard_normal(size)).astype(np.float32).tolist()
        if i % 11 == 3:
            x = rows[-1][2]
        rows.append((i, label, x))
    odd = [None, [None] * size, [math.nan] * size, [math.inf] * size, [0.0] * size, [1.0, -2.0], []]
    for i, x in enumerate(odd):
        rows[7 * i + 5] = (7 * i + 5, 1, x)
    rows[50] = (50, None, rows[50][2])
    return [(*row, "a", "b", 1) for row in rows]


def numbers(rows, size=12):
    """The usable rows by id, scaled and rounded down."""
    good = {}
    for i, label, x, *_ in rows:
        if x is not None and all(v is not None and math.isfinite(v) for v in x):
            good[i] = (label, np.array([math.floor(256 * float(np.float32(v))) for v in x] + [0] * (size - len(x))))
    return good


def ranked(good, query, keep, k):
    scores = [(-int(good[query][1] @ x), i) for i, (label, x) in good.items() if i != query and keep(i, label)]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.fixture(scope="module")
def small_blocks():
    """Several blocks of vectors and of queries, and early ends of the searches."""
    patch = pytest.MonkeyPatch()
    for module in (impact_index, multi_index):
        deal = module.search_blocks
        patch.setattr(module, "search_blocks", lambda *a, deal=deal: deal(*a, block=60, queries_block=10))
    patch.setattr(impact_index, "QUERIES_AT_ONCE", 4)
    patch.setattr(multi_index, "MEMBERS_AT_ONCE", 5)
    yield
    patch.undo()


def test_top_k_equals_brute_force(spark, small_blocks):
    rows = made_up(240)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in top_k(vectors, vectors.where("vec_id % 7 = 5")).collect()]
    good = numbers(rows)
    expected = [(q, rank, i, s) for q in good if q % 7 == 5
                for rank, (i, s) in enumerate(ranked(good, q, lambda i, label: True, 5), 1)]
    assert sorted(got) == sorted(expected)


def test_top_k_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame(made_up(60)[:3], SCHEMA)
    assert sorted((r.query_id, r.rank) for r in top_k(vectors, vectors).collect()) == [
        (0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2)]
    assert top_k(vectors.limit(0), vectors).count() == top_k(vectors, vectors.limit(0)).count() == 0


def test_index_ends_early_and_loses_nothing():
    rng = np.random.default_rng(2)
    rows = np.floor(40 * rng.standard_normal((3000, 16)))
    queries = rows[:20]
    skip = np.arange(20)[:, None] == np.arange(3000)
    query, vector, score = ImpactIndex(rows).search(queries, 5, skip)
    assert len(query) < 0.1 * skip.size
    exact = np.where(skip, -np.inf, queries @ rows.T)
    for q in range(20):
        best = np.sort(exact[q])[-5:]
        assert sorted(score[query == q])[-5:] == best.tolist()
        assert (exact[q, vector[query == q]] == score[query == q]).all()


def test_scores_beyond_doubles_are_exact_or_refused(spark):
    rows = [(i, [float(2 ** 21 + i), 1.0]) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {(r.query_id, r.vec_id): r.score for r in top_k(vectors, vectors).collect()}
    assert got[0, 1] == 2 ** 29 * (2 ** 29 + 256) + 65536
    with pytest.raises(Exception, match="64 bits"):
        top_k(vectors, spark.createDataFrame([(9, [1e30])], vectors.schema)).collect()


def test_cells_come_in_falling_order():
    rng = np.random.default_rng(4)
    first, second = rng.standard_normal(7), rng.standard_normal(5)
    cells = list(walk(first, second))
    assert len({(i, j) for _, i, j in cells}) == 35
    assert [b for b, _, _ in cells] == sorted((b for b, _, _ in cells), reverse=True)


@pytest.mark.parametrize("low, high", [(30, 90), (-50, 100)])
def test_hard_negatives_equal_brute_force(spark, small_blocks, low, high):
    rows = made_up(240)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(vectors, vectors.where("vec_id % 9 = 5"), low=low, high=high)
    good = {i: x for i, x in numbers(rows).items() if x[0] is not None}
    expected = []
    for a in (i for i in good if i % 9 == 5):
        for p, ps in ranked(good, a, lambda i, label: label == good[a][0], 5):
            inside = lambda i, label: (label != good[a][0]
                                       and low * ps <= 100 * int(good[a][1] @ good[i][1]) <= high * ps)
            expected += [(a, p, rank, i, ps, s) for rank, (i, s) in enumerate(ranked(good, a, inside, 10), 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) and len(expected) > 500


def test_hard_negatives_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame(made_up(60), SCHEMA)
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives(vectors.where("vec_id = 1"), vectors).count() == 0
