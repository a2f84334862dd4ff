import pytest

from helpers import SMALL_HISTORY, interactions
from covisit.operators import indexing
from covisit.operators.interactions import distinct_interactions
from covisit.operators.similarity import item_similarity


@pytest.mark.parametrize("keys", [list("abcd"), list("abcdabc")])
@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_dense_index(spark, keys, buckets):
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "value STRING")
    rows = indexing.dense_index(df, "value", "index", buckets).collect()
    assert sorted(r["value"] for r in rows) == ["a", "b", "c", "d"]
    assert sorted(r["index"] for r in rows) == [0, 1, 2, 3]


def test_dense_index_many_keys(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7 as string) as k")
    rows = indexing.dense_index(df, "k", buckets=16).collect()
    assert sorted(r["idx"] for r in rows) == list(range(5000))


def test_encode_and_decode_equal_direct_model(spark):
    views = distinct_interactions(interactions(spark, SMALL_HISTORY + [("C4", "P234"), ("C1", "P234")]))
    customers = indexing.dense_index(views, "customer")
    products = indexing.dense_index(views, "product")
    cells = indexing.encode_interactions(views, customers, products)
    rows = cells.collect()
    assert len(rows) == views.count()
    assert {r["value"] for r in rows} == {1.0}
    assert sorted({r["i"] for r in rows}) == list(range(4))
    assert sorted({r["j"] for r in rows}) == list(range(5))
    direct = {(r.p1, r.p2): r.value for r in item_similarity(views).collect()}
    decoded = {(r.p1, r.p2): r.value for r in indexing.decode_similarity(cells, products).collect()}
    assert decoded.keys() == direct.keys()
    assert all(decoded[k] == pytest.approx(direct[k], abs=1e-15) for k in direct)
