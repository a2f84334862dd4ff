import pytest

from helpers import SMALL_HISTORY, SMALL_MODEL, interactions, model_df
from covisit.operators import recommend as rec
from covisit.operators.interactions import distinct_interactions
from covisit.operators.similarity import item_similarity

ROUNDED_MODEL = [("P101", "P121", 0.500), ("P101", "P131", 0.707), ("P101", "P201", 0.816),
      ("P121", "P131", 0.707), ("P121", "P201", 0.816), ("P131", "P201", 0.577)]
MODEL_WITH_TAIL = [("P131", "P201", 0.577), ("P101", "P121", 0.500), ("P121", "P131", 0.707),
      ("P121", "P234", 0.123)]


def ranked(df):
    return [(r["rank"], r["item"], r["value"]) for r in df.orderBy("rank").collect()]


def test_top_k_orders_and_limits(spark):
    m = model_df(spark, ROUNDED_MODEL)
    assert ranked(rec.top_k_similar(m, "P101", 3)) == [
        (1, "P201", 0.816), (2, "P131", 0.707), (3, "P121", 0.5)]
    assert ranked(rec.top_k_similar(m, "P121", 2)) == [(1, "P201", 0.816), (2, "P131", 0.707)]
    assert ranked(rec.top_k_similar(m, "P121", 0)) == []
    with pytest.raises(ValueError):
        rec.top_k_similar(m, "P121", -1)


def test_ties_go_to_smaller_item(spark):
    m = model_df(spark, [(k[0], k[1], v) for k, v in SMALL_MODEL.items()])
    assert [i for _, i, _ in ranked(rec.top_k_similar(m, "P201", 3))] == ["P101", "P121", "P131"]


def test_fallback_uses_p1_only(spark):
    assert ranked(rec.cold_start_fallback(model_df(spark, MODEL_WITH_TAIL), 3)) == [
        (1, "P101", 0.0), (2, "P121", 0.0), (3, "P131", 0.0)]
    assert ranked(rec.cold_start_fallback(model_df(spark, MODEL_WITH_TAIL[:1]), 3)) == [(1, "P131", 0.0)]
    assert ranked(rec.cold_start_fallback(model_df(spark, []), 3)) == []


def test_single_neighbour_not_padded(spark):
    m = model_df(spark, [("A", "B", 0.1)])
    assert ranked(rec.top_k_similar(m, "A", 3)) == [(1, "B", 0.1)]


def test_recommend_with_fallback(spark):
    m = model_df(spark, MODEL_WITH_TAIL)
    wanted = spark.createDataFrame([("P999",), ("P234",), ("P201",)], "product STRING")
    out = {}
    for r in rec.recommend(m, wanted, 3).collect():
        out.setdefault(r["product"], []).append((r["rank"], r["item"], r["value"]))
    assert sorted(out["P999"]) == [(1, "P101", 0.0), (2, "P121", 0.0), (3, "P131", 0.0)]
    assert sorted(out["P234"]) == [(1, "P121", 0.123)]
    assert sorted(out["P201"]) == [(1, "P131", 0.577)]
    assert rec.recommend(m, wanted, 0).count() == 0


def test_recommend_matches_top_k_per_product(spark):
    views = distinct_interactions(interactions(spark, SMALL_HISTORY + [("C4", "P234"), ("C1", "P234")]))
    m = item_similarity(views)
    products = ["P101", "P121", "P131", "P201", "P234"]
    wanted = spark.createDataFrame([(p,) for p in products], "product STRING")
    batch = rec.recommend(m, wanted, 3)
    for p in products:
        expect = ranked(rec.top_k_similar(m, p, 3))
        got = ranked(batch.where(batch["product"] == p))
        assert got == expect
    assert [i for _, i, _ in ranked(rec.top_k_similar(m, "P234", 3))] == ["P131", "P101", "P121"]


def test_all_product_neighbors_symmetric(spark):
    m = model_df(spark, ROUNDED_MODEL)
    rows = {(r["product"], r["item"]): r["value"] for r in rec.all_product_neighbors(m).collect()}
    assert len(rows) == 2 * len(ROUNDED_MODEL)
    assert all(rows[(b, a)] == v for (a, b), v in rows.items())


def test_top_k_table(spark):
    t = rec.top_k_table(model_df(spark, ROUNDED_MODEL), 2)
    got = {(r["product"], r["rank"]): r["item"] for r in t.collect()}
    assert got[("P101", 1)] == "P201" and got[("P101", 2)] == "P131"
    assert got[("P201", 1)] in ("P101", "P121")
    assert len(got) == 8


def test_popular_products(spark):
    views = distinct_interactions(interactions(spark, SMALL_HISTORY))
    got = [(r["rank"], r["product"], r["n"]) for r in rec.popular_products(views, 2).collect()]
    assert sorted(got) == [(1, "P201", 3), (2, "P101", 2)]


def brute_personalised(model_rows, view_rows, requests, k):
    seen = set(view_rows)
    out = []
    for rid, c, x in requests:
        cand = []
        for (a, b), v in model_rows.items():
            if x in (a, b):
                item = b if a == x else a
                if (c, item) not in seen:
                    cand.append((-v, item))
        for rank, (nv, item) in enumerate(sorted(cand)[:k], 1):
            out.append((rid, rank, item, -nv))
    return sorted(out)


@pytest.mark.parametrize("rank_block, fast_ranks", [(1, 64), (2, 4), (16, 1), (16, 5)])
def test_personalised_matches_brute_force(spark, rank_block, fast_ranks):
    rows = SMALL_HISTORY + [("C4", "P234"), ("C1", "P234"), ("C5", "P101"), ("C5", "P131"), ("C5", "P300"),
                 ("C6", "P300"), ("C6", "P201")]
    views = distinct_interactions(interactions(spark, rows))
    m = item_similarity(views)
    model_rows = {(r.p1, r.p2): r.value for r in m.collect()}
    requests = [(1, "C1", "P101"), (2, "C2", "P101"), (3, "C5", "P201"), (4, "C9", "P131"),
                (5, "C1", "P999"), (6, "C6", "P300")]
    req = spark.createDataFrame(requests, "request_id BIGINT, customer STRING, product STRING")
    got = sorted(tuple(r) for r in rec.personalised_recommend(m, views, req, 3, rank_block, fast_ranks).collect())
    assert [g[:3] for g in got] == [b[:3] for b in brute_personalised(model_rows, rows, requests, 3)]


def test_popular_fallback_skips_the_requested_product(spark):
    # "Solo" is the most viewed product but has no pair: its viewers viewed nothing else.
    rows = SMALL_HISTORY + [(f"S{i}", "Solo") for i in range(5)]
    views = distinct_interactions(interactions(spark, rows))
    m = item_similarity(views)
    req = spark.createDataFrame([(1, "Solo"), (2, "Nope"), (3, "P131")], "request_id BIGINT, product STRING")
    got = {}
    for r in rec.recommend_popular_fallback(m, views, req, 3).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["item"], r["value"]))
    assert sorted(got[1]) == [(1, "P201", 0.0), (2, "P101", 0.0), (3, "P121", 0.0)]
    assert sorted(got[2]) == [(1, "Solo", 0.0), (2, "P201", 0.0), (3, "P101", 0.0)]
    assert [i for _, i, _ in sorted(got[3])] == ["P101", "P121", "P201"]
    assert rec.recommend_popular_fallback(m, views, req, 0).count() == 0


def test_given_fallback_table_is_used(spark):
    m = model_df(spark, MODEL_WITH_TAIL)
    fb = spark.createDataFrame([(1, "Z1", 0.0), (2, "Z2", 0.0)], "rank BIGINT, item STRING, value DOUBLE")
    wanted = spark.createDataFrame([("P999",)], "product STRING")
    got = sorted((r["rank"], r["item"]) for r in rec.recommend(m, wanted, 3, fallback=fb).collect())
    assert got == [(1, "Z1"), (2, "Z2")]


def test_outranked_neighbors_are_dropped_before_they_are_shuffled(spark):
    rows = [("A", f"I{i:03}", 1 - i / 200) for i in range(200)] + [("B", "x", 0.5), ("B", "y", 0.5), ("B", "z", -0.5)]
    rows += [("C", "x", None), ("C", "y", -1.0), ("C", "z", -2.0)]
    neighbors = spark.createDataFrame(rows, "product STRING, item STRING, value DOUBLE").coalesce(1)
    left = sorted((r.product, r.item) for r in rec.best_neighbors(neighbors, 2).collect())
    assert left == [("A", "I000"), ("A", "I001"), ("B", "x"), ("B", "y"), ("C", "y"), ("C", "z")]
    ranked = rec.rank_neighbors(neighbors, 1).collect()
    assert sorted((r.product, r.rank, r.item) for r in ranked) == [("A", 1, "I000"), ("B", 1, "x"), ("C", 1, "y")]
    assert rec.rank_neighbors(neighbors, 0).count() == 0
