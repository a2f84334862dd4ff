"""Random small inputs against brute-force Python versions of the same rules."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import interactions
from covisit.functions.query_string import query_param
from covisit.operators import recommend as rec
from covisit.operators.interactions import distinct_interactions
from covisit.operators.similarity import item_similarity

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up keys: a few customers and products, with padded, lower-case and
# full-width variants that must stay distinct, and nulls.
customers = st.sampled_from(["C1", "C2", "C3", "C4", " C1", "c1", None])
products = st.sampled_from(["P1", "P2", "P3", "P4", "P5", "p1", "Ｐ1", "P1 ", None])
rows_strategy = st.lists(st.tuples(customers, products), max_size=40)


def brute_model(rows):
    seen = defaultdict(set)
    for c, p in rows:
        if c is not None and p is not None:
            seen[p].add(c)
    out = {}
    names = sorted(seen)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            co = len(seen[a] & seen[b])
            if co:
                out[(a, b)] = co / math.sqrt(len(seen[a]) * len(seen[b]))
    return out


@SETTINGS
@given(rows=rows_strategy, block_size=st.sampled_from([1, 2, 256]))
def test_model_equals_brute_force(spark, rows, block_size):
    got = {(r.p1, r.p2): r.value for r in
           item_similarity(distinct_interactions(interactions(spark, rows)), block_size=block_size).collect()}
    want = brute_model(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-12
        assert 0 < got[key] <= 1


@SETTINGS
@given(rows=rows_strategy, wanted=st.lists(products.filter(lambda p: p is not None), max_size=4))
def test_batch_recommend_equals_brute_force(spark, rows, wanted):
    model = brute_model(rows)
    m = spark.createDataFrame([(a, b, v) for (a, b), v in model.items()], "p1 STRING, p2 STRING, value DOUBLE")
    reqs = spark.createDataFrame([(i, p) for i, p in enumerate(wanted)], "request_id BIGINT, product STRING")
    got = sorted((r["request_id"], r["rank"], r["item"]) for r in rec.recommend(m, reqs, 3).collect())
    firsts = sorted({a for a, _ in model})[:3]
    want = []
    for i, x in enumerate(wanted):
        nb = sorted((-v, b if a == x else a) for (a, b), v in model.items() if x in (a, b))
        items = [item for _, item in nb[:3]] if nb else firsts
        want += [(i, r, item) for r, item in enumerate(items, 1)]
    assert got == sorted(want)


def brute_line(line):
    if line is None:
        return None, None
    fields = line.split(",")
    strip = lambda s: s.strip(" ")
    return strip(fields[0]), strip(fields[1]) if len(fields) > 1 else None


def brute_param(query, name):
    value = None
    for token in (query or "").split("&"):
        if "=" in token:
            key, val = token.split("=", 1)
            if key == name:
                value = val
    return value


text = st.text(alphabet=st.sampled_from(list("Cp01 ,;=&\t Ｐ")), max_size=14)


@SETTINGS
@given(queries=st.lists(st.one_of(st.none(), text), min_size=1, max_size=20))
def test_query_params_equal_brute_force(spark, queries):
    df = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "i INT, q STRING")
    got = {r.i: (r.a, r.b) for r in df.select(
        "i", query_param(F.col("q"), "C0").alias("a"), query_param(F.col("q"), "p").alias("b")).collect()}
    assert got == {i: (brute_param(q, "C0"), brute_param(q, "p")) for i, q in enumerate(queries)}


@SETTINGS
@given(rows=rows_strategy, wanted=st.lists(products.filter(lambda p: p is not None), min_size=1, max_size=3))
def test_direct_path_equals_model_path(spark, rows, wanted):
    views = distinct_interactions(interactions(spark, rows))
    reqs = spark.createDataFrame([(i, p) for i, p in enumerate(wanted)], "request_id BIGINT, product STRING")
    via_model = sorted(tuple(r) for r in rec.recommend(item_similarity(views), reqs, 3).collect())
    direct = sorted(tuple(r) for r in rec.recommend_from_views(views, reqs, 3).collect())
    assert direct == via_model
    model_fb = [tuple(r) for r in rec.cold_start_fallback(item_similarity(views), 3).collect()]
    from covisit.operators.similarity import first_products
    views_fb = [tuple(r) for r in rec.fallback_from_candidates(first_products(views), 3).collect()]
    assert sorted(views_fb) == sorted(model_fb)
