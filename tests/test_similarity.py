import math
import random

import pyarrow as pa
import pytest

from helpers import SMALL_HISTORY, SMALL_MODEL, interactions, norm
from covisit.operators.interactions import conform_records, distinct_interactions
from covisit.operators import similarity as sim


def model_dict(df):
    return {(r.p1, r.p2): r.value for r in df.collect()}


def assert_model(got, expected):
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-12)


def small_views(spark, rows=SMALL_HISTORY):
    return distinct_interactions(interactions(spark, rows))


def test_small_history_model(spark):
    assert_model(model_dict(sim.item_similarity(small_views(spark))), SMALL_MODEL)


@pytest.mark.parametrize("block_size", [1, 2, 3])
def test_blocked_pairs_equal_plain(spark, block_size):
    got = model_dict(sim.item_similarity(small_views(spark), block_size=block_size))
    assert_model(got, SMALL_MODEL)


def test_duplicates_nulls_and_order_change_nothing(spark):
    rows = SMALL_HISTORY * 2 + [(None, "P101"), ("C1", None), (None, None)]
    random.Random(7).shuffle(rows)
    assert_model(model_dict(sim.item_similarity(small_views(spark, rows))), SMALL_MODEL)


def test_single_product_customer_only_changes_n(spark):
    got = model_dict(sim.item_similarity(small_views(spark, SMALL_HISTORY + [("C9", "P131")])))
    assert set(got) == set(SMALL_MODEL)
    assert got[("P101", "P131")] == pytest.approx(1 / math.sqrt(2 * 2))
    assert got[("P121", "P201")] == pytest.approx(SMALL_MODEL[("P121", "P201")], abs=1e-12)


def test_new_isolated_product_adds_no_pair(spark):
    assert_model(model_dict(sim.item_similarity(small_views(spark, SMALL_HISTORY + [("C9", "P900")]))), SMALL_MODEL)


def test_empty_and_single_baskets_give_empty_model(spark):
    assert sim.item_similarity(small_views(spark, [])).count() == 0
    assert sim.item_similarity(small_views(spark, [("C1", "P1"), ("C2", "P2")])).count() == 0


def test_example_from_definition(spark):
    rows = [("c1", "A"), ("c1", "B"), ("c1", "C"), ("c2", "A"), ("c2", "C"), ("c3", "B"), ("c3", "C")]
    got = model_dict(sim.item_similarity(small_views(spark, rows)))
    assert got[("A", "C")] == pytest.approx(2 / math.sqrt(6))


def test_keys_compare_exactly(spark):
    rows = [("C1", "P1"), ("C1", " P1"), ("C1", "p1"), ("C1", "Ｐ" + "1")]
    got = model_dict(sim.item_similarity(small_views(spark, rows)))
    assert len(got) == 6
    assert all(v == pytest.approx(1.0) for v in got.values())


def test_equal_ratios_tie_exactly(spark):
    # co=1, n=(2, 2) and co=2, n=(4, 4) are both one half; also 1/sqrt(2) twice.
    rows = ([("a", "X"), ("a", "Y"), ("b", "X"), ("c", "Y")]
            + [(f"d{i}", "U") for i in range(4)] + [(f"d{i}", "V") for i in range(2)]
            + [(f"e{i}", "V") for i in range(2, 4)] + [("d0", "W")] + [("d1", "W")])
    got = model_dict(sim.item_similarity(small_views(spark, rows)))
    assert got[("X", "Y")] == 0.5
    assert got[("U", "V")] == 0.5


def test_norms_and_baskets(spark):
    v = small_views(spark)
    norms = {r.product: (r.n, r.norm) for r in sim.product_norms(v).collect()}
    assert norms["P201"] == (3, pytest.approx(math.sqrt(3)))
    baskets = {r.customer: (r.n_products, r.products) for r in sim.customer_baskets(v).collect()}
    assert baskets["C1"] == (4, ["P101", "P121", "P131", "P201"])


def test_cooccurrence(spark):
    co = {(r.p1, r.p2): r.co for r in sim.cooccurrence(small_views(spark)).collect()}
    assert co == {("P101", "P121"): 1, ("P101", "P131"): 1, ("P101", "P201"): 2,
                  ("P121", "P131"): 1, ("P121", "P201"): 2, ("P131", "P201"): 1}


@pytest.mark.parametrize("block_size", [4, 256])
def test_pairs_are_counted_with_their_less_viewed_product(spark, block_size):
    baskets = spark.createDataFrame([([1, 2, 3, 5, 8, 13, 99],), ([2, 99],)], "ids array<long>")
    rows = sim.more_viewed(baskets, block_size, 2).collect()
    pairs = sorted((r.id, other) for r in rows for other in r.others)
    assert len(pairs) == 22 and all(a < b for a, b in pairs) and len(set(pairs)) == 21
    assert len(rows) <= (7 if block_size == 256 else 10)


def test_pairs_are_added_up_while_lists_still_come(monkeypatch):
    monkeypatch.setattr(sim, "PAIRS_AT_ONCE", 3)
    monkeypatch.setattr(sim, "ROWS_AT_ONCE", 2)
    lists = [(1, [2, 3]), (1, [3]), (2, [3, 2**31 - 1]), (1, [2, 3]), (2, [3])]
    schema = pa.schema([("id", pa.int32()), ("others", pa.list_(pa.int32()))])
    batches = [pa.RecordBatch.from_pylist([{"id": i, "others": o}], schema) for i, o in lists]
    out = list(sim._count_pairs(iter(batches)))
    assert [tuple(r.values()) for b in out for r in b.to_pylist()] == [
        (1, 2, 2), (1, 3, 3), (2, 3, 2), (2, 2**31 - 1, 1)]
    assert max(b.num_rows for b in out) == 2
    assert not [r for b in sim._count_pairs(iter([])) for r in b.to_pylist()]


def test_a_catalogue_too_large_to_send_gives_the_same_model(spark, monkeypatch):
    monkeypatch.setattr(sim, "SENT_CATALOGUE", 0)
    monkeypatch.setattr(sim, "PAIRS_PER_TASK", 2)
    assert_model(model_dict(sim.item_similarity(small_views(spark))), SMALL_MODEL)


def test_sampled_zero_threshold_is_exact(spark):
    assert_model(model_dict(sim.item_similarity_sampled(small_views(spark), 0.0)), SMALL_MODEL)


def test_sampled_keeps_unsampled_pairs_exact(spark):
    # 40 customers of a popular pair plus a tail of rare products; with 12
    # products g = 10 ln 12 / 0.9 = 27.6, so only A and B are sampled.
    rows = [(f"c{i}", "A") for i in range(40)] + [(f"c{i}", "B") for i in range(40)]
    rows += [(f"t{i}", f"R{i % 10}") for i in range(20)] + [(f"t{i}", f"R{(i + 1) % 10}") for i in range(20)]
    v = small_views(spark, rows)
    exact = model_dict(sim.item_similarity(v))
    approx = model_dict(sim.item_similarity_sampled(v, 0.9))
    for key, value in approx.items():
        assert key in exact
        if not {"A", "B"} & set(key):
            assert value == pytest.approx(exact[key], abs=1e-9)
    assert approx[("A", "B")] == pytest.approx(1.0, rel=0.25)


def test_conform_records_binds_by_name(spark):
    df = spark.createDataFrame([("P1", "C1", 1)], "product STRING, customer STRING, extra INT")
    assert conform_records(df).collect()[0].asDict() == {"customer": "C1", "product": "P1"}
    with pytest.raises(ValueError):
        conform_records(spark.createDataFrame([("C1", "P1")], "Customer STRING, product STRING"))


def test_conform_records_casts(spark):
    df = spark.createDataFrame([(1, 2)], "customer INT, product BIGINT")
    out = conform_records(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string"]
    assert norm(tuple(out.first())) == ("1", "2")


def test_model_diff(spark):
    from helpers import model_df
    old = model_df(spark, [("A", "B", 0.5), ("A", "C", 0.25), ("B", "C", 1.0)])
    new = model_df(spark, [("A", "B", 0.5), ("A", "C", 0.3), ("C", "D", 0.1)])
    got = sorted(tuple(r) for r in sim.model_diff(old, new).collect())
    assert got == [("A", "C", 0.25, 0.3, "rescored"), ("B", "C", 1.0, None, "removed"),
                   ("C", "D", None, 0.1, "added")]
