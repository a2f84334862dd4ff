"""Neighbour lookups, top-k ranking, the cold-start fallback and batch scoring.

The model stores each pair once (``p1 < p2``), so every lookup checks both
columns. Rankings order by score descending, then item ascending in binary
string order, so ties have one answer.

Serving is a join of requests to product-sized tables (a top-k table, a
rendered response per product) rather than one Spark job per request, and the
fallback list is a scalar subquery of at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.similarity import direct_neighbors, first_products
from covisit.sources.fs import materialize

DEFAULT_TOP = 3
#: Bytes of neighbours that a task holds before it drops those that others outrank.
HELD_NEIGHBORS = 64 << 20


def rank_order() -> tuple[Column, Column]:
    """Score descending, then item ascending: the one ranking order."""
    return F.col("value").desc(), F.col("item").asc()


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError("k must be >= 0")


def product_neighbors(model: DataFrame, product: str) -> DataFrame:
    """``item, value`` of every pair that contains ``product``, on either side."""
    x = F.lit(product)
    return (model.where((F.col("p1") == x) | (F.col("p2") == x))
            .select(F.when(F.col("p1") == x, F.col("p2")).otherwise(F.col("p1")).alias("item"),
                    F.col("value")))


def all_product_neighbors(model: DataFrame) -> DataFrame:
    """Both directions of every pair: ``product, item, value``; twice the model's rows."""
    return model.select(F.inline(F.array(
        F.struct(F.col("p1").alias("product"), F.col("p2").alias("item"), F.col("value")),
        F.struct(F.col("p2").alias("product"), F.col("p1").alias("item"), F.col("value")),
    )))


def _best_rows(rows: pa.Table, k: int) -> pa.Table:
    """The rows of each ``product`` that have one of its ``k`` highest values, or nearly the same value.

    Products and values are packed into one number each, which sorts many times faster than rows do.
    """
    if not rows.num_rows or not k:
        return rows.slice(0, 0)
    product = pa.concat_arrays(rows["product"].chunks).dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    bits = pc.fill_null(rows["value"], -np.inf).to_numpy().view(np.int64)
    bits = bits ^ (bits >> 63 & np.int64(2 ** 63 - 1))  # now in the order of the values, negative ones too
    key = (product << 40) + (2 ** 39 - 1 - (bits >> 24))
    ranked = np.sort(key)
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] >> 40 != ranked[:-1] >> 40]))
    last = np.minimum(first + k, np.append(first[1:], len(ranked))) - 1
    return rows.filter(pa.array(key <= ranked[last][product]))


def best_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    """``product, item, value`` without rows that ``k`` others of their product outrank in the same task.

    What is left is small enough to be shuffled and sorted, and holds the ``k`` best neighbours of every product.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_NEIGHBORS:
                rows = _best_rows(pa.Table.from_batches(held), k)
                held, size = rows.to_batches(), rows.nbytes
                if size > HELD_NEIGHBORS // 2:
                    yield from held
                    held, size = [], 0
        if held:
            yield from _best_rows(pa.Table.from_batches(held), k).to_batches()

    rows = neighbors.select("product", "item", "value")
    return rows.mapInArrow(best, rows.schema)


def rank_neighbors(neighbors: DataFrame, k: int | None) -> DataFrame:
    """Rank each product's neighbours; keep ranks ``<= k`` (all when ``k`` is None).

    A window partitioned by product: a partition holds one product's
    neighbours, which the catalogue bounds. With ``k``, most neighbours are
    dropped before they are shuffled (see :func:`best_neighbors`).
    """
    if k is not None:
        neighbors = best_neighbors(neighbors, k)
    ranked = neighbors.withColumn(
        "rank", F.row_number().over(Window.partitionBy("product").orderBy(*rank_order())).cast("long"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked.select("product", "rank", "item", "value")


def top_k_table(model: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The serving table: ``product, rank, item, value`` for ranks 1 to ``k``."""
    _check_k(k)
    return rank_neighbors(all_product_neighbors(model), k)


def top_k_similar(model: DataFrame, product: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` neighbours of ``product``, best first: ``rank, item, value``.

    Fewer neighbours give fewer rows and ``k = 0`` gives none; there is no
    fallback here. The filter on ``p1``/``p2`` reaches a Parquet model's scan.
    """
    return best_k(product_neighbors(model, product), k)


def best_k(neighbors: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` best rows of one product's ``item, value`` list: ``rank, item, value``."""
    _check_k(k)
    best = neighbors.orderBy(*rank_order()).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*rank_order())).cast("long").alias("rank"),
                       "item", "value")


def cold_start_fallback(model: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` smallest distinct ``p1`` values, each scored 0.0: ``rank, item, value``.

    Only ``p1`` values are candidates, so the largest product never is. An
    empty model gives no rows.
    """
    _check_k(k)
    firsts = model.select(F.col("p1").alias("item")).distinct().orderBy("item").limit(k)
    return firsts.select(F.row_number().over(Window.orderBy("item")).cast("long").alias("rank"),
                         "item", F.lit(0.0).alias("value"))


def fallback_from_candidates(candidates: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` smallest of ``candidates.product``, each scored 0.0: ``rank, item, value``.

    With :func:`covisit.operators.similarity.first_products` as candidates this
    equals :func:`cold_start_fallback` of the model, computed from the views.
    """
    _check_k(k)
    firsts = candidates.select(F.col("product").alias("item")).distinct().orderBy("item").limit(k)
    return firsts.select(F.row_number().over(Window.orderBy("item")).cast("long").alias("rank"),
                         "item", F.lit(0.0).alias("value"))


def fallback_array(model: DataFrame, k: int = DEFAULT_TOP) -> Column:
    """The model's fallback list as one scalar ``array<struct<rank, item, value>>`` column."""
    return fallback_array_from(cold_start_fallback(model, k))


def fallback_array_from(fb: DataFrame) -> Column:
    """A fallback table ``rank, item, value`` as one scalar array column.

    A scalar subquery of at most ``k`` rows, evaluated once, so that any number
    of requests can take it without a join.
    """
    return (fb.select(F.coalesce(
        F.sort_array(F.collect_list(F.struct("rank", "item", "value"))),
        F.array().cast("array<struct<rank:bigint,item:string,value:double>>"))).scalar())


def neighbor_lists(ranked: DataFrame) -> DataFrame:
    """``product, recs``: the ``rank, item, value`` rows of each product as one sorted list.

    The catalogue bounds the lists. They are written once to shared storage, so that their size is known
    before they are joined.
    """
    return materialize(
        ranked.groupBy("product").agg(F.sort_array(F.collect_list(F.struct("rank", "item", "value"))).alias("recs")),
        "recommendations")


def _with_neighbor_lists(neighbors: DataFrame, requests: DataFrame, k: int, product_col: str) -> DataFrame:
    """``requests`` left-joined to ``recs``, each requested product's ranked top ``k``.

    Neighbours are first cut to the requested products by a semi join, which
    adaptive execution broadcasts when the set of requested products is
    small. ``recs`` is null for a product without neighbours.
    """
    wanted = requests.select(F.col(product_col).alias("product")).distinct()
    cut = neighbors.join(wanted, "product", "left_semi")
    return requests.join(neighbor_lists(rank_neighbors(cut, k)).withColumnRenamed("product", "_x"),
                         F.col(product_col) == F.col("_x"), "left")


def recommend(model: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP,
              product_col: str = "product",
              fallback: DataFrame | None = None) -> DataFrame:
    """Top ``k`` neighbours per requested product, or the fallback when it has none.

    ``requests`` has ``product_col`` and any key columns; every request row gets
    ``rank, item, value`` rows. A product without a pair (unknown or merely
    isolated) gets the fallback when ``k > 0``: ``fallback`` when given (a
    ``rank, item, value`` table, such as a model version's stored list), else
    the model's :func:`cold_start_fallback`.
    """
    _check_k(k)
    keys = list(requests.columns)
    joined = _with_neighbor_lists(all_product_neighbors(model), requests, k, product_col)
    fb = fallback_array_from(fallback) if fallback is not None else fallback_array(model, k)
    return _expand(joined, keys, fb, k)


def recommend_from_views(views: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP,
                         product_col: str = "product") -> DataFrame:
    """:func:`recommend` for a few products, straight from distinct views.

    The requested products' neighbours and the fallback list are computed
    without building the whole model (see
    :func:`covisit.operators.similarity.direct_neighbors`), with the same
    results as ``recommend(item_similarity(views), requests, k)``.
    """
    _check_k(k)
    keys = list(requests.columns)
    wanted = requests.select(F.col(product_col).alias("product")).distinct()
    joined = _with_neighbor_lists(direct_neighbors(views, wanted), requests, k, product_col)
    return _expand(joined, keys, fallback_array_from(fallback_from_candidates(first_products(views), k)), k)


def _expand(joined: DataFrame, keys: list[str], fallback: Column, k: int) -> DataFrame:
    """One row per recommendation from the joined lists, the fallback filling gaps."""
    recs = F.coalesce(F.col("recs"), fallback) if k > 0 else F.col("recs")
    return (joined.select(*keys, F.inline_outer(recs))
            .where(F.col("rank").isNotNull())
            .select(*keys, "rank", "item", "value"))


def recommend_popular_fallback(model: DataFrame, views: DataFrame, requests: DataFrame,
                               k: int = DEFAULT_TOP, product_col: str = "product") -> DataFrame:
    """Like :func:`recommend`, but a product without neighbours gets popular products.

    The fallback is the ``k`` products with most distinct customers (ties to
    the smaller name), leaving out the requested product itself, each scored
    0.0. ``views`` must be distinct. The popular list is a scalar subquery of
    ``k + 1`` rows, so no request joins a product table for it.
    """
    _check_k(k)
    keys = list(requests.columns)
    joined = _with_neighbor_lists(all_product_neighbors(model), requests, k, product_col)
    ranked_popular = F.coalesce(
        F.sort_array(F.collect_list(F.struct("rank", F.col("product").alias("item")))),
        F.array().cast("array<struct<rank:bigint,item:string>>"))
    popular = popular_products(views, k + 1).select(
        F.struct(ranked_popular.alias("ranked"),
                 F.transform(ranked_popular, lambda e: e["item"]).alias("items")).alias("p")).scalar()
    pop_structs, pop_items = popular["ranked"], popular["items"]
    found = (joined.where(F.col("recs").isNotNull())
             .select(*keys, F.inline(F.col("recs"))))
    missing = (joined.where(F.col("recs").isNull() & F.lit(k > 0))
               .select(*keys, F.array_position(pop_items, F.col(product_col)).alias("_xpos"),
                       F.inline(pop_structs))
               .where(F.col("item") != F.col(product_col))
               .withColumn("rank", F.col("rank") - F.when(
                   (F.col("_xpos") > 0) & (F.col("_xpos") < F.col("rank")), 1).otherwise(0))
               .where(F.col("rank") <= F.lit(k))
               .select(*keys, "rank", "item", F.lit(0.0).alias("value")))
    return found.select(*keys, "rank", "item", "value").unionByName(missing)


def popular_products(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most distinct customers: ``rank, product, n``.

    ``views`` must be distinct. Ties go to the smaller product name. A better
    cold-start list than arbitrary model products.
    """
    _check_k(k)
    counts = views.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    order = (F.col("n").desc(), F.col("product").asc())
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       "product", "n")


def personalised_recommend(model: DataFrame, views: DataFrame, requests: DataFrame,
                           k: int = DEFAULT_TOP, rank_block: int = 16,
                           fast_ranks: int = 64) -> DataFrame:
    """Top ``k`` neighbours of each request's product that its customer never viewed.

    ``requests`` has ``request_id, customer, product``; ``views`` is distinct.
    There is no fallback: fewer or no rows come back.

    A customer with ``b`` viewed products can remove at most ``b`` neighbours,
    so the answer lies within the product's first ``k + b`` neighbours, and a
    request joins only those ranks, in blocks of ``rank_block`` ranks, rather
    than every neighbour of a popular product. Requests needing at most
    ``fast_ranks`` ranks (nearly all) read a ranking cut at that literal
    limit, which Spark limits per partition before the shuffle; only the
    products requested by customers with larger baskets are ranked in full.
    The viewed products are then removed by an anti join on (customer, item).

    The requests are written once, and all work is done per distinct customer
    and product; a customer who asks again costs only the last join.
    """
    _check_k(k)
    requests = materialize(requests.select("request_id", "customer", "product"), "requests")
    basket = views.groupBy("customer").agg(F.count(F.lit(1)).alias("b"))
    need = materialize(
        requests.select("customer", "product").distinct().join(basket, "customer", "left")
        .select("customer", "product", (F.lit(k) + F.coalesce(F.col("b"), F.lit(0))).alias("need")), "asked")
    neighbors = all_product_neighbors(model)

    def candidates(reqs: DataFrame, limit: int | None) -> DataFrame:
        wanted = reqs.select("product").distinct()
        ranked = (rank_neighbors(neighbors.join(wanted, "product", "left_semi"), limit)
                  .withColumn("rblk", ((F.col("rank") - 1) / rank_block).cast("long")))
        blocks = reqs.withColumn("rblk", F.explode(F.sequence(
            F.lit(0).cast("long"), ((F.col("need") - 1) / rank_block).cast("long"))))
        return (blocks.join(ranked, ["product", "rblk"])
                .where(F.col("rank") <= F.col("need"))
                .select("customer", "product", "item", "value"))

    light = candidates(need.where(F.col("need") <= F.lit(fast_ranks)), fast_ranks)
    heavy = candidates(need.where(F.col("need") > F.lit(fast_ranks)), None)
    seen = views.select("customer", F.col("product").alias("item"))
    unseen = light.unionByName(heavy).join(seen, ["customer", "item"], "left_anti")
    w = Window.partitionBy("customer", "product").orderBy(*rank_order())
    best = (unseen.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= F.lit(k))
            .select(F.col("customer").alias("_c"), F.col("product").alias("_x"), "rank", "item", "value"))
    return (requests.join(best, F.col("customer").eqNullSafe(F.col("_c")) & (F.col("product") == F.col("_x")))
            .select("request_id", "rank", "item", "value"))
