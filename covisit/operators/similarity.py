"""The cosine-similarity model between products.

With binary interactions the model is::

    n(p)      = distinct customers who viewed p
    co(p, q)  = distinct customers who viewed both p and q
    sim(p, q) = co(p, q) / sqrt(n(p) * n(q))      p < q, co > 0

Every function takes *distinct* views (see
:func:`covisit.operators.interactions.distinct_interactions`) unless it says
otherwise, and works on names or on integer codes alike.

Scale notes. The cost is the pair explosion: a customer with ``b`` products
gives ``b(b-1)/2`` pairs. They are shuffled as lists of numbers and counted in as
many tasks as they need (see :func:`counted_pairs`). A customer with more than
``block_size`` products (a crawler) is split into blocks, so that its pairs spread
over many tasks instead of one. Names and norms, which are product-sized, are joined
last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.sources.fs import materialize

DEFAULT_BLOCK_SIZE = 256
#: Pairs, repeats included, that one task counts.
PAIRS_PER_TASK = 2_000_000
#: Bytes of product names and numbers up to which all tasks get the whole catalogue.
SENT_CATALOGUE = 64 << 20
#: Pairs that a task holds before it adds them up.
PAIRS_AT_ONCE = 4_000_000
#: Counted pairs that a task passes on at once.
ROWS_AT_ONCE = 100_000
SAMPLE_SEED = 20130917


def customer_baskets(views: DataFrame, customer: str = "customer",
                     product: str = "product") -> DataFrame:
    """One row per customer: ``n_products`` and the sorted, distinct ``products``.

    A basket is bounded by the product catalogue, however many rows the customer
    has, because ``views`` is already distinct.
    """
    return (views.groupBy(customer)
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.sort_array(F.collect_list(product)).alias("products")))


def product_norms(views: DataFrame, product: str = "product") -> DataFrame:
    """Distinct customers ``n`` of each product, and ``norm = sqrt(n)``.

    ``norm`` is the L2 norm of the product's binary column of the
    customer-by-product matrix.
    """
    return (views.groupBy(product)
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("norm", F.sqrt(F.col("n").cast("double"))))


def _blocks(views: DataFrame, customer: str, product: str, block_size: int) -> DataFrame:
    """Tag each view with its customer's block count ``s`` and its block ``blk``.

    Customers with at most ``block_size`` products keep one block. Only the
    heavier customers are joined back; that table is small when few customers
    are heavy, and adaptive execution then broadcasts it.
    """
    heavy = (views.groupBy(customer).agg(F.count(F.lit(1)).alias("b"))
             .where(F.col("b") > block_size)
             .select(customer, F.ceil(F.col("b") / F.lit(block_size)).cast("int").alias("s")))
    tagged = (views.join(heavy, customer, "left")
              .withColumn("s", F.coalesce(F.col("s"), F.lit(1))))
    return tagged.withColumn("blk", F.pmod(F.xxhash64(F.col(product)), F.col("s")).cast("int"))


def product_pairs(views: DataFrame, customer: str = "customer", product: str = "product",
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every (customer, p1, p2) with p1 < p2 that the customer viewed together.

    A self-join on ``(customer, a, b)``: a view in block ``a`` is sent to the
    keys ``(a, x)`` for ``x >= a`` on the left and ``(x, a)`` for ``x <= a`` on
    the right, so each unordered pair of blocks meets exactly once. Within one
    block the pair is kept when ``p1 < p2``; across blocks it is oriented with
    ``least`` and ``greatest``.
    """
    tagged = _blocks(views, customer, product, block_size)
    left = tagged.select(
        F.col(customer).alias("c"), F.col(product).alias("l"), F.col("blk").alias("a"),
        F.explode(F.sequence(F.col("blk"), F.col("s") - 1)).alias("b"))
    right = tagged.select(
        F.col(customer).alias("c"), F.col(product).alias("r"), F.col("blk").alias("b"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("a"))
    joined = left.join(right, ["c", "a", "b"]).where(
        (F.col("a") < F.col("b")) | (F.col("l") < F.col("r")))
    return joined.select(
        F.col("c").alias(customer),
        F.least("l", "r").alias("p1"),
        F.greatest("l", "r").alias("p2"))


def grouped_pairs(views: DataFrame, customer: str = "customer", product: str = "product",
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``p1, p2`` of every pair, from views that are stored grouped by customer.

    Customers with up to ``block_size`` products are joined on the customer alone, so Spark uses the stored
    grouping and shuffles none of their views. Only heavier customers go through :func:`product_pairs`.
    """
    heavy = (views.groupBy(customer).agg(F.count(F.lit(1)).alias("_b"))
             .where(F.col("_b") > block_size).select(customer))
    light = views.join(heavy, customer, "left_anti")
    left = light.select(customer, F.col(product).alias("p1"))
    pairs = left.join(light.select(customer, F.col(product).alias("p2")), customer).where("p1 < p2")
    rest = product_pairs(views.join(heavy, customer, "left_semi"), customer, product, block_size)
    return pairs.select("p1", "p2").unionByName(rest.select("p1", "p2"))


def _coded_products(views: DataFrame, product: str) -> DataFrame:
    """``product, n, id`` of every product, written once.

    Ids are whole numbers without gaps that ascend with ``n``, the distinct customers, so two of them fit 64 bits.
    """
    counts = views.groupBy(product).agg(F.count(F.lit(1)).alias("n"))
    placed = materialize(counts.select(F.col(product).alias("product"), "n").where("product is not null")
                         .orderBy("n", "product").withColumn("at", F.monotonically_increasing_id()), "sorted-products")
    # The upper bits name the task that wrote a row, so there are only as many starts as tasks.
    task, before = F.shiftright("at", 33), Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("size")).select(
        "task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    return materialize(placed.withColumn("task", task).join(F.broadcast(starts), "task").select(
        "product", "n", place.cast("int").alias("id")), "products")


def fits_all_tasks(products: DataFrame) -> bool:
    """Whether a stored catalogue with a ``product`` column is small enough to be sent to all tasks."""
    size = products.agg(F.sum(F.octet_length(F.col("product").cast("string")) + 16)).first()[0]
    return (size or 0) <= SENT_CATALOGUE


def more_viewed(baskets: DataFrame, block_size: int, tasks: int) -> DataFrame:
    """``id, others``: a product of a basket, and products of it that have more customers.

    ``baskets`` has ``ids``, sorted. A basket above ``block_size`` is cut into blocks, and each two of them
    go to a task of their own.
    """
    small = baskets.where(F.size("ids") <= block_size).select("ids", F.col("ids").alias("others"))
    blocks = F.transform(F.sequence(F.lit(1), F.size("ids"), F.lit(block_size)),
                         lambda at: F.slice("ids", at, block_size))
    large = baskets.where(F.size("ids") > block_size).select(blocks.alias("blocks"))
    large = large.select("blocks", F.posexplode("blocks").alias("at", "ids")).select(
        "ids", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("others"))
    # A later block has only more viewed products; in its own block they follow the product.
    first = F.when(F.get("ids", F.lit(0)) == F.get("others", F.lit(0)), F.col("at") + 2).otherwise(1)
    return small.unionByName(large.repartition(tasks)).select(
        "ids", "others", F.posexplode("ids").alias("at", "id")).select(
        "id", F.slice("others", first, F.size("others")).alias("others")).where(F.size("others") > 0)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    if (count == 1).all():
        return np.unique(key, return_counts=True)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, other, co``: how many lists of an ``id`` hold each other product.

    A task gets all lists of its products. It adds up whenever many pairs are waiting, so it holds little more than
    its distinct pairs.
    """
    keys, counts, waiting, known = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0, 0
    for batch in batches:
        others = batch["others"]
        pairs = np.repeat(batch["id"].to_numpy().astype(np.int64) << 32, others.value_lengths().to_numpy())
        keys.append(pairs | others.flatten().to_numpy())
        counts.append(np.ones(len(pairs), np.int64))
        waiting += len(pairs)
        if waiting >= max(PAIRS_AT_ONCE, known):
            key, count = _added_up(keys, counts)
            keys, counts, waiting, known = [key], [count], 0, len(key)
    key, count = _added_up(keys, counts)
    for at in range(0, len(key), ROWS_AT_ONCE):
        part = key[at:at + ROWS_AT_ONCE]
        yield pa.RecordBatch.from_arrays(
            [pa.array((part >> 32).astype(np.int32)), pa.array((part & 0xFFFFFFFF).astype(np.int32)),
             pa.array(count[at:at + ROWS_AT_ONCE])], ["id", "other", "co"])


def counted_pairs(views: DataFrame, customer: str = "customer", product: str = "product",
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``p1, p2, co, n1, n2`` of each unordered pair ``p1 < p2`` with shared customers.

    Products are coded by numbers that ascend with their customers, and each view is sent to its product with
    the list of the customer's more viewed products. So a pair costs one number in the shuffle, and it is
    counted with its less viewed product, which keeps a product that everybody viewed from filling one task.
    There are as many tasks as the pairs need, each small enough for memory. ``views`` is read twice, so pass
    stored ones. The counted pairs get their names and numbers from the catalogue where they are; only if it is
    too large to be sent to all tasks, they are shuffled once more.
    """
    views = views.where(F.col(customer).isNotNull())
    products = _coded_products(views, product)
    baskets = materialize(
        views.join(products.select(F.col("product").alias(product), "id"), product).groupBy(customer)
        .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", F.size("ids").cast("long").alias("size"))
        .where("size > 1"), "baskets")
    pairs = baskets.agg(F.sum(F.expr("size * (size - 1) div 2"))).first()[0]
    tasks = 1 + (pairs or 0) // PAIRS_PER_TASK
    co = more_viewed(baskets.select("ids"), block_size, tasks).repartition(tasks, "id").mapInArrow(
        _count_pairs, "id int, other int, co long")
    a = products.select("id", F.col("product").alias("a"), F.col("n").alias("na"))
    b = products.select(F.col("id").alias("other"), F.col("product").alias("b"), F.col("n").alias("nb"))
    if fits_all_tasks(products):
        named = co.join(F.broadcast(a), "id").join(F.broadcast(b), "other")
    else:
        named = co.join(a, "id").repartition(tasks, "other").join(b, "other")
    first = F.col("a") < F.col("b")
    return named.select(
        F.least("a", "b").alias("p1"), F.greatest("a", "b").alias("p2"), "co",
        F.when(first, F.col("na")).otherwise(F.col("nb")).alias("n1"),
        F.when(first, F.col("nb")).otherwise(F.col("na")).alias("n2"))


def cooccurrence(views: DataFrame, customer: str = "customer", product: str = "product",
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``co``: distinct customers of each unordered pair ``p1 < p2`` with co > 0."""
    return counted_pairs(views, customer, product, block_size).select("p1", "p2", "co")


def cosine(co: Column, n1: Column, n2: Column) -> Column:
    """``co / sqrt(n1 * n2)`` computed as ``sqrt(co^2 / (n1 * n2))``.

    Products are exact in 64-bit integers and the one division and square root
    are correctly rounded, so pairs with equal ``co^2 / (n1 * n2)`` get the same
    double and tie exactly.
    """
    num = (co.cast("long") * co.cast("long")).cast("double")
    den = (n1.cast("long") * n2.cast("long")).cast("double")
    return F.sqrt(num / den)


def item_similarity(views: DataFrame, customer: str = "customer", product: str = "product",
                    block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Exact cosine similarity between every pair of co-viewed products.

    ``views`` must be distinct, and is read several times, so pass stored ones. Output ``p1, p2, value`` with
    ``p1 < p2`` in binary string order, ``0 < value <= 1``, one row per pair with ``co > 0``.
    """
    return counted_pairs(views, customer, product, block_size).select(
        "p1", "p2", cosine(F.col("co"), F.col("n1"), F.col("n2")).alias("value"))


def direct_neighbors(views: DataFrame, wanted: DataFrame, customer: str = "customer",
                     product: str = "product") -> DataFrame:
    """Model neighbours of a few products, computed without the whole model.

    ``wanted`` has a ``product`` column. Returns ``product, item, value`` for
    every pair of a wanted product with a co-viewed product, with the same
    counts, and so the same doubles, as :func:`item_similarity`. The work is
    the views of the wanted products' customers, not every pair of every
    basket, so a lookup for one product stays cheap as the catalogue grows.
    Adaptive execution splits a hot customer's partition of the join.
    """
    of_wanted = (views.join(wanted.select(F.col("product").alias(product)), product, "left_semi")
                 .select(customer, F.col(product).alias("_x")))
    co = (of_wanted.join(views.select(customer, F.col(product).alias("_q")), customer)
          .where(F.col("_x") != F.col("_q"))
          .groupBy("_x", "_q").agg(F.count(F.lit(1)).alias("co")))
    norms = product_norms(views, product)
    nx = norms.select(F.col(product).alias("_x"), F.col("n").alias("nx"))
    nq = norms.select(F.col(product).alias("_q"), F.col("n").alias("nq"))
    return (co.join(nx, "_x").join(nq, "_q")
            .select(F.col("_x").alias("product"), F.col("_q").alias("item"),
                    cosine(F.col("co"), F.col("nx"), F.col("nq")).alias("value")))


def first_products(views: DataFrame, customer: str = "customer",
                   product: str = "product") -> DataFrame:
    """Products that are the smaller side (``p1``) of at least one model pair.

    ``p`` is a ``p1`` exactly when some customer who viewed it also viewed a
    larger product, that is when ``p`` is below that customer's largest
    product. One aggregation per customer and a join replace the pair
    explosion.
    """
    largest = views.groupBy(customer).agg(F.max(product).alias("_largest"))
    return (views.join(largest, customer)
            .where(F.col(product) < F.col("_largest"))
            .select(F.col(product).alias("product")).distinct())


def paired_products(views: DataFrame, customer: str = "customer",
                    product: str = "product") -> DataFrame:
    """Products in at least one model pair: viewed by a customer who viewed another product."""
    multi = (views.groupBy(customer).agg(F.count(F.lit(1)).alias("_b"))
             .where(F.col("_b") >= 2).select(customer))
    return (views.join(multi, customer, "left_semi")
            .select(F.col(product).alias("product")).distinct())


def item_similarity_sampled(views: DataFrame, threshold: float,
                            customer: str = "customer", product: str = "product",
                            block_size: int = DEFAULT_BLOCK_SIZE,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Approximate cosine similarity that samples views of popular products.

    DIMSUM sampling (Zadeh and Carlsson, 2013) with MLlib's parameters: with
    ``N`` products, ``g = 10 ln(N) / threshold``; each distinct view of ``p``
    is kept with probability ``min(1, sqrt(g / n(p)))`` and a pair's estimate
    is ``kept co / sqrt(min(g, n1) * min(g, n2))``, which is unbiased and may
    exceed 1. Pairs of products with ``n <= g`` are never sampled and stay
    exact. ``threshold = 0`` gives the exact model. The draw is a hash of the
    view, so a rerun (or a recomputed partition) keeps the same views.
    """
    if threshold < 0 or threshold > 1:
        raise ValueError("threshold must be in [0, 1]")
    if threshold == 0:
        return item_similarity(views, customer, product, block_size)
    norms = product_norms(views, product)
    n_products = norms.select(F.count(F.lit(1))).scalar()
    g = F.lit(10.0) * F.log(n_products.cast("double")) / F.lit(float(threshold))
    keep_p = F.least(F.lit(1.0), F.sqrt(g / F.col("n").cast("double")))
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(customer), F.col(product)), F.lit(1 << 53))
            .cast("double") / float(1 << 53))
    kept = (views.join(norms.select(product, "n"), product)
            .where(draw < keep_p)
            .select(customer, product))
    co = cooccurrence(kept, customer, product, block_size)
    capped = norms.select(product, F.least(F.col("n").cast("double"), g).alias("m"))
    m1 = capped.select(F.col(product).alias("p1"), F.col("m").alias("m1"))
    m2 = capped.select(F.col(product).alias("p2"), F.col("m").alias("m2"))
    return (co.join(m1, "p1").join(m2, "p2")
            .select("p1", "p2",
                    (F.col("co") / F.sqrt(F.col("m1") * F.col("m2"))).alias("value")))


def model_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs whose score changed between two models: ``p1, p2, old_value, new_value, change``.

    ``change`` is ``added`` (only in ``new``), ``removed`` (only in ``old``) or
    ``rescored`` (in both with a different score); unchanged pairs are left
    out. Scores compare exactly, which is sound because equal count ratios
    always give the same double. A full outer join on the pair, shuffled on
    both sides, since both models grow with the catalogue.
    """
    o = old.select("p1", "p2", F.col("value").alias("old_value"))
    n = new.select("p1", "p2", F.col("value").alias("new_value"))
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .otherwise(F.lit("rescored")))
    return (o.join(n, ["p1", "p2"], "full_outer")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("p1", "p2", "old_value", "new_value", change.alias("change")))

