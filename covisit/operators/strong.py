"""Product pairs above a similarity threshold, found without the whole model.

Two products with ``n1`` and ``n2`` customers, ``co`` of them shared, reach the threshold ``t`` if
``co^2 >= t^2 * n1 * n2``. As ``n2 >= co``, they then share at least ``t^2 * n1`` customers, and likewise at
least ``t^2 * n2``. This allows prefix filtering: order all customers by activity, and leave out of each product's list as many of its most
active customers as may be missing, fewer than ``t^2 * n``. Two products that reach
the threshold still meet in a customer that both lists kept. The most active
customers, whose views make most pairs, are the ones left out.

The pairs found have part of their shared customers counted. What the left-out
customers can add is bounded by their number, which removes most pairs; for the others the
left-out customers are counted exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.similarity import cooccurrence, cosine
from covisit.sources.fs import materialize

#: Levels of activity for each doubling of a customer's distinct products.
LEVELS = 4


def split_lists(views: DataFrame, square: Fraction) -> DataFrame:
    """``customer, product, n, left_out, kept``: each product's list without its most active customers.

    Customers are ordered by levels of activity, and a level is left out as a whole, so that the order
    is the same for all products. ``left_out`` counts what is left out, always less than ``square * n``.
    A product has few levels, however many customers it has.
    """
    activity = views.groupBy("customer").agg(
        F.floor(F.log2(F.count(F.lit(1)).cast("double")) * LEVELS).alias("level"))
    levelled = views.join(activity, "customer")
    from_top = Window.partitionBy("product").orderBy(F.desc("level"))
    counts = levelled.groupBy("product", "level").agg(F.count(F.lit(1)).alias("c")).select(
        "product", "level", F.sum("c").over(Window.partitionBy("product")).alias("n"),
        F.sum("c").over(from_top).alias("above"))
    spare = F.col("above") * square.denominator < F.col("n") * square.numerator
    cuts = counts.groupBy("product").agg(
        F.first("n").alias("n"), F.min(F.when(spare, F.col("level"))).alias("cut"),
        F.coalesce(F.max(F.when(spare, F.col("above"))), F.lit(0)).alias("left_out"))
    return levelled.join(cuts, "product").select(
        "customer", "product", "n", "left_out", F.coalesce(F.col("level") < F.col("cut"), F.lit(True)).alias("kept"))


def reaches(co: Column, n1: Column, n2: Column, square: Fraction) -> Column:
    """Whether ``co^2 / (n1 * n2)`` is at least ``square``, in whole numbers."""
    wide = lambda x, digits=19: x.cast(f"decimal({digits}, 0)")
    return (wide(co * co) * wide(F.lit(square.denominator), 18)) >= (wide(n1 * n2) * wide(F.lit(square.numerator), 18))


def candidate_pairs(lists: DataFrame, square: Fraction) -> DataFrame:
    """``p1, p2, co, n1, n2``: pairs that may reach the threshold, with the customers that both lists kept."""
    sizes = lists.groupBy("product").agg(F.first("n").alias("n"), F.first("left_out").alias("left_out"))
    side = lambda i: sizes.select(F.col("product").alias(f"p{i}"), F.col("n").alias(f"n{i}"),
                                  F.col("left_out").alias(f"o{i}"))
    pairs = cooccurrence(lists.where("kept").select("customer", "product"))
    most = F.least(F.col("co") + F.col("o1") + F.col("o2"), F.col("n1"), F.col("n2"))
    return pairs.join(side(1), "p1").join(side(2), "p2").where(
        reaches(most, F.col("n1"), F.col("n2"), square)).select("p1", "p2", "co", "n1", "n2", "o1", "o2")


def strong_similarity(views: DataFrame, threshold: str | float = "0.2") -> DataFrame:
    """All pairs ``p1 < p2`` with a cosine similarity of at least ``threshold``: ``p1, p2, value``.

    Equals the rows of :func:`covisit.operators.similarity.item_similarity` from the threshold on. The
    threshold, above 0 and up to 1, is taken as the decimal number that it is written as, and
    compared in whole numbers, so a pair exactly at it belongs to the result. ``views``
    is distinct and read several times, so pass stored ones.
    """
    square = Fraction(str(threshold)) ** 2
    if not 0 < square <= 1 or float(threshold) < 0:
        raise ValueError("threshold must be above 0 and at most 1")
    if square.denominator >= 10 ** 18:
        raise ValueError("threshold has more than 8 decimal places")
    lists = materialize(split_lists(views, square), "customer-lists")
    pairs = materialize(candidate_pairs(lists, square), "candidate-pairs")
    left_out = lists.where("not kept").select("customer", "product")
    every = lists.select("customer", F.col("product").alias("other"), "kept")

    def shared(by: str, other: str, only_kept: bool) -> DataFrame:
        """Customers left out of ``by``'s list who are on ``other``'s, for the pairs whose ``by`` leaves any out."""
        asked = pairs.where(F.col(by.replace("p", "o")) > 0).select("p1", "p2", F.col(by).alias("product"),
                                                                    F.col(other).alias("other"))
        return asked.join(left_out, "product").join(
            every.where("kept") if only_kept else every, ["customer", "other"]).select("p1", "p2")

    more = shared("p1", "p2", False).unionByName(shared("p2", "p1", True)).groupBy("p1", "p2").agg(
        F.count(F.lit(1)).alias("more"))
    co = F.col("co") + F.coalesce("more", F.lit(0))
    return pairs.join(more, ["p1", "p2"], "left").where(reaches(co, F.col("n1"), F.col("n2"), square)).select(
        "p1", "p2", cosine(co, F.col("n1"), F.col("n2")).alias("value"))
