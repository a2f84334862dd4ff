"""Mix sources to target weights by Pareto order sampling.

Size is counted in words. The sources, ordered by name with null last, get the
weights 5, 2, 1, repeating, and share ``total`` times all words; no source gets more than
``most`` times its own words, and what it can't take is shared again by weight.

Within a source, a document's expected number of copies leans by ``prefer``
towards longer documents and stops at ``most``; the source's scale makes the
expected words add up to its target. The whole part of the number is certain. The
rest is an inclusion probability p, sampled by Pareto order: documents are ranked by
the odds of a uniform number U over the odds of p, and the least ranks are taken
until the source's words are reached. The sample so has a fixed size in words,
to within half a document, while each document keeps close to its own odds. U is
a hash of ``doc_id`` and ``seed``, so reruns agree.

The cut in a source's ranking is found by counting words in 4,096 bins, twice,
and then among the rows of one bin: no source is sorted as a whole.
Documents without words (null texts too) have size 0 and take 0 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from covisit.sources import fs

WEIGHTS = (5, 2, 1)


def text_size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key() -> Column:
    """A text for each source that is never null."""
    return F.to_json(F.struct("source"))


def source_targets(sizes: DataFrame, total: float, most: float) -> DataFrame:
    """``grp``, ``source_size`` and ``target`` from a row per source with ``source`` and ``source_size``.

    A common level times its weight is each source's target, or its ceiling if
    that is less. Sources reach their ceilings in the order of ceiling over weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    by_level = Window.orderBy("full_at", "grp")
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return sizes.withColumn(
        "weight", F.get(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))))).withColumn(
        "ceiling", most * F.col("source_size")).withColumn("full_at", F.col("ceiling") / F.col("weight")).withColumn(
        "level", (total * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
        / F.sum("weight").over(after)).withColumn(
        "common", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "grp", "level"))).over(
            everything)["level"]).select(
        "grp", "source_size", F.least("ceiling", F.coalesce(F.col("common") * F.col("weight"), "ceiling")).alias("target"))


def size_class() -> Column:
    """Eighths of the logarithm of ``size``: under 200 classes, whatever the texts' lengths."""
    return F.floor(8 * F.log(F.col("size") + 1.0))


def copy_scales(classes: DataFrame, targets: DataFrame, prefer: float, most: float) -> DataFrame:
    """Add to each source's target the ``scale`` at which its expected words add up to it.

    ``classes`` has the ``words`` of each ``grp`` and ``class``. The longest classes
    reach ``most`` copies first; the others share what these leave of the target.
    """
    longest_first = Window.partitionBy("grp").orderBy(F.desc("class"))
    full = F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    leaning = F.sum(F.col("words") * F.col("lean")).over(
        longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    fitting = classes.withColumn("lean", F.exp(F.col("class") * (prefer / 8))).join(targets, "grp").withColumn(
        "scale", F.try_divide(F.col("target") - most * full, leaning)).where(F.col("scale") * F.col("lean") <= most)
    scales = fitting.groupBy("grp").agg(F.max_by("scale", "class").alias("scale"))
    return targets.join(scales, "grp", "left").fillna({"scale": float(most)})  # every lean is at least 1


def _with_odds(rows: DataFrame, rates: DataFrame, prefer: float, most: float, seed: int) -> DataFrame:
    """Add ``certain`` copies and ``rank`` in (0, 1), which is 1 where no further copy is due."""
    lean = F.exp(size_class() * (prefer / 8))
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (F.col("u") / (1 - F.col("u"))) / (F.col("p") / (1 - F.col("p")))
    return rows.join(rates, "grp").withColumn(
        "expected", F.least(F.lit(float(most)), F.col("scale") * lean)).withColumn(
        "certain", F.floor("expected")).withColumn("p", F.col("expected") - F.col("certain")).withColumn(
        "u", u).withColumn("rank", F.when(F.col("p") > 0, odds / (1 + odds)).otherwise(1.0)).drop("expected", "p", "u")


def _cuts(ranked: DataFrame) -> DataFrame:
    """``grp`` and ``cut``: ranks up to it fill what the certain copies leave of the target.

    Sources whose sample takes everything are left out. What is joined to the rows
    is written first, a row per source, so that the rows need no shuffle by source.
    """
    need = ranked.groupBy("grp").agg(
        (F.max("target") - F.sum(F.col("certain") * F.col("size"))).alias("need"))
    state = fs.materialize(need.select("grp", "need", F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), "needs")
    open_ = ranked.where("rank < 1").select("grp", "size", "rank")
    for width in (2.0**-12, 2.0**-24):
        inside = open_.join(state, "grp").where("rank >= low and rank < high")
        bins = inside.groupBy("grp", "need", F.floor(F.col("rank") / width).alias("bin")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("grp").orderBy("bin"))
        bins = bins.withColumn("so_far", so_far)
        state = fs.materialize(bins.where("so_far >= need").groupBy("grp").agg(
            F.min(F.struct("bin", (F.col("need") - F.col("so_far") + F.col("words")).alias("need"))).alias("b")).select(
            "grp", "b.need", (F.col("b.bin") * width).alias("low"), ((F.col("b.bin") + 1) * width).alias("high")), "bins")
    inside = open_.join(state, "grp").where("rank >= low and rank < high")
    so_far = F.sum("size").over(Window.partitionBy("grp").orderBy("rank"))
    return inside.withColumn("taken", so_far - F.col("size") / 2 <= F.col("need")).groupBy("grp").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))), F.max("low")).alias("cut"))


def with_copies(docs: DataFrame, total: float = 1.5, most: int = 2, prefer: float = 0.25,
                seed: int = 1) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``."""
    sized = docs.select("doc_id", "source", source_key().alias("grp"), text_size().alias("size"))
    rows = fs.materialize(sized, "sizes")
    classes = fs.materialize(rows.groupBy("grp", size_class().alias("class")).agg(
        F.first("source").alias("source"), F.sum("size").alias("words")), "classes")
    sums = classes.groupBy("grp").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    rates = fs.materialize(copy_scales(classes, source_targets(sums, total, most), prefer, most), "targets")
    cuts = fs.materialize(_cuts(_with_odds(rows, rates, prefer, most, seed)), "cuts")
    full = docs.select(F.struct("*").alias("row"), "doc_id", source_key().alias("grp"), text_size().alias("size"))
    return _with_odds(full, rates, prefer, most, seed).join(cuts, "grp", "left").select(
        "row", "size", "source_size", "target",
        (F.col("certain") + F.expr("int(rank < 1 and rank <= coalesce(cut, 1))")).alias("copies"))


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
    return with_copies(docs.select("doc_id", "source", "text"), **settings).select(
        "row.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    return with_copies(docs, **settings).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
