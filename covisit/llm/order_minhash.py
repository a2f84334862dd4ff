r"""Near-duplicate texts by Order MinHash and banded alignment.

A text is its sequence of words, without case. Its k-mers are the runs of five
words, each labelled with how often it has occurred before, so that repeats
count. Each of ``sketches`` samples takes the ``length`` k-mers with the least
hash and keeps them *in text order*; two texts become candidates when one such
ordered sample is equal. With a share s of common k-mers in equal order one
sample is equal with a chance of about s^length: at s = 0.8, 24 samples of 5
miss a pair once in 14,000.

Candidates are verified by alignment: the longest chain of common k-mers that
ascends in both texts and stays within a diagonal band. Texts are near copies
when that chain holds at least 0.8 of all distinct labelled k-mers of both. The band is as
wide as such a pair can need, so it excludes none.

Texts with equal words are one node from the start, so thousands of exact
copies cost no comparison. In each bucket of equal samples, every text is compared with one that
is drawn at random, the leader, unless links connect the two already. So the work grows with the
number of samples, never with the square of a bucket. A text with near copies in a bucket full of other
texts may miss them at first. So the texts of buckets that are not yet one group draw 85 new samples of 10,
which miss a pair at s = 0.8 as rarely and part texts that only share a passage, and each of their
buckets gets four leaders: a text with many near copies meets up to 340 of them. Where even then a bucket is
not one group, all of its texts that are still in different groups are compared, so no candidate is left out.

Texts of under five words have only exact copies. Texts without words, null
ones included, equal nothing but a row with the same ``doc_id``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from covisit.llm import words as w
from covisit.llm.components import connected_components
from covisit.llm.rows import packed, unpacked
from covisit.operators.similarity import product_pairs
from covisit.sources import fs

SHINGLE = 5
#: Samples per text, k-mers per sample and leaders per bucket: for all texts, then for those in buckets that are not one group.
SAMPLINGS = ((24, 5, 1), (85, 10, 4))


def labelled_kmers(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of each k-mer, in which its earlier occurrences in the text count."""
    at, key = w.windows(words, SHINGLE)
    own = w.within(words.text[at], key)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(own) else np.empty(0, bool)
    first = np.flatnonzero(new)
    seen = np.empty(len(own), np.uint64)
    seen[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return at, w.mix(key + seen)


def text_keys(words: w.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and a fingerprint of its word sequence."""
    n_words = np.bincount(words.text, minlength=n)
    keys = np.zeros(n, np.uint64)
    if len(words.key):
        first = np.concatenate([[0], np.cumsum(n_words)[:-1]])
        place = np.arange(len(words.key)) - first[words.text]
        placed = w.mix(words.key + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        full = np.flatnonzero(n_words)
        keys[full] = w.mix(np.add.reduceat(placed, first[full]))
    return n_words, keys


def ordered_samples(words: w.Words, n: int, sketches: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have k-mers, and for each one hash per sample."""
    at, key = labelled_kmers(words)
    if not len(at):
        return np.empty(0, np.int64), np.empty((0, sketches), np.uint64)
    has, first = np.unique(words.text[at], return_index=True)
    place_bits = np.uint64(max(24, len(at).bit_length()))
    place = np.arange(len(at), dtype=np.uint64)
    low, most = (np.uint64(1) << place_bits) - np.uint64(1), np.uint64(2**64 - 1)
    rng = np.random.default_rng(11)
    out = np.empty((len(has), sketches), np.uint64)
    for j in range(sketches):
        add, times = rng.integers(0, 2**64, 2, np.uint64)
        ranked = ((((key ^ add) * (times | np.uint64(1))) >> place_bits) << place_bits) | place
        picked = np.empty((len(has), length), np.uint64)
        for i in range(length):
            picked[:, i] = np.minimum.reduceat(ranked, first)
            there = picked[:, i] != most
            picked[there, i] &= low
            ranked[picked[there, i]] = most
        picked.sort(axis=1)
        sample = np.full(len(has), j, np.uint64)
        for i in range(length):
            there = picked[:, i] != most
            sample[there] = w.mix(sample[there] + key[picked[there, i]])
        out[:, j] = sample
    return has, out


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in w.slices(batches):
        n_words, keys = text_keys(w.find_words(*w.flat(part["text"]), fold=True), part.num_rows)
        yield pa.RecordBatch.from_arrays(
            [part["row"], part["text"], pa.array(keys.view(np.int64), mask=n_words == 0)], ["row", "text", "text_key"])


def with_text_key(docs: DataFrame, *carried: str) -> DataFrame:
    """A struct ``row`` of the ``carried`` columns (default: all), ``text``, and ``text_key``, null without words."""
    rows = docs.select(packed(carried or docs.columns), "text")
    return rows.mapInArrow(_keyed, f"row {rows.schema['row'].dataType.simpleString()}, text string, text_key long")


def samples(docs: DataFrame, sketches: int, length: int) -> DataFrame:
    """``text_key``, ``n`` (k-mers) and ``bucket``: a row per sample of each text with k-mers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words = w.find_words(*w.flat(part["text"]), fold=True)
            n_words, keys = text_keys(words, part.num_rows)
            has, hashes = ordered_samples(words, part.num_rows, sketches, length)
            lists = pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * sketches,
                                             _signed(hashes.ravel()))
            yield pa.RecordBatch.from_arrays(
                [_signed(keys[has]), pa.array(n_words[has] - SHINGLE + 1), lists], ["text_key", "n", "buckets"])

    return docs.select("text").mapInArrow(sketch, "text_key long, n long, buckets array<long>")


def longest_chain(places: np.ndarray) -> int:
    """The length of the longest ascending subsequence."""
    if (np.diff(places) > 0).all():
        return len(places)
    tails: list[int] = []
    for p in places.tolist():
        i = bisect_left(tails, p)
        tails[i:i + 1] = [p]
    return len(tails)


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Common k-mers on the best chain within the band, over all k-mers of both texts."""
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(a) + len(b)) + 1
    near = np.abs(in_a - in_b) <= band
    in_a, in_b = in_a[near], in_b[near]
    chain = longest_chain(in_b[np.argsort(in_a)])
    return chain / (len(a) + len(b) - chain)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows of ``pairs`` (``leader``, ``text_key``) whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, "text"):
            sides = []
            for side in ("text", "leader_text"):
                words = w.find_words(*w.flat(part[side]), fold=True)
                at, key = labelled_kmers(words)
                sides.append(np.split(key, np.searchsorted(words.text[at], np.arange(1, part.num_rows))))
            good = [alignment_similarity(a, b, least) >= least for a, b in zip(*sides)]
            yield part.select(["leader", "text_key"]).filter(pa.array(good, pa.bool_()))

    leaders = texts.select(F.col("text_key").alias("leader"), F.col("text").alias("leader_text"))
    return pairs.join(texts, "text_key").join(leaders, "leader").select(
        "leader", "text_key", "text", "leader_text").mapInArrow(align, "leader long, text_key long")


def near_links(docs: DataFrame, least: float = 0.8, samplings: tuple = SAMPLINGS) -> DataFrame:
    """Verified links (``leader``, ``text_key``) between different word sequences."""
    texts, links = None, None
    for sketches, length, leaders in samplings:
        if links is not None:
            texts = texts.join(_parted(met, links).select("text_key").distinct(), "text_key", "left_semi")
            texts = fs.materialize(
                texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "texts")
        rows = samples(docs if texts is None else texts, sketches, length).dropDuplicates(["text_key"])
        met = fs.materialize(_shared(rows.select("text_key", "n", F.explode("buckets").alias("bucket"))), "buckets")
        if texts is None:
            texts = with_text_key(docs, "doc_id").join(met.select("text_key").distinct(), "text_key", "left_semi")
            texts = fs.materialize(texts.groupBy("text_key").agg(F.any_value("text").alias("text")), "texts")
        found = fs.materialize(verified(_leader_pairs(_parted(met, links), leaders, least), texts, least), "links")
        links = found if links is None else links.union(found)
    return links.union(fs.materialize(verified(_parted_pairs(_parted(met, links), least), texts, least), "links"))


def _parted(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """The rows of buckets that ``links`` do not make one group yet, with each text's group as ``part``."""
    if links is None:
        return met.withColumn("part", F.col("text_key"))
    parts = connected_components(links).withColumnRenamed("id", "text_key")
    rows = met.drop("part").join(parts, "text_key", "left").select(
        "bucket", "text_key", "n", F.coalesce("component", "text_key").alias("part"))
    several = rows.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return rows.join(several, "bucket", "left_semi")


def _leader_pairs(met: DataFrame, leaders: int, least: float) -> DataFrame:
    """Each text with the ``leaders`` drawn in its bucket, where they can be near copies and are not linked."""
    drawn = [F.min(F.struct(F.xxhash64(F.lit(i), "bucket", "text_key").alias("draw"), "text_key", "n", "part"))
             for i in range(leaders)]
    fits = lambda other: (F.col("part") != other["part"]) & (
        F.least("n", other["n"]) >= least * F.greatest("n", other["n"]))
    met = met.join(met.groupBy("bucket").agg(F.array(*drawn).alias("drawn")), "bucket")
    pairs = met.select("text_key", F.explode(F.array_distinct(F.transform(
        F.filter("drawn", fits), lambda other: other["text_key"]))).alias("other")).distinct()
    return pairs.select(F.least("text_key", "other").alias("leader"),
                        F.greatest("text_key", "other").alias("text_key")).distinct()


def _parted_pairs(met: DataFrame, least: float) -> DataFrame:
    """All texts that share a bucket, can be near copies and are in different groups, as in :func:`_leader_pairs`.

    A large bucket is split into blocks, and each two of them meet in a task of their own.
    """
    texts = met.select("bucket", F.struct("text_key", "n", "part").alias("text"))
    pairs = product_pairs(texts, "bucket", "text").where(F.col("p1.part") != F.col("p2.part")).where(
        F.least("p1.n", "p2.n") >= least * F.greatest("p1.n", "p2.n"))
    return pairs.select(F.col("p1.text_key").alias("leader"), F.col("p2.text_key").alias("text_key")).distinct()


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose ``bucket`` has more than one."""
    several = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    return rows.join(several, "bucket", "left_semi")


def with_group(docs: DataFrame, *carried: str, **settings) -> DataFrame:
    """``row`` and ``grp``: equal for texts that are copies or linked through near copies."""
    parts = connected_components(near_links(docs, **settings)).withColumnRenamed("id", "text_key")
    alone = F.xxhash64(F.lit("no words"), "row.doc_id")
    return with_text_key(docs, *carried).join(parts, "text_key", "left").select(
        "row", "text", F.coalesce("component", "text_key", alone).alias("grp"))


def near_duplicate_classes(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id``, ``class_id`` (the least ``doc_id`` of its near copies) and ``kept``, a row per text."""
    rows = fs.materialize(with_group(docs, "doc_id", **settings).select("row.doc_id", "grp"), "groups")
    classes = rows.groupBy("grp").agg(F.min("doc_id").alias("class_id"))
    return rows.join(classes, "grp").select(
        "doc_id", "class_id", F.expr("doc_id <=> class_id").alias("kept"))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near copies: of each class, the row with the least ``doc_id`` stays."""
    best = Window.partitionBy("grp").orderBy("row.doc_id")
    return with_group(docs, **settings).withColumn("place", F.row_number().over(best)).where(
        "place = 1").select(*unpacked(docs.columns))
