"""Collocations: phrases whose words stand together far more often than by chance.

Frequent phrases are found from short to long. The texts of each language are dealt out to shards,
and each shard counts its words and word pairs; their sums over all shards are exact. Longer phrases
are counted only where all shorter ones that they hold are frequent in the whole language, so each
pass over the texts gets those of the last one. A shard is told only of phrases that stand in it, so this
list grows with the shard, not with the corpus, and the passes grow in proportion to the text.

A shard is one group of about ``SHARD_BYTES`` of text, and there are at least ``SHARDS`` a
language. Each frequent phrase is spelled out by one shard that holds it.

Words and phrases are compared by 64-bit fingerprints while they are counted. Two of n
distinct phrases share one with a chance of about n² / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.words import ALL_BYTES, flat, mix, segment_keys, slices
from covisit.sources import fs

LONGEST = 5
#: Sizes of the phrases that each pass over the texts counts.
PASSES = ((1, 2), (3,), (4, 5))
SHARDS, SHARD_BYTES = 16, 1 << 22
_BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
_APART = [0x20, 0x09, *_BREAKS]
_UPPER = np.arange(ord("A"), ord("Z") + 1)

_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: between pieces
_KIND[_APART] = 1
_KIND[_BREAKS] = 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[_UPPER] += 32
_VALUES = ALL_BYTES.reshape(64, 256).copy()
_VALUES[:, _APART] = 0
_VALUES[:, _UPPER] = _VALUES[:, _UPPER + 32]
_VALUES = _VALUES.ravel()


class PieceWords:
    """The words of many texts in order: fingerprints, and which ones go on with a piece.

    With ``spelled`` the words' byte ranges and lower-cased bytes are kept too.
    """

    def __init__(self, texts: pa.ChunkedArray, spelled: bool = False):
        keys, ranges, going, bodies, done = [], [], [], [], 0
        for part in slices(pa.table({"text": texts}).to_batches()):
            data, offsets = flat(part["text"])
            kind = _KIND[data]
            inside = kind == 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
            end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
            breaks = np.cumsum((np.concatenate([[0], kind]) == 2) | edge)  # pieces begun up to each place
            goes_on = np.diff(breaks[start], prepend=-1) == 0
            keys.append(segment_keys(data, start, _VALUES))
            going.append(goes_on)
            if spelled:
                ranges.append((np.stack([start, end], axis=1) + done).astype(np.uint32))
                bodies.append(_FOLD[data].tobytes())
                done += len(data)
        self.key = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        self.goes_on = np.concatenate(going) if going else np.empty(0, bool)
        del keys, going
        self.ranges = np.concatenate(ranges) if ranges else np.empty((0, 2), np.uint32)
        self.body = b"".join(bodies)

    def phrase(self, at: int, size: int) -> str:
        return b" ".join(self.body[a:b] for a, b in self.ranges[at:at + size].tolist()).decode()

    def longer(self, at: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of ``size`` words: the given ones, one word shorter, with their next words."""
        fits = at + size <= len(self.key)
        fits[fits] = self.goes_on[at[fits] + size - 1]
        return at[fits], mix(key[fits] + self.key[at[fits] + size - 1])


def _among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in ``wanted``, which is sorted."""
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def counts_in(words: PieceWords, sizes: tuple[int, ...], known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``sizes``, the fingerprints of phrases and how often they stand in ``words``.

    ``known`` are the frequent phrases that are one word shorter than the first size. A phrase counts
    only if all of its parts of that size are among them.
    """
    at, key = np.arange(len(words.key)), mix(words.key)
    for size in range(1, sizes[-1] + 1):
        if size > 1:
            before = at
            at, key = words.longer(at, key, size)
            good = _among(at + 1, before)
            at, key = at[good], key[good]
        if size == sizes[0] - 1:
            good = _among(key, known)
            at, key = at[good], key[good]
        if size in sizes:
            yield size, *np.unique(key, return_counts=True)


def _counted(group: pa.Table, sizes: tuple[int, ...], known: np.ndarray) -> pa.Table:
    """The counts of a shard's phrases, and with single words the number of all under a null key."""
    words = PieceWords(group["text"])
    found = [pa.table({"size": np.full(len(keys), size, np.int32), "key": keys.view(np.int64), "n": n.astype(np.int64)})
             for size, keys, n in counts_in(words, sizes, known)]
    if sizes[0] == 1:
        found.append(pa.table({"size": pa.array([0], pa.int32()), "key": pa.array([None], pa.int64()),
                               "n": pa.array([len(words.key)], pa.int64())}))
    return _of_shard(group, pa.concat_tables(found))


def _of_shard(group: pa.Table, rows: pa.Table) -> pa.Table:
    for i, name in enumerate(("lang", "shard")):
        rows = rows.add_column(i, name, pa.repeat(group[name][0], len(rows)))
    return rows


def _spelled(group: pa.Table, asked: pa.Table) -> pa.Table:
    """The words of the phrases that a shard is asked for."""
    words, keys, phrases = PieceWords(group["text"], spelled=True), [np.empty(0, np.uint64)], []
    sizes, listed = asked["size"].to_numpy(), asked["key"].to_numpy().view(np.uint64)
    at, key = np.arange(len(words.key)), mix(words.key)
    for size in range(1, LONGEST + 1):
        if size > 1:
            at, key = words.longer(at, key, size)
        hit = _among(key, np.sort(listed[sizes == size]))
        found, first = np.unique(key[hit], return_index=True)
        keys.append(found)
        phrases += [words.phrase(i, size) for i in at[hit][first].tolist()]
    rows = pa.table({"key": np.concatenate(keys).view(np.int64), "phrase": pa.array(phrases, pa.string())})
    return _of_shard(group, rows).drop_columns("shard")


def phrase_counts(docs: DataFrame, support: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` for all phrases of up to five words found ``support`` times, and ``lang, n``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. ``n`` counts a language's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                        F.xxhash64("doc_id", F.length("text")).alias("draw"),
                        F.octet_length("text").cast("long").alias("bytes")).where("bytes > 0")
    langs = fs.materialize(texts.groupBy("lang").agg(F.sum("bytes").alias("lang_bytes")), "languages")
    shards = F.greatest(F.lit(SHARDS), F.ceil(F.col("lang_bytes") / SHARD_BYTES))
    dealt = texts.join(langs, "lang").select("lang", F.pmod("draw", shards).alias("shard"), "text").groupBy("lang", "shard")

    often, totals, known = None, None, None
    for sizes in PASSES:
        schema = "lang string, shard long, size int, key long, n long"
        if known is None:
            found = dealt.applyInArrow(lambda group: _counted(group, PASSES[0], np.empty(0, np.uint64)), schema)
        else:
            found = dealt.cogroup(known.groupBy("lang", "shard")).applyInArrow(_next_pass(sizes), schema)
        found = fs.materialize(found, "phrase-counts")
        if totals is None:
            totals = found.where("key is null").groupBy("lang").agg(F.sum("n").alias("n"))
        # A shard has each phrase once, so adding up before the shuffle would only take memory.
        frequent = fs.materialize(
            found.where("key is not null").repartition("lang", "key").groupBy("lang", "size", "key")
            .agg(F.sum("n").alias("f"), F.min("shard").alias("shard")).where(F.col("f") >= support), "frequent")
        known = found.where(F.col("size") == sizes[-1]).join(frequent, ["lang", "size", "key"], "left_semi").select(
            "lang", "shard", "key")
        often = frequent if often is None else often.unionByName(frequent)
    spelled = dealt.cogroup(often.select("lang", "shard", "size", "key").groupBy("lang", "shard")).applyInArrow(
        _spelled, "lang string, key long, phrase string")
    return fs.materialize(often.join(spelled, ["lang", "key"]).select("lang", "phrase", "size", "f"),
                          "frequent-phrases"), totals


def _next_pass(sizes: tuple[int, ...]):
    def count(group: pa.Table, known: pa.Table) -> pa.Table:
        return _counted(group, sizes, np.sort(known["key"].to_numpy().view(np.uint64)))
    return count


def collocations(docs: DataFrame, support: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; a null language is ``und``, and other
    columns are ignored. A-Z count as a-z. Punctuation and line ends cut texts into pieces, and
    phrases of two to five words lie within one piece. A phrase found ``a`` times, at
    least ``support``, is cut in two parts, found ``l`` and ``r`` times, where
    ``1000 * a * n / (l * r)``, rounded down, is lowest; ties go to the shorter first part.
    A phrase is left out if a longer one that holds it is as frequent. Ranks go by score, then
    ``a``, then the phrase in byte order.

    Null and empty texts hold no words, and repeated rows count each time. Long texts are
    read whole. An empty table gives no rows.
    """
    often, totals = phrase_counts(docs, support)
    phrases = often.where("size > 1")
    word = lambda i, n: F.array_join(F.slice(F.split("phrase", " "), i, n), " ")
    inner = phrases.where("size > 2").select("lang", "f", F.explode(F.array(
        word(F.lit(1), F.col("size") - 1), word(F.lit(2), F.col("size") - 1))).alias("phrase")).distinct()
    whole = phrases.join(inner, ["lang", "phrase", "f"], "left_anti")

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", word(F.lit(1), F.col("k")).alias("first"),
        word(F.col("k") + 1, F.col("size") - F.col("k")).alias("second"))
    part = lambda name, count: often.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("second", "r"), ["lang", "second"]).join(
        totals, "lang").withColumn("score", F.expr(
            "cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))"
            " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
