r"""Language-model scores by prediction by partial matching (PPM) over bytes.

A text is read as its words without case, each followed by a space, and one
end mark. The model predicts every byte from the ``order`` bytes before it. It
is a trie of contexts with the counts of the bytes that followed them, learned
from all training texts. A byte that the longest context has not seen is coded
by an escape to the next shorter one, in which the bytes already ruled out are
excluded from the counts; an escape has the weight of one count per distinct
byte of the context. After the empty context, all remaining byte values are
equally likely. A text's score is the sum of the log10 probabilities.

Next to it stands a baseline: add-one smoothed single-word probabilities.

The trie's deepest level is a table of (context, byte) fingerprints with
counts, and word counts are another; both grow with the corpus and stay
distributed. Texts are dealt into blocks of some MB. Each block lists its
distinct words and contexts once, the list is joined with the global tables,
and comes back to the block as a dictionary. So no task or broadcast holds the
model, and the join has a row per distinct word of a block, not per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from covisit.llm import words as w
from covisit.sources import fs

ORDER = 5
END, SPACE = ord("\n"), ord(" ")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def byte_stream(data: np.ndarray, words: w.Words, n_texts: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model codes and where each text begins.

    Each text closes with ``order`` end marks, of which the first is coded;
    the others keep the next text's first contexts free of this text.
    """
    lengths = words.end - words.start
    chars = _FOLD[data[w.IN_WORD[data]]]
    shift = np.arange(len(lengths)) + words.text * order + order
    size = np.bincount(words.text, lengths + 1, n_texts).astype(np.int64) + order
    first = np.concatenate([[0], np.cumsum(size)]) + order
    out = np.full(first[-1], SPACE, np.uint8)
    out[:order] = END
    coded_at = np.ones(len(out), bool)
    coded_at[:order] = False
    coded_at[np.cumsum(lengths) + shift] = False
    for i in range(order):
        coded_at[first[1:] - 1 - i] = False
    out[coded_at] = chars
    for i in range(order):
        out[first[1:] - 1 - i] = END
    return out, first[:-1]


def contexts(stream: np.ndarray, order: int) -> np.ndarray:
    """For each byte from number ``order`` on: it and the ``order`` bytes before it, as one integer."""
    n = len(stream) - order
    packed = np.zeros(n, np.uint64)
    for i in range(order + 1):
        packed = (packed << np.uint64(8)) | stream[i:i + n]
    return packed


def coded(starts: np.ndarray, length: int, order: int) -> np.ndarray:
    """Marks the packed contexts whose last byte is coded (all but the padding)."""
    mask = np.ones(length - order, bool)
    for i in range(order - 1):
        mask[starts[1:] - order - 1 - i] = False
        mask[length - order - 1 - i] = False
    return mask


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def code_lengths(packed: np.ndarray, counts: np.ndarray, order: int,
                 pairs: np.ndarray) -> np.ndarray:
    """The log10 probability of each packed context's last byte after the others.

    ``packed`` holds all known contexts that share the two bytes before the
    coded one; ``pairs`` has the counts of each byte after each single byte.
    """
    symbol = (packed & np.uint64(255)).astype(np.int64)
    last = ((packed >> np.uint64(8)) & np.uint64(255)).astype(np.int64)
    levels = []
    for j in range(order, 1, -1):
        own = packed & np.uint64(2**(8 * (j + 1)) - 1)
        _, first, to_own = np.unique(own, return_index=True, return_inverse=True)
        n = np.bincount(to_own, counts)
        _, to_context = np.unique(own[first] >> np.uint64(8), return_inverse=True)
        levels.append((n[to_own], first, n, to_context, to_context[to_own]))
    single = pairs.sum(axis=0)
    result, open_, out_n, out_kinds = np.zeros(len(packed)), np.ones(len(packed), bool), 0, 0
    for j in range(order, -1, -1):
        if j > 1:
            n, first, own_n, to_context, context = levels[order - j]
            total, kinds = np.bincount(to_context, own_n)[context], np.bincount(to_context, own_n > 0)[context]
            below = levels[order - j + 1][0] if j > 2 else pairs[last, symbol]
            ruled_out = np.bincount(to_context, np.where(own_n > 0, below[first], 0))[context]
        elif j == 1:
            n, total, kinds = pairs[last, symbol], pairs.sum(axis=1)[last], (pairs > 0).sum(axis=1)[last]
            ruled_out = np.where(pairs > 0, single, 0).sum(axis=1)[last]
        else:
            n, total, ruled_out = single[symbol], single.sum(), 0
            kinds = np.full(len(packed), (single > 0).sum())
        weight = total - out_n + kinds - out_kinds
        seen = open_ & (n > 0)
        escape = open_ & (n == 0) & (weight > 0)
        result[seen] += np.log10(n[seen] / weight[seen])
        result[escape] += np.log10((kinds - out_kinds)[escape] / weight[escape])
        open_ &= n == 0
        out_n, out_kinds = ruled_out, kinds
    result[open_] -= np.log10(256 - (single > 0).sum())
    return result


class Lookup:
    """Values by 64-bit key, zero for a missing one: a hash table, and another one for keys whose slot was taken."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, turn: int = 0):
        self.times = w.mix(np.array([turn + 1], np.uint64)) | np.uint64(1)
        bits = max(8, (2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits)
        slot = (keys * self.times) >> self.shift
        self.keys[slot], self.values[slot] = keys, values
        out = self.keys[slot] != keys
        self.rest = Lookup(keys[out], values[out], turn + 1) if out.any() else None

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys * self.times) >> self.shift
        found = self.values[slot]
        other = np.flatnonzero(self.keys[slot] != keys)
        if len(other):
            found[other] = self.rest[keys[other]] if self.rest else 0
        return found


_IS_WORD = np.uint64(1 << 63)


def _read(part: pa.RecordBatch, order: int):
    """Word keys (top bit set), their texts, packed contexts (top bit clear), where each text's begin, and their mask."""
    data, offsets = w.flat(part["text"])
    words = w.find_words(data, offsets, fold=True)
    stream, starts = byte_stream(data, words, part.num_rows, order)
    return (words.key | _IS_WORD, words.text, contexts(stream, order), starts - order,
            coded(starts, len(stream), order))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by (byte, next byte) of the training texts; their words under -1, texts under -2, all bytes under -3."""
    pairs, n_words, n_texts, size = np.zeros(1 << 16, np.int64), 0, 0, 0
    for part in w.slices(batches):
        data, _ = w.flat(part["text"])
        size += len(data)
        part = part.filter(pc.invert(part["held_out"]))
        if part.num_rows:
            data, offsets = w.flat(part["text"])
            words = w.find_words(data, offsets, keyed=False)
            stream, starts = byte_stream(data, words, part.num_rows, 1)
            pairs += np.bincount(contexts(stream, 1)[coded(starts, len(stream), 1)].astype(np.int64),
                                 minlength=1 << 16)
            n_words, n_texts = n_words + len(words.text), n_texts + part.num_rows
    seen = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([seen, [-1, -2, -3]])),
         pa.array(np.concatenate([pairs[seen], [n_words, n_texts, size]]))], ["pair", "n"])


def _entries(order: int):
    """Lists a block's distinct words and contexts with their training counts."""

    def run(block: pa.Table) -> pa.Table:
        found = []
        for part in w.slices(block.to_batches(), size=w.SLICE_BYTES * 2):
            keys, text, packed, starts, mask = _read(part, order)
            learn = ~part["held_out"].to_numpy(zero_copy_only=False)
            of_byte = np.repeat(learn, np.diff(np.append(starts, len(packed))))
            for chosen in (keys[learn[text]], packed[mask & of_byte]):
                found.append(np.unique(chosen, return_counts=True))
            for chosen in (keys[~learn[text]], packed[mask & ~of_byte]):
                found.append((new := np.unique(chosen), np.zeros(len(new), np.int64)))
            if sum(len(x) for x, _ in found) > 1_000_000 + 2 * len(found[0][0]):
                found = [tally(*(np.concatenate(x) for x in zip(*found)))]
        keys, counts = tally(*(np.concatenate(x) for x in zip(*found)))
        return pa.table({"block": np.full(len(keys), block["block"][0].as_py()),
                         "key": keys.view(np.int64), "n": counts})

    return run


def _scores(order: int):
    """Scores a block's texts with the dictionary that came back for it."""

    def run(block: pa.Table, entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        values, is_word = entries["value"].to_numpy(), keys >= _IS_WORD
        counts, logs = Lookup(keys[is_word], values[is_word]), Lookup(keys[~is_word], values[~is_word])
        out = []
        for part in w.slices(block.to_batches(), size=w.SLICE_BYTES * 2):
            word_keys, text, packed, starts, mask = _read(part, order)
            c = counts[word_keys]
            bits = np.where(mask, logs[packed], 0)
            out.append(pa.table({
                "doc_id": part["doc_id"], "held_out": part["held_out"],
                "n_words": np.bincount(text, minlength=part.num_rows),
                "n_known": np.bincount(text[c > 0], minlength=part.num_rows),
                "log_counts": np.bincount(text, np.log10(c + 1), part.num_rows).astype(float),
                "score": np.add.reduceat(bits, starts)}))
        result = pa.concat_tables(out)
        new = np.zeros(len(result), np.int64)
        new[0] = pc.sum(entries["new"]).as_py() or 0
        return result.append_column("new_words", pa.array(new))

    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER,
                block_bytes: int = 16 << 20) -> DataFrame:
    """The model's and the baseline's log10 probability of every text.

    Texts where ``held_out`` is true are scored but not learned from. Null texts
    count as empty: they have one token, the end. Returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens`` (all training tokens), ``base_score`` and ``score``.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # At most 65,539 rows, whatever the corpus: a count per pair of byte values.
    first = {r.pair: r.n for r in texts.mapInArrow(_pair_counts, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    pairs = np.zeros(1 << 16, np.int64)
    train_words, train_texts, size = (first.pop(k, 0) for k in (-1, -2, -3))
    pairs[list(first)] = list(first.values())
    pairs = pairs.reshape(256, 256)

    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // block_bytes + 1)))
    everywhere = Window.partitionBy("key")
    entries = blocks.groupBy("block").applyInArrow(_entries(order), "block long, key long, n long").select(
        "block", "key", F.sum("n").over(everywhere).alias("n"),
        (F.min("block").over(everywhere) == F.col("block")).alias("first"))

    def logs(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy().view(np.uint64)
        return pa.table({"known": group["key"], "value": code_lengths(keys, group["n"].to_numpy(), order, pairs)})

    known = entries.where("first and key >= 0").groupBy(
        F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("last_two")).applyInArrow(logs, "known long, value double")
    in_context = entries.where("key >= 0").join(known, F.col("key") == F.col("known")).select(
        "block", "key", "value", F.lit(0).alias("new"))
    as_words = entries.where("key < 0").select(
        "block", "key", F.col("n").cast("double").alias("value"), F.expr("int(first and n > 0)").alias("new"))
    scored = blocks.groupBy("block").cogroup(in_context.union(as_words).groupBy("block")).applyInArrow(
        _scores(order), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_words long, "
        "n_known long, log_counts double, score double, new_words long")
    scored = fs.materialize(scored, "scores")

    distinct = (scored.agg(F.sum("new_words")).first()[0] or 0) + (train_texts > 0)
    n = train_words + train_texts
    return scored.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(train_texts > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(train_texts + 1))
         - (F.col("n_words") + 1) * float(np.log10(n + distinct + 1))).alias("base_score"), "score")
