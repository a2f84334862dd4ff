"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to the signs of ``bits`` random projections and
orders the vectors of each label by these signs, first to last. Close vectors
mostly share a long prefix, so each one is compared, by cosine in double
precision, with the ``window`` vectors before it. Verified pairs of all passes
are united to components. Every pass draws new projections: of n vectors with
one label, a pair at angle a stands within a window with a chance of about
(1 - a/pi)^log2(n / window), and a pair missed by a pass meets in another. The
number of passes follows from this chance and the largest label.

Equal vectors of a label are first reduced to the one with the least ``vec_id``,
weighted by their number, so that copies neither fill windows nor multiply work.

A pass reports only the links that connect something new, so a group of near
copies yields about one row per vector. The links of each vector are then
counted inside its component, block against block, and never listed.

Only vectors with equal, non-null labels are compared. Null or zero vectors and
those with a null or non-finite component link with nothing. Shorter vectors
count as filled up with zeros. ``vec_id`` is unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.components import connected_components
from covisit.sources import fs

BLOCK = 512


def unit_rows(vectors: pa.ListArray, size: int) -> np.ndarray:
    """The vectors as rows of length one, filled up with zeros to ``size``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), size))
    rows[np.repeat(np.arange(len(lengths)), lengths),
         np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def is_comparable() -> Column:
    good = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return F.coalesce(good, F.lit(False))


def _hashes(size: int, passes: int, bits: int):
    planes = np.random.default_rng(5).standard_normal((size, passes * bits))
    weights = 1 << np.arange(bits - 1, -1, -1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                signs = unit_rows(part["embedding"], size) @ planes > 0
                keys = signs.reshape(-1, bits) @ weights
                lists = pa.ListArray.from_arrays(
                    np.arange(part.num_rows + 1, dtype=np.int32) * passes, pa.array(keys))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "hashes"])

    return run


def _links_in_windows(size: int, window: int, least: float):
    """Streams sorted vectors and yields the links of each to the ``window`` before it."""

    def links(part: pa.Table, fresh: int) -> pa.RecordBatch:
        """Links of the last ``fresh`` rows."""
        ids, old = part["vec_id"].to_numpy(), len(part) - fresh
        rows = unit_rows(part["embedding"].combine_chunks(), size)
        place = np.arange(len(part))
        linked = (rows @ rows.T >= least) & (place[:, None] > place) & (place[:, None] - place <= window)
        for name in ("turn", "label"):
            values = part[name].to_numpy()
            linked &= values[:, None] == values
        nearest = np.where(linked.any(axis=1), len(part) - 1 - linked[:, ::-1].argmax(axis=1), 0)
        new = linked & ~linked[nearest]  # what the nearest partner is linked to is connected already
        new[old:][~linked[old:].any(axis=1)] = False
        a, b = np.nonzero(new[old:])
        return pa.RecordBatch.from_arrays([pa.array(ids[a + old]), pa.array(ids[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = pa.Table.from_batches([batch.slice(at, 1000)])
                both = part if tail is None else pa.concat_tables([tail, part])
                yield links(both, len(part))
                tail = both.slice(max(0, len(both) - window))

    return run


def _count_links(size: int, least: float):
    """Counts, for two blocks of a component or one with itself, each vector's links."""

    def run(group: pa.Table) -> pa.Table:
        own, rows = group["own"].to_numpy(), unit_rows(group["embedding"].combine_chunks(), size)
        first, second = own == group["low"].to_numpy(), own == group["high"].to_numpy()
        ids = group["vec_id"].to_numpy()
        copies = group["copies"].to_numpy()
        near = rows[first] @ rows[second].T >= least
        if group["low"][0] == group["high"][0]:
            np.fill_diagonal(near, False)
            return pa.table({"vec_id": ids, "n": near @ copies})
        return pa.table({"vec_id": np.concatenate([ids[first], ids[second]]),
                         "n": np.concatenate([near @ copies[second], copies[first] @ near])})

    return run


def passes_needed(largest: int, least: float, window: int, missed: float) -> int:
    """Passes after which a pair at cosine ``least`` in a label of ``largest`` vectors is ``missed`` at most so often."""
    meets = (1 - acos(least) / pi) ** max(0.0, log2(max(largest, 1) / window))
    return 8 if meets > 0.9 else max(8, ceil(log(missed) / log(1 - meets)))


def link_vectors(vectors: DataFrame, least: float = 0.93, missed: float = 0.004, window: int = 128,
                 bits: int = 60) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (least linked ``vec_id``) and ``kept`` for every vector."""
    usable = vectors.where(is_comparable()).select("vec_id", "label", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    label_type = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["embedding"].dataType.simpleString()
    distinct = fs.materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    largest, size = distinct.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("size")).agg(F.max("n"), F.max("size")).first()
    size, passes = size or 1, passes_needed(largest or 0, least, window, missed)
    hashed = distinct.select("vec_id", "label", "embedding").mapInArrow(_hashes(size, passes, bits),
                               f"vec_id {id_type}, label {label_type}, embedding {kind}, hashes array<long>")
    turns = hashed.select("vec_id", "label", "embedding", F.posexplode("hashes").alias("turn", "hash"))
    in_order = turns.repartitionByRange("turn", "label", "hash", "vec_id").sortWithinPartitions(
        "turn", "label", "hash", "vec_id")
    links = in_order.mapInArrow(_links_in_windows(size, window, least), f"a {id_type}, b {id_type}")
    parts = fs.materialize(connected_components(links), "components")

    blocks = parts.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = distinct.join(parts.withColumnRenamed("id", "vec_id"), "vec_id").join(blocks, "component").withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "vec_id", "embedding", "copies", "component", "own",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    counts = dealt.groupBy("component", "low", "high").applyInArrow(
        _count_links(size, least), f"vec_id {id_type}, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    linked = distinct.join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(
        counts, "vec_id", "left").select(
        "vec_id", "label", "embedding", "copies", F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = fs.materialize(linked, "linked-vectors")
    copied = linked.where("copies > 1").select("label", "embedding", "component_id", "n_links")
    single = linked.where("copies = 1").select("vec_id", "n_links", "component_id")
    of_copies = usable.join(copied, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    compared = single.union(of_copies)
    return compared.union(vectors.where(~is_comparable()).select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
