"""Quality rules: drop texts that are short, repetitive or unlike the rest of their source.

The fixed rules reject texts of under 50 words and texts in which over half of
the words stand in repeated three-word windows. The others are judged as
multivariate outliers. Each text's statistics are transformed to a vector; per
language and source, a minimum-covariance-determinant estimate gives the
centre and spread of the tighter three quarters of the vectors; and a text
whose robust Mahalanobis distance lies beyond ``limit`` is rejected.

The estimate starts from per-coordinate percentiles and then takes
concentration steps, each of which recomputes centre and covariance from the
nearest three quarters. Every step is one grouped aggregation with partial sums, so
a source that holds most texts needs no task of its own. A source with under
``min_group`` texts in a language is judged by the estimate over all texts of
that language. Where the language has fewer as well, the fixed rules alone decide.

Texts without words (null and empty ones too) fail the fixed rules. Null
languages and sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm import words as w
from covisit.llm.rows import packed, unpacked
from covisit.sources import fs

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_digits", "n_marks", "n_distinct")

#: The least spread of each coordinate of :func:`vector`, so that statistics that
#: are constant in clean text (no symbols, no repeated lines) reject no small deviation.
FLOORS = (0.5, 0.15, 0.035, 0.08, 0.14, 0.08, 0.12, 0.06, 0.12)


def _marked(data: np.ndarray, chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table[data]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics :data:`COUNTS` of every text."""
    data, offsets = w.flat(texts)
    n = len(offsets) - 1
    words, lines = w.find_words(data, offsets), w.find_lines(data, offsets)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[filled]
    _, first = np.unique(w.within(line_text, lines.key[filled]), return_index=True)

    at, key = w.windows(words, 3)
    _, code, found = np.unique(w.within(words.text[at], key), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.key), bool)
    for i in range(3):
        repeated[at[found[code] > 1] + i] = True
    _, distinct = np.unique(w.within(words.text, words.key), return_index=True)

    def count(text):
        return np.bincount(text, minlength=n)

    return {
        "n_words": count(words.text),
        "word_chars": w.per_text(w.IN_WORD[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": w.per_text(_marked(data, "#*$%&|<>"), offsets),
        "n_dup_lines": count(line_text) - count(line_text[first]),
        "n_repeat_words": count(words.text[repeated]),
        "n_upper": w.per_text((data >= ord("A")) & (data <= ord("Z")), offsets),
        "n_digits": w.per_text((data >= ord("0")) & (data <= ord("9")), offsets),
        "n_marks": w.per_text(_marked(data, "!?;:=+~^_\\/{}[]@"), offsets),
        "n_distinct": count(words.text[distinct]),
    }


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in w.slices(batches, None):
        counts = text_counts(part["text" if "text" in part.schema.names else "unread"])
        kept = [c for c in part.schema.names if c != "unread"]
        yield pa.RecordBatch.from_arrays(
            [*(part[c] for c in kept), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
            [*kept, *COUNTS])


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """A struct ``row`` of the ``carried`` columns (default: all, with ``text`` beside it), the statistics of
    each whole text, ``base_failed``, and what the outlier test needs: ``grp`` and ``x``."""
    name = "unread" if carried else "text"  # an unread text does not come back from Python
    rows = docs.select(packed(carried or docs.columns), F.to_json(F.struct("lang", "source")).alias("grp"),
                       F.col("text").alias(name))
    fields = f"row {rows.schema['row'].dataType.simpleString()}, grp string" + ("" if carried else ", text string")
    counted = rows.mapInArrow(_with_counts, ", ".join([fields, *(f"{c} long" for c in COUNTS)]))
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn("x", vector())


def vector() -> Column:
    """The transformed statistics: logarithms of sizes, square roots of shares."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def share(part, whole):
        return F.sqrt(F.col(part) / whole)

    return F.array(
        F.log(words), F.log(chars / words), share("n_symbols", chars), share("n_dup_lines", words),
        share("n_repeat_words", words), share("n_upper", chars), share("n_digits", chars),
        share("n_marks", chars), F.log(words / F.greatest("n_distinct", F.lit(1))) / F.log(words + 10))


def _dot(a, b) -> Column:
    return reduce(lambda x, y: x + y, (p * q for p, q in zip(a, b)))


def distance(p: int) -> Column:
    """The squared Mahalanobis distance of ``x`` under ``centre`` and the rows of ``whiten``."""
    offset = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    rows = (_dot(offset[:i + 1], [F.col("whiten")[i * p + j] for j in range(i + 1)]) for i in range(p))
    return reduce(lambda a, b: a + b, (r * r for r in rows))


def _estimate(moments: DataFrame, p: int) -> DataFrame:
    """Centre and whitening matrix of each group from its sums (one row per group)."""
    floors = np.diag(np.square(FLOORS))
    upper = np.triu_indices(p)

    def solve(batches):
        for batch in batches:
            centres, matrices = [], []
            for n, sums, products in zip(*(batch[c].to_pylist() for c in ("n", "sums", "products"))):
                centre = np.asarray(sums) / n
                second = np.zeros((p, p))
                second[upper] = np.asarray(products) / n
                covariance = second + np.triu(second, 1).T - np.outer(centre, centre)
                centres.append(centre)
                matrices.append(np.linalg.inv(np.linalg.cholesky(covariance + floors)).ravel())
            lists = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch["grp"], pa.array(centres, lists), pa.array(matrices, lists)], ["grp", "centre", "whiten"])

    return moments.mapInArrow(solve, "grp string, centre array<double>, whiten array<double>")


def _moments(rows: DataFrame, p: int) -> DataFrame:
    x = [F.col("x")[i] for i in range(p)]
    return rows.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(p) for j in range(i, p))).alias("products"))


def covariance_fit(rows: DataFrame, steps: int = 4, share: float = 0.75) -> DataFrame:
    """``grp``, ``centre`` and ``whiten``: the robust estimate of each group.

    ``rows`` has a string ``grp`` (not null) and an equally long array ``x``.
    ``share`` of each group's rows supports its estimate. What is joined to the
    rows is written first, a row per group, so the planner knows its size and
    need not shuffle the rows by group.
    """
    p = len(FLOORS)
    ends = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)]
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(FLOORS[i])) for i in range(p)]
    fit = rows.groupBy("grp").agg(*ends).select(
        "grp", F.array(*(F.col(f"q{i}")[1] for i in range(p))).alias("centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p))).alias("whiten"))
    fit = fs.materialize(fit, "covariance")
    for _ in range(steps):
        near = rows.join(fit, "grp").select("grp", "x", distance(p).alias("d2"))
        limits = fs.materialize(
            near.groupBy("grp").agg(F.percentile_approx("d2", share, 1000).alias("cut")), "limits")
        inner = near.join(limits, "grp").where("d2 <= cut")
        fit = fs.materialize(_estimate(_moments(inner, p), p), "covariance")
    return fit


def group_fits(stats: DataFrame, min_group: int) -> DataFrame:
    """The estimate that judges each ``grp`` of ``stats``: its own, its language's, or none."""
    passed = fs.materialize(stats.where(~F.col("base_failed")).select("grp", "x"), "vectors")
    lang = F.concat(F.lit("all "), F.to_json(F.struct(F.from_json("grp", "lang string")["lang"].alias("lang"))))
    large = F.col("count") >= min_group
    judges = passed.groupBy("grp").count().withColumn("lang", lang).withColumn("large", large)
    languages = judges.groupBy("lang").agg(
        F.sum("count").alias("in_lang"), F.bool_and("large").alias("all_large"))
    judges = fs.materialize(judges.join(languages, "lang").select(
        "grp", F.when(F.col("large"), F.col("grp")).when(F.col("in_lang") >= min_group, F.col("lang")).alias("judge"),
        F.array_compact(F.array(
            F.when(F.col("large"), F.col("grp")),
            F.when(~F.col("all_large") & (F.col("in_lang") >= min_group), F.col("lang")))).alias("supports")), "judges")
    fit = covariance_fit(passed.join(judges, "grp").select(F.explode("supports").alias("grp"), "x"))
    return fs.materialize(judges.join(fit.withColumnRenamed("grp", "judge"), "judge").select(
        "grp", "centre", "whiten"), "fits")


def with_verdict(stats: DataFrame, fits: DataFrame, limit: float) -> DataFrame:
    return stats.join(fits, "grp", "left").withColumn(
        "d2", F.when(~F.col("base_failed"), distance(len(FLOORS)))).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("d2") <= limit, F.lit(True))).drop("grp", "x", "centre", "whiten")


def judge_quality(docs: DataFrame, limit: float = 45.0, min_group: int = 100) -> DataFrame:
    """One row per text with its statistics, ``base_failed``, ``d2`` and ``kept``.

    ``limit`` bounds the squared distance ``d2``, which is null where the fixed
    rules alone decide.
    """
    stats = fs.materialize(text_statistics(docs, "doc_id"), "statistics")
    return with_verdict(stats, group_fits(stats, min_group), limit).select("row.*", "*").drop("row")


def keep_good(docs: DataFrame, limit: float = 45.0, min_group: int = 100) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    The statistics are computed a second time to filter the texts where they are
    read, which costs less than a join that shuffles every text.
    """
    fits = group_fits(text_statistics(docs, "doc_id"), min_group)
    return with_verdict(text_statistics(docs), fits, limit).where("kept").select(*unpacked(docs.columns))
