"""Reports on how keys are written: variants of one key that differ only in form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed before comparing: space, tab, no-break space, zero-width space.
BLANKS = " \t\u00a0\u200b"
# Full-width forms U+FF01..U+FF5E and the ASCII characters U+0021..U+007E they stand for.
FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94))
ASCII_FORMS = "".join(chr(0x21 + i) for i in range(94))


def normalized_key(key: Column) -> Column:
    """``key`` without blanks, with full-width letters as ASCII, in upper case."""
    stripped = F.regexp_replace(key, "[" + BLANKS + "]", "")
    return F.upper(F.translate(stripped, FULL_WIDTH, ASCII_FORMS))


def key_variants(df: DataFrame, columns: tuple[str, ...] = ("customer", "product")) -> DataFrame:
    """Groups of stored keys that are equal once normalised: ``column, key, variants, rows``.

    For each named column, keys are grouped by :func:`normalized_key`; groups
    with two or more distinct stored keys are reported with how many there are
    and how many rows carry them. Nothing is changed: the keys stay distinct
    everywhere else. Aggregated by the normalised key with partial counts, so
    a hot key is combined map-side.
    """
    parts = []
    for c in columns:
        keyed = df.where(F.col(c).isNotNull()).select(
            F.lit(c).alias("column"), normalized_key(F.col(c)).alias("key"), F.col(c).alias("raw"))
        per_raw = keyed.groupBy("column", "key", "raw").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_raw.groupBy("column", "key")
                     .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
                     .where(F.col("variants") >= 2))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
