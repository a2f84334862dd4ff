"""Binding, cleaning and deduplicating customer-product interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions.lines import parse_line


def conform_records(df: DataFrame, columns: tuple[str, ...] = ("customer", "product")) -> DataFrame:
    """Bind ``df`` to a string schema by exact, case-sensitive column name.

    Returns the named columns, in the given order, cast to strings; other columns
    are dropped. Spark resolves names case-insensitively by default, so the
    columns are matched against ``df.columns`` here and selected by position.
    A missing column raises ``ValueError`` instead of returning rows.
    """
    names = list(df.columns)
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; it has {names}")
    placeholders = [f"_col{i}" for i in range(len(names))]
    renamed = df.toDF(*placeholders)
    return renamed.select(
        *[F.col(placeholders[names.index(c)]).cast("string").alias(c) for c in columns]
    )


def parse_event_lines(lines: DataFrame, value_col: str = "value",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn raw ``CUSTOMER,PRODUCT`` lines into interaction rows.

    One output row per input row, with the ``keep`` columns copied in front.
    Works unchanged on a batch or a streaming DataFrame. See
    :func:`covisit.functions.lines.parse_line` for the parsing rules.
    """
    customer, product = parse_line(F.col(value_col))
    return lines.select(*keep, customer.alias("customer"), product.alias("product"))


def distinct_interactions(df: DataFrame) -> DataFrame:
    """One row per distinct (customer, product) among rows with both keys.

    Values compare exactly as stored. Repeated views collapse here, which is why
    at-least-once delivery of views is enough. The aggregation is partial before
    its shuffle, so a repeated hot pair is combined map-side.
    """
    return (df.select("customer", "product")
            .where(F.col("customer").isNotNull() & F.col("product").isNotNull())
            .distinct())
