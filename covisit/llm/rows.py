"""Carry a table's columns past a Python step: the text once, all others in one struct.

So extra columns can have any names, and the text, which is most of a row, is sent once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed(columns: list[str]) -> Column:
    return F.struct(*([c for c in columns if c != "text"] or ["text"])).alias("row")


def unpacked(columns: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns]
