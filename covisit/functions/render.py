"""Text rendering of scores."""

from __future__ import annotations

from pyspark.sql import Column


def java_double_text(value: Column) -> Column:
    """Render a double as Java's ``Double.toString`` does (``0.5``, ``0.0``, ``5.0E-4``).

    Spark's cast of a double to a string follows the JVM's formatting, which is
    the format the recommendation responses use.
    """
    return value.cast("double").cast("string")
