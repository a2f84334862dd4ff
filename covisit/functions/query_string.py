"""Extraction of parameters from decoded HTTP query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs(query: Column) -> Column:
    """Tokens of ``query`` that hold an ``=``; a null query counts as empty."""
    tokens = F.split(F.coalesce(query, F.lit("")), "&", -1)
    return F.filter(tokens, lambda t: F.instr(t, "=") > 0)


def query_param(query: Column, name: str) -> Column:
    """Value of parameter ``name`` in ``query``, or null when it is absent.

    The query splits on ``&`` and each token at its first ``=``. Tokens without
    ``=`` are dropped, keys match exactly (``Customer`` is not ``customer``),
    values are kept verbatim (an empty value is ``""``, ``a=1=2`` gives
    ``1=2``) and, when a key repeats, the last occurrence wins.
    """
    values = F.transform(
        F.filter(_pairs(query), lambda t: F.substring_index(t, "=", 1) == F.lit(name)),
        lambda t: t.substr(F.instr(t, "=") + 1, F.length(t)),
    )
    return F.try_element_at(values, F.lit(-1))
