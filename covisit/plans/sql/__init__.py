"""DuckDB reference SQL for the jobs in :mod:`covisit.plans.jobs`.

Each file states, over the tables registered as views under their names, what
a job returns; the tests compare the Spark job with it. The model is written as
a self-join so that it shares no logic with the blocked pair generation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()
