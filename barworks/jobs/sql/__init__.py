"""Reference SQL of the bar jobs, in DuckDB's dialect, used to check the Spark results.

Each ``<query>.sql`` file is one SELECT over views named as the input tables.
Files that need the indicators start from the shared analysis in
``bar_analysis.sql``, which computes them in exact integer arithmetic
(prices in units of 0.0001, means in units of 0.00000001), so ties round
half away from zero exactly as decimals do. Files over the saved responses
start from ``payload_entries.sql``: every series entry of every distinct
usable response, in body order, with its typed values and verdict.
"""

from __future__ import annotations

import re
from importlib.resources import files

SHARED = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """The reference SQL of query ``name``, with shared parts such as ``{{bar_analysis}}`` filled in."""
    folder = files(__package__)
    text = (folder / f"{name}.sql").read_text()
    while SHARED.search(text):
        text = SHARED.sub(lambda m: (folder / f"{m.group(1)}.sql").read_text(), text)
    return text
