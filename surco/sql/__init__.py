"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside this module is named for the query it states and
reads the tables as views of the same names.  Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every bundled statement."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
