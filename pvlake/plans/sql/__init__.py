"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes, over the raw input tables registered as
views under their own names, the same rows as the job of that name.  Tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
