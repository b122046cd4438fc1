"""Header-name helpers evaluated while building a plan.

Wide exports carry one column per inverter and channel, so which columns exist
is schema metadata that Spark hands to the planner.  These helpers read only
column names (never data) and mirror :func:`pvlake.functions.normalize_id`.
"""

from __future__ import annotations

import re

_RUNS = re.compile(r"\d+", re.ASCII)


def _parts(label: str) -> list[str] | None:
    runs = _RUNS.findall(label)
    if len(runs) < 3:
        return None
    return [runs[0].rjust(2, "0"), runs[1].rjust(2, "0"), runs[2].rjust(3, "0")]


def normalize_label(label: str | None) -> str | None:
    """``INV aa.bb.ccc`` from the first three digit runs, or None with fewer."""
    if label is None:
        return None
    parts = _parts(str(label))
    return None if parts is None else "INV " + ".".join(parts)


def padded_key(inverter_id: str) -> str:
    """``aa_bb_ccc`` key that the wide headers embed for an inverter id."""
    return inverter_id[4:].replace(".", "_")


def leftmost_match(columns: list[str], needles: list[str]) -> tuple[str | None, int]:
    """Leftmost column containing every needle (case-insensitive) and the match count."""
    lowered = [n.lower() for n in needles]
    hits = [c for c in columns if all(n in c.lower() for n in lowered)]
    return (hits[0] if hits else None), len(hits)
