"""Credentials in texts: fixed patterns, and values whose cost of guessing says that they are real.

A value that stands where a credential would (after "password:", "token is" and
the like) is split into the cheapest chain of things that an attacker tries
first: common words, dates, repeats, keyboard walks, and single characters by
brute force.  Costs are decimal logarithms of guesses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, with_fields

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # the same runs, found faster
KINDS = [*PATTERNS, "guess"]

#: Where a credential is named; the value follows.
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|(?:private|secret|access)[_-]key|auth|credentials?)["']?"""
    r"""(?:\s*(?::=|=>|[:=])\s*|\s+is\s+)["']?([^\s"'<>`,;]+)""", re.I | re.A)
_NAMES = ("pass", "pwd", "secret", "token", "key", "auth", "credential")

#: A value is reported from this many guesses (as a power of ten): beyond what online guessing reaches.
MIN_COST = 8.0

#: Words that passwords and placeholders are made of, the likeliest first.
WORDS = """password admin love welcome letmein monkey dragon master login princess sunshine shadow football baseball
superman batman iloveyou trustno access flower hello secret summer winter spring autumn monday friday january december
michael daniel jessica ashley charlie thomas jordan hunter ranger soccer hockey killer george andrew joshua pepper
ginger cookie cheese banana orange purple silver golden diamond matrix freedom whatever computer internet server
system root user guest test demo example sample changeme default temp temporary none null true false your here
insert token key value my the new old xxx abc pass word secure private public""".split()
RANKS = {word: rank for rank, word in reversed(list(enumerate(WORDS, 1)))}
KEY_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in KEY_ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
_LEET = str.maketrans("013457@$!", "oieastasi")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")
_LONGEST_WORD, _LONGEST_PERIOD = max(map(len, WORDS)), 4


def _brute(character: str) -> float:
    return 1.0 if character.isdigit() else log10(26) if character.isalpha() else log10(33)


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses needed for ``value``, by its cheapest segmentation.

    Dynamic programming over positions.  A repeat or walk is tried as a whole
    run from each place where one starts, so the time is linear in the length.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(_LEET)
    best = [0.0] + [float("inf")] * n
    walk_from, repeat_from = 0, [0] * (_LONGEST_PERIOD + 1)
    ends: dict[int, list[tuple[int, float]]] = {}  # runs and dates by their end: (start, cost or per-repeat cost)
    for i in range(n):
        for m in (_DATE.match(low, i),) if low[i].isdigit() else ():
            if m:
                ends.setdefault(m.end(), []).append((i, log10(365 * 120) if m.end() - i > 4 else log10(120)))
        if i and (low[i - 1], low[i]) not in _NEXT:
            if i - walk_from >= 3:
                ends.setdefault(i, []).append((walk_from, log10(50 * (i - walk_from))))
            walk_from = i
        for period in range(1, _LONGEST_PERIOD + 1):
            if i >= period and low[i] != low[i - period]:
                if i - repeat_from[period] >= max(3, 2 * period):
                    ends.setdefault(i, []).append((repeat_from[period], _repeat(low, repeat_from[period], i, period)))
                repeat_from[period] = i - period + 1
    if n - walk_from >= 3:
        ends.setdefault(n, []).append((walk_from, log10(50 * (n - walk_from))))
    for period in range(1, _LONGEST_PERIOD + 1):
        if n - repeat_from[period] >= max(3, 2 * period):
            ends.setdefault(n, []).append((repeat_from[period], _repeat(low, repeat_from[period], n, period)))
    for end in range(1, n + 1):
        cost = best[end - 1] + _brute(low[end - 1])
        for start in range(max(0, end - _LONGEST_WORD), end - 1):
            rank = RANKS.get(low[start:end]) or 2 * RANKS.get(plain[start:end], 0)
            if rank:
                cased = 0.0 if value[start:end] == low[start:end] else log10(2)
                cost = min(cost, best[start] + log10(rank + 1) + cased)
        for start, run in ends.get(end, ()):
            cost = min(cost, best[start] + run)
        best[end] = cost
    return best[n]


def _repeat(low: str, start: int, end: int, period: int) -> float:
    return sum(map(_brute, low[start:start + period])) + log10(end - start)


def find_secrets(text: str | None, min_cost: float = MIN_COST) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, cost) of every credential, by start, then kind as in ``KINDS``.

    Positions count code points.  Kinds of patterns span their whole match;
    "guess" spans a value after a credential's name that takes at least
    10 ** ``min_cost`` guesses.  An empty or null text has none.
    """
    text = text or ""
    low, found = text.lower(), []
    if any(name in low for name in _NAMES):
        for m in PATTERNS["assign"].finditer(text):
            if len(m[2]) >= 6:
                found.append((m.start(), m.end(), "assign", guess_cost(m[2])))
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".!?)]}")
            cost = guess_cost(value)
            if cost >= min_cost:
                found.append((m.start(1), m.start(1) + len(value), "guess", cost))
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", guess_cost(m[0][4:])) for m in PATTERNS["access"].finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex", guess_cost(m[0])) for m in _LONG_HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def secret_spans(docs: DataFrame, text: str = "text", min_cost: float = MIN_COST) -> DataFrame:
    """Every row's other columns with ``secrets``: array of (start, end, kind, cost), as :func:`find_secrets` orders them."""
    rows = docs.select(*[c for c in docs.columns if c not in (text, "secrets")], text)
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("cost", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind", "cost"), s)) for s in find_secrets(t, min_cost)]
                     for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(kind))],
                                             names=[*batch.schema.names[:-1], "secrets"])

    schema = with_fields(rows.drop(text).schema, "secrets array<struct<start:int,end:int,kind:string,cost:double>>")
    return rows.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts by pattern, a digest of the patterns' spans, and all spans with their costs."""
    found = secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"),
                        F.transform("secrets", lambda s: F.round(s["cost"], 2)).alias("guess_costs"))
