"""Fingerprints and their groups against brute force on made-up texts and bit patterns."""

from __future__ import annotations

import random
import re

import xxhash

from pvlake.llm import fingerprints as fp
from pvlake.llm.components import components


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(patterns):
    """The smallest position that each position reaches over links of two bits or fewer."""
    root = list(range(len(patterns)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(patterns):
        for j in range(i):
            if (a ^ patterns[j]).bit_count() <= 2 and top(i) != top(j):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return [top(i) for i in range(len(patterns))]


def test_texts_match_brute_force(spark):
    # Made-up texts with odd rows: null, empty, white space, Kelvin sign, short, repeated and very long ones.
    pick = random.Random(3)
    texts = [None, "", " \n", "One", "one", "one two", "a b c", "A b  C", "K elvin Ä x", "x " * 50_000]
    texts += [" ".join(pick.choice("abcdefgh") * 3 for _ in range(40)) for _ in range(40)]
    texts += [t + " end" for t in texts[-20:]]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int, component string")
    got = {r.doc_id: r for r in fp.fingerprint_groups(docs).collect()}
    want = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(texts))] == want
    assert [got[i].component_id for i in range(len(texts))] == linked(want)


def test_links_find_all_patterns_within_two_bits(spark):
    pick = random.Random(4)
    patterns = [0, (1 << 64) - 1, 1 << 63, 3 << 62]
    for _ in range(30):
        pattern = pick.getrandbits(64)
        for _ in range(8):  # a chain whose neighbours differ in one to three bits
            patterns.append(pattern)
            for bit in pick.sample(range(64), pick.randint(1, 3)):
                pattern ^= 1 << bit
    patterns = list(dict.fromkeys(patterns))
    signed = [p - (1 << 64) if p >> 63 else p for p in patterns]
    parts = components(fp.close_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long")))
    got = {r.item: r.component for r in parts.collect()}
    want = linked(patterns)
    groups = {}
    for s, w in zip(signed, want):
        groups.setdefault(w, set()).add(got.get(s, s))
    assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)


def test_repeated_null_and_no_keys(spark):
    rows = [(7, "same words here"), (7, "same words here"), (None, "same words here"), (9, "SAME words here"), (None, "quite another text")]
    got = fp.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("7", "7"), ("7", "7"), ("9", "7"), ("None", "7"), ("None", "None")]
    assert fp.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
