"""Rearranged texts against a plain rewrite with regular expressions, and the exact way back."""

from __future__ import annotations

import hashlib
import re

from pvlake.llm.fill_in_middle import fill_in_middle, restore_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: empty, white space only, sentinels, other scripts, a no-break space, repeats and a long one.
TEXTS = [None, "", " ", " \n\t", "one", " one ", "a b c", "a  b\n\nc\t", "keeps <P> as it is", "half <S", "größer   straße 😀 ende ",
         "the same", "the same", "x " * 100_000]
ROWS = [(i, t, "other", 1) for i, t in enumerate(TEXTS * 8)] + [(3, "twice", "a", 2), (3, "twice", "b", 3), (None, "no key", "c", 4)]


def plain_version(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_a_plain_rewrite_and_restores_every_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, output string, form int")
    found = fill_in_middle(docs)
    rows = found.collect()
    want = sorted((str(k), *map(str, plain_version(k, t))) for k, t, *_ in ROWS)
    assert sorted((str(r.doc_id), *map(str, (r.units, r.form, r.prefix_chars, r.middle_chars, r.output))) for r in rows) == want
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in rows)
    back = restore_texts(found, keep=("doc_id",)).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(k), t or "") for k, t, *_ in ROWS)
    assert all(r.text_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in back)


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
