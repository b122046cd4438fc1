"""The language model on small made-up rows: counts against brute force, normalised probabilities, held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa

from pvlake.llm import language_model

SCHEMA = "doc_id long, text string, train boolean"
ODD = [(1, None, True), (2, "", False), (3, " \n\t ", True), (None, "One", True), (5, "a B c", True), (5, "a B c", True), (6, "x " * 30_000, False)]


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""]


def made_up_texts(n: int) -> list[str]:
    """Texts in one of three languages, in which words of two kinds take turns."""
    rng = random.Random(3)
    words = [[[f"{language}{kind}{i}" for i in range(700)] for kind in "nv"] for language in "abc"]
    return [" ".join(rng.choice(language[i % 2]) for i in range(80)) for language in (rng.choice(words) for _ in range(n))]


def test_base_columns_match_brute_force(spark):
    got = language_model.score_texts(spark.createDataFrame(ODD, SCHEMA)).collect()
    counts = Counter(t for _, text, train in ODD if train for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                   round(sum(log10((counts[w] + 1) / (total + types + 1)) for w in tokens(t)), 4)) for i, t, _ in ODD)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parts_of_a_batch_keep_their_words():
    texts = pa.array([f"É{i} Añ {i}" for i in range(900)])
    offsets, codes, keys = language_model._words(texts.slice(700, 100))
    want = language_model.hash_words([w for i in range(700, 800) for w in (f"É{i}", "añ", str(i))])
    assert (keys[codes] == want.view(np.int64)).all() and len(offsets) == 101


def test_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN", 40)
    monkeypatch.setattr(language_model, "FREQUENT", 3000)
    texts = spark.createDataFrame([(t,) for t in made_up_texts(150)], "text string")
    counts = language_model.word_counts(texts).cache()
    words = language_model.grouped(texts, language_model.vocabulary(counts))
    assert words.n_classes > 60 and words.class_counts.sum() == words.tokens
    two, one, total = language_model.score_tables(language_model.trained(language_model.trigrams(texts, words), words), words.n_classes)
    for a, b in [(0, 0), (0, 5), (17, 1), (50, 60)]:
        assert isclose((10.0 ** (two[a] + one[b] + total[a, b])).sum(), 1, rel_tol=1e-3)
    shares = np.bincount(words.classes, (words.counts + 1) / words.class_sums[words.classes], words.n_classes)
    assert np.allclose(shares[2:], 1)


def test_held_out_texts_score_better_than_with_word_pairs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN", 40)
    texts = made_up_texts(900)
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    scored = language_model.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    model = np.mean([r.score / r.n_tokens for r in scored if r.doc_id % 7 == 2])
    single, pairs, first, kinds = Counter(), Counter(), Counter(), Counter()
    for _, text, train in rows:
        if train:
            words = tokens(text)
            single.update(words)
            pairs.update(zip(["", *words], words))
    for (a, _), n in pairs.items():
        first[a] += n
        kinds[a] += 1
    # Absolute discounting, with single words as the fallback.
    chance = lambda a, b: (max(pairs[a, b] - 0.75, 0) + 0.75 * kinds[a] * (single[b] + 1) / (single.total() + len(single) + 1)) / first[a]
    held = [tokens(t) for _, t, train in rows if not train]
    assert model > 0.1 + np.mean([np.mean([log10(chance(a, b)) for a, b in zip(["", *words], words)]) for words in held])


def test_trigrams_come_packed_and_whole(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 4000)
    texts = spark.createDataFrame([(t,) for _, t, _ in ODD] + [(t,) for t in made_up_texts(150)], "text string").repartition(3)
    words = language_model.vocabulary(language_model.word_counts(texts).cache())
    class_of = lambda word: int(words.look_up(language_model.hash_words([word]).view(np.int64))[1][0]) if word else language_model.END
    want = Counter()
    for (text,) in texts.collect():
        row = [language_model.END] * 2 + [class_of(w) for w in tokens(text)]
        want.update(zip(row, row[1:], row[2:]))
    size = words.n_classes
    for column in (texts, language_model.placed(texts, words)):
        rows = language_model.trigrams(column, words).collect()
        assert 1 < len(rows) < len(want) / 100
        got = {}
        for r in rows:
            codes, n = np.frombuffer(r["codes"], np.int64), np.frombuffer(r["counts"], np.int64)
            assert len(codes) == r["size"]
            got.update({(c // size ** 2, c // size % size, c % size): k for c, k in zip(codes.tolist(), n.tolist())})
        assert got == want and sum(r["size"] for r in rows) == len(want)
