"""Text operators on small made-up rows, against brute force and known answers."""

from __future__ import annotations

import itertools
import random
import re
from math import comb, isclose

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pvlake.llm import (mixing, near_copies, packing, passages, quality, secrets, sharding, surrogates, vector_search, words)

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randrange(2, 8))) for _ in range(3000)]
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "one"), (5, "a b c d e"), (5, "a b c d e"), (6, "x " * 30_000)]
SCHEMA = "doc_id long, text string, key string"


def text(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


def test_permutation_is_complete_at_every_size(spark):
    for n in (1, 2, 3, 7, 100, 1001):
        places = [r.p for r in spark.range(n).select(sharding.permuted(F.col("id"), n).alias("p")).collect()]
        assert sorted(places) == list(range(n))


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(1, 10)] * 50 + [(None, None)] * 3 + [(i, i) for i in range(40)], "a long, b long")
    by_shard = {}
    for r in sharding.feistel_shards(rows, 7).collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, by_shard.values())) == 93
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sharding.feistel_shards(rows.limit(0), 7).count() == 0


def test_binomial_tail_is_exact(spark):
    for n, k, p in [(1, 0, 0.02), (50, 0, 0.02), (400, 3, 0.02), (5000, 70, 0.02)]:
        want = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert isclose(got, want, rel_tol=1e-9)


def test_quality_counts_odd_texts(spark):
    rows = {r.text: r for r in quality.quality_signals(table(spark, [*ODD, (9, "a b c d e f\na b c d e f\n#$ X")])).collect()}
    last = rows["a b c d e f\na b c d e f\n#$ X"]
    assert (last.n_words, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (14, 2, 1, 12)
    assert rows[None].n_words == 0 and rows[None].base_failed
    assert rows["x " * 30_000].n_repeat_words == 30_000


def test_near_copies_match_brute_force(spark):
    base = [text(120) for _ in range(12)]
    rows = list(ODD)
    for i, t in enumerate(base):
        parts = t.split()
        for j in range(4):
            changed = [*parts]
            for _ in range(j):
                changed[RANDOM.randrange(len(parts))] = "new"
            rows.append((100 + 10 * i + j, " ".join(changed)))
    sets = {t: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for _, t in rows if t and (w := t.split())}
    links = dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    docs = table(spark, rows)
    got = sorted((r.doc_id or -1, r.n_links) for r in near_copies.copy_groups(docs).collect())
    assert got == sorted((i or -1, links.get(t, 0)) for i, t in rows)
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns and near_copies.copy_groups(docs.limit(0)).count() == 0


def test_pasted_passages_are_found_and_clean_texts_left_alone(spark):
    shared = [text(55) for _ in range(20)]
    rows = [(2 * i + j, f"{text(60)} {p} {text(60)}") for i, p in enumerate(shared) for j in range(2)]
    clean = [(1000 + i, text(200)) for i in range(40)]
    found = passages.repeated_passages(table(spark, rows + clean)).collect()
    assert len({r.doc_id for r in found}) >= 38 and all(r.doc_id < 1000 for r in found)
    assert {r.removed for r in found} == {True, False}
    passages.repeated_passages(table(spark, ODD)).collect()


# The people, numbers and addresses below are made up for the test.
PEOPLE = "Mr James Smith wrote to a.b@mail.example.com; Smith called +1 (736) 555-2678 twice: +1 (736) 555-2678."


def test_surrogates_keep_format_and_coreference(spark):
    rows = [*ODD, (7, PEOPLE), (8, "Again a.b@mail.example.com")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), b"k").collect()}
    new = out[7].text
    assert not re.search(r"James|Smith|a\.b@|736|2678", new) and out[7].n_entities == 6
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
    assert len(phones) == 2 and len(set(phones)) == 1
    assert re.search(r"\S+@\S+\.com", new)[0].rstrip(";") in out[8].text
    assert out[1].text is None and out[2].text == ""


def test_names_are_found_next_to_any_punctuation(spark):
    # People made up for the test.
    rows = [(i, t) for i, t in enumerate(["“Mr. Smith left", "[Mrs Smith]", "so—Mr Smith", "Dr.\xa0Smith", "‘James Smith’", "«Frau Smith»"])]
    out = surrogates.replace_personal_data(table(spark, rows), b"k").collect()
    assert len(out) == len(rows) and not [r.text for r in out if "Smith" in r.text]


def test_names_never_share_a_surrogate(spark):
    names = spark.createDataFrame([("ip", f"1.2.3.{i}") for i in range(10)], "kind string, name string")
    made = [r.surrogate for r in surrogates.distinct_surrogates(names, b"k").collect()]
    assert len(set(made)) == 10 and not set(made) & {f"1.2.3.{i}" for i in range(10)}


def test_people_and_phones_stay_distinct(spark):
    # People and phone numbers made up for the test.
    given = [a + b for a in ("Al", "Be", "Cor", "Da", "El") for b in ("an", "bert", "co", "din", "fons")]
    rows = [(i, f"Mr {name} Smith") for i, name in enumerate(given)] + [(30 + i, f"+420 {i:04d} 1") for i in range(1500)]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, rows), b"k").collect()}
    assert len(set(out.values())) == len(rows)
    assert len({out[i].split()[2] for i in range(25)}) == 1 and all(out[30 + i].startswith("+420 ") for i in range(1500))


def test_guess_costs_order_made_up_passwords():
    cost = secrets.guess_cost
    assert cost("password") < cost("summer2021") < cost("aB3$kq9!vT") and cost("qwertyuiop") < 4 and cost("a" * 5000) < 8
    kinds = [k for _, _, k, _ in secrets.find_secrets("pwd is xK9$mQ2!vR7p and password=changeme")]
    assert kinds == ["guess", "assign"] and secrets.find_secrets(None) == []


def test_packing_round_trip(spark):
    rows = [*ODD, *[(i, text(RANDOM.randrange(1, 900))) for i in range(20, 60)]]
    pieces = packing.packed(packing.token_pieces(table(spark, rows), packing.vocabulary_file())).toPandas()
    coder = packing.WordTokens(packing.vocabulary_file()).tokenizer
    for i, t in rows[7:]:
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert [x for ids in own.ids for x in ids] == [*coder.encode(t, add_special_tokens=False).ids, 0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= packing.CAPACITY


def test_top_matches_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(90)] + [(20, [0.5] * 8), (91, None), (92, [None] * 8), (93, [float("nan")] * 8)]
    got = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5).collect()
    fine = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows[:91]]
    want = []
    for at, (q, v) in enumerate(fine):
        if q % 20 == 0:
            best = sorted((-int(v @ w), i) for j, (i, w) in enumerate(fine) if j != at)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_mix_meets_its_targets(spark):
    good, bad = text(400).split(), ["awful"] * 3
    docs = [(i, " ".join(RANDOM.sample(good, 60) + (bad if i % 4 == 0 else []))) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int")
    out = mixing.mixed(table(spark, docs), labels)
    kept = [r.doc_id for r in out.collect()]
    assert out.columns == SCHEMA.replace(" string", "").replace(" long", "").split(", ")
    assert sum(i % 4 == 0 for i in kept) <= 5 and len({i for i in kept if i % 4}) >= 290
    assert mixing.mixed(table(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_rare_toxic_documents_go_as_common_ones_do(spark):
    for toxic in (1, 2, 100):
        rows = [(1000, [0.0, 0.0, 1.0])] * toxic + [(1000, [0.0, 1.0, 0.0])] * 60 + [(1000, [1.0, 0.0, 0.0])] * 940
        rates = {tuple(r.posteriors): r.rate for r in mixing.mixing_rates(spark.createDataFrame(rows, "tokens long, posteriors array<double>")).collect()}
        assert rates[0.0, 0.0, 1.0] < 0.01 and isclose(rates[1.0, 0.0, 0.0], 1, abs_tol=0.01)
        assert isclose(60 * rates[0.0, 1.0, 0.0], 940 * 3 / 97, rel_tol=0.01)


def test_words_split_on_ascii_white_space_only():
    offsets, codes, vocabulary = words.split_words(pa.array([" a\x0bb\xa0c ", None, "", "a"]))
    assert offsets.tolist() == [0, 2, 2, 2, 3] and [vocabulary[c] for c in codes] == ["a", "b\xa0c", "a"]


def test_search_leaves_out_unusable_vectors(spark):
    unusable = [(i, None) for i in range(30)] + [(40, [None, 1.0]), (60, [float("inf"), 1.0])]
    schema = "vec_id long, embedding array<double>"
    assert vector_search.top_matches(spark.createDataFrame(unusable, schema)).count() == 0
    rows = spark.createDataFrame([*unusable, (80, [1e6, 0.0]), (81, [1e6, 5.0]), (82, [-1.0, 0.0])], schema)
    assert [tuple(r) for r in vector_search.top_matches(rows).orderBy("rank").collect()] == [(80, 1, 81, 64_000_000 ** 2), (80, 2, 82, -64 * 64_000_000)]


def test_words_with_a_dotted_capital_i_are_tokenised_as_written():
    coder = packing.WordTokens(packing.vocabulary_file())
    texts = ["TARİHİ. İ. ab, TARİHİ", "İ, tarihi."]
    offsets, ids = coder.encode(pa.array(texts))
    want = [[*e.ids, 0] for e in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
