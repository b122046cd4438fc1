"""Hard negatives against brute force, and the exactness of products by residues."""

from __future__ import annotations

import numpy as np
import pytest

from pvlake.llm import hard_negatives as hn


@pytest.mark.parametrize("largest", [0, 3, 1000, 10 ** 6, 2 ** 24])
def test_products_by_residues_are_exact(largest):
    draw = np.random.default_rng(2)
    for width in (1, 3, 64, 700):
        a, b = draw.integers(-largest, largest + 1, (5, width)), draw.integers(-largest, largest + 1, (6, width))
        assert (hn.exact_scores(a, b) == a @ b.T).all()


def test_scores_that_do_not_fit_fail():
    with pytest.raises(OverflowError):
        hn.exact_scores(np.array([[2 ** 40]]), np.array([[2 ** 40]]))


def brute_force(rows, every, positives, negatives):
    usable = [(i, n, label, np.floor(256 * np.array(v, float)).astype(int)) for n, (i, label, v) in enumerate(rows)
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, n, label, v in usable:
        if i % every == 0:
            scored = sorted((-int(v @ w), j, m, other) for j, m, other, w in usable if m != n)
            for p, j, _, _ in [s for s in scored if s[3] == label][:positives]:
                near = [s for s in scored if s[3] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
                out += [(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(near)]
    return sorted(out)


def test_matches_brute_force_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)  # many blocks from few rows
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 4)
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 3)), [float(x) for x in draw.normal(0.3, 0.3, 8)]) for i in range(120)]
    rows += [(200 + i, i % 2, [0.5] * 8) for i in range(40)]  # ties
    rows += [(300, 1, None), (301, None, [1.0] * 8), (None, 1, [1.0] * 8), (310, 1, [None] + [1.0] * 7),
             (320, 0, [float("nan")] * 8), (330, 0, [float("inf")] * 8), (340, 0, [0.0] * 8), (350, 2, [-1.0] * 8)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, row int, score string")
    got = hn.hard_negatives(table, every=10, positives=3, negatives=4).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10, 3, 4)


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (3, 2, [0.5])]
    got = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 1, 3, 65536, 32768)] * 2


@pytest.mark.parametrize("rows", [[], [(0, 1, None)] * 5])
def test_nothing_usable(spark, rows):
    assert hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).count() == 0
