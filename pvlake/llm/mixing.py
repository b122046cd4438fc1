"""Rates at which to repeat or drop documents so that a corpus's domains reach target shares.

A document belongs to every domain to some degree: a classifier that learns from
labelled documents gives its posteriors.  Nonnegative rates are then fitted, as
close to 1 as possible, so that the expected tokens of each domain match the
targets.  A document's rate follows from its posteriors and one pull per domain,
so the fit is a search for a few numbers, by Newton steps of one pass each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import join_measured, read_table, stored, with_fields
from pvlake.llm.words import coded_words, hash_words, text_parts

DOMAINS = ["good", "poor", "toxic"]
#: Shares of tokens to aim at.  The total is what keeps the good domain at its size.
TARGETS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
#: The classifier learns from at most so many labelled documents, picked by a hash of their keys.
SAMPLE = 6_000
FEATURES = 1 << 15
ROUNDS = 60
#: Standard deviations from chance below which a word tells nothing about a domain.
DOUBT = 3.0
#: Misfit that is let be, as a share of a domain's own tokens.
TOLERANCE = 1e-3
#: How far a domain may pull the rate of its documents down or up.  At 2, those that more likely than not belong
#: to an unwanted domain go; a domain that the corpus hardly has repeats its documents ten times at most.
DOWN, UP = 2.0, 9.0


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, offsets, features): how many words each text has, and its distinct words as hashed features.

    Letter case and a final comma or full stop make no difference.
    """
    offsets, codes, vocabulary = coded_words(texts)
    plain = pc.utf8_rtrim(pc.utf8_lower(vocabulary), characters=".,").to_pylist()
    hashed = (hash_words(plain) % np.uint64(FEATURES)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = np.unique(owner * FEATURES + hashed[codes])
    return np.diff(offsets), np.searchsorted(pairs, np.arange(len(texts) + 1) * FEATURES), pairs % FEATURES


def _chances(weights: np.ndarray, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax of the summed weights of each text's features; the last row of ``weights`` is the bias."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for k in range(weights.shape[1]):
            sums[full, k] = np.add.reduceat(np.ascontiguousarray(weights[:, k])[features], offsets[full])
    sums += weights[-1]
    sums = np.exp(sums - sums.max(axis=1, keepdims=True))
    return sums / sums.sum(axis=1, keepdims=True)


def fitted_weights(offsets: np.ndarray, features: np.ndarray, domain: np.ndarray) -> np.ndarray:
    """Multinomial logistic regression with a small ridge, by gradient steps scaled for each weight.

    A feature's steps for a domain shrink with the doubt that it tells the domain
    at all: those whose count there is within ``DOUBT`` standard deviations of
    what chance gives stay at 0, so the many words that tell nothing cannot drown
    the few that do.
    """
    n, kinds = len(domain), len(DOMAINS)
    weights, squares = np.zeros((FEATURES + 1, kinds)), np.full((FEATURES + 1, kinds), 1e-8)
    truth = np.eye(kinds)[domain]
    common = truth.mean(axis=0)
    found = np.column_stack([np.bincount(features, np.repeat(truth[:, k], np.diff(offsets)), FEATURES + 1) for k in range(kinds)])
    texts = found.sum(axis=1, keepdims=True)
    variance = texts * (1 - texts / n) * common * (1 - common)
    trust = np.maximum(0.0, 1 - DOUBT ** 2 * variance / np.maximum((found - texts * common) ** 2, 1e-9))
    trust[variance <= 0] = 0.0
    trust[-1] = 1.0
    for step in range(ROUNDS):
        miss = (_chances(weights, offsets, features) - truth) / n
        slope = np.column_stack([np.bincount(features, np.repeat(miss[:, k], np.diff(offsets)), FEATURES + 1) for k in range(kinds)])
        slope[-1] = miss.sum(axis=0)
        slope += 1e-5 * weights
        squares += slope ** 2
        weights -= 0.3 * trust * slope / np.sqrt(squares)
    return weights


def domain_posteriors(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` without its text, with ``tokens`` (its words) and ``posteriors``, an array in the order of ``DOMAINS``.

    Labels (``key``, quality, toxic) make a document toxic if any says so, else
    poor if any says quality 0, else good.  The labelled documents should be a
    fair sample, as posteriors take over how common each domain is among them.
    Without labelled documents all count as good.
    """
    domain = F.when(F.max("toxic") > 0, 2).when(F.min("quality") < 1, 1).otherwise(0)
    chosen = stored(labels.where(F.col(key).isNotNull()).groupBy(key).agg(domain.alias("domain"))
                    .orderBy(F.xxhash64(key), key).limit(sample))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            _, offsets, features = word_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([features[a:b].astype(np.int32).tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                                             names=["domain", "features"])

    learn = (join_measured(docs.select(key, text), chosen, key).dropDuplicates([key]).select("domain", text)
             .mapInArrow(featured, "domain int, features binary").toPandas())  # ``sample`` rows at most
    weights = None
    if len(learn):
        sets = [np.frombuffer(f, np.int32) for f in learn["features"]]
        weights = fitted_weights(np.concatenate(([0], np.cumsum(list(map(len, sets))))), np.concatenate(sets), learn["domain"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(*[c for c in docs.columns if c not in (text, "tokens", "posteriors")], text)
    at = len(rows.columns) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, at):
            tokens, offsets, features = word_features(batch.column(at))
            chances = np.eye(len(DOMAINS))[np.zeros(len(tokens), int)] if shared.value is None else _chances(shared.value, offsets, features)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * len(DOMAINS)), pa.array(chances.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens), lists],
                                             names=[*batch.schema.names[:-1], "tokens", "posteriors"])

    return rows.mapInArrow(score, with_fields(rows.drop(text).schema, "tokens bigint, posteriors array<double>"))


def _sums(scored: DataFrame, tries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of pulls: tokens by squared rate, each domain's expected tokens, and how these fall with each pull."""
    n = len(DOMAINS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(tries), 1 + n + n * n))
        for batch in batches:
            tokens, chances = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, n)
            for sums, pulls in zip(total, tries):
                rate = np.maximum(0.0, 1 - chances @ pulls)
                sums[0] += tokens @ rate ** 2
                sums[1:1 + n] += (tokens * rate) @ chances
                sums[1 + n:] += ((chances * (tokens * (rate > 0))[:, None]).T @ chances).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "part"])

    found = scored.select("tokens", "posteriors").mapInArrow(add, "place int, part double").groupBy("place").agg(F.sum("part")).collect()
    out = np.zeros(len(tries) * (1 + n + n * n))
    for place, value in found:
        out[place] = value
    out = out.reshape(len(tries), -1)
    return out[:, 0], out[:, 1:1 + n], out[:, 1 + n:].reshape(-1, n, n)


def _newton_step(pulls: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Where the quadratic model is least within the bounds: for some set of pulls at a bound, the others solve it."""
    best, least = pulls, 0.0
    for held in itertools.product((None, -UP, DOWN), repeat=len(pulls)):
        free = np.array([h is None for h in held])
        move = np.array([0.0 if h is None else h for h in held]) - np.where(free, 0.0, pulls)
        if free.any():
            move[free] = np.linalg.lstsq(curve[np.ix_(free, free)], -(slope + curve @ move)[free], rcond=1e-12)[0]
        to = np.clip(pulls + move, -UP, DOWN)
        value = slope @ (to - pulls) + (to - pulls) @ curve @ (to - pulls) / 2
        if value < least:
            best, least = to, value
    return best


def domain_pulls(scored: DataFrame, targets: dict[str, float] = TARGETS) -> np.ndarray:
    """The pull of each domain, with which a document's rate is 1 less its posteriors times the pulls, or 0.

    These rates are the closest to 1, by squares weighted by tokens, that meet the
    targets.  Where a target is out of reach, as posteriors are never quite 0,
    its domain's pull ends at its bound.  How common a domain is makes no
    difference to what becomes of its documents.
    """
    pulls = np.zeros((1, len(DOMAINS)))
    squares, now, curve = (x[0] for x in _sums(scored, pulls))
    pulls = pulls[0]
    if not now[0]:
        return pulls
    own, goal = now, np.array([targets[d] for d in DOMAINS]) * now[0] / targets[DOMAINS[0]]
    cost = squares / 2
    while True:
        misfit = now - goal
        settled = (np.abs(misfit) <= TOLERANCE * own) | ((misfit > 0) & (pulls >= DOWN)) | ((misfit < 0) & (pulls <= -UP))
        if settled.all():
            return pulls
        tries = pulls + np.outer(0.5 ** np.arange(6), _newton_step(pulls, -misfit, curve) - pulls)
        squares, sums, curves = _sums(scored, tries)
        costs = squares / 2 + tries @ goal
        best = int(np.argmin(costs))
        if not costs[best] < cost:
            return pulls  # as close as numbers of this precision get
        pulls, cost, now, curve = tries[best], costs[best], sums[best], curves[best]


def mixing_rates(scored: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``scored``, a stored table with tokens and posteriors, with ``rate``: how often each document should appear, on average."""
    pulled = sum(F.get("posteriors", F.lit(i)) * float(p) for i, p in enumerate(domain_pulls(scored, targets)))
    return scored.withColumn("rate", F.greatest(F.lit(0.0), 1 - pulled))


def with_copies(rated: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rated`` with ``copies``: the rate rounded up or down by a hash of the key, right on average."""
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain posteriors, its rate in the mix, and its number of copies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    scored = stored(domain_posteriors(docs, read_table(spark, data_dir, "labels")))
    return with_copies(mixing_rates(scored)).select(
        "doc_id", "source", "tokens", *[F.get("posteriors", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(DOMAINS)], "rate", "copies")


def mixed(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in their target mix: each row as often as its copies say, with its own columns only.

    A row's copies depend on its key and text.  Only these are scored; the rows
    themselves are then joined with those that do not simply stay.
    """
    names = {"_row": F.xxhash64(key), "_text": F.xxhash64(text), "_text2": F.xxhash64(F.lit(1), text)}
    marks = [c.alias(n) for n, c in names.items()]
    scored = stored(domain_posteriors(docs.select(key, text, *marks), labels, key, text))
    changed = stored(with_copies(mixing_rates(scored), key).where("copies <> 1").select(*names, "copies").distinct())
    rows = join_measured(docs.select(F.struct(*docs.columns).alias("_doc"), *marks), changed, list(names), "left")
    copies = F.coalesce("copies", F.lit(1))
    return rows.where(copies > 0).select("_doc", F.explode(F.sequence(F.lit(1), copies))).select("_doc.*")
