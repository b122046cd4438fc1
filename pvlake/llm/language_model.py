"""Scores of whole texts by a log-bilinear language model trained on the corpus.

The model predicts the class of each word from the two before it, then the word
by its share of the class.  The likeliest words have classes of their own; the
others are grouped with words that stand between similar neighbours, in more
groups the larger the vocabulary.  Every token of every text so has a normalised
probability.  Training is noise-contrastive: tasks pass over all of the corpus's
trigrams, weighted by their counts, and the parameters they reach are averaged.

Because the model is bilinear, its scores are sums of two entries of small
tables, and one product of matrices normalises all pairs of context words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, stored
from pvlake.llm.words import hash_words, mix64, split_words, text_parts

SIZE = 24
#: So many of the likeliest words have a class of their own.
OWN = 1022
END, OTHER = 0, 1
#: Classes and counts of so many words travel with every task; rarer words share a class, and their counts are joined.
FREQUENT = 1 << 18
#: Dimensions in which the neighbours of words are compared, on either side.
PROFILE = 6
EPOCHS, BATCH, NOISE, RATE = 2, 2048, 64, 0.1
#: A task with few trigrams passes over them again until it made so many steps.
LEAST_STEPS = 300
TRIGRAMS_PER_TASK = 1_000_000
#: Trigrams are counted in buckets that hold those of so many tokens; a training task takes several.
BUCKET_TOKENS = TRIGRAMS_PER_TASK // 2
_END_KEY = int(hash_words([""]).view(np.int64)[0])  # no word is empty


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, codes, keys): the texts' words with A-Z in lower case; keys are hashes of the distinct ones."""
    offsets, codes, vocabulary = split_words(pc.ascii_lower(texts))
    return offsets, codes, hash_words(vocabulary).view(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, n) over all tokens of a one-column table of texts; each text ends with an end token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, keys = _words(batch.column(0))
            n = np.bincount(codes, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, _END_KEY)), pa.array(np.append(n, batch.num_rows))], names=["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class Vocabulary:
    """The frequent words in order of key, with counts and classes, and the corpus's totals."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int
    ends: int

    @property
    def n_classes(self) -> int:
        return int(self.classes.max(initial=OTHER)) + 1

    @property
    def class_counts(self) -> np.ndarray:
        """Tokens of each class."""
        n = np.bincount(self.classes, self.counts, self.n_classes)
        n[END] = self.ends
        n[OTHER] += self.tokens - n.sum()
        return n

    @property
    def class_sums(self) -> np.ndarray:
        """The sum of count plus one over each class's words; all unknown words together count as one rare word."""
        sizes = np.bincount(self.classes, minlength=self.n_classes)
        sizes[END] = 1
        sizes[OTHER] += self.types - (self.ends > 0) - len(self.keys) + 1
        return self.class_counts + sizes

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, classes) of words; a place of -1 says that the word is not among the frequent ones."""
        if not len(self.keys):
            return np.full(len(keys), -1), np.full(len(keys), OTHER)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, at, -1), np.where(known, self.classes[at], OTHER)

    def classes_at(self, places: np.ndarray) -> np.ndarray:
        return np.append(self.classes, OTHER)[places]


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words of a stored table (key, n); the likeliest have classes of their own, the others none yet."""
    is_end = F.col("key") == _END_KEY
    tokens, types, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(is_end, F.col("n"))), F.lit(0))).first()
    # The lowest count from which on there are at most FREQUENT words, on a logarithmic scale of few steps.
    words, step = counts.where(~is_end), F.floor(16 * F.log2("n"))
    sizes = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
    fits = sizes["step"][sizes["count"].cumsum() <= FREQUENT]
    top = words.where(step >= int(fits.min())) if len(fits) else words.limit(0)
    top = top.toPandas().sort_values(["n", "key"], ascending=[False, True])
    classes = np.full(len(top), OTHER)
    classes[:OWN] = np.arange(2, len(classes[:OWN]) + 2)
    order = np.argsort(top["key"].to_numpy())
    return Vocabulary(top["key"].to_numpy()[order], top["n"].to_numpy()[order], classes[order], tokens, types, ends)


def placed(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """Each text of a one-column table as its words' places in ``words``, in four bytes each; later passes need not split it again."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 0):
            offsets, places = _places(batch.column(0), shared.value)
            rows = [places[low:high].tobytes() for low, high in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["places"])

    return texts.mapInArrow(place, "places binary")


def _places(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, places) of the words of texts, which may have gone through :func:`placed`; -1 stands for a word that is not frequent."""
    if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type):
        rows = texts.to_pylist()
        return np.cumsum([0, *map(len, rows)]) // 4, np.frombuffer(b"".join(rows), np.int32)
    offsets, codes, keys = _words(texts)
    return offsets, words.look_up(keys)[0].astype(np.int32)[codes]


def neighbour_vectors(texts: DataFrame, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(left, right): vectors of the classes as the word before and after, from how often each follows each."""
    shared, size = texts.sparkSession.sparkContext.broadcast(words), words.n_classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in text_parts(batches, 0):
            offsets, places = _places(batch.column(0), shared.value)
            _, _, one, tokens = _contexts(offsets, shared.value.classes_at(places))
            total += np.bincount(one * size + tokens, minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["code", "n"])

    pairs = texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    n = np.zeros(size * size, np.float32)
    n[pairs["code"]] = pairs["n"]
    n = n.reshape(size, size)
    expected = np.outer(n.sum(axis=1), n.sum(axis=0)) / max(n.sum(), 1)
    ties = np.log((n + 1) / (expected + 1)).astype(np.float32)
    # The strongest directions, by repeated products: a whole decomposition takes far more memory.
    right = np.random.default_rng(0).normal(size=(size, PROFILE)).astype(np.float32)
    for _ in range(20):
        left = np.linalg.qr(ties @ right)[0]
        right = np.linalg.qr(ties.T @ left)[0]
    turn, weights, back = np.linalg.svd(left.T @ ties @ right)
    return left @ turn * np.sqrt(weights), right @ back.T * np.sqrt(weights)


def grouped(texts: DataFrame, words: Vocabulary) -> Vocabulary:
    """``words`` with classes for those that had none: about the square root of their number, by their neighbours."""
    rest = np.flatnonzero(words.classes == OTHER)
    if not len(rest):
        return words
    shared = texts.sparkSession.sparkContext.broadcast((words, *neighbour_vectors(texts, words)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, left, right = shared.value
        sums = np.zeros((2 * PROFILE, len(words.keys)), np.float32)
        for batch in text_parts(batches, 0):
            offsets, place = _places(batch.column(0), words)
            ends, _, one, tokens = _contexts(offsets, words.classes_at(place))
            inner = np.ones(len(tokens), bool)
            inner[ends] = False
            at = np.flatnonzero(inner)
            unplaced = (place >= 0) & (tokens[at] == OTHER)
            at, place = at[unplaced], place[unplaced]
            for vectors, near, low in ((left, one[at], 0), (right, tokens[at + 1], PROFILE)):
                for k in range(PROFILE):
                    sums[low + k] += np.bincount(place, vectors[near, k], len(words.keys))
        found = np.flatnonzero(sums.any(axis=0))
        for low in range(0, len(found), 20_000):
            part = found[low:low + 20_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, sums[:, part])], names=["place", *names])

    names = [f"v{k}" for k in range(2 * PROFILE)]
    found = (texts.mapInArrow(add, "place bigint, " + ", ".join(f"{c} float" for c in names))
             .groupBy("place").agg(*[F.sum(c).cast("float").alias(c) for c in names]).toPandas().sort_values("place"))
    profiles = np.zeros((len(words.keys), 2 * PROFILE), np.float32)
    profiles[found["place"]] = found[names]
    del found
    shared.destroy()
    pa.default_memory_pool().release_unused()
    classes = words.classes.copy()
    classes[rest] = words.n_classes + split_groups(profiles[rest] / words.counts[rest, None].astype(np.float32), words.counts[rest].astype(np.float32), round(np.log2(len(rest)) / 2))
    return replace(words, classes=classes)


def split_groups(points: np.ndarray, weights: np.ndarray, levels: int) -> np.ndarray:
    """Numbers of up to 2 ** ``levels`` groups: each is halved by weight along the direction in which it spreads most."""
    groups = [np.arange(len(points))]
    for _ in range(levels):
        halves = []
        for members in groups:
            own, weight = points[members], weights[members]
            centred = own - weight @ own / weight.sum()
            spread = centred @ np.linalg.eigh((centred * weight[:, None]).T @ centred)[1][:, -1]
            order = np.argsort(spread, kind="stable")
            half = np.searchsorted(np.cumsum(weight[order], dtype=np.float64), weight.sum(dtype=np.float64) / 2, side="right")
            halves += [part for part in (members[order[:half]], members[order[half:]]) if len(part)]
        groups = halves
    numbers = np.empty(len(points), np.int64)
    for number, members in enumerate(groups):
        numbers[members] = number
    return numbers


def _contexts(offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ends, before2, before1, classes) of all tokens, the end of each text included; texts begin after an end."""
    n = len(offsets) - 1
    ends = offsets[1:] + np.arange(n)
    tokens = np.full(len(words) + n, END, np.int64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words
    one = np.concatenate(([END], tokens[:-1]))[:len(tokens)]
    two = np.concatenate(([END], one[:-1]))[:len(tokens)]
    starts = (ends + 1)[:-1]
    two[starts] = END
    two[starts[starts + 1 < len(two)] + 1] = END
    return ends, two, one, tokens


def trigrams(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """(bucket, size, codes, counts): all trigrams of classes over all texts with their counts, many to a row as packed integers.

    Most trigrams are rare, so a row for each would cost more than the counting.
    """
    shared, size = texts.sparkSession.sparkContext.broadcast(words), words.n_classes
    buckets = -(-words.tokens // BUCKET_TOKENS) or 1
    schema = "bucket bigint, size bigint, codes binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 0):
            offsets, places = _places(batch.column(0), shared.value)
            _, two, one, tokens = _contexts(offsets, shared.value.classes_at(places))
            found, n = np.unique((two * size + one) * size + tokens, return_counts=True)
            bucket = (mix64(found.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, n, bucket = found[order], n[order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(starts[1:], len(bucket))
            packed = [pa.array([values[low:high].tobytes() for low, high in zip(starts, ends)], pa.binary()) for values in (found, n)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(ends - starts), *packed], names=["bucket", "size", "codes", "counts"])

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        codes, n = _unpacked_counts(frame)
        order = np.argsort(codes, kind="stable")
        codes, n = codes[order], n[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        return pd.DataFrame({"bucket": [key[0]], "size": [len(starts)], "codes": [codes[starts].tobytes()], "counts": [np.add.reduceat(n, starts).tobytes()]})

    return texts.mapInArrow(count, schema).groupBy("bucket").applyInPandas(add, schema)


def _unpacked_counts(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(frame[name]), np.int64) for name in ("codes", "counts"))


def _shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {"before": (classes, SIZE), "after": (classes, SIZE), "places": (2, SIZE), "bias": (classes,)}


def _unpacked(flat: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _shapes(classes).items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape).copy()
        at += size
    return out


def improve(flat: np.ndarray, codes: np.ndarray, counts: np.ndarray, noise: np.ndarray, rate: float, seed: int) -> np.ndarray:
    """Noise-contrastive steps with AdaGrad over all trigrams in random order, each weighing as much as its count.

    A very frequent trigram is spread over several steps.  The examples of a
    step are told from the same NOISE drawn words, so that their scores are one
    product of matrices.
    """
    classes, rng = len(noise), np.random.default_rng(seed)
    p = {name: values.astype(np.float32) for name, values in _unpacked(flat, classes).items()}
    squares = {name: np.full(values.shape, 1e-8, np.float32) for name, values in p.items()}
    columns, offset = np.arange(SIZE), np.log(NOISE * noise).astype(np.float32)
    times = np.ceil(counts / (4 * counts.mean())).astype(np.int64)
    examples, weights = np.repeat(codes, times), np.repeat(counts / times / counts.mean(), times).astype(np.float32)
    per_pass = -(-len(examples) // BATCH)
    passes = -(-LEAST_STEPS // per_pass)

    def scattered(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount((rows[:, None] * SIZE + columns).ravel(), values.ravel(), classes * SIZE).reshape(classes, SIZE)

    for step in range(passes * per_pass):
        if step % per_pass == 0:
            order = rng.permutation(len(examples))
        chosen = order[step % per_pass * BATCH:][:BATCH]
        code, weight = examples[chosen], weights[chosen]
        two, one, word = code // classes ** 2, code // classes % classes, code % classes
        drawn = rng.choice(classes, NOISE, p=noise)
        a, b = p["before"].take(two, 0), p["before"].take(one, 0)
        context = a * p["places"][0] + b * p["places"][1]
        after, other = p["after"].take(word, 0), p["after"].take(drawn, 0)
        up = weight / (1 + np.exp(np.einsum("ij,ij->i", context, after) + p["bias"][word] - offset[word]))
        down = context @ -other.T
        down -= p["bias"][drawn] - offset[drawn]
        np.exp(down, out=down)
        down += 1
        np.divide(-weight[:, None], down, out=down)
        pull = up[:, None] * after + down @ other
        slopes = {
            "before": scattered(np.concatenate((two, one)), np.concatenate((pull * p["places"][0], pull * p["places"][1]))),
            "after": scattered(np.concatenate((word, drawn)), np.concatenate((up[:, None] * context, down.T @ context))),
            "places": np.stack(((pull * a).sum(axis=0), (pull * b).sum(axis=0))),
            "bias": np.bincount(np.concatenate((word, drawn)), np.concatenate((up, down.sum(axis=0))), classes),
        }
        for name, slope in slopes.items():
            slope = (slope / len(chosen)).astype(np.float32)
            squares[name] += slope ** 2
            p[name] += rate * (1 - step / (passes * per_pass)) * slope / np.sqrt(squares[name])
    return np.concatenate([p[name].ravel() for name in p]).astype(np.float64)


def trained(counts: DataFrame, words: Vocabulary, seed: int = 0) -> np.ndarray:
    """Parameters learnt from a stored table of trigrams, every task working on its share in each epoch."""
    rng = np.random.default_rng(seed)
    noise = (words.class_counts + 1) / (words.class_counts + 1).sum()
    flat = np.concatenate([np.log(noise) if name == "bias" else np.ones(np.prod(shape)) if name == "places" else rng.normal(0, 0.1, np.prod(shape))
                           for name, shape in _shapes(len(noise)).items()])
    tasks = -(-(counts.agg(F.sum("size")).first()[0] or 0) // TRIGRAMS_PER_TASK) or 1
    shares = counts.withColumn("share", F.col("bucket") % tasks)
    for epoch in range(EPOCHS):
        start = flat

        def learn(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            codes, n = _unpacked_counts(frame.sort_values("bucket"))
            new = improve(start, codes, n, noise, RATE / 3 ** epoch, seed + epoch * 1_000_003 + int(key[0]))
            return pd.DataFrame({"weight": [float(n.sum())], "flat": [new]})

        learnt = shares.groupBy("share").applyInPandas(learn, "weight double, flat array<double>")
        mean = (learnt.select("weight", F.posexplode("flat")).groupBy("pos")
                .agg((F.sum(F.col("weight") * F.col("col")) / F.sum("weight")).alias("value")).toPandas())
        if len(mean):
            flat = mean.sort_values("pos")["value"].to_numpy()
    return flat


def score_tables(flat: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """(two, one) of which ``two[a, c] + one[b, c]`` plus the normaliser is the log10 probability of class c after a, b.

    The third table is the normaliser of each context (a, b): one product of matrices.
    """
    p = _unpacked(flat.astype(np.float32), classes)
    two = (p["before"] * p["places"][0]) @ p["after"].T
    one = (p["before"] * p["places"][1]) @ p["after"].T + p["bias"]
    high_two, high_one = two.max(axis=1, keepdims=True), one.max(axis=1, keepdims=True)
    total = np.log(np.exp(two - high_two) @ np.exp(one - high_one).T) + high_two + high_one.T
    return tuple((t / np.log(10)).astype(np.float32) for t in (two, one, -total))


def score_texts(docs: DataFrame, train: str = "train", text: str = "text") -> DataFrame:
    """``docs`` without its text, with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``train`` is true.  ``base_score`` is that
    of smoothed word counts alone.  A null text counts as empty: its only token is
    the end.
    """
    training = docs.where(train).select(text)
    counts = stored(word_counts(training))
    words = vocabulary(counts)
    places = stored(placed(training, words))
    words = grouped(places, words)
    shared = docs.sparkSession.sparkContext.broadcast((words, trained(stored(trigrams(places, words)), words)))
    ends = words.ends
    # A word has this share of its class, times its count plus one.
    spread = np.log10(words.class_sums)
    smooth = np.log10(words.tokens + words.types + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        # Each task makes the tables anew: they are a hundred times the size of the parameters.
        two_table, one_table, normaliser = score_tables(flat, words.n_classes)
        for batch in text_parts(batches, 1):
            offsets, codes, keys = _words(batch.column(1))
            places, classes = words.look_up(keys)
            n = np.where(places >= 0, words.counts[places], -1) if len(words.counts) else places
            last, two, one, tokens = _contexts(offsets, classes[codes])
            chance = (two_table[two, tokens].astype(np.float64) + one_table[one, tokens] + normaliser[two, one])
            starts = np.concatenate(([0], last[:-1] + 1))
            model = np.add.reduceat(chance, starts)
            per_word = np.where(n >= 0, np.log10(np.maximum(n, 0) + 1.0), 0.0)
            sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values[codes])))[offsets])
            rare = (n < 0)[codes]
            rare_ends = np.concatenate(([0], np.cumsum(rare)))[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets) + 1), pa.array(sums((n > 0).astype(np.int64)) + (ends > 0)),
                 pa.array(sums(per_word) + np.log10(ends + 1.0)), pa.array(model + sums(per_word - spread[classes])),
                 pa.ListArray.from_arrays(pa.array(rare_ends.astype(np.int32)), pa.array(keys[codes[rare]]))],
                names=["row", "n_tokens", "n_known", "known_sum", "score", "rare"])

    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    others = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema.fields)
    schema = f"row struct<{kinds.replace('` ', '`:')}>, n_tokens bigint, n_known bigint, known_sum double, score double, rare array<bigint>"
    scored = stored(rows.select(F.struct(*others).alias("row"), text).mapInArrow(score, schema).withColumn("_id", F.monotonically_increasing_id()))
    # Words beyond the frequent ones are rare, so no key of this join is hot.
    rare = (scored.select("_id", F.explode("rare").alias("key")).join(counts, "key")
            .groupBy("_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found")))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.join(rare, "_id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("known_sum") + more - F.col("n_tokens") * float(smooth)).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score by a model that a seventh of the documents, told by their ids, is held out from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("train"), "text")
    return score_texts(docs).drop("train")
