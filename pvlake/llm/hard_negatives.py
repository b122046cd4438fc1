"""Hard negatives for contrastive training: other-label rows that score nearly as high as a positive.

Vectors are whole numbers, so scores are exact.  They come from fast float32
matrix products in a residue number system: both matrices are taken modulo a few
small primes, each product stays below 2^24 and so is exact in float32, and the
signed scores follow from their residues.  Rows are kept in packed blocks.  Every
block of all rows meets every block of anchors, twice: first to find the
positives, then the negatives in the window that each positive opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, stored

SCALE = 256
ANCHOR_EVERY, POSITIVES, NEGATIVES = 100, 5, 10
#: A negative scores between 30 % and 90 % of its positive.
WINDOW = (30, 90)
BLOCK_ROWS, ANCHOR_ROWS = 4096, 512
_BLOCK = "rows binary, ids binary, labels binary, weights binary, kind string, size int"
_LEAST = np.iinfo(np.int64).min


# ------------------------------------------------------------------ exact products

def residue_primes(dimensions: int, bound: float) -> list[int]:
    """Primes whose products of ``dimensions`` centred residues stay below 2^24, enough of them for scores up to ``bound``."""
    top = int(2 * (2 ** 24 / max(dimensions, 1)) ** 0.5) - 1
    primes, product = [], 1
    for p in range(top, 2, -1):
        if product > 2 * bound + 1:
            break
        if all(p % q for q in range(2, int(p ** 0.5) + 1)):
            primes.append(p)
            product *= p
    if product <= 2 * bound + 1:
        raise OverflowError("too many dimensions for exact scores")
    return primes


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    return (x + p // 2) % p - p // 2


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two int64 matrices; the shorter rows count as ending in zeros.

    Raises if a score could reach 2^56 in size, which does not fit the windows' arithmetic.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    longest = [float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max())) for x in (a, b)]
    bound = 1.001 * longest[0] * longest[1] + 1
    if bound >= 2 ** 56:
        raise OverflowError("vectors too long for exact 64-bit scores")
    scores, modulus = None, 1
    for p in residue_primes(width, bound):
        product = (_centred(a, p).astype(np.float32) @ _centred(b, p).astype(np.float32).T).astype(np.int64)
        if scores is None:
            scores = _centred(product, p)
        else:  # the next digit in mixed radix: what is missing modulo this prime
            scores += _centred((product - scores) % p * pow(modulus, -1, p), p) * modulus
        modulus *= p
    return scores


def first_in_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Marks the k highest allowed scores of each row, all if fewer; of equal scores the leftmost come first."""
    if scores.shape[1] <= k:
        return allowed
    masked = np.where(allowed, scores, _LEAST)
    kth = np.partition(masked, -k, axis=1)[:, -k, None]
    above = masked > kth
    tied = allowed & (masked == kth)
    return above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))


# ------------------------------------------------------------------ blocks of rows

def whole_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, values): floor(scale * x) of the usable vectors, shorter ones padded with zeros, and which those are.

    Null vectors and vectors with a null or non-finite component are not usable.
    """
    lengths = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.zeros((len(vectors), int(lengths.max(initial=0))))
    starts = np.cumsum(lengths) - lengths
    values[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(starts, lengths)] = flat
    fine = np.flatnonzero(np.isfinite(values).all(axis=1) & np.asarray(vectors.is_valid()))
    values = np.floor(scale * values[fine])
    if values.size and np.abs(values).max() >= 2.0 ** 56:
        raise OverflowError("vectors too long for exact 64-bit scores")
    return fine, values.astype(np.int64)


def _block(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    kind = next(k for k in ("i2", "i4", "i8") if k == "i8" or np.abs(values).max(initial=0) <= np.iinfo(k).max)
    cells = [rows.tobytes(), ids.tobytes(), labels.tobytes(), values.astype(kind).tobytes(), kind, len(ids)]
    return pa.RecordBatch.from_arrays([pa.array([c]) for c in cells[:-1]] + [pa.array(cells[-1:], pa.int32())],
                                      names=["rows", "ids", "labels", "weights", "kind", "size"])


def _opened(cells: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, ids, labels, weights, kind, size = cells
    return (*(np.frombuffer(x, np.int64) for x in (rows, ids, labels)), np.frombuffer(weights, kind).reshape(size, -1).astype(np.int64))


def labelled_blocks(rows: DataFrame, id_column: str, label: str, vector: str, scale: int) -> DataFrame:
    """The usable rows in blocks, each row with a number of its own, ordered by id within a block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, values = whole_vectors(batch.column(3), scale)
                number, ids, labels = (batch.column(i).to_numpy()[at] for i in range(3))
                order = np.lexsort((number, ids))
                for low in range(0, len(order), BLOCK_ROWS):
                    part = order[low:low + BLOCK_ROWS]
                    yield _block(number[part], ids[part], labels[part], values[part])

    usable = rows.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    return usable.select(F.monotonically_increasing_id().alias("number"), F.col(id_column).cast("bigint").alias("id"),
                         F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector")).mapInArrow(pack, _BLOCK)


def _anchor_blocks(blocks: DataFrame, every: int) -> DataFrame:
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            for cells in zip(*(c.to_pylist() for c in batch.columns)):
                rows, ids, labels, values = _opened(cells)
                at = np.flatnonzero(ids % every == 0)
                kept += zip(rows[at], ids[at], labels[at], values[at])
                while len(kept) >= ANCHOR_ROWS:
                    yield _gathered(kept[:ANCHOR_ROWS])
                    kept = kept[ANCHOR_ROWS:]
        if kept:
            yield _gathered(kept)

    return blocks.mapInArrow(pick, _BLOCK)


def _gathered(rows: list[tuple]) -> pa.RecordBatch:
    width = max(len(r[3]) for r in rows)
    values = np.stack([np.pad(r[3], (0, width - len(r[3]))) for r in rows])
    return _block(*(np.array([r[i] for r in rows], np.int64) for i in range(3)), values)


# ------------------------------------------------------------------ blocks against blocks

_FOUND = ["anchor", "anchor_id", "positive", "positive_id", "positive_score", "row", "id", "score"]


def _kept(found: list[np.ndarray], k: int) -> np.ndarray:
    """The first k rows of each (anchor, positive): columns as in ``_FOUND``, higher scores first, ties by id."""
    table = np.concatenate(found)
    table = table[np.lexsort((table[:, 5], table[:, 6], -table[:, 7], table[:, 2], table[:, 0]))]
    start = np.ones(len(table), bool)
    start[1:] = (table[1:, [0, 2]] != table[:-1, [0, 2]]).any(axis=1)
    first = np.flatnonzero(start)
    return table[np.arange(len(table)) - np.repeat(first, np.diff(np.append(first, len(table)))) < k]


def _all_blocks(blocks: DataFrame, anchors: DataFrame, k: int, pick: Callable[..., list[np.ndarray]]) -> DataFrame:
    """What ``pick`` finds in each pair of blocks, the best k per anchor and positive.

    A task keeps its blocks of rows and lets the anchors' blocks pass.  It hands on
    k rows per anchor and positive, however many blocks it saw.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[np.ndarray]] = {}
        for batch in batches:
            for cells in zip(*(c.to_pylist() for c in batch.columns)):
                found = pick(_opened(cells[:6]), _opened(cells[6:12]), *cells[12:])
                name = cells[6]
                best[name] = [_kept([*best.get(name, []), *found], k)]
        for table, in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.ascontiguousarray(table.T)], names=_FOUND)

    asks = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    pairs = blocks.crossJoin(asks).mapInArrow(meet, ", ".join(f"{c} bigint" for c in _FOUND))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, id_column: str = "vec_id", label: str = "label", vector: str = "embedding", every: int = ANCHOR_EVERY,
                   scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows whose id is divisible by ``every``.

    An anchor's positives are the best other rows of its label.  For each, the best
    rows of other labels within the window (in percent of the positive's score)
    are its negatives.  Rows with a null id or label or an unusable vector take no
    part.  Rows that repeat an id are rows of their own: each asks and answers,
    and one can be the other's positive.  An empty table gives an empty result.
    """
    blocks = stored(labelled_blocks(rows, id_column, label, vector, scale))
    anchors = stored(_anchor_blocks(blocks, every))

    def alike(block, ask) -> list[np.ndarray]:
        numbers, ids, labels, values = block
        a_numbers, a_ids, a_labels, a_values = ask
        scores = exact_scores(a_values, values)
        allowed = (a_labels[:, None] == labels) & (a_numbers[:, None] != numbers)
        a, b = np.nonzero(first_in_rows(scores, allowed, positives))
        none = np.zeros(len(a), np.int64)
        return [np.column_stack((a_numbers[a], a_ids[a], none, none, none, numbers[b], ids[b], scores[a, b]))]

    near = stored(_all_blocks(blocks, anchors, positives, alike).select("anchor", "row", "id", "score"))

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in batch.column(0).to_pylist():
                numbers = np.frombuffer(cells, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([cells] * len(numbers), pa.binary()), pa.array(numbers)], names=["rows", "anchor"])

    # Each block of anchors with its positives, a few for each anchor.
    places = anchors.select("rows").mapInArrow(owned, "rows binary, anchor bigint")
    wanted = places.join(near, "anchor").groupBy("rows").agg(
        F.collect_list(F.struct("anchor", "row", "id", "score")).alias("wanted"))
    asks = stored(anchors.join(wanted, "rows"))
    low, high = window

    def unlike(block, ask, wanted) -> list[np.ndarray]:
        numbers, ids, labels, values = block
        a_numbers, a_ids, a_labels, a_values = ask
        scores = exact_scores(a_values, values)
        asked = np.array([tuple(w.values()) for w in wanted], np.int64)
        asked = asked[np.lexsort((asked[:, 1], asked[:, 0]))]
        order = np.argsort(a_numbers)
        at = order[np.searchsorted(a_numbers[order], asked[:, 0])]
        out = []
        for start in range(0, len(at), ANCHOR_ROWS):
            part, p = at[start:start + ANCHOR_ROWS], asked[start:start + ANCHOR_ROWS]
            goal = p[:, 3, None]
            floor, ceiling = -(-goal * low // 100), goal * high // 100  # whole numbers, so nothing is rounded away
            own = scores[part]
            allowed = (a_labels[part, None] != labels) & (own >= floor) & (own <= ceiling)
            a, b = np.nonzero(first_in_rows(own, allowed, negatives))
            out.append(np.column_stack((a_numbers[part[a]], a_ids[part[a]], p[a][:, 1:], numbers[b], ids[b], own[a, b])))
        return out

    return _all_blocks(blocks, asks, negatives, unlike).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh counts under the next label, as if mislabelled."""
    rows = read_table(spark, data_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", shifted.alias("label"), "embedding"))
