"""Pairs of items whose sets of shingles are alike, found by MinHash prefixes and verified exactly.

An item's signature is a number of trees, each a short row of MinHash values.
Two items meet if they share a prefix of some tree's row.  Pairs that meet are
screened by their whole signatures, then compared by their true sets.  All pairs
stay inside numpy: what leaves a task is one row per item, its number of links
and the smallest item that it hangs together with.  Large groups are cut into
blocks, and each pair of blocks is work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.components import components
from pvlake.llm.storage import stored
from pvlake.llm.words import mix64

THRESHOLD = 0.8
BLOCK_ITEMS = 512


def minhashes(offsets: np.ndarray, shingles: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """(items, trees, depth) MinHash values of 32 bits; an item without shingles gets the largest value everywhere."""
    out = np.full((len(offsets) - 1, trees * depth), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        keys = mix64(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
        for j, key in enumerate(keys):
            out[full, j] = np.minimum.reduceat(shingles * key, offsets[full]) >> np.uint64(32)
    return out.reshape(-1, trees, depth)


def meeting_chance(similarity, trees: int, depth: int):
    """The chance that two items of this Jaccard similarity share a prefix of this depth in some tree."""
    return 1 - (1 - similarity ** depth) ** trees


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, from sorted batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if rest and first != last:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if rest:
        yield pa.Table.from_batches(rest)


def _first_meetings(signatures: np.ndarray, blocks: np.ndarray, tree: int, depth: int, low: int, high: int,
                    screen: float) -> tuple[np.ndarray, np.ndarray]:
    """(met, alike): pairs that meet in this tree and in none before it, and their estimated similarity.

    Of a cell of two blocks only the pairs across them count, so that each pair
    is judged in one place.
    """
    n, trees = len(signatures), signatures.shape[1]
    met = np.triu(np.ones((n, n), bool), 1)
    if low != high:
        met &= blocks[:, None] != blocks[None, :]
    for t in range(tree):
        same = np.ones((n, n), bool)
        for d in range(depth):
            same &= signatures[:, None, t, d] == signatures[None, :, t, d]
        met &= ~same
    flat = signatures.reshape(n, -1)
    alike = np.zeros((n, n), np.float32)
    for j in range(flat.shape[1]):
        alike += flat[:, None, j] == flat[None, :, j]
    alike /= trees * signatures.shape[2]
    return met & (alike >= screen), alike


def _overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(common, sizes): how many elements each two sets share, by products of incidence matrices."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], common], [common, sizes[1]]], np.float64), sizes
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    _, codes = np.unique(codes[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)))
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    width = 4096
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], codes[a:b] - start] = 1
        common += part @ part.T
    return common, sizes


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    root = list(range(n))
    for a, b in pairs.tolist():
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        root[max(a, b)] = min(a, b)
    for i in range(n):
        root[i] = root[root[i]]
    return np.array(root)


def similar_items(signed: DataFrame, trees: int, depths: list[int], shingles: Callable[[DataFrame], DataFrame],
                  recall: float = 0.995, threshold: float = THRESHOLD) -> DataFrame:
    """(item, links, component) of all items with a partner of Jaccard similarity ``threshold`` or more.

    ``signed`` is a stored table of distinct items (``item`` bigint, ``signature``
    binary of trees x max(depths) values).  ``shingles`` gives (item, shingles
    binary) for a table of items.  ``links`` counts an item's partners; a
    component is named by its smallest item.

    Prefixes start at the first depth and are shortened step by step until the
    pairs found are at least ``recall`` of those there must be: each pair found
    stands for 1 / (its chance of meeting) pairs.
    """
    deepest = max(depths)
    for depth in depths:
        cells = stored(_screened_cells(signed, trees, deepest, depth, threshold))
        found, expected = cells.agg(F.sum("found"), F.sum("expected")).first()
        if not expected or found >= recall * expected:
            break
    wanted = stored(cells.select("item").distinct())
    sets = stored(shingles(wanted))
    joined = (cells.select("bucket", "low", "high", "tree", "item", "part").join(sets, "item").join(signed, "item")
              .select("bucket", "low", "high", "tree", "part", "item", "signature", "shingles"))
    screen = _screen(threshold, trees * deepest)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, links, roots = [], [], []
        for group in _groups(batches, 3):
            low, high, tree = (group.column(i)[0].as_py() for i in (1, 2, 3))
            ids = group.column(5).to_numpy()
            signatures = np.stack([np.frombuffer(s, np.uint32) for s in group.column(6).to_pylist()]).reshape(len(ids), trees, deepest)
            met, _ = _first_meetings(signatures, group.column(4).to_numpy(), tree, depth, low, high, screen)
            common, sizes = _overlaps([np.frombuffer(s, np.uint64) for s in group.column(7).to_pylist()])
            union = sizes[:, None] + sizes[None, :] - common
            linked = met & (common >= threshold * union - 1e-9)
            degree = linked.sum(axis=0) + linked.sum(axis=1)
            some = np.flatnonzero(degree)
            if len(some):
                order = np.argsort(ids)
                place = np.argsort(order)
                root = order[_roots(len(ids), place[np.argwhere(linked)])[place]]
                items.append(ids[some])
                links.append(degree[some])
                roots.append(ids[root[some]])
        if items:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (items, links, roots)],
                                             names=["item", "links", "root"])

    linked = stored(joined.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "item")
                    .mapInArrow(verify, "item bigint, links bigint, root bigint"))
    parts = components(linked.select(F.col("item").alias("a"), F.col("root").alias("b")))
    return linked.groupBy("item").agg(F.sum("links").alias("links")).join(parts, "item")


def _screen(threshold: float, values: int) -> float:
    """Estimated similarities below this are left out: four standard deviations under the threshold."""
    return threshold - 4 * (threshold * (1 - threshold) / values) ** 0.5


def _screened_cells(signed: DataFrame, trees: int, deepest: int, depth: int, threshold: float) -> DataFrame:
    """Items that meet a likely partner, in the cells where they meet: (bucket, low, high, tree, part, item, found, expected)."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = mix64(np.arange(7, 7 + depth, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            n = batch.num_rows
            if n:
                signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, trees, deepest)
                sums = (signatures[:, :, :depth].astype(np.uint64) * keys).sum(axis=2, dtype=np.uint64)
                buckets = mix64(sums + np.arange(trees, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets.ravel().view(np.int64)), pa.array(np.tile(np.arange(trees, dtype=np.int32), n)),
                     pa.array(np.repeat(batch.column(0).to_numpy(), trees))], names=["bucket", "tree", "item"])

    rows = signed.select("item", "signature").mapInArrow(prefixes, "bucket bigint, tree int, item bigint")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ITEMS).cast("int")
    members = (rows.join(sizes, "bucket").withColumn("blocks", blocks)
               .withColumn("part", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "tree", "part", "item"))
    screen = _screen(threshold, trees * deepest)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            if group.num_rows < 2:
                continue
            low, high, tree = (group.column(i)[0].as_py() for i in (1, 2, 3))
            signatures = np.stack([np.frombuffer(s, np.uint32) for s in group.column(6).to_pylist()]).reshape(group.num_rows, trees, deepest)
            met, alike = _first_meetings(signatures, group.column(4).to_numpy(), tree, depth, low, high, screen)
            some = np.flatnonzero(met.any(axis=0) | met.any(axis=1))
            if len(some):
                near = alike[met & (alike >= threshold)].astype(np.float64)
                sums = np.zeros((2, len(some)))
                sums[:, 0] = len(near), (1 / meeting_chance(near, trees, depth)).sum()
                kept = group.select(range(6)).take(pa.array(some)).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], names=[*kept.schema.names, "found", "expected"])

    return (members.join(signed.select("item", "signature"), "item")
            .select("bucket", "low", "high", "tree", "part", "item", "signature")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "item")
            .mapInArrow(meet, "bucket bigint, low int, high int, tree int, part int, item bigint, found double, expected double"))
