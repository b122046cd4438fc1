"""Passages that repeat across documents, found by matching paragraphs.

Every line of some length is a paragraph, and near copies of it count.  Texts are
also cut into short paragraphs at points that the words themselves decide, so
that a passage pasted into the middle of another line still yields whole
paragraphs that are the same wherever it stands.  Paragraphs that are copies form
a component; its first occurrence stays and the others are to be removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.similarity import meeting_chance, minhashes, similar_items
from pvlake.llm.storage import join_measured, read_table, stored
from pvlake.llm.words import hash_words, mix64, shingle_sets, split_words, window_hashes

MIN_WORDS = 20
RADIUS = 5
RECALL = 0.995


def tuned_bands(threshold: float = 0.8, recall: float = RECALL, values: int = 32) -> tuple[int, int]:
    """(bands, rows): the longest rows for which at most ``values`` MinHash values still reach ``recall`` at the threshold."""
    for rows in range(values, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= values:
            assert meeting_chance(threshold, bands, rows) >= recall
            return bands, rows
    raise ValueError("too few values for this recall")


BANDS, ROWS = tuned_bands()


def cut_points(offsets: np.ndarray, hashes: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Where short paragraphs begin: at each text's start and at each word whose hash is the least within ``radius``.

    A point depends on ``radius`` words to either side only, so equal passages
    are cut alike, but for their ends.
    """
    n = len(hashes)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    least = np.ones(n, bool)
    for k in range(1, radius + 1):
        same = owner[k:] == owner[:-k]
        least[:-k] &= ~same | (hashes[:-k] < hashes[k:])
        least[k:] &= ~same | (hashes[k:] <= hashes[:-k])
    least[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(least)


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(row, key, start, stop, part, signature): both kinds of paragraphs by their word positions.

    ``part`` is a hash of the paragraph; ``signature`` is set for whole lines.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 4000):
                batch = whole.slice(low, 4000)
                lines = pc.split_pattern(pc.fill_null(batch.column(2).cast(pa.large_string()), ""), "\n")
                per_text = np.asarray(lines.offsets).astype(np.int64)
                flat = lines.flatten()
                ends, codes, vocabulary = split_words(flat)
                hashes = hash_words(vocabulary)[codes]
                text_ends = ends[per_text - per_text[0]]
                # short paragraphs
                starts = cut_points(text_ends, hashes)
                owner = np.searchsorted(text_ends, starts, side="right") - 1
                stops = np.append(starts[1:], len(hashes))
                place = np.arange(len(hashes)) - np.repeat(starts, stops - starts)
                parts = np.add.reduceat(mix64(hashes + place.astype(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
                yield _batch(batch, owner, starts - text_ends[owner], stops - text_ends[owner], parts.view(np.int64), None)
                # long lines
                long = np.flatnonzero(np.diff(ends) >= MIN_WORDS)
                owner = np.searchsorted(per_text - per_text[0], long, side="right") - 1
                texts = flat.take(pa.array(long)).to_pylist()
                parts = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in texts), np.uint64, len(texts)).view(np.int64)
                spans, shingles = window_hashes(ends, hashes)
                signatures = [v.tobytes() for v in minhashes(spans, shingles, BANDS, ROWS)[long]]
                yield _batch(batch, owner, ends[long] - text_ends[owner], ends[long + 1] - text_ends[owner], parts, signatures)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text).mapInArrow(
        cut, f"row bigint, key {kind}, start int, stop int, part bigint, signature binary")


def _batch(source: pa.RecordBatch, owner, start, stop, part, signatures) -> pa.RecordBatch:
    rows = pa.array(owner)
    return pa.RecordBatch.from_arrays(
        [source.column(0).take(rows), source.column(1).take(rows), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
         pa.array(part), pa.array(signatures, pa.binary()) if signatures is not None else pa.nulls(len(part), pa.binary())],
        names=["row", "key", "start", "stop", "part", "signature"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, start, stop, n_words, passage, removed): spans of words that occur elsewhere too.

    Neighbouring paragraphs join into one span; spans of fewer than ``min_words``
    words are left alone.  ``removed`` is false where a passage occurs first (by
    key, then position) and true elsewhere.  ``passage`` names the component of
    the span's first paragraph.  Null and empty texts have no passages.
    """
    units = stored(paragraphs(docs, key, text))
    lines = stored(units.where("signature IS NOT NULL").groupBy(F.col("part").alias("item")).agg(F.first("signature").alias("signature")))

    def shingles(items: DataFrame) -> DataFrame:
        found = docs.select(F.explode(F.split(text, "\n", -1)).alias("line")).select(F.xxhash64("line").alias("item"), "line")

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets, hashes = shingle_sets(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                                                 names=["item", "shingles"])

        return join_measured(found, items, "item").dropDuplicates(["item"]).mapInArrow(collect, "item bigint, shingles binary")

    alike = stored(similar_items(lines, BANDS, [ROWS], shingles)).select(F.col("item").alias("part"), "component")
    slim = units.select("row", "key", "start", "stop", "part", F.col("signature").isNotNull().alias("line"))
    placed = join_measured(slim, stored(alike), "part", "left").withColumn("part", F.coalesce("component", "part")).drop("component")
    often = stored(placed.groupBy("part", "line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    copies = stored(join_measured(placed, often, ["part", "line"]))
    at = F.struct("key", "row", "start")
    first = copies.groupBy("part", "line").agg(F.min(at).alias("first"))
    judged = copies.join(first, ["part", "line"]).withColumn("removed", ~at.eqNullSafe(F.col("first")))
    # Spans that touch or overlap become one.
    order = Window.partitionBy("row", "removed").orderBy("start", "stop", "part")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(order)
    spans = (judged.withColumn("reach", reach).withColumn("island", island).groupBy("row", "key", "removed", "island")
             .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min_by("part", "start").alias("passage")))
    return spans.withColumn("n_words", F.col("stop") - F.col("start")).where(F.col("n_words") >= min_words).select(
        F.col("key").alias(key), "start", "stop", "n_words", "passage", "removed")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that repeats across or within documents."""
    return repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
