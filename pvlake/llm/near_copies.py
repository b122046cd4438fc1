"""Near copies among documents: an n-gram Jaccard join by a MinHash LSH forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.similarity import minhashes, similar_items
from pvlake.llm.storage import join_measured, read_table, stored
from pvlake.llm.words import hash_words, shingle_sets, split_words, text_parts, window_hashes

TREES, DEPTHS = 12, [5, 4, 3]


def _signatures(docs: DataFrame, text: str) -> DataFrame:
    """(key, key2, signature) per document, from its five-word shingles; null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 2):
            offsets, codes, vocabulary = split_words(part.column(2))
            offsets, hashes = window_hashes(offsets, hash_words(vocabulary)[codes])
            values = minhashes(offsets, hashes, TREES, DEPTHS[0])
            signed = [v.tobytes() if n else None for v, n in zip(values, np.diff(offsets))]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(signed, pa.binary())], names=["key", "key2", "signature"])

    return docs.select(F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"), text).mapInArrow(
        sign, "key bigint, key2 bigint, signature binary")


def near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, key2, copies, component, links) of every distinct text with words.

    The keys are two 64-bit hashes of the text.  ``links`` counts the other
    texts that share 80 % or more of their five-word shingles with it, and
    texts that hang together by links have one ``component``.  Texts of fewer
    than five words are one shingle.
    """
    texts = _signatures(docs, text).groupBy("key", "key2").agg(F.first("signature").alias("signature"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.where("signature IS NOT NULL").withColumn("item", F.monotonically_increasing_id()))

    def shingles(items: DataFrame) -> DataFrame:
        wanted = stored(texts.join(items, "item", "left_semi").select("key", "key2", "item"))
        rows = join_measured(docs.select(F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"), text), wanted, ["key", "key2"])

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()  # a text with many copies is worked on once a task
            for batch in text_parts(batches, 1):
                new = [i for i, item in enumerate(batch.column(0).to_pylist()) if not (item in seen or seen.add(item))]
                part = batch.take(pa.array(new, pa.int64()))
                offsets, hashes = shingle_sets(part.column(1))
                sets = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["item", "shingles"])

        return rows.select("item", text).mapInArrow(collect, "item bigint, shingles binary").dropDuplicates(["item"])

    linked = stored(similar_items(texts.select("item", "signature"), TREES, DEPTHS, shingles))
    return texts.join(linked, "item", "left").select(
        "key", "key2", "copies", F.coalesce("component", "item").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id, n_links): each document's group of near copies, named by the group's smallest key.

    A document without words is a group of its own; its class_id is its key.
    """
    groups = stored(near_copies(docs, text))
    rows = docs.select(key, F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"))
    rows = stored(rows.join(groups, ["key", "key2"], "left").drop("key", "key2"))
    names = rows.where("component IS NOT NULL").groupBy("component").agg(F.min(key).alias("class_id"))
    return rows.join(names, "component", "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to and its number of links."""
    return copy_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def one_of_each_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of near copies; rows without words all stay."""
    groups = stored(near_copies(docs, text))
    kept = stored(groups.groupBy("component").agg(F.min(F.struct("key", "key2", "copies")).alias("k")).select("k.*"))
    names = docs.columns
    keyed = docs.select(F.struct(*names).alias("_doc"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"))
    has_words = F.coalesce(F.col("_doc")[text].rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    rows = join_measured(keyed.where(has_words), kept, ["key", "key2"])
    # Only texts that have copies are shuffled to find one row of each.
    single = rows.where("copies = 1").select("_doc.*").unionByName(
        rows.where("copies > 1").dropDuplicates(["key", "key2"]).select("_doc.*"))
    return single.unionByName(keyed.where(~has_words).select("_doc.*"))
