"""Near copies by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into 16 segments of 4 bits, and the numbers of ones in them
are its place in a grid of 16 dimensions.  Fingerprints that differ in d bits lie
at most d steps apart there, so the grid finds all candidates: two fingerprints
within two bits both lie within one step of some common cell.  Cells reached by
one fingerprint only are dropped.  In the others each fingerprint is checked
exactly: it names the patterns in that cell that it becomes by flipping at most
one bit, and two fingerprints differ in at most two bits if, and only if, they
name a common pattern.  A pattern has 65 such fingerprints at most, whatever the
size of a group of copies, and no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.components import components
from pvlake.llm.fill_in_middle import text_buffer
from pvlake.llm.storage import join_measured, read_table, stored
from pvlake.llm.words import text_parts

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 16, 4
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES = 1 << 18


def fingerprint(text: bytes) -> int:
    """64 bits, each 1 if it is set in over half of the text's shingle hashes, repeats included; 0 without words."""
    words = text.translate(_LOWER).split()  # bytes split at the six ASCII white-space characters
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.dtype(">u8"), n)
    ones = np.zeros(64, np.int64)
    for low in range(0, n, _HASHES):
        ones += np.unpackbits(hashes[low:low + _HASHES].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of each row, the fingerprint as a signed 64-bit number; a null text has no words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            offsets, data = text_buffer(batch.column(1))
            whole = data.tobytes()
            found = np.array([fingerprint(whole[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
    return rows.mapInArrow(sign, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint bigint")


def grid_cell(pattern: Column) -> Column:
    """The number of ones in each segment, one after the other in the segment's own four bits."""
    ones = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(pattern, i).bitwiseAND(ones) for i in range(1, SEGMENT_BITS)), pattern.bitwiseAND(ones))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _reached(cell: str) -> Column:
    """Cells within one step: the own one, and one more or one less in each segment where the count can change that way."""
    own = F.col(cell)
    steps = [own]
    for i in range(SEGMENTS):
        step = F.lit(1 << SEGMENT_BITS * i)
        count = F.shiftrightunsigned(own, SEGMENT_BITS * i).bitwiseAND(F.lit(15))
        steps += [F.when(count < SEGMENT_BITS, own + step), F.when(count > 0, own - step)]
    return F.array_compact(F.array(*steps))


def _named_patterns(pattern: str, reached: str) -> Column:
    """The patterns in cell ``reached`` that differ from ``pattern`` in at most one bit."""
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(64)])
    one_off = F.transform(flips, lambda flip: F.col(pattern).bitwiseXOR(flip))
    return F.filter(F.concat(F.array(pattern), one_off), lambda p: grid_cell(p) == F.col(reached))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """(a, b): links that join all distinct values of ``fingerprint`` that differ in at most two bits.

    Those that name one pattern are all linked to the smallest of them.
    """
    cells = distinct.select("fingerprint", grid_cell(F.col("fingerprint")).alias("own")).select(
        "fingerprint", F.explode(_reached("own")).alias("cell"))
    shared = stored(cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                    .where("low < high").select("cell"))
    met = join_measured(cells, shared, "cell", "left_semi")
    named = met.select("fingerprint", F.explode(_named_patterns("fingerprint", "cell")).alias("pattern"))
    # 65 fingerprints at most name a pattern.
    groups = named.groupBy("pattern").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) per row: texts linked by fingerprints at most two bits apart share a component.

    A component is named by its smallest key.  Texts without words have
    fingerprint 0 and are linked like any other; so are repeated rows.  Rows with a
    null key belong to a component but never name it, unless no row there has a key.
    """
    rows = stored(fingerprints(docs, key, text))
    least = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies")))
    parts = components(close_fingerprints(least))
    named = stored(least.join(parts, least["fingerprint"] == parts["item"], "left").select(
        "fingerprint", "least", "copies", F.coalesce("component", "fingerprint").alias("component"), F.col("item").isNotNull().alias("linked")))
    first = named.where("linked").groupBy("component").agg(F.min("least").alias("first"))
    names = named.where("linked").join(first, "component").select("fingerprint", "first").unionByName(
        named.where("NOT linked AND copies > 1").select("fingerprint", F.col("least").alias("first")))
    # A text that is alone in its component names it and needs no partner here.
    return join_measured(rows, stored(names), "fingerprint", "left").select(
        F.col("key").alias(key), "fingerprint", F.coalesce("first", "key").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint as hex digits and the group of near copies it belongs to."""
    found = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
