"""A reproducible shuffle of a corpus into shards, by a keyed permutation of row numbers.

Every row gets a global number that depends only on the rows' contents, not on
files or partitions.  A Feistel network permutes the numbers, and the permuted
number alone says where the row goes: shard ``p % shards``, slot ``p // shards``.
Shard sizes differ by one row at most, and any row's place can be computed
without looking at the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, stored

ROUNDS = 4
#: Steps of the walk back into range.  The domain exceeds n by less than sqrt(n) numbers, so up to
#: n = 1000 no walk is longer, and beyond that one of 32 steps has a chance below 1e-48.
WALK = 32
_PIECE = 1 << 16


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` in a keyed permutation of 0 .. n - 1.

    The halves of the Feistel network count modulo a and b, where a * b is the
    smallest such product of near-equal sides that holds n.  A result of n or
    more is permuted again until it falls into range (cycle walking).
    """
    if n < 2:
        return number.cast("long")
    a = math.isqrt(n - 1) + 1
    b = -(-n // a)

    def once(x: Column) -> Column:
        halves = F.struct((x % a).alias("l"), F.floor(x / a).cast("long").alias("r"))
        for k in range(0, ROUNDS, 2):
            halves = _rounds(halves, a, b, seed, k)
        return halves["l"] + halves["r"] * a

    first = once(number.cast("long"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), first, lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("no place found in the permutation")).cast("long"))


def _rounds(halves: Column, a: int, b: int, seed: int, k: int) -> Column:
    """Two rounds: the left half is shifted by a hash of the right one, then the right by one of the left."""
    def shift(value: Column, other: Column, size: int, key: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(F.lit(seed), F.lit(key), other), F.lit(size)), F.lit(size))

    left = F.transform(F.array(halves), lambda h: F.struct(shift(h["l"], h["r"], a, k).alias("l"), h["r"].alias("r")))
    return F.transform(left, lambda h: F.struct(h["l"].alias("l"), shift(h["r"], h["l"], b, k + 1).alias("r")))[0]


def numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with a column ``row_number`` from 0, and their count.

    The order is that of a hash over all columns, so it is the same however the
    rows are stored.  Equal rows are counted before the shuffle and spread out
    again afterwards; they get consecutive numbers.  ``rows`` should be narrow:
    identifiers, sizes and fingerprints, not texts.
    """
    spark, names = rows.sparkSession, rows.columns
    copies = stored(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
                    .withColumn("_hash", F.xxhash64(*names)))
    # Buckets are ranges of the hash, so how many there are does not change the order.
    bits = max(10, min(20, 3 + int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    copies = copies.withColumn("_bucket", F.shiftright("_hash", 64 - bits))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = copies.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    n = copies.agg(F.sum("_copies")).first()[0] or 0
    within = Window.partitionBy("_bucket").orderBy("_hash", *names)
    placed = (copies.join(F.broadcast(starts), "_bucket")  # 2 ** 20 buckets at most
              .withColumn("_first", F.col("_start") + F.sum("_copies").over(within) - F.col("_copies")))
    # Many equal rows are spread in two steps, so that no array holds them all.
    pieces = placed.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / _PIECE))))
    rest = F.least(F.lit(_PIECE), F.col("_copies") - F.col("_piece") * _PIECE)
    copy = F.explode(F.sequence(F.lit(0).cast("long"), rest - 1))
    return (pieces.withColumn("_copy", copy)
            .select(*names, (F.col("_first") + F.col("_piece") * _PIECE + F.col("_copy")).alias("row_number")), n)


def feistel_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with columns ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard).

    Nulls in any column, repeated rows and an empty table are fine.
    """
    with_number, n = numbered(rows)
    place = permuted(F.col("row_number"), n, seed)
    return (with_number.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_place", "row_number"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return feistel_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
