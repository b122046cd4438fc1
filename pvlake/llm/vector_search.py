"""Exact top-k search by inner product over whole-number vectors.

Vectors are kept in packed blocks.  Within a block, every dimension has a
posting list of the rows that are not zero there.  A block of queries goes
through the dimensions one at a time and scatters weight times posting into a
dense array of scores; the best k are then picked by partition selection, and
the blocks' lists are merged.  Nothing is skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.hard_negatives import whole_vectors
from pvlake.llm.storage import read_table, stored

TOP = 20
BLOCK_ROWS = 4096
QUERY_ROWS = 256
TILE_ROWS = 1024
_BLOCK = "block bigint, ids binary, weights binary, size int"


def packed_blocks(rows: DataFrame, id_column: str, vector: str, scale: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of up to ``block_rows`` rows, each with its ids and weights as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kept, values = whole_vectors(batch.column(1), scale)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[kept].astype(np.int64)
            cuts = range(0, len(ids), block_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([0] * len(cuts), pa.int64()), pa.array([ids[c:c + block_rows].tobytes() for c in cuts], pa.binary()),
                 pa.array([values[c:c + block_rows].tobytes() for c in cuts], pa.binary()),
                 pa.array([len(ids[c:c + block_rows]) for c in cuts], pa.int32())], names=["block", "ids", "weights", "size"])

    packed = rows.select(id_column, vector).where(F.col(id_column).isNotNull()).mapInArrow(pack, _BLOCK)
    return packed.withColumn("block", F.monotonically_increasing_id())


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all queries (columns) against all candidates (rows), one dimension at a time.

    A posting list of more than half of a tile's rows is kept dense, zeros
    included, which adds faster than scattering does.
    """
    kind = _score_type(queries, candidates)
    scores = np.zeros((len(candidates), len(queries)), kind)
    asks = np.ascontiguousarray(queries.T.astype(kind))
    for low in range(0, len(candidates), TILE_ROWS):
        tile = scores[low:low + TILE_ROWS]
        postings = np.ascontiguousarray(candidates[low:low + TILE_ROWS].T.astype(kind))
        weighted = np.empty_like(tile)
        for posting, ask in zip(postings, asks):
            rows = np.flatnonzero(posting)
            if 2 * len(rows) > len(tile):
                np.multiply.outer(posting, ask, out=weighted)
                tile += weighted
            elif len(rows) and ask.any():
                tile[rows] += np.multiply.outer(posting[rows], ask)
    return scores


def _score_type(a: np.ndarray, b: np.ndarray) -> type:
    """The smallest type that holds every sum on the way: none exceeds the product of the longest vectors' lengths."""
    longest = lambda x: float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max())) if x.size else 0.0
    most = 1.001 * longest(a) * longest(b) + 1
    return np.int16 if most < 2 ** 15 else np.int32 if most < 2 ** 31 else np.int64


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id, in that order."""
    if len(scores) > k:
        kth = scores[np.argpartition(scores, len(scores) - k)[len(scores) - k:]].min()
        among = np.flatnonzero(scores >= kth)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among].astype(np.int64)))][:k]


def top_matches(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", every: int = 20,
                scale: int = 64, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best matches of each row whose id is divisible by ``every``.

    A row is no match of itself; another row with the same id is.  Of rows that
    repeat a query's id, each asks on its own.  Vectors that are null or hold a null
    or non-finite component take no part.  Blocks of queries meet blocks of
    all rows, so neither side has to fit into one task.
    """
    blocks = stored(packed_blocks(rows, id_column, vector, scale))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, weights, size in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                at = np.flatnonzero(ids % every == 0)
                weights = np.frombuffer(weights, np.int64).reshape(size, -1)[at]
                cuts = range(0, len(at), QUERY_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(cuts), pa.int64()), pa.array([at[c:c + QUERY_ROWS].tobytes() for c in cuts], pa.binary()),
                     pa.array([ids[at[c:c + QUERY_ROWS]].tobytes() for c in cuts], pa.binary()),
                     pa.array([weights[c:c + QUERY_ROWS].tobytes() for c in cuts], pa.binary()),
                     pa.array([len(at[c:c + QUERY_ROWS]) for c in cuts], pa.int32())],
                    names=["q_block", "q_at", "q_ids", "q_weights", "q_size"])

    queries = stored(blocks.mapInArrow(ask, "q_block bigint, q_at binary, q_ids binary, q_weights binary, q_size int"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, weights, size, q_block, q_at, q_ids, q_weights, q_size in zip(*(c.to_pylist() for c in batch.columns)):
                ids, at, asked = np.frombuffer(ids, np.int64), np.frombuffer(q_at, np.int64), np.frombuffer(q_ids, np.int64)
                scores = accumulate(np.frombuffer(q_weights, np.int64).reshape(q_size, -1),
                                    np.frombuffer(weights, np.int64).reshape(size, -1)).T.copy()
                found = []
                for q, own in enumerate(scores):
                    mine = best(own, ids, k + (block == q_block))
                    found.append(mine[mine != at[q]][:k] if block == q_block else mine)
                n = list(map(len, found))
                flat, owner = np.concatenate(found), np.repeat(np.arange(len(n)), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(flat), q_block)), pa.array(at[owner]), pa.array(asked[owner]), pa.array(ids[flat]),
                     pa.array(scores[owner, flat].astype(np.int64))], names=["q_block", "q_at", "query_id", "vec_id", "score"])

    # The stated queries in blocks against all rows in blocks: every pair of blocks is work that exact search has to do.
    # A task keeps its blocks of rows while the queries' blocks pass, so no vectors are shuffled.
    parts = blocks.crossJoin(queries).mapInArrow(
        match, "q_block bigint, q_at bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("q_block", "q_at").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"))
