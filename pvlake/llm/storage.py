"""Intermediate tables in shared storage, and joins that broadcast only what was measured to be small."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pvlake.session import checkpoint_root

BROADCAST_ROWS = 1_000_000


def stored(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet into the shared checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = rows.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    path = f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"
    writer = rows.write
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join_measured(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
                  rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``right`` if it holds at most ``rows`` rows, else shuffling both sides.

    ``right`` should be a stored table of narrow rows, as it is counted first.
    """
    small = right.limit(rows + 1).count() <= rows
    return left.join(F.broadcast(right) if small else right, on, how)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_fields(schema: StructType, fields: str) -> StructType:
    """``schema`` followed by these fields, given as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])
