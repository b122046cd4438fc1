"""Spark session defaults and the shared folders jobs write to.

Cluster settings always win: the helpers below only fill in values the
session leaves unset (as on a laptop or in tests).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs rely on.  The session time zone only matters for values
# that cross into zoned types; all telemetry stays TIMESTAMP_NTZ.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide exports fan out 65 rows per input row; smaller splits keep tasks
    # balanced across cores.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_KEY = "spark.pvlake.warehouse.dir"


def get_session(app: str = "pvlake", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, creating one with :data:`DEFAULT_CONF` if needed.

    A session that is already active keeps its own settings but for those in ``conf``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_CONF
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the star-schema tables.

    ``spark.pvlake.warehouse.dir`` if the session names one, else a ``pvlake``
    folder inside the session's ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get(WAREHOUSE_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "pvlake")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set under the warehouse root so that
    ``DataFrame.checkpoint`` and streaming progress land in shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = _join(warehouse_root(spark), "_checkpoints")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def table_path(spark: SparkSession, name: str) -> str:
    return _join(warehouse_root(spark), name)


def path_key(text: str) -> str:
    """Short stable key of a path, to keep state of different inputs apart."""
    return hashlib.sha1(text.encode()).hexdigest()[:12]
