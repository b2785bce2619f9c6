"""Session defaults, the job work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: naive local timestamps stay naive, ANSI
# arithmetic raises instead of silently wrapping, AQE re-plans joins and
# splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "spark.cabflow.warehouse"


def create_session(master: str | None = None, app_name: str = "cabflow",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep their
    written tables below this folder.  On a cluster the setting must be
    present; only a local session without it gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        current = tempfile.mkdtemp(prefix="cabflow-")
        sc.setCheckpointDir(current)
    return current


def _parent_of_checkpoint(spark: SparkSession) -> str:
    ck = checkpoint_dir(spark)
    # setCheckpointDir appends a random sub-folder; keep tables beside it.
    base = ck.rstrip("/")
    parent, last = os.path.split(base)
    try:
        uuid.UUID(last)
        return parent
    except ValueError:
        return base


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.cabflow.warehouse`` wins; otherwise a ``cabflow-warehouse``
    folder next to the checkpoint folder is used.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return _parent_of_checkpoint(spark) + "/cabflow-warehouse"


def table_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables derived from the inputs in ``data_dir``.

    Inputs from different folders get different sub-folders, so derived
    tables of one data set never overwrite those of another.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{warehouse_dir(spark)}/{digest}"


def broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join only when ``df`` is proven small.

    The side is counted first (dimension tables are tiny, so the count is
    cheap).  Above ``max_rows`` the DataFrame is returned unhinted and the
    planner (with AQE's runtime statistics) picks a shuffle join instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
