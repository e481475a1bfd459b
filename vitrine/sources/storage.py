"""Where jobs keep what they write: checkpoints, warehouse tables and stream progress.

On a cluster the shared folder is `spark.checkpoint.dir`, which every executor can reach.
Jobs read it from the session. Only when it is unset and Spark runs on this machine alone
(`local[...]`) does `shared_root` take a fresh local folder and register it as the
checkpoint folder; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs, set up locally only on a single machine."""
    current = checkpoint_dir(spark)
    if current is None:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all machines of {master} share")
        local = tempfile.mkdtemp(prefix="vitrine-")
        spark.sparkContext.setCheckpointDir(local)
        current = spark.sparkContext.getCheckpointDir() or local
    return current.rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """Where tables live that later sessions need: the folder the caller set as `spark.sql.warehouse.dir`."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    tag = re.sub(r"[^a-z0-9_]+", "_", purpose.lower())
    return f"{shared_root(spark)}/{tag}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to a new folder under the shared root and return it read back from there.

    This cuts the lineage: later steps, and retries after a lost executor, start from the files. The
    shuffle files behind `df` are given up once it is written.
    """
    path = scratch_path(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE, "false")
    conf.set(_RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def namespace_for(source: str) -> str:
    """A stable catalog-safe tag for a source folder, so runs on one folder replace each other."""
    return "w" + uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:10]
