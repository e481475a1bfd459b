"""Spark settings suited to these jobs, from a laptop to a large cluster.

Jobs never change the session they are given, apart from a scoped partition-overwrite
mode while writing. These helpers are for callers who build their own session.

At scale the settings that matter are:

* adaptive execution with partition coalescing, so one generous initial shuffle width
  works for every stage (small marts coalesce to a few partitions, the sales shuffles keep
  their width), and skew-join splitting for the walk-in account and best-selling products;
* `spark.sql.files.maxPartitionBytes` near the advisory shuffle partition size, so scans
  and shuffles produce tasks of similar size;
* a shared `spark.checkpoint.dir`, which the ranking, upsert and model jobs checkpoint to.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

_MB = 1 << 20


def cluster_settings(input_bytes: int, executor_cores: int, executors: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for reading about `input_bytes` of raw tables on `executors` x `executor_cores` slots."""
    slots = max(1, executor_cores * executors)
    target = 256 * _MB
    shuffle_partitions = max(slots * 3, math.ceil(input_bytes / target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * _MB),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * _MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.checkpoint.dir": checkpoint_dir,
    }


def local_settings(cores: int = 8) -> dict[str, str]:
    """Settings for one machine: shuffle width matched to the cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(cores * 2),
        "spark.ui.enabled": "false",
    }


def build_session(master: str, settings: dict[str, str], app_name: str = "vitrine") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
