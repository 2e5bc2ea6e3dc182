"""Session helpers: scratch folders and table loading.

Intermediate and output folders that a job creates for itself live under the
session's ``spark.checkpoint.dir``, which on a cluster names a shared file
system. When the setting is missing (local runs and tests) a fresh local folder
is created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="slicewright-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, so a job can run twice in one session."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def with_object_store(builder, endpoint: str | None = None, path_style: bool = True,
                      access_key_env: str = "AWS_ACCESS_KEY_ID", secret_key_env: str = "AWS_SECRET_ACCESS_KEY"):
    """Configure a session builder for ``s3a://`` paths; the keys are read from
    the environment, never written in code. Every reader and writer in this
    library then accepts ``s3a://bucket/prefix`` wherever it takes a path."""
    import os

    conf = {"spark.hadoop.fs.s3a.path.style.access": str(path_style).lower()}
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if os.environ.get(access_key_env) and os.environ.get(secret_key_env):
        conf["spark.hadoop.fs.s3a.access.key"] = os.environ[access_key_env]
        conf["spark.hadoop.fs.s3a.secret.key"] = os.environ[secret_key_env]
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Session settings sized for a job that reads ``input_bytes`` on
    ``total_cores`` cores: shuffle partitions so each holds about
    ``target_partition_bytes`` (and at least two waves of tasks), scan splits of
    the same size, and adaptive execution to coalesce small partitions and split
    skewed ones at run time, and a RocksDB state store so streaming state can
    outgrow the heap. Apply them on the session builder."""
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Streaming state (running word counts) kept off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
