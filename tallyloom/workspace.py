"""Helpers for materialising intermediate results to shared storage and tuning session parallelism."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.filesystem import resolve_hadoop_path

# Target compressed input size per task under ``small_tasks``, giving about 100 tasks per GB.
SMALL_TASK_BYTES = 10 << 20

# Maps each thread ID to the paths materialised in each of its open ``temporary_results`` scopes, innermost last.
_MADE: dict[int, list[list[str]]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        configured_dir is None
        or f"{PurePosixPath(urlparse(configured_dir).path)}/" in current_dir
    ):
        return current_dir
    if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a new, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if scopes := _get_scope_stack():
        scopes[-1].append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def materialise_bulk(df: DataFrame, outlive: bool = False) -> DataFrame:
    """Materialise an input-sized result as Parquet, which is columnar and several times smaller than a checkpoint.

    The files are private to this run. They are deleted when the enclosing ``temporary_results`` scope exits, or when
    the application ends if there is no such scope. Set ``outlive`` to keep them beyond the innermost scope.
    """
    path = make_unique_path(df.sparkSession, "bulk")
    df.write.parquet(path)
    if scopes := _get_scope_stack()[: -1 if outlive else None]:
        scopes[-1].append(path)
    else:
        filesystem, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        filesystem.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_buckets(
    df: DataFrame, key: str, n_buckets: int, outlive: bool = False
) -> DataFrame:
    """Like ``materialise_bulk``, but bucketed by ``key`` so that joins on that key do not shuffle the stored rows.

    ``df`` should already be partitioned the same way, or every task writes one file per bucket. Spark reads bucketing
    metadata only from the catalog, so the files are registered as an external table in the current database until
    the call returns.
    """
    spark = df.sparkSession
    table_name = f"tallyloom_{uuid.uuid4().hex}"
    path = make_unique_path(spark, "buckets")
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    if scopes := _get_scope_stack()[: -1 if outlive else None]:
        scopes[-1].append(path)
    else:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialised in this scope on exit. Those DataFrames cannot be read afterwards."""
    _get_scope_stack().append([])
    try:
        yield
    finally:
        for path in _get_scope_stack().pop():
            filesystem, hadoop_path = resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that the session has not set explicitly."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily use small scan and shuffle partitions, for work that needs many times ``input_bytes`` in memory.

    The partition count scales with the input size, and AQE coalesces or rebalances only up to ``SMALL_TASK_BYTES``.
    """
    overrides = {
        "spark.sql.shuffle.partitions": max(
            get_parallelism(spark), input_bytes // SMALL_TASK_BYTES + 1
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work. Large scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def _get_scope_stack() -> list[list[str]]:
    return _MADE.setdefault(threading.get_ident(), [])
