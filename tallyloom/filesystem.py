"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any of the output ``paths`` already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output already exists: {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` on success, or ``path`` itself if it doesn't exist yet.

    Existing output stays intact until the write completes, so a failed run loses no data and a job can read the
    path it overwrites. The previous output is backed up to a hidden sibling directory named ``.<name>.replaced-*``
    and is restored if the staged output cannot be moved into place.
    """
    filesystem, target = resolve_hadoop_path(spark, path)
    if not filesystem.exists(target):
        yield path
        return
    target = filesystem.makeQualified(target)
    hidden_prefix = f"{target.getParent().toString()}/.{target.getName()}"
    run_id = uuid.uuid4().hex
    staging_path = f"{hidden_prefix}.staged-{run_id}"
    yield staging_path
    _move(spark, path, f"{hidden_prefix}.replaced-{run_id}")
    try:
        _move(spark, staging_path, path)
    except BaseException:
        _move(spark, f"{hidden_prefix}.replaced-{run_id}", path)
        raise


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, destination: str) -> None:
    filesystem, source_path = resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")
