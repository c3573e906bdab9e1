"""Parquet store for keyed series that supports reading a single series without a full scan.

Series are partitioned into buckets by the CRC32 of their key and sorted within each file. A lookup therefore reads
one partition and skips row groups using min/max key statistics, regardless of the number of series.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources.tables import get_stored_schema
from tallyloom.sources.writers import write_parquet
from tallyloom.workspace import get_parallelism

# The bucket count is also a partition column, so readers need no separate metadata about the store.
_PARTITION_COLUMNS = ["n_buckets", "bucket"]


def write_series(
    df: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """Overwrite the store at ``path`` with ``df`` and return a DataFrame that reads it back.

    Defaults to one bucket per task. A long series is written by multiple tasks.
    """
    n_buckets = n_buckets or get_parallelism(df.sparkSession)
    bucket = (F.crc32(F.col(key).cast("string")) % n_buckets).cast("int")
    sort_cols = [*_PARTITION_COLUMNS, key, *order_by]
    bucketed_df = df.withColumns(
        {"n_buckets": F.lit(n_buckets), "bucket": bucket}
    ).repartitionByRange(*sort_cols)
    return write_parquet(
        bucketed_df.sortWithinPartitions(*sort_cols), path, _PARTITION_COLUMNS
    ).drop(*_PARTITION_COLUMNS)


def read_series(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read all series from a store or a plain Parquet table, preserving the stored types."""
    return _scan(spark, path, schema).drop(*_PARTITION_COLUMNS)


def read_series_by_key(
    spark: SparkSession,
    path: str,
    key: str,
    value: str | int,
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read the series whose ``key`` equals ``value``. In a bucketed store, only the matching bucket is scanned."""
    df = _scan(spark, path, schema).filter(F.col(key) == value)
    if "n_buckets" not in df.columns:
        return df
    return df.filter(
        F.col("bucket") == zlib.crc32(str(value).encode()) % F.col("n_buckets")
    ).drop(*_PARTITION_COLUMNS)


def _scan(spark: SparkSession, path: str, schema: str | StructType | None) -> DataFrame:
    return spark.read.load(
        path,
        "parquet",
        None if schema is None else get_stored_schema(spark, path, schema),
    )
