"""Versioned Parquet tables with exactly-once batch writes, for jobs that must be restartable at any point.

Each version writes only its own rows to a new segment directory, which becomes visible once it has a commit marker.
Segments are merged by key on read and during occasional compaction. Writing an already committed version is a no-op,
so replaying a batch is idempotent. Concurrent writers are not supported.

Tables used for lookups are partitioned by a hash bucket of one column, and optionally by day, and sorted by that
column within each file. Lookups can then prune partitions and skip row groups using min/max key statistics.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom import filesystem
from tallyloom.functions.clock import epoch_day
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import top_k
from tallyloom.workspace import get_parallelism

# Compact a table when a read would have to merge more than this many segments.
MAX_FOLDERS = 12

DAY = "day"

_BUCKET = "bucket"
_DELETED = "_deleted"
_MARKER = "_COMMITTED"
# Lookups of up to this many keys also push the key filter down to the Parquet reader.
_PUSHED_KEYS = 100
# Day-partitioned tables write one file per bucket per day, so they use only one bucket for this many tasks.
_TASKS_PER_DATED_BUCKET = 64


class _Segment(NamedTuple):
    """A directory with the net changes of versions ``first`` to ``last``. ``buckets`` is 0 if it is unpartitioned."""

    first: int
    last: int
    buckets: int
    path: str


class VersionedTable(ABC):
    """A table with primary key ``keys`` and monotonically increasing versions starting at 0.

    It is optionally bucketed by the ``filed_by`` column and partitioned by the day of the ``dated_by`` timestamp. Both
    must be immutable for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        filed_by: str | None = None,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._filed_by = filed_by
        self._days = {DAY: epoch_day(dated_by)} if dated_by else {}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((segment.last + 1 for segment in self._folders()), default=0)

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return version < self.next_version()

    def read(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to version ``before``.

        ``within`` restricts the result to matching rows and prunes the other partitions. It must be materialised, and
        its columns, which may include ``DAY``, must be non-null and immutable for a given key.
        """
        scan = self._scan if within is None else self._scan_within(within)
        return (
            self._merged(self._current(before), scan)
            .filter(self._is_live())
            .drop(_DELETED)
        )

    def superseded(self) -> list[str]:
        """Return the segment paths that a retention job can delete because neither readers nor replays need them."""
        required_segments = {
            *self._current(),
            *self._current(before=self.next_version() - 1),
        }
        return [
            segment.path
            for segment in self._folders()
            if segment not in required_segments
        ]

    @abstractmethod
    def _merged(
        self, segments: list[_Segment], scan: Callable[[list[_Segment]], DataFrame]
    ) -> DataFrame:
        """Merge ``segments``, ordered oldest first, into one row per key."""

    @abstractmethod
    def _is_live(self) -> Column:
        """Return a predicate that is true for fully merged rows that have not been deleted."""

    def _append(self, df: DataFrame, version: int) -> None:
        if self.has(version):
            return
        self._commit(df, version, version)
        segments = self._current()
        if len(segments) <= MAX_FOLDERS:
            return
        # To bound write amplification, rewrite the base (oldest) segment only once the deltas add up to its size.
        base_size, *delta_sizes = (
            filesystem.get_size_in_bytes(self.spark, segment.path)
            for segment in segments
        )
        if sum(delta_sizes) >= base_size:
            self._commit(
                self._merged(segments, self._scan).filter(self._is_live()), 0, version
            )
        else:
            self._commit(
                self._merged(segments[1:], self._scan), segments[1].first, version
            )

    def _commit(self, df: DataFrame, first_version: int, last_version: int) -> None:
        # Each segment records its own bucket count in its path, so a table can move to a larger cluster.
        tasks_per_bucket = _TASKS_PER_DATED_BUCKET if self._days else 1
        n_buckets = (
            1 << ((get_parallelism(self.spark) - 1) // tasks_per_bucket).bit_length()
            if self._filed_by
            else 0
        )
        path = f"{self.path}/{first_version:010d}-{last_version:010d}-{n_buckets}-{uuid.uuid4().hex}"
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._schema
        )
        df = df.selectExpr(*casts)
        if n_buckets:
            partition_cols = {_BUCKET: self._bucket(n_buckets), **self._days}
            # Stateful streams run without AQE and ignore the hint, so the repartition stops each task from writing a
            # file to every partition. With AQE, the hint replaces the repartition and also splits large partitions.
            bucketed_df = (
                df.withColumns(partition_cols)
                .repartition(*partition_cols)
                .hint("rebalance", *partition_cols)
            )
            bucketed_df.sortWithinPartitions(
                *partition_cols, self._filed_by, *self.keys
            ).write.partitionBy(*partition_cols).parquet(path)
        else:
            df.write.parquet(path)
        filesystem.touch(self.spark, f"{path}/{_MARKER}")

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(
                F.col(self._filed_by).cast(self._schema[self._filed_by].dataType)
            ),
            F.lit(n_buckets),
        )

    def _scan(
        self,
        segments: list[_Segment],
        partition_filter: Callable[[_Segment], str] = lambda _: "true",
    ) -> DataFrame:
        unpartitioned_paths = [
            segment.path for segment in segments if not segment.buckets
        ]
        scans = (
            [self.spark.read.schema(self._schema).parquet(*unpartitioned_paths)]
            if unpartitioned_paths or not segments
            else []
        )
        partitioned_schema = ", ".join(
            [
                self._schema.toDDL(),
                *(f"{name} bigint" for name in (_BUCKET, *self._days)),
            ]
        )
        for segment in segments:
            if segment.buckets:
                df = self.spark.read.schema(partitioned_schema).parquet(segment.path)
                scans.append(
                    df.filter(partition_filter(segment)).drop(_BUCKET, *self._days)
                )
        return reduce(DataFrame.union, scans)

    def _scan_within(self, within: DataFrame) -> Callable[[list[_Segment]], DataFrame]:
        lookup_df, key_filter, partitions = (
            broadcast_if_small(within),
            F.lit(True),
            None,
        )
        day_expr = DAY if self._days and DAY in within.columns else "0"
        if self._filed_by in within.columns and (
            max_buckets := max((s.buckets for s in self._folders()), default=0)
        ):
            # Safe to collect: the result is bounded by the number of partitions the table can have.
            partitions = (
                within.select(F.expr(day_expr), self._bucket(max_buckets))
                .distinct()
                .collect()
            )
            if (
                len(
                    key_rows := within.select(self._filed_by)
                    .distinct()
                    .take(_PUSHED_KEYS + 1)
                )
                <= _PUSHED_KEYS
            ):
                key_filter = F.col(self._filed_by).isin([key for (key,) in key_rows])

        def build_partition_filter(segment: _Segment) -> str:
            if partitions is None:
                return "true"
            partition_ids = ", ".join(
                {
                    f"{day * segment.buckets + bucket % segment.buckets}L"
                    for day, bucket in partitions
                }
            )
            return (
                f"{day_expr} * {segment.buckets} + {_BUCKET} IN ({partition_ids})"
                if partitions
                else "false"
            )

        def scan(segments: list[_Segment]) -> DataFrame:
            df = self._scan(segments, build_partition_filter).filter(key_filter)
            return (
                df.withColumns(self._days)
                .join(lookup_df, lookup_df.columns, "left_semi")
                .select(*df.columns)
            )

        return scan

    def _folders(self) -> list[_Segment]:
        segments = []
        for marker_path in filesystem.glob(self.spark, f"{self.path}/*/{_MARKER}"):
            path = marker_path.rpartition("/")[0]
            first_version, last_version, *n_buckets, _ = path.rpartition("/")[2].split(
                "-"
            )
            segments.append(
                _Segment(int(first_version), int(last_version), int(*n_buckets), path)
            )
        return segments

    def _current(self, before: int | None = None) -> list[_Segment]:
        """Return the fewest segments that cover all versions, or all versions below ``before``, oldest first."""
        selected = []
        for segment in sorted(
            self._folders(),
            key=lambda segment: (-segment.last, segment.first, segment.path),
        ):
            if before is None or segment.last < before:
                selected.append(segment)
                before = segment.first
        return selected[::-1]


class UpsertTable(VersionedTable):
    """A versioned table that keeps the latest row for each key (last write wins)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **layout: str,
    ):
        super().__init__(spark, path, f"{schema}, {_DELETED} boolean", keys, **layout)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has(version):
            self._commit(df.withColumn(_DELETED, F.lit(False)), 0, version)

    def upsert(
        self, df: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` delete their key instead."""
        self._append(
            df.withColumn(
                _DELETED, F.lit(False) if delete_where is None else delete_where
            ),
            version,
        )

    def _is_live(self):
        return ~F.col(_DELETED)

    def _merged(self, segments, scan):
        # The base segment is usually by far the largest. It is only anti-joined, so it need not be shuffled.
        base_df = scan(segments[:1])
        if len(segments) <= 1:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (scan([s]).withColumn("_version", F.lit(s.last)) for s in segments[1:]),
        )
        changed_keys_df = changes_df.selectExpr(
            *(f"`{key}` AS `_changed_{key}`" for key in self.keys)
        )
        join_condition = F.expr(
            " AND ".join(f"`{key}` <=> `_changed_{key}`" for key in self.keys)
        )
        # Keys are unique within a segment, so an extra sort before the shuffle would eliminate almost no rows.
        repartitioned_df = changes_df.repartition(*self.keys)
        latest_df = (
            top_k(repartitioned_df, self.keys, [F.desc("_version")], 1, "_recency")
            if len(segments) > 2
            else changes_df
        )
        return base_df.join(changed_keys_df, join_condition, "left_anti").union(
            latest_df.select(*base_df.columns)
        )


class AggregateTable(VersionedTable):
    """A versioned table of running aggregates. Each batch appends its deltas without reading existing rows.

    Columns are summed unless ``combine`` maps them to another aggregate function, such as 'min'. A key is treated as
    deleted while the total of its ``count`` column is 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        count: str,
        combine: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, keys)
        self._count = count
        self._combine = {
            name: "sum" for name in self._schema.names if name not in keys
        } | dict(combine or {})

    def add(self, deltas_df: DataFrame, version: int) -> None:
        """Add ``deltas_df`` to the aggregates. It may contain negative values and multiple rows per key."""
        has_nonzero_delta = " OR ".join(f"`{name}` != 0" for name in self._combine)
        self._append(self._totals(deltas_df).filter(has_nonzero_delta), version)

    def _is_live(self):
        return F.col(self._count) != 0

    def _merged(self, segments, scan):
        return self._totals(scan(segments)) if len(segments) > 1 else scan(segments)

    def _totals(self, deltas_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}(`{name}`) AS `{name}`")
            for name, agg_func in self._combine.items()
        )
        return deltas_df.groupBy(*self.keys).agg(*agg_exprs)
