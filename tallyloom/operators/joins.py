"""Skew-resistant joins that stay balanced when a hot key holds a large share of the rows.

Join keys are null-safe, as in ``groupBy``: null equals null. Drop null keys first where they must not match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.workspace import materialise, get_parallelism

# Broadcast threshold: the maximum estimated size of a table that is sent to every executor.
BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_VARYING_SIZE = (StringType, BinaryType, ArrayType, MapType, StructType)
_TILE = ["_left_part", "_right_part", "_task"]


def join_on_group_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    plain_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner or left equi-join on null-safe ``keys`` and non-null ``plain_keys``, keeping one copy of each key column.

    Without keys, ``right`` must be a single-row global aggregate, whose values are added as literals.
    """
    if not keys:
        return with_global_aggregate(left, right)
    right_aliases = {key: f"_other_{key}" for key in (*keys, *plain_keys)}
    condition = F.expr(
        " AND ".join(
            f"`{key}` {'<=>' if key in keys else '='} `{alias}`"
            for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_global_aggregate(df: DataFrame, aggregate_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row; they are null if the aggregate is empty."""
    row = aggregate_df.first() or [None] * len(aggregate_df.columns)
    return df.withColumns(
        {
            f.name: F.lit(value).cast(f.dataType)
            for f, value in zip(aggregate_df.schema, row)
        }
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key, such as aggregates of the same facts.

    The lookup is materialised, unless ``stored`` indicates that it already is, and its size is estimated. A small
    lookup is broadcast to avoid shuffling the facts; otherwise this falls back to ``skew_join``.
    """
    if not keys:
        return with_global_aggregate(facts_df, lookup_df)
    lookup_df = lookup_df if stored else materialise(lookup_df)
    if is_broadcastable(lookup_df):
        return join_on_group_keys(facts_df, F.broadcast(lookup_df), keys, how)
    return skew_join(facts_df, lookup_df, keys, how)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is small enough. Intended for joins without hot keys."""
    return F.broadcast(stored) if is_broadcastable(stored) else stored


def is_broadcastable(stored: DataFrame) -> bool:
    """Scan a materialised table and return whether its estimated size is within the broadcast threshold."""
    return _size_in_bytes(stored) <= BROADCAST_BYTES


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that salts hot keys to spread them across tasks. Supports many-to-many joins.

    A hot key's rows are split into salt buckets on both sides, and each pair of buckets (a tile) is joined in a
    separate task. Only rows of hot keys are replicated, and every match is produced exactly once.

    The salt is a hash of the row's contents, so add an id to duplicate rows, and materialise floating-point
    aggregates, which a retried task might not reproduce bit for bit.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A spread join is 'inner' or 'left', not {how!r}.")
    n_partitions = get_parallelism(left.sparkSession)
    salt_grids_df = F.broadcast(
        _compute_salt_grids(
            left, right, keys, 2 * n_partitions, cut_right=how == "inner"
        )
    )
    left = _salt_and_replicate(
        left, salt_grids_df, keys, "_left", "_right", n_partitions
    )
    right = _salt_and_replicate(
        right, salt_grids_df, keys, "_right", "_left", n_partitions
    )
    return join_on_group_keys(left, right, keys, how, plain_keys=_TILE).drop(*_TILE)


def _size_in_bytes(df: DataFrame) -> int:
    variable_width_cols = (
        field.name for field in df.schema if isinstance(field.dataType, _VARYING_SIZE)
    )
    size_terms = [
        str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)),
        *(f"nvl(octet_length(string(`{name}`)), 0)" for name in variable_width_cols),
    ]
    return df.selectExpr(f"sum({' + '.join(size_terms)})").first()[0] or 0


def _compute_salt_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_tiles: int,
    cut_right: bool,
) -> DataFrame:
    """Compute the number of salt buckets on each side for every hot key.

    A key is hot if it accounts for more than one tile's share of the work, so the result has fewer than ``n_tiles`` rows.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    tagged_keys_df = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    counts_df = tagged_keys_df.groupBy("_key").agg(
        F.expr("count_if(is_left) AS m"), F.expr("count_if(NOT is_left) AS n")
    )
    costs_df = counts_df.selectExpr("*", "double(m) * n + m + n AS work")
    # Roughly square tiles minimise row replication.
    right_buckets_sql = (
        "greatest(least(round(sqrt(wanted * n / greatest(m, 1))), wanted, n), 1)"
        if cut_right
        else "1"
    )
    return materialise(
        costs_df.withColumn(
            "wanted",
            F.ceil(F.col("work") * n_tiles / costs_df.agg(F.sum("work")).scalar()),
        )
        .filter("wanted > 1")
        .withColumn("_right_parts", F.expr(f"int({right_buckets_sql})"))
        .selectExpr(
            "_key",
            "int(greatest(least(ceil(wanted / _right_parts), m), 1)) AS _left_parts",
            "_right_parts",
        )
    )


def _salt_and_replicate(
    df: DataFrame,
    salt_grids_df: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
    n_partitions: int,
) -> DataFrame:
    """Assign each row to one salt bucket on its own side, and replicate it to every bucket on the other side.

    A key's tiles go to consecutive partitions, since hash partitioning could put several of them in the same one.
    """
    salt = F.pmod(F.hash(*df.columns), F.expr(f"nvl({side}_parts, 1)")).alias(
        f"{side}_part"
    )
    tile_index = F.expr("bigint(_left_part) * nvl(_right_parts, 1) + _right_part")
    return (
        df.withColumn("_key", F.xxhash64(*keys))
        .join(salt_grids_df, "_key", "left")
        .select(
            "*",
            salt,
            F.expr(
                f"explode(sequence(0, nvl({other_side}_parts, 1) - 1)) AS {other_side}_part"
            ),
        )
        .withColumn(
            "_task",
            F.pmod(F.hash("_key") + tile_index, F.lit(n_partitions)).cast("int"),
        )
        .select(*df.columns, *_TILE)
        .repartitionById(n_partitions, "_task")
    )
