"""Helpers shared by the corpus operators. All use only native DataFrame operations."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.functions.columns import id_array
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import (
    default_settings,
    materialise_buckets,
    materialise_bulk,
    get_parallelism,
)

# A key is only worth salting if it has more rows than this.
MIN_HOT_ROWS = 256

# Writing a bucket adds a sort to the task's other work, so buckets are smaller than shuffle partitions.
_BUCKETS_PER_TASK = 2

_STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a result is materialised.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods, so Spark should avoid whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def store(df: DataFrame, outlive: bool = False) -> DataFrame:
    """Materialise ``df`` to shared storage via ``materialise_bulk``, with settings tuned for long-running jobs."""
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return materialise_bulk(df, outlive)


def store_and_count(df: DataFrame, sum_expr: str = "1") -> tuple[DataFrame, int]:
    """Materialise ``df`` with ``store`` and sum ``sum_expr`` in the same pass. The default gives the row count."""
    observation = Observation()
    materialised = store(df.observe(observation, F.expr(f"sum({sum_expr}) AS total")))
    return materialised, observation.get.get("total") or 0


def repartition_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` to match the bucketing of ``store_bucketed``."""
    return df.repartition(_BUCKETS_PER_TASK * get_parallelism(df.sparkSession), key)


def store_bucketed(df: DataFrame, key: str, outlive: bool = False) -> DataFrame:
    """Materialise rows partitioned by ``repartition_by_bucket`` in buckets, so joins on ``key`` do not shuffle them."""
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return materialise_buckets(
            df, key, _BUCKETS_PER_TASK * get_parallelism(df.sparkSession), outlive
        )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string, for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def document_key() -> Column:
    """Return a non-null key that is equal for two rows exactly when their ``doc_id`` and ``text`` match."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, "text"))


def document_order() -> list[Column]:
    """Return the sort keys that decide which document keeps shared content: ``doc_id`` (nulls last), ``document``."""
    return [F.isnull("doc_id").alias("no_id"), F.col("doc_id"), F.col("document")]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    count_col: str,
    total_rows: int,
    salt_by: Column,
) -> DataFrame:
    """Inner-join ``facts`` to a materialised ``lookup``, salting hot keys across tasks by the hash of ``salt_by``.

    ``lookup`` must have one row per key, with that key's number of fact rows in ``count_col``. The counts must sum to
    at most ``total_rows``. This keeps the number of hot keys below twice the parallelism, which bounds the broadcast.
    """
    rows_per_salt = max(
        total_rows // (2 * get_parallelism(facts.sparkSession)) + 1, MIN_HOT_ROWS
    )
    num_salts = F.expr(f"int(ceil({count_col} / {rows_per_salt}))")
    hot_keys = lookup.filter(f"{count_col} > {rows_per_salt}").select(
        *keys, num_salts.alias("_parts")
    )
    salted_facts = facts.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.expr("nvl(_parts, 1)"))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_parts")
        .join(replicated_lookup, [*keys, "_salt"])
        .drop("_salt")
    )


def sample_training_data(
    labelled: DataFrame, max_rows: int, max_bytes: int, balanced: bool = False
) -> DataFrame:
    """Return a deterministic random sample of distinct (text, label) rows, up to ``max_rows`` and ``max_bytes`` of text.

    Texts are never truncated. If ``balanced``, each label gets roughly the same number of rows, where it has enough.
    """
    valid_rows = labelled.filter("label IS NOT NULL AND text != ''")
    hashed = valid_rows.selectExpr("text", "label", "xxhash64(text, label) AS draw")
    sizes = hashed.groupBy("draw", "label").agg(
        F.max(F.octet_length("text")).alias("size")
    )
    sort_key = F.col("draw")
    if balanced:
        sizes = store(sizes)
        sizes = join_lookup(sizes, sizes.groupBy("label").count(), ["label"])
        sort_key = (sort_key + 2.0**63) * F.col("count")
    sampled_hashes = []
    for row in sizes.orderBy(sort_key, "draw").take(max_rows):
        if row.size <= max_bytes:
            sampled_hashes.append(row.draw)
            max_bytes -= row.size
    sampled_hashes_df = labelled.sparkSession.range(1).select(
        F.explode(id_array(sampled_hashes)).alias("draw")
    )
    return hashed.join(
        F.broadcast(sampled_hashes_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])
