"""Persistent rating matrix, updated by merging a change feed.

Each cell takes the value of its latest change, ordered by changed_at and then change_id. A deleted cell is kept as a
tombstone (rating 0 with the change's timestamp), so a late-arriving older change cannot restore it. Merges are
therefore idempotent and independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.ranking import top_k
from tallyloom.sources.tables import SCHEMAS
from tallyloom.sources.versioned import UpsertTable
from tallyloom.workspace import materialise

CELL_KEYS = ["user_id", "business_id"]

_CELL_SCHEMA = "user_id bigint, business_id bigint, rating double, change_id bigint, changed_at timestamp_ntz"


class RatingStore:
    """Stores ratings in the ``cells`` table and quarantines changes with a null business_id in ``rejected``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.cells = UpsertTable(
            spark, f"{base_dir}/cells", _CELL_SCHEMA, CELL_KEYS, filed_by="user_id"
        )
        self.rejected = UpsertTable(
            spark, f"{base_dir}/rejected", SCHEMAS["rating_changes"], ["change_id"]
        )

    def load(self, ratings_df: DataFrame) -> None:
        """Write the initial matrix as version 0. Does nothing if the store is already initialised."""
        null_change_cols = {"change_id": F.lit(None), "changed_at": F.lit(None)}
        self.cells.replace(
            ratings_df.filter(finite_or_null("rating") != 0).withColumns(
                null_change_cols
            ),
            0,
        )

    def matrix(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-zero cells: user_id, business_id, rating and change_id (null if never changed)."""
        return (
            self.cells.read(before, within)
            .filter(F.col("rating") != 0)
            .drop("changed_at")
        )

    def merge(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``changes_df`` as ``version`` (default: the next version), unless it is already committed.

        Returns the applied changes, each with the cell's old_rating and old_change_id.
        """
        version = self.cells.next_version() if version is None else version
        self.rejected.upsert(
            changes_df.filter(F.isnull("business_id")).distinct(),
            self.rejected.next_version(),
        )

        valid_df = changes_df.filter(F.isnotnull("business_id")).select(
            *CELL_KEYS,
            F.coalesce(finite_or_null("rating"), F.lit(0.0)).alias("rating"),
            "change_id",
            "changed_at",
        )
        latest_df = materialise(
            top_k(
                valid_df, CELL_KEYS, [F.desc("changed_at"), F.desc("change_id")], 1
            ).drop("rank_no")
        )
        existing_df = self.cells.read(
            before=version, within=latest_df.select(*CELL_KEYS)
        )
        updates_df = materialise(
            latest_df.join(
                existing_df.toDF(
                    *CELL_KEYS, "old_rating", "old_change_id", "old_changed_at"
                ),
                CELL_KEYS,
                "left",
            )
            .filter(
                "old_change_id IS NULL OR (changed_at, change_id) > (old_changed_at, old_change_id)"
            )
            .fillna({"old_rating": 0.0})
        )
        self.cells.upsert(updates_df, version)
        return updates_df
