"""Candidate items for recommendation, stored as a DataFrame so that their number is not limited."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import id_array
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_index
from tallyloom.operators.recommend import packed
from tallyloom.operators.recommend.cells import ITEM, RATING, drop_zero_ratings
from tallyloom.workspace import materialise

IS_CANDIDATE = "is_candidate"
CANDIDATE_POSITION = "place"


class Candidates:
    """The distinct items of a DataFrame, each with a zero-based ``CANDIDATE_POSITION`` in ascending id order.

    If the set is small enough for a dense model, ``ids`` holds the item ids to avoid joins. Otherwise it is None.
    """

    def __init__(self, items_df: DataFrame):
        self.ids = packed.build_item_index(items_df.dropna(subset=ITEM))
        if self.ids is None:
            distinct_df = materialise(
                items_df.select(F.col(ITEM).cast("bigint")).dropna().distinct()
            )
            self.table = materialise(
                with_row_index(distinct_df, [ITEM], CANDIDATE_POSITION)
            )
        else:
            self.table = items_df.sparkSession.range(1).select(
                F.posexplode(id_array(self.ids)).alias(CANDIDATE_POSITION, ITEM)
            )

    @classmethod
    def of(
        cls, spark: SparkSession, items: "Candidates | Iterable[int]"
    ) -> "Candidates":
        """Build ``Candidates`` from an iterable of item ids, or return an existing instance unchanged."""
        return (
            items
            if isinstance(items, cls)
            else cls(spark.range(1).select(F.explode(id_array(items)).alias(ITEM)))
        )

    @cached_property
    def count(self) -> int:
        return self.table.count() if self.ids is None else len(self.ids)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``IS_CANDIDATE`` flag to a DataFrame with an item column."""
        if self.ids is None:
            flags_df = self.table.select(ITEM, F.lit(True).alias(IS_CANDIDATE))
            flagged_df = join_lookup(df, flags_df, [ITEM], "left", stored=True)
            return flagged_df.withColumn(IS_CANDIDATE, F.isnotnull(IS_CANDIDATE))
        ids_sql = ", ".join(f"{item}L" for item in self.ids.tolist())
        return df.withColumn(
            IS_CANDIDATE, F.expr(f"{ITEM} IN ({ids_sql})" if ids_sql else "false")
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose item is a candidate."""
        return self.mark(df).filter(IS_CANDIDATE).drop(IS_CANDIDATE)

    def at_places(self, df: DataFrame) -> DataFrame:
        """Replace the ``CANDIDATE_POSITION`` column with the corresponding item id."""
        if self.ids is None:
            return join_lookup(
                df.withColumn(
                    CANDIDATE_POSITION, F.col(CANDIDATE_POSITION).cast("bigint")
                ),
                self.table,
                [CANDIDATE_POSITION],
                stored=True,
            ).drop(CANDIDATE_POSITION)
        return df.withColumn(
            ITEM, id_array(self.ids)[F.col(CANDIDATE_POSITION).cast("int")]
        ).drop(CANDIDATE_POSITION)


CandidateItems = Candidates | Iterable[int]


def split_ratings(
    cells: DataFrame, candidates: Candidates
) -> tuple[DataFrame, DataFrame]:
    """Split the non-zero cells into profile ratings and candidate ratings."""
    flagged_df = candidates.mark(drop_zero_ratings(cells))
    return flagged_df.filter(~F.col(IS_CANDIDATE)).drop(
        IS_CANDIDATE
    ), flagged_df.filter(IS_CANDIDATE).drop(IS_CANDIDATE)


def mask_candidate_ratings(
    cells: DataFrame, candidates: Candidates, user_condition: Column
) -> DataFrame:
    """Set candidate ratings to 0 for the users matching ``user_condition``."""
    rating = F.when(user_condition & F.col(IS_CANDIDATE), 0.0).otherwise(F.col(RATING))
    return candidates.mark(cells).withColumn(RATING, rating).drop(IS_CANDIDATE)
