"""Row indices, cumulative sums, ranks and top-k selection that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.operators.blocks import BLOCK, partition_into_blocks
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import materialise


def with_exclusive_cumsum(
    df: DataFrame,
    amount: ColumnOrName,
    order_by: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the same group; 0 for the first row."""
    blocks = partition_into_blocks(df, keys, order_by, drop_copies)
    preceding_frame = (Window.unboundedPreceding, -1)
    block_offsets_df = blocks.pieces(F.sum(amount).alias("_carried")).withColumn(
        "_carried", F.sum("_carried").over(blocks.across.rowsBetween(*preceding_frame))
    )
    local_sums_df = blocks.rows.withColumn(
        name, F.sum(amount).over(blocks.within.rowsBetween(*preceding_frame))
    )
    total = F.coalesce(name, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return (
        blocks.attach(local_sums_df, block_offsets_df)
        .withColumn(name, total)
        .drop(BLOCK, "_carried")
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_exclusive_cumsum(df, F.lit(1), order_by, name, keys, drop_copies)


def with_rank(df: DataFrame, score: str, name: str = "rank_no") -> DataFrame:
    """Add a one-based rank by descending numeric ``score``. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    score_counts_df = materialise(
        df.groupBy(score).count().withColumn("_descending", -F.col(score))
    )
    ranks_df = with_exclusive_cumsum(
        score_counts_df, "count", ["_descending"], "_greater"
    )
    return join_lookup(
        df, ranks_df.select(score, (F.col("_greater") + 1).alias(name)), [score]
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so a hot key costs no more than others.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)
