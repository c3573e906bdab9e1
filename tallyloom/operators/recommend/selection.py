"""Top-k selection and thresholding of each user's array of candidate scores. Both are row-wise and need no shuffle.

Spark interprets its array functions element by element, so sorting is vectorised with NumPy over whole batches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.functions.numbers import TOLERANCE
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.recommend.candidates import (
    CANDIDATE_POSITION,
    CandidateItems,
    Candidates,
)
from tallyloom.operators.recommend.cells import ITEM
from tallyloom.operators.recommend.packed import as_lists, as_matrix

DEFAULT_TOP_K = 5
DECISION_QUANTILE = 0.95


def explode_scores(
    df: DataFrame, scores_col: str, candidates: CandidateItems, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode the score array into one row per candidate, with ``keep_cols``, item_id and score."""
    exploded_df = df.select(
        *keep_cols, F.posexplode(scores_col).alias(CANDIDATE_POSITION, "score")
    )
    return (
        Candidates.of(df.sparkSession, candidates)
        .at_places(exploded_df)
        .select(*keep_cols, ITEM, "score")
    )


def select_top_candidates(
    df: DataFrame,
    scores_col: str,
    candidates: CandidateItems,
    keep_cols: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each row's top ``k`` candidates: rank_no, item_id and score. Ties at six decimals go to the higher id."""

    @F.arrow_udf("array<bigint>")
    def top_k_positions(score_arrays: pa.Array) -> pa.Array:
        return as_lists(top_k_indices(as_matrix(score_arrays), k))

    top_df = df.select(
        *keep_cols,
        scores_col,
        F.posexplode(top_k_positions(scores_col)).alias("_better", CANDIDATE_POSITION),
    )
    top_df = top_df.selectExpr(
        *keep_cols,
        "_better + 1 AS rank_no",
        CANDIDATE_POSITION,
        f"`{scores_col}`[int({CANDIDATE_POSITION})] AS score",
    )
    return (
        Candidates.of(df.sparkSession, candidates)
        .at_places(top_df)
        .select(*keep_cols, "rank_no", ITEM, "score")
    )


def average(*scores: ColumnOrName) -> Column:
    """Return the unweighted element-wise mean of several score arrays. A null entry in any of them yields NaN."""

    @F.arrow_udf("array<double>")
    def average_scores(*score_arrays: pa.Array) -> pa.Array:
        return as_lists(
            snap_to_zero(sum(map(as_matrix, score_arrays)) / len(score_arrays))
        )

    return average_scores(*scores)


def array_quantile(scores: ColumnOrName, q: float = DECISION_QUANTILE) -> Column:
    """Return the linearly interpolated quantile of a score array."""

    @F.arrow_udf("double")
    def quantile(score_arrays: pa.Array) -> pa.Array:
        return pa.array(_row_quantiles(as_matrix(score_arrays), q))

    return quantile(scores)


def binarise(scores: ColumnOrName, q: float = DECISION_QUANTILE) -> Column:
    """Apply ``is_above_quantile`` to a score array, returning an array of 0/1 flags."""

    @F.arrow_udf("array<int>")
    def flags(score_arrays: pa.Array) -> pa.Array:
        return as_lists(is_above_quantile(as_matrix(score_arrays), q).astype(np.int32))

    return flags(scores)


def join_catalogue(
    df: DataFrame, catalogue: DataFrame, item_col: str = ITEM
) -> DataFrame:
    """Join to a materialised catalogue on ``item_col``. Items missing from the catalogue are dropped."""
    return join_lookup(df, catalogue, [item_col], stored=True)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores. Ties at six decimals go to the higher index."""
    return np.argsort(_to_millionths(scores), axis=1, kind="stable")[:, ::-1][:, :k]


def is_above_quantile(scores: np.ndarray, q: float = DECISION_QUANTILE) -> np.ndarray:
    """Flag scores strictly above their row's ``q`` quantile, at six decimals. Rows containing NaN are all False."""
    rounded_scores = _to_millionths(scores)
    return rounded_scores > _row_quantiles(rounded_scores, q)[:, None]


def snap_to_zero(scores: np.ndarray) -> np.ndarray:
    """Replace scores within floating-point tolerance of 0 with exactly 0."""
    return np.where(np.abs(scores) <= TOLERANCE, 0.0, scores)


def _to_millionths(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * 1e6)


def _row_quantiles(scores: np.ndarray, q: float) -> np.ndarray:
    return np.quantile(scores, q, axis=1) if scores.size else np.zeros(len(scores))
