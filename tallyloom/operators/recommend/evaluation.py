"""Evaluation of recommenders on held-out ratings, and hyperparameter tuning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio_or_zero
from tallyloom.operators.recommend.candidates import CandidateItems
from tallyloom.operators.recommend.cells import RATING, USER
from tallyloom.operators.recommend.factors import latent_factors
from tallyloom.operators.recommend.packed import BatchReducer, as_matrix
from tallyloom.operators.recommend.scoring import ENSEMBLE, HIDDEN, score_held_out
from tallyloom.operators.recommend.selection import is_above_quantile

_ENSEMBLE_NAMES = [recommender.name for recommender in ENSEMBLE]

# Eigenvalues below this threshold indicate collinearity once the columns are scaled to unit norm.
_COLLINEARITY_TOLERANCE = 1e-12


def cross_validate(
    cells: DataFrame, candidates: CandidateItems, folds: int = 5
) -> DataFrame:
    """Compute precision, recall and F1 across all folds for the binary predictions of each method and the ensemble.

    A candidate is relevant if its held-out rating is positive.
    """
    methods = [*_ENSEMBLE_NAMES, "ensemble"]
    count_columns = ["n_recommended", "n_relevant", "n_hits"]

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, relevant = [
                as_matrix(batch[name]) for name in _ENSEMBLE_NAMES
            ], as_matrix(batch[HIDDEN]) > 0
            predictions = [
                is_above_quantile(method_scores)
                for method_scores in (*scores, sum(scores) / len(scores))
            ]
            counts = np.array(
                [
                    (mask.sum(), relevant.sum(), (mask & relevant).sum())
                    for mask in predictions
                ]
            )
            yield pa.record_batch([methods, *counts.T], ["method", *count_columns])

    schema = ", ".join(["method string", *(f"{name} bigint" for name in count_columns)])
    zero_counts_df = cells.sparkSession.range(1).select(
        F.explode(F.lit(methods)), *(F.lit(0) for _ in count_columns)
    )
    partial_counts_df = score_held_out(
        cells, candidates, ENSEMBLE, folds, BatchReducer(count_outcomes, schema)
    ).union(zero_counts_df)
    counts_df = partial_counts_df.groupBy("method").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return counts_df.withColumns(
        {
            "precision_score": ratio_or_zero("n_hits", "n_recommended"),
            "recall_score": ratio_or_zero("n_hits", "n_relevant"),
            "f1": ratio_or_zero(
                2 * F.col("n_hits"), F.col("n_recommended") + F.col("n_relevant")
            ),
        }
    )


def fit_blend_weights(
    cells: DataFrame, candidates: CandidateItems, folds: int = 5
) -> DataFrame:
    """Fit each recommender's ``weight`` to the held-out ratings by least squares, and report the blend's ``rmse``.

    No intercept is fitted. If the solution is not unique, the minimum-norm weights are returned.
    """
    names = [*_ENSEMBLE_NAMES, HIDDEN]
    scores_df = score_held_out(cells, candidates, ENSEMBLE, folds).select(
        F.inline(F.arrays_zip(*names))
    )
    n, *sums = scores_df.selectExpr(
        "count(*)", *(f"coalesce(sum({a} * {b}), 0)" for a in names for b in names)
    ).first()
    gram = np.reshape(sums, (len(names), len(names)))
    weights = min_norm_least_squares(gram[:-1, :-1], gram[:-1, -1])
    residual_coeffs = np.append(weights, -1.0)
    rmse = np.sqrt(max(residual_coeffs @ gram @ residual_coeffs, 0.0) / max(n, 1))
    table = {
        "method": _ENSEMBLE_NAMES,
        "weight": weights,
        "rmse": [rmse] * len(weights),
    }
    return cells.sparkSession.createDataFrame(pa.table(table))


def min_norm_least_squares(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of normal equations whose columns may differ widely in scale.

    User-based scores grow with the number of users and the others do not, so they can be many orders of magnitude
    apart. Without rescaling the columns first, the small ones would be mistaken for floating-point error.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    directions = eigenvectors / scale[:, None]
    is_significant = eigenvalues > _COLLINEARITY_TOLERANCE
    solution = directions[:, is_significant] @ (
        directions[:, is_significant].T @ rhs / eigenvalues[is_significant]
    )
    null_basis = np.linalg.qr(directions[:, ~is_significant]).Q
    return solution - null_basis @ (null_basis.T @ solution)


def reconstruction_errors_by_rank(cells: DataFrame, max_rank: int = 20) -> DataFrame:
    """Return each rank's singular value, cumulative share of the sum of squares explained, and RMSE over all cells."""
    factors = latent_factors(cells, max_rank)
    n_users, sum_of_squares = cells.agg(
        F.count_distinct(USER), F.sum(F.col(RATING) * F.col(RATING))
    ).first()
    explained = np.minimum(np.cumsum(factors.sigma**2) / (sum_of_squares or 1.0), 1.0)
    if len(explained) < max_rank:
        # The factors cover the full rank of the matrix, so any residual is floating-point error.
        explained[-1:] = 1.0
    table = {
        "n_factors": np.arange(1, len(explained) + 1, dtype=np.int32),
        "sigma": factors.sigma,
        "explained": explained,
        "rmse": np.sqrt(
            (1 - explained)
            * (sum_of_squares or 0.0)
            / max(n_users * factors.items.count(), 1)
        ),
    }
    return cells.sparkSession.createDataFrame(pa.table(table))
