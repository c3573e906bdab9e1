"""Weighted matrix factorisation for implicit feedback, giving positive ratings higher confidence than unrated items.

Implements Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008. A cell has
target 1 and weight ``1 + confidence`` if its rating is positive, and target 0 and weight 1 otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.operators.recommend import packed
from tallyloom.operators.recommend.candidates import CandidateItems, Candidates
from tallyloom.operators.recommend.cells import ITEM, RATING, USER
from tallyloom.operators.recommend.factors import RANK
from tallyloom.operators.recommend.selection import DEFAULT_TOP_K, select_top_candidates
from tallyloom.operators.recommend.table_scores import FactorScores
from tallyloom.workspace import materialise


@dataclass(frozen=True)
class ImplicitModel:
    """Model hyperparameters. ``penalty`` is the L2 regularisation strength."""

    rank: int = RANK
    confidence: float = 3.0
    penalty: float = 0.1
    passes: int = 8
    seed: int = 0

    def solve(self, gram: np.ndarray, positive_moments: np.ndarray) -> np.ndarray:
        """Solve for user or item factors, given the fixed side's Gram matrix and moments over positive ratings."""
        sums = positive_moments[:, : self.rank]
        products = positive_moments[:, self.rank :].reshape(-1, self.rank, self.rank)
        weighted_gram = (
            gram + self.confidence * products + self.penalty * np.eye(self.rank)
        )
        return np.linalg.solve(weighted_gram, (1 + self.confidence) * sums[:, :, None])[
            :, :, 0
        ]


def recommend_implicit(
    cells: DataFrame,
    candidates: CandidateItems,
    model: ImplicitModel = ImplicitModel(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Fit by alternating least squares (ALS) and return each user's top ``k`` candidates: rank_no, item_id and score.

    The normal equations are additive, so no task has to collect all raters of a popular item. Item factors are sent
    to the tasks if they fit in memory; otherwise both user and item factors are DataFrames. Initialisation, updates
    and results are the same on both paths.
    """
    spark = cells.sparkSession
    candidates = Candidates.of(spark, candidates)
    item_ids = (
        None
        if candidates.ids is None
        else packed.build_item_index(cells, model.rank * (model.rank + 1))
    )
    if item_ids is None:
        return _fit_distributed(cells, model).best(
            cells.select(USER).distinct(), candidates, k
        )
    index = np.union1d(item_ids, candidates.ids)
    packed_df = packed.pack_and_materialise(cells)
    initial_factors = _init_item_factors(
        spark.createDataFrame(pa.table({ITEM: item_ids})), model
    ).toArrow()
    factors = np.zeros((len(index), model.rank))
    if len(item_ids):
        factors[np.searchsorted(index, initial_factors[ITEM])] = packed.as_matrix(
            initial_factors["factors"].combine_chunks()
        )
    for _ in range(model.passes):
        factors = _update_item_factors(packed_df, index, factors, model)
    gram = factors.T @ factors
    candidate_factors = factors[np.searchsorted(index, candidates.ids)]

    def predict(block: packed.Block) -> list[np.ndarray]:
        positions, preferences = _build_preference_matrix(block, index)
        return [
            model.solve(gram, preferences @ _append_outer_products(factors[positions]))
            @ candidate_factors.T
        ]

    return select_top_candidates(
        packed.map_blocks(packed_df, len(index), ["scores"], predict),
        "scores",
        candidates,
        [USER],
        k,
    )


def _init_item_factors(items_df: DataFrame, model: ImplicitModel) -> DataFrame:
    """Initialise pseudo-random factors with unit variance, determined only by the item id and the seed."""
    factor_exprs = (
        f"xxhash64({ITEM}, {i}, {model.seed}L) * sqrt(3) / pow(2, 63)"
        for i in range(model.rank)
    )
    return items_df.selectExpr(ITEM, f"array({', '.join(factor_exprs)}) AS factors")


def _update_item_factors(
    packed_df: DataFrame, index: np.ndarray, factors: np.ndarray, model: ImplicitModel
) -> np.ndarray:
    gram, rank = factors.T @ factors, model.rank

    def accumulate_user_moments(acc: np.ndarray, block: packed.Block) -> None:
        positions, preferences = _build_preference_matrix(block, index)
        user_moments = _append_outer_products(
            model.solve(gram, preferences @ _append_outer_products(factors[positions]))
        )
        acc[positions] += preferences.T @ user_moments
        acc[-1] += user_moments.sum(axis=0)

    # One row of moments per item, summed over users who rated it positively, plus a final row summed over all users.
    totals = packed.sum_blocks(
        packed_df,
        len(index),
        (len(index) + 1, rank * (rank + 1)),
        accumulate_user_moments,
    )
    return model.solve(totals[-1, rank:].reshape(rank, rank), totals[:-1])


def _fit_distributed(cells: DataFrame, model: ImplicitModel) -> FactorScores:
    positives_df = materialise(cells.filter(F.col(RATING) > 0).select(USER, ITEM))
    item_factors_df = materialise(
        _init_item_factors(cells.select(ITEM).distinct(), model)
    )
    for _ in range(model.passes):
        item_factors_df = _solve_factors(
            positives_df, _solve_factors(positives_df, item_factors_df, model), model
        )
    return FactorScores(
        _solve_factors(positives_df, item_factors_df, model),
        item_factors_df,
        model.rank,
    )


def _solve_factors(
    positives_df: DataFrame, fixed_df: DataFrame, model: ImplicitModel
) -> DataFrame:
    """Run one ALS half-step: solve for user factors given materialised item factors, or vice versa."""
    fixed_key, _ = fixed_df.columns
    target_key = USER if fixed_key == ITEM else ITEM
    dims = range(model.rank)
    terms = [
        *(f"factors[{i}]" for i in dims),
        *(f"factors[{min(i, j)}] * factors[{max(i, j)}]" for i in dims for j in dims),
    ]
    moments = F.expr(
        f"array({', '.join(f'nvl(sum({term}), 0D)' for term in terms)}) AS moments"
    )
    gram = np.reshape(
        fixed_df.agg(moments).first().moments[model.rank :], (model.rank, model.rank)
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1,
                "factors",
                packed.as_lists(model.solve(gram, packed.as_matrix(batch["moments"]))),
            )

    moments_df = (
        join_lookup(positives_df, fixed_df, [fixed_key], stored=True)
        .groupBy(target_key)
        .agg(moments)
    )
    return materialise(
        moments_df.mapInArrow(
            solve_batches, f"{target_key} bigint, factors array<double>"
        )
    )


def _build_preference_matrix(
    block: packed.Block, index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the block's items in ``index``, and a binary user-item matrix of positive ratings."""
    item_ids = np.unique(block.items)
    return np.searchsorted(index, item_ids), (block.dense(item_ids) > 0).astype(float)


def _append_outer_products(factors: np.ndarray) -> np.ndarray:
    """Concatenate each vector with its flattened outer product with itself."""
    count, rank = factors.shape
    return np.hstack(
        [
            factors,
            (factors[:, :, None] * factors[:, None, :]).reshape(count, rank * rank),
        ]
    )
