"""Reference implementations of the recommenders, using dense in-memory matrices."""

import numpy as np
import pandas as pd

from tallyloom.sources.tables import get_table_path


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of two matrices."""
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / np.where(norm_products > 0, norm_products, 1)


def compute_projection_matrix(train: np.ndarray, rank: int = 10) -> np.ndarray:
    singular_vectors = np.linalg.svd(train, full_matrices=False).Vh[
        : min(rank, np.linalg.matrix_rank(train))
    ]
    return singular_vectors.T @ singular_vectors


def flags(scores: np.ndarray) -> np.ndarray:
    return scores.round(6) > np.quantile(scores.round(6), 0.95, axis=1, keepdims=True)


class DenseRatings:
    """Dense ``train`` and ``test`` rating matrices for a data directory, with a column for each business ID in it."""

    def __init__(self, data_dir: str):
        ratings, new_user_ratings, businesses = (
            pd.read_parquet(get_table_path(data_dir, name))
            for name in ("ratings", "new_user_ratings", "businesses")
        )
        self.items = np.unique(
            np.concatenate(
                [table.business_id for table in (ratings, new_user_ratings, businesses)]
            )
        )
        self.rated = np.isin(self.items, ratings.business_id)
        self.chosen = np.isin(
            self.items, businesses.business_id[businesses.is_candidate]
        )
        self.candidates = self.items[self.chosen].tolist()
        self.names = dict(zip(businesses.business_id, businesses.business_name))
        self.users, self.train = self._matrix(ratings)
        self.new_users, self.test = self._matrix(new_user_ratings)

    def new_user_scores(
        self, train: np.ndarray, test: np.ndarray
    ) -> dict[str, np.ndarray]:
        is_candidate = self.chosen
        is_profile = ~self.chosen
        scores = {
            "user_user": cosine_similarities(test[:, is_profile], train[:, is_profile])
            @ train[:, is_candidate],
            "item_item": test[:, is_profile]
            @ cosine_similarities(train.T[is_profile], train.T[is_candidate]),
            "latent": (test @ compute_projection_matrix(train))[:, is_candidate],
        }
        return scores | {"ensemble": np.mean(list(scores.values()), axis=0)}

    def member_scores(self, user_index: int) -> dict[str, np.ndarray]:
        user_row = self.train[[user_index]]
        other_rows = self.train[np.arange(len(self.train)) != user_index]
        return {
            "user_user": (
                cosine_similarities(
                    user_row[:, ~self.chosen], other_rows[:, ~self.chosen]
                )
                @ other_rows[:, self.chosen]
            )[0],
            "item_item": user_row[0].clip(0)
            @ cosine_similarities(other_rows.T, other_rows.T[self.chosen]),
            "latent": (user_row[0] @ compute_projection_matrix(self.train))[
                self.chosen
            ],
        }

    def held_out(self) -> dict[str, np.ndarray]:
        """Return each method's out-of-fold scores for all training users, with their candidate ratings masked."""
        scores = {}
        for fold in range(5):
            in_fold = np.array(self.users) % 5 == fold
            for method, fold_scores in self.new_user_scores(
                self.train[~in_fold], self.train[in_fold] * ~self.chosen
            ).items():
                scores.setdefault(
                    method, np.zeros((len(self.users), len(self.candidates)))
                )[in_fold] = fold_scores
        return scores

    def top_five(self, scores: np.ndarray) -> list[tuple]:
        top_items = sorted(zip(scores.round(6), self.candidates, scores), reverse=True)[
            :5
        ]
        return [
            (rank, item, self.names[item], score)
            for rank, (_, item, score) in enumerate(top_items, 1)
        ]

    def _matrix(self, ratings: pd.DataFrame) -> tuple[list[int], np.ndarray]:
        users, row_indices = np.unique(ratings.iloc[:, 0], return_inverse=True)
        matrix = np.zeros((len(users), len(self.items)))
        matrix[row_indices, np.searchsorted(self.items, ratings.business_id)] = (
            ratings.rating.where(np.isfinite(ratings.rating), 0)
        )
        return users.tolist(), matrix
