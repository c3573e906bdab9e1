"""Rating matrix queries: ingestion, similarity, recommendations and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import ratings as rating_jobs
from tallyloom.jobs import recommendations as model_jobs
from tallyloom.operators.recommend import evaluation, similarity
from tallyloom.operators.recommend.factors import approximate_factors
from tallyloom.operators.recommend.recommenders import ItemItem, Latent, UserUser
from tallyloom.plans import recommendations
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import make_unique_path

# Single-user queries default to the user at this row index of the rating matrix.
DEFAULT_USER_ROW = 3


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip business names through a headerless file and return them indexed by position."""
    path = make_unique_path(spark, "catalogue")
    rating_jobs.catalogue_export(spark, get_table_path(data_dir, "businesses"), path)
    return rating_jobs.catalogue_load(spark, path, line_ending="\n")


def matrix_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dense matrix files and return their non-zero cells."""
    table_paths = get_table_path(data_dir, "matrix_lines"), get_table_path(
        data_dir, "businesses"
    )
    return rating_jobs.matrix_ingest(
        spark, *table_paths, make_unique_path(spark, "matrix")
    )


def matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip new-user ratings through a dense matrix file and return the cells indexed by position."""
    table_paths = get_table_path(data_dir, "new_user_ratings"), get_table_path(
        data_dir, "businesses"
    )
    return rating_jobs.matrix_export(
        spark,
        *table_paths,
        make_unique_path(spark, "dense-matrix"),
        make_unique_path(spark, "quarantine")
    )


def ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all rating changes into the matrix and return each cell with the ID of its latest change."""
    table_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "rating_changes"
    )
    return rating_jobs.ratings_merge(
        spark, *table_paths, make_unique_path(spark, "rating-store")
    )


def user_similarity(
    spark: SparkSession, data_dir: str, user: int | None = None
) -> DataFrame:
    """Compute cosine similarity between one user and every other user over the profile businesses."""
    target_user = _resolve_user(spark, data_dir, user)
    return similarity.compute_user_similarity(
        _load_training_cells(spark, data_dir),
        target_user,
        _load_candidates(spark, data_dir),
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise dot products (the Gram matrix) and cosine similarities between businesses."""
    return recommendations.compute_business_similarity(load(spark, data_dir, "ratings"))


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar businesses for each business, based on user ratings."""
    return recommendations.find_similar_businesses(
        *_load_training_tables(spark, data_dir)
    )


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new user's ten approximate nearest neighbours among the training users."""
    return recommendations.find_new_user_neighbours(
        *_load_new_user_tables(spark, data_dir)
    )


def recommend_report(
    spark: SparkSession, data_dir: str, user: int | None = None
) -> DataFrame:
    """Return one user's top five candidates from each of the three recommenders."""
    table_paths = get_table_path(data_dir, "ratings"), get_table_path(
        data_dir, "businesses"
    )
    return model_jobs.recommend_report(
        spark, *table_paths, _resolve_user(spark, data_dir, user)
    )


def recommend_user_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five candidates per user with user-user collaborative filtering."""
    return recommendations.recommend_for_training_users(
        *_load_training_tables(spark, data_dir), "user_user"
    )


def recommend_item_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five candidates per user by item-item similarity to the businesses they rated positively."""
    return recommendations.recommend_for_training_users(
        *_load_training_tables(spark, data_dir), "item_item"
    )


def recommend_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five candidates per user from the rank-10 approximation of the rating matrix."""
    return recommendations.recommend_for_training_users(
        *_load_training_tables(spark, data_dir), "latent"
    )


def implicit_factor_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five candidates per user from a weighted factor model, holding out every fifth user's candidates."""
    return recommendations.implicit_lists(*_load_training_tables(spark, data_dir))


def score_user_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate for each new user from the ratings of similar training users."""
    return recommendations.score_new_users(
        *_load_new_user_tables(spark, data_dir), UserUser()
    )


def score_item_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate for each new user by similarity to the profile businesses they rated."""
    return recommendations.score_new_users(
        *_load_new_user_tables(spark, data_dir), ItemItem()
    )


def score_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate for each new user by projecting their ratings onto the trained factors."""
    return recommendations.score_new_users(
        *_load_new_user_tables(spark, data_dir), Latent()
    )


def score_latent_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new user the latent scores of the training user at the same row index.

    Intended for reconciling results that were produced by positional matching.
    """
    return recommendations.compute_positional_latent_scores(
        *_load_new_user_tables(spark, data_dir)
    )


def score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean scores of the three recommenders for each new user, with the recommendation threshold."""
    return recommendations.compute_ensemble_scores(
        *_load_new_user_tables(spark, data_dir)
    )


def ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ensemble's binary predictions for each new user to a matrix file and return them."""
    table_paths = (
        get_table_path(data_dir, name)
        for name in ("ratings", "new_user_ratings", "businesses")
    )
    return model_jobs.ensemble_submission(
        spark, *table_paths, make_unique_path(spark, "submission")
    )


def latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top ten singular values and business factors as a model and return them."""
    return model_jobs.factor_model(
        spark,
        get_table_path(data_dir, "ratings"),
        make_unique_path(spark, "factor-model"),
    )


def latent_factors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten business factors with a method suited to wide matrices.

    The approximate factors explain nearly as much of the matrix as the exact ones.
    """
    return recommendations.explode_factors(
        approximate_factors(_load_training_cells(spark, data_dir))
    )


def latent_rank_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconstruction error of the rating matrix for each rank up to 20."""
    return evaluation.reconstruction_errors_by_rank(
        _load_training_cells(spark, data_dir)
    )


def recommender_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each recommender and the ensemble on held-out candidate ratings."""
    return evaluation.cross_validate(
        _load_training_cells(spark, data_dir), _load_candidates(spark, data_dir)
    )


def ensemble_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend weights for the three recommenders that best predict held-out ratings."""
    return evaluation.fit_blend_weights(
        _load_training_cells(spark, data_dir), _load_candidates(spark, data_dir)
    )


def _load_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in ("ratings", "businesses")]


def _load_new_user_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name)
        for name in ("ratings", "new_user_ratings", "businesses")
    ]


def _load_training_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.get_training_cells(load(spark, data_dir, "ratings"))


def _load_candidates(spark: SparkSession, data_dir: str) -> list[int]:
    return recommendations.get_candidates(load(spark, data_dir, "businesses"))


def _resolve_user(spark: SparkSession, data_dir: str, user: int | None) -> int | None:
    return (
        recommendations.get_user_at_row(
            load(spark, data_dir, "ratings"), DEFAULT_USER_ROW
        )
        if user is None
        else user
    )
