"""Business recommendations from a rating matrix.

The input tables are ``ratings`` (user_id, business_id, rating), ``new_ratings`` (new_user_id, business_id, rating)
and ``businesses`` (business_id, business_name, is_candidate).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import to_millionths
from tallyloom.functions.text import format_score
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.recommend import implicit, scoring, selection, similarity
from tallyloom.operators.recommend.candidates import Candidates, mask_candidate_ratings
from tallyloom.operators.recommend.cells import ITEM, USER, to_rating_cells
from tallyloom.operators.recommend.factors import RANK, Factors
from tallyloom.operators.recommend.neighbours import find_similar_users
from tallyloom.operators.recommend.recommenders import (
    ItemItemWithoutSelf,
    Latent,
    Recommender,
    UserUser,
)

BUSINESS = "business_id"
NEW_USER_ID = "new_user_id"

# Recommenders for users who appear in the training matrix.
TRAINING_USER_RECOMMENDERS = {
    r.name: r for r in (UserUser(skip_self=True), ItemItemWithoutSelf(), Latent())
}


def get_training_cells(ratings: DataFrame) -> DataFrame:
    """Convert the training ratings to rating matrix cells."""
    return to_rating_cells(ratings, item=BUSINESS)


def get_new_user_cells(new_ratings: DataFrame) -> DataFrame:
    """Convert the new users' ratings to rating matrix cells."""
    return to_rating_cells(new_ratings, user=NEW_USER_ID, item=BUSINESS)


def get_candidates(businesses: DataFrame) -> Candidates:
    """Return the businesses that are eligible for recommendation."""
    return Candidates(
        businesses.filter("is_candidate").select(F.col(BUSINESS).alias(ITEM))
    )


def get_user_at_row(ratings: DataFrame, row_index: int) -> int | None:
    """Return the user id at the zero-based ``row_index`` in id order, or None if the index is out of range."""
    users = ratings.select(USER).distinct().orderBy(USER).take(row_index + 1)
    return users[row_index][USER] if len(users) > row_index else None


def add_business_names(
    recommendations_df: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Join names onto ``Model.lists`` output: method, user_id, rank_no, business_id, business_name and score."""
    names_df = businesses.filter("is_candidate").drop("is_candidate")
    recommendations_df = selection.join_catalogue(
        recommendations_df.withColumnRenamed(ITEM, BUSINESS), names_df, BUSINESS
    )
    return recommendations_df.select(
        "method", USER, "rank_no", BUSINESS, "business_name", "score"
    )


def recommend_for_training_users(
    ratings: DataFrame, businesses: DataFrame, method: str
) -> DataFrame:
    """Recommend businesses, with names, to every training user. ``method`` is a ``TRAINING_USER_RECOMMENDERS`` key."""
    cells = get_training_cells(ratings)
    model = scoring.Model(
        cells,
        get_candidates(businesses),
        [TRAINING_USER_RECOMMENDERS[method]],
        for_members=True,
    )
    return add_business_names(model.lists(cells), businesses).drop("method")


def build_user_report(
    ratings: DataFrame, businesses: DataFrame, user_id: int | None
) -> DataFrame:
    """Return one training user's recommendations from each method, with a printable ``report_line``."""
    cells = get_training_cells(ratings)
    model = scoring.Model(
        cells, get_candidates(businesses), list(TRAINING_USER_RECOMMENDERS.values())
    )
    recommendations_df = add_business_names(
        model.lists(cells.filter(F.col(USER) == user_id)), businesses
    )
    report_line = format_score("business_name", "score").alias("report_line")
    return recommendations_df.select(
        "method", "rank_no", USER, BUSINESS, "business_name", "score", report_line
    )


def score_new_users(
    ratings: DataFrame,
    new_ratings: DataFrame,
    businesses: DataFrame,
    recommender: Recommender,
) -> DataFrame:
    """Score every (new user, candidate) pair with the given recommender."""
    candidates = get_candidates(businesses)
    scores_df = scoring.score(
        get_training_cells(ratings),
        get_new_user_cells(new_ratings),
        candidates,
        recommender,
    )
    return _explode_new_user_scores(scores_df, recommender.name, candidates)


def compute_positional_latent_scores(
    ratings: DataFrame, new_ratings: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Give each (new user, candidate) pair the latent score of the training user (user_id) at the same row index."""
    candidates = get_candidates(businesses)
    scores_df = scoring.score_latent_by_position(
        get_training_cells(ratings), get_new_user_cells(new_ratings), candidates
    )
    exploded_df = _explode_new_user_scores(
        scores_df, Latent.name, candidates, "matched_user"
    )
    return exploded_df.select(
        NEW_USER_ID, BUSINESS, F.col("matched_user").alias(USER), "score"
    )


def compute_ensemble_scores(
    ratings: DataFrame, new_ratings: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return the ensemble score of every (new user, candidate) pair, with the user's recommendation ``threshold``."""
    candidates = get_candidates(businesses)
    scores_df = scoring.score_ensemble(
        get_training_cells(ratings), get_new_user_cells(new_ratings), candidates
    )
    scores_df = scores_df.withColumn("threshold", selection.array_quantile("ensemble"))
    return _explode_new_user_scores(scores_df, "ensemble", candidates, "threshold")


def recommend_ensemble(
    ratings: DataFrame,
    new_ratings: DataFrame,
    businesses: DataFrame,
    positional: bool = False,
    rank: int = RANK,
    quantile: float = selection.DECISION_QUANTILE,
) -> DataFrame:
    """Return a ``flags`` array per new user, marking candidates (in id order) scored above the user's ``quantile``."""
    candidates = get_candidates(businesses)
    scores_df = scoring.score_ensemble(
        get_training_cells(ratings),
        get_new_user_cells(new_ratings),
        candidates,
        positional,
        rank,
    )
    return scores_df.select(
        F.col(USER).alias(NEW_USER_ID),
        selection.binarise("ensemble", quantile).alias("flags"),
    )


def implicit_lists(
    ratings: DataFrame, businesses: DataFrame, hold_out_every: int | None = 5
) -> DataFrame:
    """Return each user's top five candidates from the implicit-feedback model, with scores rounded to six decimals.

    The candidate ratings of users whose id is a multiple of ``hold_out_every`` are held out from training, so that
    their recommendations can be evaluated against those ratings.
    """
    cells = get_training_cells(ratings)
    candidates = get_candidates(businesses)
    if hold_out_every:
        cells = mask_candidate_ratings(
            cells, candidates, F.col(USER) % hold_out_every == 0
        )
    recommendations_df = implicit.recommend_implicit(cells, candidates)
    return recommendations_df.withColumnRenamed(ITEM, BUSINESS).withColumn(
        "score", to_millionths("score") / 1e6
    )


def compute_business_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the shared rater count, dot product and cosine similarity of every co-rated pair of businesses."""
    pairs_df = similarity.compute_item_similarity(get_training_cells(ratings))
    return pairs_df.withColumnsRenamed({"item_a": "business_a", "item_b": "business_b"})


def find_similar_businesses(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each business's five nearest neighbours by cosine similarity, using only businesses in the catalogue."""
    catalogued_df = join_lookup(
        ratings, businesses.select(BUSINESS), [BUSINESS], stored=True
    )
    names_df = businesses.selectExpr(
        f"{BUSINESS} AS similar_id", "business_name AS similar_name"
    )
    similar_df = selection.join_catalogue(
        similarity.find_similar_items(get_training_cells(catalogued_df)),
        names_df,
        "similar_id",
    )
    return similar_df.select(
        F.col(ITEM).alias(BUSINESS), "rank_no", "similar_id", "similar_name", "cosine"
    )


def find_new_user_neighbours(
    ratings: DataFrame, new_ratings: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return each new user's approximate ten nearest training users by profile similarity."""
    neighbours_df = find_similar_users(
        get_training_cells(ratings),
        get_new_user_cells(new_ratings),
        get_candidates(businesses),
    )
    return neighbours_df.select(
        F.col("seeker").alias(NEW_USER_ID), "rank_no", USER, "cosine"
    )


def explode_factors(factors: Factors) -> DataFrame:
    """Return one row per factor and business: factor_no, business_id, sigma and loading."""
    sigma = F.lit(factors.sigma.tolist()).cast("array<double>")[F.col("factor_no") - 1]
    return factors.loadings().select(
        "factor_no", F.col(ITEM).alias(BUSINESS), sigma.alias("sigma"), "loading"
    )


def _explode_new_user_scores(
    scores_df: DataFrame, scores_col: str, candidates: Candidates, *keep_cols: str
) -> DataFrame:
    exploded_df = selection.explode_scores(
        scores_df, scores_col, candidates, [USER, *keep_cols]
    )
    return exploded_df.select(
        F.col(USER).alias(NEW_USER_ID), F.col(ITEM).alias(BUSINESS), "score", *keep_cols
    )
