"""Test the matrix factorisation queries and wide-catalogue fallbacks against a dense NumPy reference."""

import re

import numpy as np
import pytest

from tallyloom.operators.recommend import (
    cells,
    evaluation,
    neighbours,
    packed,
    selection,
    similarity,
)
from tallyloom.plans import recommendations
from tallyloom.queries import ratings as queries
from tallyloom.queries import ratings_sql
from tallyloom.sources.tables import load
from tests.dense_ratings import (
    DenseRatings,
    cosine_similarities,
    flags,
    compute_projection_matrix,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_query_plan,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, DenseRatings(data_dir)


@pytest.fixture
def wide_catalogue(monkeypatch):
    """Lower the model size limit so that every model exceeds it."""
    monkeypatch.setattr(packed, "MAX_MODEL_CELLS", 1)


def make_ratings_df(spark, matrix):
    rows = [
        (user, item, float(rating))
        for user, row in enumerate(matrix)
        for item, rating in enumerate(row)
    ]
    return make_df(spark, rows, "user_id bigint, item_id bigint, rating double")


def extract_loadings(factors_df):
    """Return the singular values and the loadings matrix (one column per factor) from a factor query result."""
    factors_pdf = factors_df.toPandas()
    sigma = factors_pdf.groupby("factor_no").sigma.first().to_numpy()
    return (
        sigma,
        factors_pdf.pivot(
            index="business_id", columns="factor_no", values="loading"
        ).to_numpy(),
    )


def test_tied_scores_do_not_exceed_threshold_and_rank_higher_id_first(spark):
    df = make_df(
        spark,
        [(0, list(range(100))), (1, [0.3 + 1e-9 * -i for i in range(100)])],
        "id int, s array<double>",
    )
    binarised_df = df.select("id", selection.binarise("s"))
    assert_rows_equal(binarised_df, [(0, [0] * 95 + [1] * 5), (1, [0] * 100)])
    assert df.select(selection.array_quantile("s")).first()[0] == pytest.approx(94.05)
    top_df = selection.select_top_candidates(df, "s", range(10, 110), ["id"], k=2).drop(
        "score"
    )
    assert_rows_equal(top_df, [(0, 1, 109), (0, 2, 108), (1, 1, 109), (1, 2, 108)])


def test_matrix_product(spark):
    left = np.arange(6).reshape(2, 3)
    right = np.arange(12).reshape(4, 3) - 5
    product_df = cells.matmul(
        make_ratings_df(spark, left), cells.transpose(make_ratings_df(spark, right))
    )
    assert_rows_equal(
        product_df,
        [(*index, float(value)) for index, value in np.ndenumerate(left @ right.T)],
    )


def test_single_user_report(spark, data):
    data_dir, dense = data
    expected = [
        (method, rank, dense.users[3], item, name, score, f"{name}: {score:z.3f}")
        for method, scores in dense.member_scores(3).items()
        for rank, item, name, score in dense.top_five(scores)
    ]
    assert_rows_equal(queries.recommend_report(spark, data_dir), expected)


def test_latent_recommendations_and_positional_scores(spark, data):
    data_dir, dense = data
    scores = (dense.train @ compute_projection_matrix(dense.train))[:, dense.chosen]
    expected_top = [
        (user, *entry)
        for user, row in zip(dense.users, scores)
        for entry in dense.top_five(row)
    ]
    assert_rows_equal(queries.recommend_latent(spark, data_dir), expected_top)
    aligned = zip(dense.new_users, dense.users, scores)
    expected = [
        (new_user, item, user, score)
        for new_user, user, row in aligned
        for item, score in zip(dense.candidates, row)
    ]
    assert_rows_equal(queries.score_latent_positional(spark, data_dir), expected)


def test_new_user_scores_and_binary_predictions(spark, data):
    data_dir, dense = data
    scores = dense.new_user_scores(dense.train, dense.test)

    def expected_rows(method):
        return [
            (user, item, score, row)
            for user, row in zip(dense.new_users, scores[method])
            for item, score in zip(dense.candidates, row)
        ]

    assert_rows_equal(
        queries.score_latent(spark, data_dir),
        [row[:3] for row in expected_rows("latent")],
    )
    assert_rows_equal(
        queries.score_ensemble(spark, data_dir),
        [(*row[:3], np.quantile(row[3], 0.95)) for row in expected_rows("ensemble")],
    )
    predictions = zip(dense.new_users, flags(scores["ensemble"]).astype(int))
    assert_rows_equal(
        queries.ensemble_submission(spark, data_dir),
        [(u, ",".join(map(str, f)), f.sum()) for u, f in predictions],
    )


def test_cross_validation_scores_and_counts_in_single_map_in_arrow(spark, tmp_path):
    ratings = [
        (user, item, 1.0) for user in range(10) for item in (user % 2, 2 + user % 2)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        businesses=[(item, str(item), item < 2) for item in range(4)],
    )
    result_df = queries.recommender_cross_validation(spark, data_dir)
    assert len(re.findall(r"\(\d+\) MapInArrow", get_query_plan(result_df))) == 1
    methods = ("user_user", "item_item", "latent", "ensemble")
    assert_rows_equal(
        result_df, [(method, 10, 10, 10, 1.0, 1.0, 1.0) for method in methods]
    )


def test_cross_validation_and_blend_weights(spark, data):
    data_dir, dense = data
    scores = dense.held_out()
    held_out = dense.train[:, dense.chosen]
    expected = []
    for method, predicted in (
        (method, flags(method_scores)) for method, method_scores in scores.items()
    ):
        n_predicted = predicted.sum()
        n_relevant = (held_out > 0).sum()
        hits = (held_out[predicted] > 0).sum()
        expected.append(
            (
                method,
                n_predicted,
                n_relevant,
                hits,
                hits / n_predicted,
                hits / n_relevant,
                2 * hits / (n_predicted + n_relevant),
            )
        )
    assert_rows_equal(queries.recommender_cross_validation(spark, data_dir), expected)

    base_models = list(scores)[:3]
    weights, rss, *_ = np.linalg.lstsq(
        np.column_stack([scores[name].ravel() for name in base_models]),
        held_out.ravel(),
    )
    rmse = np.sqrt(rss[0] / held_out.size)
    assert_rows_equal(
        queries.ensemble_blend_weights(spark, data_dir),
        [(*pair, rmse) for pair in zip(base_models, weights)],
    )


def test_blend_weights_handle_badly_scaled_and_collinear_scores():
    scores = np.random.default_rng(0).random((50, 3))
    badly_scaled = scores * [1e9, 1, 0.01]
    weights = np.array([2e-9, -1, 30])
    assert evaluation.min_norm_least_squares(
        badly_scaled.T @ badly_scaled, badly_scaled.T @ badly_scaled @ weights
    ) == pytest.approx(weights)
    collinear = scores[:, [0, 0, 1]] * [1, 3, 0]
    target = scores[:, 2]
    min_norm_weights = evaluation.min_norm_least_squares(
        collinear.T @ collinear, collinear.T @ target
    )
    assert min_norm_weights == pytest.approx(np.linalg.lstsq(collinear, target)[0])


def test_latent_factors_and_reconstruction_errors(spark, data):
    data_dir, dense = data
    matrix = dense.train[:, dense.rated]
    exact_sigma = np.linalg.svdvals(matrix)
    sigma, vectors = extract_loadings(queries.latent_factors(spark, data_dir))
    assert sigma == pytest.approx(exact_sigma[:10], rel=1e-9)
    assert np.allclose(
        vectors @ vectors.T, compute_projection_matrix(matrix), atol=1e-9
    )

    explained_ratio = np.cumsum(exact_sigma**2) / (matrix**2).sum()
    rmse = [
        np.sqrt(
            ((matrix - matrix @ compute_projection_matrix(matrix, rank)) ** 2).mean()
        )
        for rank in range(1, 21)
    ]
    assert_rows_equal(
        queries.latent_rank_errors(spark, data_dir),
        zip(range(1, 21), exact_sigma, explained_ratio, rmse),
    )

    sigma, vectors = extract_loadings(queries.latent_factors_approx(spark, data_dir))
    assert np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-9)
    assert (
        sigma == pytest.approx(np.linalg.norm(matrix @ vectors, axis=0))
        and list(sigma) == sorted(sigma)[::-1]
    )
    assert (sigma**2).sum() >= 0.99 * (exact_sigma[:10] ** 2).sum()


@pytest.mark.parametrize(
    "query",
    [
        queries.recommend_report,
        queries.recommend_latent,
        queries.score_latent_positional,
        queries.ensemble_submission,
        queries.latent_factors,
        queries.latent_factors_approx,
        queries.latent_rank_errors,
        queries.implicit_factor_recommend,
        queries.similar_users_approx,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_new_users_are_scored_even_without_training_users(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        businesses=[(0, "a", True), (1, "b", False)],
        new_user_ratings=[(5, 1, 1.0)],
    )
    assert_rows_equal(queries.score_ensemble(spark, data_dir), [(5, 0, 0.0, 0.0)])
    assert {
        row.f1
        for row in queries.recommender_cross_validation(spark, data_dir).collect()
    } == {0}


@pytest.mark.parametrize(
    "query",
    [
        queries.score_user_user,
        queries.score_item_item,
        queries.recommend_user_user,
        queries.recommend_item_item,
        queries.item_similarity,
    ],
)
def test_join_fallback_matches_sql_for_wide_catalogue(
    spark, awkward_dir, wide_catalogue, query
):
    assert_matches_sql(
        query(spark, awkward_dir),
        getattr(ratings_sql, query.__name__.upper()),
        awkward_dir,
    )


def test_candidate_dot_products_for_wide_catalogue(spark, wide_catalogue):
    dot_products_df = similarity.compute_item_dot_products(
        make_ratings_df(spark, [(1, 2, 0), (3, -1, 5)]), candidates=[1]
    )
    assert_rows_equal(dot_products_df, [(1, 0, 2, -1.0), (1, 2, 1, -5.0)])


def test_latent_scores_for_wide_catalogue(spark, awkward_dir, wide_catalogue):
    dense = DenseRatings(awkward_dir)
    scores = zip(
        dense.new_users, dense.new_user_scores(dense.train, dense.test)["latent"]
    )
    expected = [
        (user, *pair) for user, row in scores for pair in zip(dense.candidates, row)
    ]
    assert_rows_equal(queries.score_latent(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "folder, limits",
    [
        ("awkward_dir", {}),
        ("larger_sample_dir", {}),
        (
            "larger_sample_dir",
            {"FAN_OUT": 8, "LEAF_USERS": 3, "SHARD_USERS": 5, "PART_VISITORS": 50},
        ),
    ],
)
def test_similar_users_approximate_exact_nearest_neighbours(
    spark, request, monkeypatch, folder, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    data_dir = request.getfixturevalue(folder)
    dense = DenseRatings(data_dir)
    exact_cosines = cosine_similarities(
        dense.test[:, ~dense.chosen], dense.train[:, ~dense.chosen]
    )
    result_pdf = (
        queries.similar_users_approx(spark, data_dir)
        .toPandas()
        .sort_values(["new_user_id", "rank_no"])
    )

    indices = np.searchsorted(dense.new_users, result_pdf.new_user_id), np.searchsorted(
        dense.users, result_pdf.user_id
    )
    assert (
        np.allclose(result_pdf.cosine, exact_cosines[indices], atol=1e-12)
        and not result_pdf.duplicated(["new_user_id", "user_id"]).any()
    )
    assert (
        result_pdf.cosine.sum() >= 0.9 * np.sort(exact_cosines.clip(0))[:, -10:].sum()
    )
    assert (
        np.bincount(indices[0], minlength=len(exact_cosines)).tolist()
        == (exact_cosines > 1e-9).sum(axis=1).clip(max=10).tolist()
    )
    for _, matches in result_pdf.groupby("new_user_id"):
        sort_keys = list(zip(matches.cosine.round(6), matches.user_id))
        assert sort_keys == sorted(
            sort_keys, reverse=True
        ) and matches.rank_no.tolist() == list(range(1, len(sort_keys) + 1))


@pytest.mark.parametrize(
    "model_cells", [packed.MAX_MODEL_CELLS, 1], ids=["in tasks", "as tables"]
)
def test_implicit_model_recovers_held_out_positives(
    spark, larger_sample_dir, monkeypatch, model_cells
):
    monkeypatch.setattr(packed, "MAX_MODEL_CELLS", model_cells)
    dense = DenseRatings(larger_sample_dir)
    is_test_user = np.array(dense.users) % 5 == 0
    observed = dense.train * ~np.outer(is_test_user, dense.chosen)
    relevant = {
        (dense.users[row], dense.items[column])
        for row, column in np.argwhere(dense.train - observed > 0)
    }
    baseline_scores = zip(
        dense.users, (observed @ compute_projection_matrix(observed))[:, dense.chosen]
    )
    baseline_hits = relevant & {
        (user, entry[1])
        for user, scores in baseline_scores
        for entry in dense.top_five(scores)
    }

    recommended = {
        (row.user_id, row.business_id)
        for row in queries.implicit_factor_recommend(spark, larger_sample_dir).collect()
    }
    assert len(recommended) == 5 * len(dense.users)
    assert len(relevant & recommended) >= 0.8 * len(baseline_hits)


def test_held_out_ratings_do_not_leak_into_implicit_model(spark, awkward_dir):
    ratings_df = load(spark, awkward_dir, "ratings")
    businesses_df = load(spark, awkward_dir, "businesses")
    is_held_out = "user_id % 5 = 0 AND business_id % 3 = 0 AND business_id < 24"
    flipped_df = ratings_df.selectExpr(
        "user_id", "business_id", f"if({is_held_out}, 1 - rating, rating) AS rating"
    )
    assert_rows_equal(
        recommendations.implicit_lists(flipped_df, businesses_df),
        recommendations.implicit_lists(ratings_df, businesses_df).collect(),
    )
