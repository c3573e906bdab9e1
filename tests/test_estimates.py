"""Test that approximate and randomised queries stay within their documented bounds."""

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators import ngrams
from tallyloom.plans import books as book_plans
from tallyloom.queries import books, screen_time, statistics_sql, text, text_sql
from tallyloom.sources.tables import load, get_table_path
from tests.support import assert_rows_equal, run_sql, write_tables

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "larger_sample_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_bigrams(rows, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {(row.w1, row.w2): row.n_estimate for row in rows}
    assert all(row.n_total == total for row in rows)
    assert {
        bigram for bigram, n in exact_counts.items() if n >= min_support * total
    } <= set(estimates)
    assert all(
        0 <= estimate - exact_counts[bigram] <= min_support / 2 * total
        for bigram, estimate in estimates.items()
    )
    assert all(exact_counts[bigram] >= min_support / 2 * total for bigram in estimates)


@parametrize_data_dirs
def test_frequent_bigrams(spark, data_dir):
    exact_counts = {
        (w1, w2): n for w1, w2, n in run_sql(text_sql.BIGRAM_COUNTS, data_dir)[1]
    }
    assert_frequent_bigrams(
        text.frequent_bigrams_approx(spark, data_dir).collect(), exact_counts, 0.0002
    )


def test_frequent_bigrams_with_sketches_much_smaller_than_vocabulary(
    spark, larger_sample_dir
):
    exact_counts = {
        (w1, w2): n
        for w1, w2, n in run_sql(text_sql.BIGRAM_COUNTS, larger_sample_dir)[1]
    }
    lines_df = load(spark, larger_sample_dir, "corpus_lines").repartition(4)
    assert_frequent_bigrams(
        ngrams.frequent_bigrams(lines_df, share=0.003).collect(), exact_counts, 0.003
    )


@parametrize_data_dirs
def test_approximate_vocabulary_sizes(spark, data_dir):
    exact = {
        name: sizes
        for name, *sizes in run_sql(text_sql.EXACT_VOCABULARY_SIZES, data_dir)[1]
    }
    estimated = {
        name: sizes
        for name, *sizes in text.vocabulary_size_approx(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for name, (n_tokens, *distinct_counts) in exact.items():
        assert estimated[name][0] == n_tokens and estimated[name][1:] == pytest.approx(
            distinct_counts, rel=0.05
        )


@parametrize_data_dirs
def test_approximate_iqr_fences(spark, data_dir):
    features_pdf = book_plans.parse_numeric_fields(
        load(spark, data_dir, "books")
    ).toPandas()
    rows = books.book_fences_approx(spark, data_dir).collect()
    assert len(rows) == (4 if len(features_pdf) else 0)
    for feature, n, q1, median, q3, low, high, n_outliers in rows:
        values = np.sort(features_pdf[feature].dropna())
        for q, value in ((0.25, q1), (0.5, median), (0.75, q3)):
            assert (
                np.abs(np.flatnonzero(values == value) + 1 - q * n).min()
                <= 0.001 * n + 1
            )
        assert (n, low, high) == (
            len(values),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert n_outliers == ((values < low - 1e-9) | (values > high + 1e-9)).sum()


def test_imputed_values_and_method_ranking(spark, awkward_dir):
    participants_pdf = pd.read_parquet(
        get_table_path(awkward_dir, "participants")
    ).set_index("participant_id")
    screen_times = participants_pdf.actual_average_screen_time.where(np.isfinite)
    valid_times = screen_times[screen_times != -1].dropna()
    ranking = sorted(
        screen_time.screen_time_imputation(spark, awkward_dir).collect(),
        key=lambda row: row.rank_no,
    )
    fill_values = {row.method: row.fill_value for row in ranking}
    assert (fill_values["median"], fill_values["mean"]) == pytest.approx(
        (valid_times.median(), valid_times.mean())
    )
    assert valid_times.min() < fill_values["random"] < valid_times.max()
    assert [abs(row.t) for row in ranking] == sorted(abs(row.t) for row in ranking)

    for rank_no, row in enumerate(ranking, 1):
        imputed = screen_times.replace(-1, row.fill_value).dropna()
        n, dof = len(imputed), len(imputed) + 398
        pooled_variance = (399 * row.sample_std**2 + (n - 1) * imputed.var()) / dof
        t = (row.sample_mean - imputed.mean()) / np.sqrt(
            pooled_variance * (1 / 400 + 1 / n)
        )
        ((p,),) = run_sql(
            f"SELECT {statistics_sql.student_t_p_value(f'{t}::DOUBLE', str(dof))}",
            awkward_dir,
        )[1]
        expected_stats = (
            (screen_times == -1).sum(),
            n,
            imputed.mean(),
            imputed.std(),
            imputed.skew(),
        )
        assert_rows_equal([row[2:7] + row[9:]], [(*expected_stats, t, dof, p, rank_no)])
        assert (row.sample_mean, row.sample_std) == pytest.approx(
            (3.85, 1.25), abs=0.25
        )

    expected_pdf = pd.concat(
        [
            screen_times == -1,
            *(
                screen_times.replace(-1, fill_values[method])
                for method in ("median", "mean", "random")
            ),
        ],
        axis=1,
    )
    expected = (
        expected_pdf.astype(object).where(expected_pdf.notna(), None).itertuples()
    )
    assert_rows_equal(screen_time.screen_time_filled(spark, awkward_dir), expected)


def test_imputation_returns_null_without_valid_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, participants=[(1, "s", 20, "a", -1.0, 2.0)])
    assert_rows_equal(
        screen_time.screen_time_filled(spark, data_dir), [(1, True, None, None, None)]
    )
    ranking_df = screen_time.screen_time_imputation(spark, data_dir).select(
        "method", "fill_value", "n", "t", "p", "rank_no"
    )
    assert_rows_equal(
        ranking_df,
        [
            (method, None, 0, None, None, rank)
            for rank, method in enumerate(["mean", "median", "random"], 1)
        ],
    )
