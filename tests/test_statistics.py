"""Check profiling, features, imputation, significance tests and gap filling against hand calculations, pandas and NumPy."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators import features, impute, profile, series, significance
from tests.support import assert_rows_equal, make_df


def column(spark, values):
    return make_df(spark, list(enumerate(values)), "id int, x double")


def test_ungrouped_box_stats_outliers_and_summary(spark):
    df = column(spark, [*range(1, 10), 40, None])
    assert_rows_equal(
        profile.box_stats(df, "x"), [(10, 1, 3.25, 5.5, 7.75, -3.5, 14.5, 1.0, 9.0, 1)]
    )
    assert_rows_equal(
        profile.iqr_outliers(df, "x").select("x", "side"), [(40.0, "high")]
    )
    summary = profile.summary_stats(df, "x").first()
    assert (summary.median, summary.std, summary.skewness) == pytest.approx(
        (5.5, 11.365151, 2.861038)
    )


def test_skew_of_small_constant_and_symmetric_groups(spark):
    groups = {
        "two": [1, 5],
        "flat": [0.1] * 3,
        "even": [0.1, 0.2, 0.3],
        "left": [0, 9, 10],
    }
    df = make_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "k string, x double",
    )
    expected = [
        ("two", 2, None, None),
        ("flat", 3, 0.0, "symmetric"),
        ("even", 3, 0.0, "symmetric"),
    ]
    assert_rows_equal(
        profile.skew(df, "x", ["k"]),
        [*expected, ("left", 3, pd.Series([0, 9, 10]).skew(), "left")],
    )


@pytest.mark.parametrize(
    "values",
    [[n / 10 for n in range(31)], [3.0, 3.0]],
    ids=["on the edges", "constant"],
)
@pytest.mark.parametrize("bins", [1, 30])
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(values, bins)
    assert_rows_equal(
        profile.histogram(column(spark, values), "x", bins=bins),
        zip(range(bins), edges, edges[1:], counts),
    )


def test_sigma_outliers_flags_constant_values_but_not_single_row(spark):
    assert profile.sigma_outliers(column(spark, [0.1] * 3), "x").count() == 3
    assert profile.sigma_outliers(column(spark, [0.1]), "x").count() == 0


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 700, numPartitions=7).selectExpr(
        "id", "id % 37 AS k", "0.1D * (id % 37 + 1) AS x"
    )
    assert_rows_equal(
        profile.moments(df, "x", ["k"])
        .select("std", "skewness")
        .filter("std != 0 OR skewness != 0"),
        [],
    )
    assert_rows_equal(
        features.standardise(df, ["x"], ["k"]).select("x").distinct(), [(0.0,)]
    )
    assert profile.sigma_outliers(df, "x", ["k"]).count() == 700


def test_categories_are_encoded_in_order_of_first_appearance(spark):
    df = make_df(spark, enumerate(["b", None, "a", "b"]), "id int, kind string")
    assert_rows_equal(
        features.encode_category(df, "kind", "id").select("id", "code"),
        enumerate([0, 1, 2, 0]),
    )


def test_standardise_drops_incomplete_rows_and_uses_population_stddev(spark):
    df = make_df(spark, [(1.0, 0.1), (3.0, 0.1), (99.0, None)], "a double, b double")
    assert_rows_equal(features.standardise(df, ["a", "b"]), [(-1.0, 0.0), (1.0, 0.0)])


def test_imputes_only_sentinel_values(spark):
    df = column(spark, [1, 2, 9, -1, -1, None, math.nan])

    def collect_values(imputed_df):
        return [row.y for row in imputed_df.orderBy("id").collect()]

    assert collect_values(impute.impute_median(df, "x", "y")) == [
        1,
        2,
        9,
        2,
        2,
        None,
        None,
    ]
    assert collect_values(impute.impute_mean(df, "x", "y")) == [
        1,
        2,
        9,
        4,
        4,
        None,
        None,
    ]
    random_imputed = collect_values(impute.impute_random(df, "x", "y", seed=5))
    assert 1 < random_imputed[3] == random_imputed[4] < 9
    assert random_imputed == collect_values(
        impute.impute_random(df.repartition(5), "x", "y", seed=5)
    )
    assert random_imputed != collect_values(impute.impute_random(df, "x", "y", seed=6))
    assert impute.drop_sentinel(df, "x").count() == 5


def test_linear_predictor_is_null_for_collinear_features(spark):
    df = spark.range(12).selectExpr(
        "id * 0.1D AS a",
        "id % 5 AS b",
        "id * 0.3D + 1 AS twin",
        "2 + id * 0.3D - id % 5 AS y",
    )
    assert_rows_equal(
        df.select(impute.fit_linear_predictor(df, "y", ["a", "b"])),
        df.select("y").collect(),
    )
    assert_rows_equal(
        df.select(impute.fit_linear_predictor(df, "y", ["a", "twin"])), [(None,)] * 12
    )


def test_t_test_uses_pooled_variance(spark):
    df = make_df(
        spark,
        [("a", 0), ("a", 2), ("b", 2), ("b", 4), ("lone", 1), (None, 1), (None, 2)],
        "s string, x double",
    )
    assert_rows_equal(
        significance.t_test(df, "x", "s"),
        [("a", "b", 2, 2, 1.0, 3.0, -math.sqrt(2), 2, 1 - math.sqrt(0.5))],
    )


def test_chi_square_applies_yates_correction_at_one_degree_of_freedom(spark):
    tables = {
        "2x2": [[10, 20], [30, 40]],
        "close": [[10, 10], [10, 11]],
        "2x3": [[4, 0, 4], [0, 4, 4]],
        "row": [[3, 4]],
    }
    cells = [
        (k, a, b, n)
        for k, rows in tables.items()
        for a, row in enumerate(rows)
        for b, n in enumerate(row)
        if n
    ]
    result_df = significance.chi_square(
        make_df(spark, cells, "k string, a int, b int, w int"),
        "a",
        "b",
        ["k"],
        weight="w",
    )
    corrected_row = ("2x2", 100, 25 / 56, 1, math.erfc(math.sqrt(25 / 112)))
    assert_rows_equal(
        result_df,
        [
            corrected_row,
            ("close", 41, 0.0, 1, 1.0),
            ("2x3", 16, 8.0, 2, math.exp(-4)),
            ("row", 7, 0.0, 0, 1.0),
        ],
    )


def test_chi_square_handles_high_cardinality(spark, no_broadcast):
    result_df = significance.chi_square(
        spark.range(200_000).selectExpr("id DIV 2 AS a", "id % 4 < 2 AS b"), "a", "b"
    )
    assert_rows_equal(result_df, [(200_000, 200_000.0, 99_999, 0.0)])


def test_contingency_table_includes_zero_count_cells(spark):
    df = make_df(
        spark,
        [("x", True), ("x", True), ("x", False), (None, True)],
        "a string, b boolean",
    )
    expected = [
        ("x", True, 2, 2.25),
        ("x", False, 1, 0.75),
        (None, True, 1, 0.75),
        (None, False, 0, 0.25),
    ]
    assert_rows_equal(
        significance.build_contingency_table(df, "a", "b").select(
            "a", "b", "observed", "expected"
        ),
        expected,
    )


def test_fill_methods_handle_leading_and_trailing_nulls(spark):
    rows = [
        (datetime(2024, 1, 1, 0, minute), x)
        for minute, x in zip([0, 1, 2, 10, 11, 12], [None, 1, None, None, 4, None])
    ]
    df = make_df(spark, rows, "ts timestamp_ntz, x double")

    def collect_filled(fill_fn, **options):
        return [
            row.x
            for row in fill_fn(df, ["x"], [], ["ts"], **options).orderBy("ts").collect()
        ]

    assert collect_filled(series.forward_fill) == [None, 1, 1, 1, 4, 4]
    assert collect_filled(series.backward_fill) == [1, 1, 4, 4, 4, None]
    assert collect_filled(series.interpolate) == [None, 1, 2, 3, 4, 4]
    assert collect_filled(series.interpolate, time="ts") == pytest.approx(
        [None, 1, 1.3, 3.7, 4, 4]
    )


def test_fills_match_pandas_for_gaps_spanning_multiple_blocks(spark, small_pieces):
    rng = random.Random(4)
    non_null_positions = {
        "hot": {70, 71, 300, 420},
        "empty": set(),
        None: set(range(0, 500, 7)),
    }
    rows = [
        (key, pos, rng.random() if pos in positions else None)
        for key, positions in non_null_positions.items()
        for pos in range(500)
    ]
    expected = []
    for key in non_null_positions:
        x = pd.Series([value for k, _, value in rows if k == key], dtype=float)
        filled_pdf = pd.concat(
            [x, x.ffill(), x.bfill(), x.interpolate()], axis=1
        ).astype(object)
        expected += [
            (key, *row)
            for row in filled_pdf.where(filled_pdf.notna(), None).itertuples()
        ]
    assert_rows_equal(
        series.compare_fills(
            make_df(spark, rows + rows[::5], "k string, at int, x double"),
            "x",
            ["k"],
            ["at"],
        ),
        expected,
    )
