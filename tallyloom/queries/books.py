"""Queries on the book listing."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import books as jobs
from tallyloom.operators import profile
from tallyloom.plans import books
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import make_unique_path


def book_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listing through CSV and return it with parsed numeric fields and row numbers."""
    path = make_unique_path(spark, "listing")
    jobs.book_export(spark, get_table_path(data_dir, "books"), path)
    return jobs.book_load(spark, path, line_ending="\n").select(
        "row_no", "book_title", "blurb", "book_type", *books.NUMERIC_FIELDS
    )


def book_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the book types in order of first appearance."""
    return books.type_codes(load(spark, data_dir, "books"))


def book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including skewness, for each numeric feature."""
    return profile.summary_stats(
        books.unpivot_features(_load_parsed_books(spark, data_dir)),
        "feature_value",
        ["feature"],
    )


def book_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature."""
    return books.box_plots(
        books.compute_feature_fences(_load_parsed_books(spark, data_dir))
    )


def book_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, and the exact number of values outside them."""
    values = books.unpivot_features(_load_parsed_books(spark, data_dir))
    stats = profile.box_stats(values, "feature_value", ["feature"], exact=False)
    return stats.filter("n > 0").drop("n_null", "low_whisker", "high_whisker")


def book_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside their feature's IQR fences."""
    return books.find_univariate_outliers(
        books.compute_feature_fences(_load_parsed_books(spark, data_dir))
    )


def book_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of the five features for each book with no missing features."""
    return books.standardise_features(_load_features(spark, data_dir))


def book_pair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that are DBSCAN noise points, for each pair of features."""
    return books.find_pair_outliers(_load_features(spark, data_dir))


def book_triple_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that are DBSCAN noise points, for each triple of features."""
    return books.find_triple_outliers(_load_features(spark, data_dir))


def book_noise_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that are DBSCAN noise points in the space of all five features."""
    return books.find_all_feature_outliers(_load_features(spark, data_dir))


def book_outlier_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of outlier books that are neighbours in the space of all five features."""
    return books.find_neighbouring_outliers(_load_features(spark, data_dir))


def book_outlier_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlier books by how many of the 24 outlier checks flag them."""
    return books.count_outlier_votes(load(spark, data_dir, "books"))


def book_pair_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's DBSCAN cluster label, for each pair of features."""
    return books.clusters(_load_features(spark, data_dir), 2)


def book_triple_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DBSCAN clusters and their sizes, for each triple of features."""
    return jobs.book_clusters(
        spark,
        get_table_path(data_dir, "books"),
        make_unique_path(spark, "clusters"),
        size=3,
    )


def book_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core, border and noise points at each radius, for each pair of features."""
    return books.sweep_radii(_load_features(spark, data_dir))


def book_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's neighbours by page count and rating."""
    return books.neighbour_counts(_load_parsed_books(spark, data_dir))


def book_core_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's core distance over price, page count and rating, as a guide to choosing the radius."""
    return books.core_distances(_load_parsed_books(spark, data_dir))


def _load_parsed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.parsed(load(spark, data_dir, "books"))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.with_type_code(_load_parsed_books(spark, data_dir))
