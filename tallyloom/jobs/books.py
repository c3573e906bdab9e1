"""Batch jobs for book listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.density.points import MIN_POINTS, RADIUS
from tallyloom.plans import books
from tallyloom.sources.readers import (
    ROW_NO,
    read_csv,
    read_typed_csv,
    with_file_position,
)
from tallyloom.sources.tables import read_as
from tallyloom.sources.writers import sort_for_write, write_csv, write_parquet

# Maps alternative CSV header names to canonical column names.
HEADER_ALIASES = {"type": "book_type", "description": "blurb"}


def book_export(spark: SparkSession, book_table: str, listing_path: str) -> DataFrame:
    """Export a books table as CSV with a header, sorted by ID and without the ID column."""
    listing = sort_for_write(read_as(spark, book_table, "books"), books.ID)
    write_csv(listing, listing_path)
    return listing


def book_load(
    spark: SparkSession, listing_path: str, line_ending: str | None = None
) -> DataFrame:
    """Load a CSV listing, parse its numeric fields and add each record's position as row_no."""
    return books.parse_numeric_fields(
        _normalise_column_names(
            read_typed_csv(
                spark, listing_path, infer_types=False, line_ending=line_ending
            )
        )
    )


def book_fence_outliers(
    spark: SparkSession, listing_path: str, output_folder: str
) -> DataFrame:
    """Find values in a CSV listing outside their feature's IQR fences, and write box plot statistics to box_plots."""
    fences_df = books.compute_feature_fences(
        books.parsed(_read_listing(spark, listing_path))
    )
    write_parquet(books.box_plots(fences_df), f"{output_folder}/box_plots")
    return books.find_univariate_outliers(fences_df)


def book_density_outliers(
    spark: SparkSession,
    listing_path: str,
    output_folder: str,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Find books in a CSV listing that are DBSCAN noise in a pair or triple of features, and write type_codes.

    A region is dense if it has at least min_points books within the radius, measured in standard deviations.
    """
    parsed_df = books.parsed(_read_listing(spark, listing_path))
    codes_df = write_parquet(books.type_codes(parsed_df), f"{output_folder}/type_codes")
    return books.find_subset_outliers(
        books.with_type_code(parsed_df, codes_df), radius=radius, min_points=min_points
    )


def book_clusters(
    spark: SparkSession,
    book_table: str,
    output_folder: str,
    size: int = 3,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster books on every feature subset of the given size, write the labels and return the cluster sizes.

    The labels table includes each book's feature values in their original units.
    """
    features = books.with_type_code(books.parsed(read_as(spark, book_table, "books")))
    labels = books.clusters(features, size, radius, min_points, with_values=True)
    return books.compute_cluster_sizes(write_parquet(labels, f"{output_folder}/labels"))


def _read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV listing, using each record's position as its ID if there is no book_id column."""
    listing = _normalise_column_names(read_csv(spark, path, multiLine=True))
    if books.ID in listing.columns:
        return listing.withColumn(books.ID, F.col(books.ID).cast("bigint"))
    return with_file_position(
        listing.select("book_type", *books.NUMERIC_FIELDS)
    ).withColumnRenamed(ROW_NO, books.ID)


def _normalise_column_names(listing: DataFrame) -> DataFrame:
    return listing.toDF(
        *(HEADER_ALIASES.get(name.lower(), name.lower()) for name in listing.columns)
    )
