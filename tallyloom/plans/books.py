"""Univariate and density-based outlier detection for a book listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import snap_to_zero, parse_number
from tallyloom.operators import density, profile
from tallyloom.operators.density.points import MIN_POINTS, RADIUS
from tallyloom.operators.features import category_codes, encode_category, standardise
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_rank
from tallyloom.workspace import materialise, materialise_bulk, repartition_small_scan

ID = "book_id"
NUMERIC_FIELDS = ("rating", "reviews", "number_of_pages", "price")
FEATURES = ("price", "number_of_pages", "rating", "reviews", "type_code")
SWEEP_RADII = (0.125, 0.25, 0.5, 1.0)


def parse_numeric_fields(listing: DataFrame) -> DataFrame:
    """Parse the numeric fields from strings; invalid values become null. Supports streaming DataFrames."""
    return listing.withColumns({name: parse_number(name) for name in NUMERIC_FIELDS})


def parsed(listing: DataFrame) -> DataFrame:
    """Return each book's id, type and parsed numeric fields, materialised for reuse by the plans below."""
    return materialise_bulk(
        parse_numeric_fields(
            repartition_small_scan(listing.select(ID, "book_type", *NUMERIC_FIELDS))
        )
    )


def type_codes(books: DataFrame) -> DataFrame:
    """Assign each book type an integer code in order of first appearance."""
    codes_df = category_codes(books, "book_type", ID, "type_code")
    return codes_df.withColumnsRenamed({"first_seen": "first_book_id", "n": "n_books"})


def with_type_code(books: DataFrame, codes_df: DataFrame | None = None) -> DataFrame:
    """Return all five ``FEATURES`` for each parsed book. ``codes_df`` is the materialised output of ``type_codes``."""
    if codes_df is None:
        encoded_df = encode_category(books, "book_type", ID, "type_code")
    else:
        encoded_df = join_lookup(books, codes_df, ["book_type"], stored=True)
    return encoded_df.select(ID, *FEATURES)


def unpivot_features(books: DataFrame) -> DataFrame:
    """Unpivot parsed books to one row per book and numeric ``feature``, with its ``feature_value``."""
    return books.unpivot(ID, list(NUMERIC_FIELDS), "feature", "feature_value")


def compute_feature_fences(books: DataFrame) -> DataFrame:
    """Return ``unpivot_features`` plus each feature's quartiles and IQR fences, and the ``side`` of any outlier."""
    return profile.with_fences(unpivot_features(books), "feature_value", ["feature"])


def box_plots(fences_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_feature_fences`` output to one row of box plot statistics per feature, even if empty."""
    feature_names_df = fences_df.sparkSession.range(1).select(
        F.explode(F.lit(list(NUMERIC_FIELDS))).alias("feature")
    )
    stats_df = profile.aggregate_box_stats(fences_df, "feature_value", ["feature"])
    return feature_names_df.join(stats_df, "feature", "left").fillna(
        0, ["n", "n_null", "n_outliers"]
    )


def find_univariate_outliers(fences_df: DataFrame) -> DataFrame:
    """Filter ``compute_feature_fences`` output to the values outside their feature's fences."""
    return fences_df.dropna(subset="side").select(
        "feature", ID, "feature_value", "side"
    )


def standardise_features(features: DataFrame) -> DataFrame:
    """Return z-scores of the five features, using the population standard deviation, for books with no nulls."""
    z_score_cols = ("z_price", "z_pages", "z_rating", "z_reviews", "z_type")
    return standardise(features, FEATURES).select(
        ID,
        *(
            snap_to_zero(name).alias(alias)
            for name, alias in zip(FEATURES, z_score_cols)
        ),
    )


def find_subset_outliers(
    features: DataFrame,
    subset_sizes: Sequence[int] = (2, 3),
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return the DBSCAN noise points of each feature pair and triple: features, book_id, unscaled value1 to value3."""
    points = density.points_in(
        features, ID, density.feature_subsets(FEATURES, subset_sizes, [radius])
    )
    noise_df = density.noise_rows(features, ID, points, min_points)
    return noise_df.select(
        points.space_name().alias("features"), ID, *_unscaled_value_columns(points, 3)
    )


def find_pair_outliers(features: DataFrame) -> DataFrame:
    """Run ``find_subset_outliers`` on the ten feature pairs only."""
    return find_subset_outliers(features, [2]).drop("value3")


def find_triple_outliers(features: DataFrame) -> DataFrame:
    """Run ``find_subset_outliers`` on the ten feature triples only."""
    return find_subset_outliers(features, [3])


def find_all_feature_outliers(features: DataFrame) -> DataFrame:
    """Return the noise points in the full five-feature space, with each book's neighbour count."""
    noise_df = density.noise_rows(
        features, ID, density.points_in(features, ID, [density.Space(FEATURES)])
    )
    return noise_df.select(ID, *FEATURES, F.col("n_neighbours").cast("int"))


def clusters(
    features: DataFrame,
    subset_size: int,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    with_values: bool = False,
) -> DataFrame:
    """Run DBSCAN on every subset of ``subset_size`` features, returning features, book_id, cluster_no and is_core.

    ``with_values`` adds the unscaled feature values as value1, value2, ... for use in scatter plots.
    """
    points = density.points_in(
        features, ID, density.feature_subsets(FEATURES, [subset_size], [radius])
    )
    labels_df = density.dbscan(points, min_points).withColumnRenamed("id", ID)
    columns = points.space_name().alias("features"), ID, "cluster_no", "is_core"
    if with_values:
        return labels_df.join(features, ID).select(
            *columns, *_unscaled_value_columns(points, subset_size)
        )
    return labels_df.select(*columns)


def compute_cluster_sizes(labels_df: DataFrame) -> DataFrame:
    """Aggregate ``clusters`` output to the size, core point count and lowest book id per cluster, including noise."""
    return labels_df.groupBy("features", "cluster_no").agg(
        F.count("*").alias("n_books"),
        F.count_if("is_core").alias("n_core"),
        F.min(ID).alias("first_book_id"),
    )


def sweep_radii(features: DataFrame, radii: Sequence[float] = SWEEP_RADII) -> DataFrame:
    """Count the core, border and noise points for each feature pair at each radius."""
    points = density.points_in(
        features, ID, density.feature_subsets(FEATURES, [2], radii)
    )
    radius = F.expr(points.constant(lambda space: space.radius))
    return density.kind_counts(points).select(
        points.space_name().alias("features"),
        radius.alias("radius"),
        "n_core",
        "n_border",
        "n_noise",
    )


def neighbour_counts(
    books: DataFrame, feature_cols: Sequence[str] = ("number_of_pages", "rating")
) -> DataFrame:
    """Return each book's exact neighbour count and point_kind in the given feature space."""
    points = density.points_in(books, ID, [density.Space(tuple(feature_cols))])
    return density.neighbour_counts(points).toDF(ID, "n_neighbours", "point_kind")


def find_neighbouring_outliers(features: DataFrame) -> DataFrame:
    """Return pairs of neighbouring noise points in the five-feature space, which suggest a common cause."""
    points = density.points_in(features, ID, [density.Space(FEATURES)])
    noise_df = density.non_core_points(points).filter("kind = 'noise'")
    outliers = density.Points(
        materialise(points.rows.join(noise_df, "id", "left_semi")), points.spaces
    )
    pairs_df = density.radius_neighbours(outliers).filter("id < neighbour")
    return pairs_df.selectExpr(f"id AS {ID}", "neighbour AS companion_id", "distance")


def core_distances(
    books: DataFrame,
    feature_cols: Sequence[str] = ("price", "number_of_pages", "rating"),
) -> DataFrame:
    """Return the minimum radius at which each book would be a core point in the given feature space."""
    points = density.points_in(books, ID, [density.Space(tuple(feature_cols))])
    return density.core_distances(points).toDF(ID, "core_distance")


def count_outlier_votes(listing: DataFrame) -> DataFrame:
    """Return the books flagged by any univariate, pair or triple outlier check, ranked by flag count."""
    books = parsed(listing)
    density_flags_df = find_subset_outliers(with_type_code(books)).select(
        ID, F.size(F.split("features", ",")).alias("size")
    )
    flags_df = density_flags_df.union(
        find_univariate_outliers(compute_feature_fences(books)).select(ID, F.lit(1))
    )
    conditions = {
        "n_single": "size = 1",
        "n_pair": "size = 2",
        "n_triple": "size = 3",
        "n_flags": "true",
    }
    votes_df = flags_df.groupBy(ID).agg(
        *(
            F.expr(f"int(count_if({condition})) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return listing.select(ID, "book_title").join(
        with_rank(materialise(votes_df), "n_flags"), ID
    )


def _unscaled_value_columns(points: density.Points, n_columns: int) -> list[Column]:
    values = F.expr(
        f"array({', '.join(f'array({space.name})' for space in points.spaces)})[space]"
    )
    return [F.get(values, i).alias(f"value{i + 1}") for i in range(n_columns)]
