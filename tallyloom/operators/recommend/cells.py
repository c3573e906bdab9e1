"""Sparse matrices in coordinate (COO) format, with join-based operations that scale to any number of users or items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.joins import join_lookup, skew_join

USER = "user_id"
ITEM = "item_id"
RATING = "rating"


def to_rating_cells(
    df: DataFrame, user: str = USER, item: str = ITEM, rating: str = RATING
) -> DataFrame:
    """Convert a DataFrame with one row per user and item to cells. Null and non-finite ratings become 0.

    Zeros are kept so that users with only zero ratings still get results. Rows missing either id are dropped.
    """
    value = F.coalesce(finite_or_null(F.col(rating).cast("double")), F.lit(0.0))
    cells = df.select(
        F.col(user).cast("bigint"), F.col(item).cast("bigint"), value
    ).toDF(USER, ITEM, RATING)
    return cells.filter(F.isnotnull(USER) & F.isnotnull(ITEM))


def drop_zero_ratings(cells: DataFrame) -> DataFrame:
    """Drop zero ratings, which contribute nothing to matrix operations."""
    return cells.filter(F.col(RATING) != 0)


def transpose(matrix: DataFrame) -> DataFrame:
    """Transpose a (row, column, value) matrix by swapping its first two columns."""
    row, column, value = matrix.columns
    return matrix.select(column, row, value)


def matmul(left: DataFrame, right: DataFrame, count_terms: bool = False) -> DataFrame:
    """Multiply two sparse matrices, each given as three columns: row, column and value.

    The result has columns row, column and value. ``count_terms`` adds ``terms``, the number of products summed.
    """
    pairs_df = skew_join(
        left.toDF("row", "inner", "x"), right.toDF("inner", "column", "y"), ["inner"]
    )
    product_df = pairs_df.groupBy("row", "column").agg(
        F.expr("sum(x * y) AS value"), F.count("*").alias("terms")
    )
    return product_df if count_terms else product_df.drop("terms")


def squared_norms(cells: DataFrame, by: str) -> DataFrame:
    """Return the squared L2 norm of each user's or item's ratings in the ``squares`` column."""
    return cells.groupBy(by).agg(F.sum(F.col(RATING) * F.col(RATING)).alias("squares"))


def l2_normalise(cells: DataFrame, by: str) -> DataFrame:
    """Scale each user's or item's non-zero ratings to unit L2 norm, so that dot products are cosine similarities."""
    cells = drop_zero_ratings(cells)
    normalised_rating = (F.col(RATING) / F.sqrt("squares")).alias(RATING)
    return join_lookup(
        cells, squared_norms(cells, by).filter("squares > 0"), [by]
    ).select(USER, ITEM, normalised_rating)
