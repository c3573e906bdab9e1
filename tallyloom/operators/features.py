"""Categorical encoding and feature scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.statistics import population_deviation
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_index
from tallyloom.workspace import materialise


def category_codes(
    df: DataFrame, category_col: str, order_col: str, code_col: str = "code"
) -> DataFrame:
    """Assign a zero-based code to each distinct value of ``category_col``, including null, by first appearance.

    The result also has ``first_seen``, the value's minimum ``order_col``, and ``n``, its row count.
    """
    categories_df = materialise(
        df.groupBy(category_col).agg(
            F.min(order_col).alias("first_seen"), F.count("*").alias("n")
        )
    )
    indexed_df = with_row_index(categories_df, ["first_seen", category_col], code_col)
    return indexed_df.select(
        F.col(code_col).cast("int"), category_col, "first_seen", "n"
    )


def encode_category(
    df: DataFrame, category_col: str, order_col: str, code_col: str = "code"
) -> DataFrame:
    """Label-encode ``category_col`` by adding each row's code from ``category_codes``."""
    return join_lookup(
        df,
        category_codes(df, category_col, order_col, code_col).select(
            category_col, code_col
        ),
        [category_col],
    )


def standardise(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Scale ``columns`` to mean 0 and population standard deviation 1 within each group.

    Rows with a missing value in any of ``columns`` are dropped. A constant column becomes 0.
    """
    complete_df = df.dropna(subset=list(columns))
    stats_df = complete_df.groupBy(*keys).agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in columns),
        *(population_deviation(name).alias(f"_std_{name}") for name in columns),
    )
    scaled_cols = {
        name: F.expr(
            f"coalesce(try_divide(`{name}` - `_mean_{name}`, `_std_{name}`), 0D)"
        )
        for name in columns
    }
    return (
        join_lookup(complete_df, stats_df, keys)
        .withColumns(scaled_cols)
        .select(*df.columns)
    )
