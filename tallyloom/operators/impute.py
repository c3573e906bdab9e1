"""Imputation of the sentinel value that marks "not measured" in a numeric column.

Only the sentinel is imputed. Null, NaN and infinite values are not imputed and are returned as null. All fill
values are computed from valid values only.
"""

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import statistics
from tallyloom.functions.numbers import (
    SENTINEL,
    is_sentinel,
    valid_or_null,
    linear_interpolate,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import exact_quantiles

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def find_missing(df: DataFrame, column: str, sentinel: float = SENTINEL) -> DataFrame:
    """Return the rows without a valid value, with a ``reason``: 'sentinel', or 'absent' for other missing values."""
    reason = F.when(is_sentinel(column, sentinel), "sentinel").otherwise("absent")
    return df.filter(valid_or_null(column, sentinel).isNull()).withColumn(
        "reason", reason
    )


def drop_sentinel(df: DataFrame, column: str, sentinel: float = SENTINEL) -> DataFrame:
    """Drop the rows whose value is the sentinel. Rows with other missing values are kept."""
    return df.filter(~is_sentinel(column, sentinel))


def filled(column: str, fill_value: Column, sentinel: float = SENTINEL) -> Column:
    """Replace the sentinel with ``fill_value`` and any other invalid value with null."""
    return F.when(is_sentinel(column, sentinel), fill_value).otherwise(
        valid_or_null(column, sentinel)
    )


def uniform_draw(seed: int) -> float:
    """Return a uniform random number between 0 and 1, determined only by the seed."""
    return random.Random(seed).random()


def with_median(
    df: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add the exact median of the group's valid values."""
    values_df = df.select(*keys, valid_or_null(column, sentinel).alias(column))
    return join_lookup(
        df, exact_quantiles(values_df, column, {output_col: 0.5}, keys), keys, "left"
    )


def with_mean(
    df: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add the mean of the group's valid values."""
    return join_lookup(
        df,
        df.groupBy(*keys).agg(
            statistics.mean(valid_or_null(column, sentinel)).alias(output_col)
        ),
        keys,
    )


def with_range_fraction(
    df: DataFrame,
    column: str,
    output_col: str,
    fraction: float,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add the value linearly interpolated at ``fraction`` between the group's minimum and maximum valid values."""
    value = valid_or_null(column, sentinel)
    return join_lookup(
        df,
        df.groupBy(*keys).agg(
            linear_interpolate(F.min(value), F.max(value), fraction).alias(output_col)
        ),
        keys,
    )


def impute_median(
    df: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add ``output_col``, in which the sentinel is replaced by the median."""
    return with_median(df, column, output_col, keys, sentinel).withColumn(
        output_col, filled(column, F.col(output_col), sentinel)
    )


def impute_mean(
    df: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add ``output_col``, in which the sentinel is replaced by the mean."""
    return with_mean(df, column, output_col, keys, sentinel).withColumn(
        output_col, filled(column, F.col(output_col), sentinel)
    )


def impute_random(
    df: DataFrame,
    column: str,
    output_col: str,
    seed: int,
    keys: Sequence[str] = (),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Add ``output_col``, in which every sentinel is replaced by the same uniform draw from the range of valid values."""
    with_fill_df = with_range_fraction(
        df, column, output_col, uniform_draw(seed), keys, sentinel
    )
    return with_fill_df.withColumn(
        output_col, filled(column, F.col(output_col), sentinel)
    )


def fit_linear_predictor(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> Column:
    """Fit least squares with an intercept on the complete rows, and return the prediction as an expression.

    Means and covariances are computed in a single pass. The prediction is null where a predictor is null, and for
    all rows if the fit is not unique.
    """
    columns = [*predictors, target]
    means, stddevs, covariances = (
        df.dropna(subset=columns)
        .agg(
            F.array(*(F.avg(name) for name in columns)),
            F.array(*map(statistics.population_deviation, predictors)),
            F.array(
                *(
                    F.array(*(F.covar_pop(predictor, column) for column in columns))
                    for predictor in predictors
                )
            ),
        )
        .first()
    )
    covariances = np.array(covariances, dtype=float)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    if (
        not all(stddevs)
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return F.lit(None).cast("double")
    slopes = np.linalg.solve(cov_xx, cov_xy).tolist()
    return sum(
        (
            (F.col(name) - mean) * slope
            for name, mean, slope in zip(predictors, means, slopes)
        ),
        F.lit(means[-1]),
    )
