"""Descriptive statistics for numeric columns: moments, quartiles, IQR fences, box plots and histograms.

The operators profile one ``value`` column per group of ``keys``. To profile several columns in the same passes, call
``unpivot_columns`` first and use the name column as a key. Nulls are ignored; convert NaN with ``finite_or_null``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import statistics
from tallyloom.functions.numbers import TOLERANCE
from tallyloom.operators.joins import join_on_group_keys, join_lookup
from tallyloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from tallyloom.workspace import materialise

FENCE_FACTOR = 1.5
BINS = 30


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    name: str,
    value: str = "value",
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``columns``, with its label in ``name``. Nulls are preserved."""
    wide_df = df.select(
        *id_columns, *(column.alias(label) for label, column in columns.items())
    )
    return wide_df.unpivot(list(id_columns), list(columns), name, value)


def moments(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute n, n_null, mean, minimum, maximum, sample std and skewness per group in a single pass."""
    return df.groupBy(*keys).agg(*moment_aggregates(value))


def moment_aggregates(value: str) -> list[Column]:
    """Return the aggregate expressions used by ``moments``, so callers can add their own to the same pass."""
    return [
        F.count(value).alias("n"),
        F.count_if(F.isnull(value)).alias("n_null"),
        statistics.mean(value).alias("mean"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        statistics.sample_stddev(value).alias("std"),
        statistics.sample_skewness(value).alias("skewness"),
    ]


def summary_stats(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``moments`` and the exact median per group."""
    return join_on_group_keys(
        moments(df, value, keys),
        exact_quantiles(df, value, {"median": 0.5}, keys),
        keys,
        "left",
    )


def skew(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute n, the bias-corrected skewness and the direction of the longer tail per group."""
    stats_df = moments(df, value, keys)
    return stats_df.select(
        *keys, "n", "skewness", statistics.skew_direction("skewness").alias("direction")
    )


def iqr_fences(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Compute q1, median, q3 and the fences ``factor`` IQRs beyond q1 and q3. All-null groups are omitted."""
    return fences_from_quartiles(
        (exact_quantiles if exact else approximate_quantiles)(
            df, value, QUARTILES, keys
        ),
        factor,
    )


def fences_from_quartiles(
    quartiles_df: DataFrame, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Add low_fence and high_fence to a DataFrame with q1 and q3 columns."""
    margin = (F.col("q3") - F.col("q1")) * factor
    return quartiles_df.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def outlier_side(value: Column, low_fence: Column, high_fence: Column) -> Column:
    """Return 'low' or 'high' if the value is beyond that fence by more than ``TOLERANCE``, otherwise null."""
    return F.when(low_fence - value > TOLERANCE, "low").when(
        value - high_fence > TOLERANCE, "high"
    )


def with_fences(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Add the group's ``iqr_fences`` to every row, and the ``side`` on which the row is an outlier, if any."""
    fenced_df = join_lookup(
        df, iqr_fences(df, value, keys, factor, exact), keys, "left"
    )
    return fenced_df.withColumn(
        "side", outlier_side(F.col(value), F.col("low_fence"), F.col("high_fence"))
    )


def iqr_outliers(
    df: DataFrame, value: str, keys: Sequence[str] = (), factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return the rows of ``with_fences`` whose value lies outside the fences."""
    return with_fences(df, value, keys, factor).dropna(subset="side")


def aggregate_box_stats(
    fenced_df: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``with_fences`` into box plot statistics per group."""
    inlier_value = F.when(F.isnull("side"), F.col(value))
    return fenced_df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.count_if(F.isnull(value)).alias("n_null"),
        *(F.max(name).alias(name) for name in (*QUARTILES, "low_fence", "high_fence")),
        F.min(inlier_value).alias("low_whisker"),
        F.max(inlier_value).alias("high_whisker"),
        F.count("side").alias("n_outliers"),
    )


def box_stats(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Compute counts, quartiles, fences, whiskers (the most extreme non-outliers) and n_outliers per group."""
    return aggregate_box_stats(with_fences(df, value, keys, factor, exact), value, keys)


def with_sigma_threshold(
    df: DataFrame, value: str, keys: Sequence[str] = (), sigmas: float = 1.0
) -> DataFrame:
    """Add ``threshold``: the group mean plus ``sigmas`` sample standard deviations; null with fewer than two values."""
    threshold = statistics.mean(value) + statistics.sample_stddev(value) * sigmas
    return join_lookup(df, df.groupBy(*keys).agg(threshold.alias("threshold")), keys)


def sigma_outliers(
    df: DataFrame, value: str, keys: Sequence[str] = (), sigmas: float = 1.0
) -> DataFrame:
    """Return the rows whose value is at or above the threshold from ``with_sigma_threshold``."""
    return with_sigma_threshold(df, value, keys, sigmas).filter(
        F.col(value) >= F.col("threshold")
    )


def histogram(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    bins: int = BINS,
    described: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins over each group's range, returning bin_no, low_edge, high_edge and n.

    Empty bins are included. Bins are half-open, except that the last includes its high edge. A constant group uses
    its value plus or minus 0.5 as the range. Values are compared directly with the reported edges, because dividing
    by the bin width assigns some boundary values to the wrong bin. Pass the groups' materialised ``moments`` as
    ``described`` to skip the pass that computes their ranges.
    """
    values_df = df.select(*keys, value).dropna(subset=value)
    if described is None:
        described = materialise(
            values_df.groupBy(*keys).agg(
                F.min(value).alias("minimum"), F.max(value).alias("maximum")
            )
        )
    margin = "if(minimum = maximum, 0.5D, 0D)"
    ranges_df = described.dropna(subset="minimum").selectExpr(
        *keys, f"minimum - {margin} AS _low", f"maximum + {margin} AS _high"
    )

    def low_edge_sql(bin_no: str) -> str:
        return f"({bin_no}) * ((_high - _low) / {bins}) + _low"

    # Binary search for the last bin whose low edge is at or below the value.
    binned_df = join_lookup(values_df, ranges_df, keys, stored=True).withColumn(
        "bin_no", F.lit(0)
    )
    for bit in reversed(range((bins - 1).bit_length())):
        next_bin = f"bin_no + {2**bit}"
        can_advance = f"{next_bin} < {bins} AND {low_edge_sql(next_bin)} <= `{value}`"
        binned_df = binned_df.withColumn(
            "bin_no", F.expr(f"if({can_advance}, {next_bin}, bin_no)")
        )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return join_on_group_keys(
        all_bins_df,
        binned_df.groupBy(*keys, "bin_no").count(),
        [*keys, "bin_no"],
        "left",
    ).select(
        *keys,
        "bin_no",
        F.expr(f"{low_edge_sql('bin_no')} AS low_edge"),
        F.expr(
            f"if(bin_no = {bins - 1}, _high, {low_edge_sql('bin_no + 1')}) AS high_edge"
        ),
        F.coalesce("count", F.lit(0)).alias("n"),
    )
