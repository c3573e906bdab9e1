"""Project table rows into multiple feature spaces so that a single job can analyse all of them."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 0.5
MIN_POINTS = 5


@dataclass(frozen=True)
class Space:
    """A feature subset and the radius within which two points are neighbours."""

    features: tuple[str, ...]
    radius: float = RADIUS

    @property
    def name(self) -> str:
        return ",".join(self.features)


@dataclass(frozen=True)
class Points:
    """Points in one or more feature spaces.

    ``rows`` has the columns ``space`` (an index into ``spaces``), ``id`` and x0, x1, ...; unused axes are zero-padded.
    """

    rows: DataFrame
    spaces: Sequence[Space]

    @property
    def dimensions(self) -> int:
        return max(len(space.features) for space in self.spaces)

    def axes(self, *templates: str) -> list[str]:
        """Expand each SQL template once per axis, replacing ``#`` with the axis index."""
        return [
            template.replace("#", str(axis))
            for template in templates
            for axis in range(self.dimensions)
        ]

    def constant(self, value_fn: Callable[[Space], float]) -> str:
        """Return a SQL expression that looks up the result of ``value_fn`` for the row's space."""
        return _lookup_by_space_sql(float(value_fn(space)) for space in self.spaces)

    def within_radius(self, delta_template: str) -> str:
        """Return a SQL predicate testing that a vector, given as a per-axis template, is no longer than the radius."""
        squared_norm = " + ".join(self.axes(f"({delta_template}) * ({delta_template})"))
        return f"({squared_norm} <= {self.constant(lambda space: space.radius**2)})"

    def space_name(self) -> Column:
        """Return the comma-separated feature names of the row's space."""
        return F.lit([space.name for space in self.spaces])[F.col("space")]


def feature_subsets(
    features: Sequence[str], sizes: Sequence[int], radii: Sequence[float] = (RADIUS,)
) -> list[Space]:
    """Return a space for every subset of ``features`` with one of the given ``sizes``, at each of the ``radii``."""
    return [
        Space(subset, radius)
        for size in sizes
        for subset in combinations(features, size)
        for radius in radii
    ]


def points_in(
    df: DataFrame, id_column: str, spaces: Sequence[Space], scale: bool = True
) -> Points:
    """Project each row into every space for which it has no missing features, standardising per space if ``scale``.

    Ids must be unique integers. ``df`` is scanned several times, so materialise it first if it is expensive to compute.
    """
    axes = Points(df, spaces).axes("x#")
    features = sorted({name for space in spaces for name in space.features})
    # Each axis indexes into an array of the row's features, with a trailing 0 to pad the axes a space does not use.
    indices = [
        [*map(features.index, space.features), *[len(features)] * len(axes)]
        for space in spaces
    ]
    points_df = (
        df.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.array(*features, F.lit(0.0)).alias("values"),
        )
        .withColumn("space", F.explode(F.sequence(F.lit(0), F.lit(len(spaces) - 1))))
        .selectExpr(
            "id",
            "space",
            *(
                f"values[{_lookup_by_space_sql(axis_indices)}] AS {axis}"
                for axis, axis_indices in zip(axes, zip(*indices))
            ),
        )
        .dropna(subset=axes)
    )
    return Points(
        (
            _standardise_per_space(
                points_df, axes, _compute_scaling_stats(df, features, spaces, len(axes))
            )
            if scale
            else points_df
        ),
        spaces,
    )


def _compute_scaling_stats(
    df: DataFrame, features: list[str], spaces: Sequence[Space], n_axes: int
) -> np.ndarray:
    """Compute the mean and population standard deviation of each axis of each space.

    Rows are aggregated once, grouped by null pattern. Each space pools the groups in which its features are non-null.
    """
    stat_exprs = [
        F.expr(
            f"array(count(`{f}`), avg(`{f}`), var_pop(`{f}`), min(`{f}`), max(`{f}`))"
        )
        for f in features
    ]
    group_stats = (
        df.groupBy(*map(F.isnull, features))
        .agg(F.array(*stat_exprs).alias("figures"))
        .collect()
    )
    group_stats = np.array([row.figures for row in sorted(group_stats)], float).reshape(
        -1, len(features), 5
    )
    scaling_stats = np.zeros((len(spaces), n_axes, 2))
    for space_stats, space in zip(scaling_stats, spaces):
        feature_stats = group_stats[:, [*map(features.index, space.features)]]
        if len(complete_groups := feature_stats[feature_stats[:, :, 0].all(axis=1)]):
            n, means, variances, mins, maxes = complete_groups.transpose(2, 0, 1)
            mean = np.average(means, 0, n)
            variance = np.average(variances + (means - mean) ** 2, 0, n) * (
                mins.min(0) != maxes.max(0)
            )
            space_stats[: len(mean)] = np.column_stack([mean, np.sqrt(variance)])
    return scaling_stats


def _standardise_per_space(
    df: DataFrame, axes: list[str], scaling_stats: np.ndarray
) -> DataFrame:
    """Standardise each space like ``features.standardise``, inlining the statistics to avoid a join on every pass."""
    scaled_exprs = [
        f"coalesce(try_divide({axis} - {_lookup_by_space_sql(means)}, {_lookup_by_space_sql(stddevs)}), 0D) AS {axis}"
        for axis, (means, stddevs) in zip(
            axes, scaling_stats.transpose(1, 2, 0).tolist()
        )
    ]
    return df.selectExpr("id", "space", *scaled_exprs)


def _lookup_by_space_sql(values: Iterable[int | float]) -> str:
    literals = (
        f"double('{value!r}')" if isinstance(value, float) else str(value)
        for value in values
    )
    return f"array({', '.join(literals)})[space]"
