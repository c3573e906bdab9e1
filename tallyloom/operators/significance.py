"""Hypothesis tests. Rows are aggregated to counts and moments first, so one call can run millions of tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.statistics import chi_square_p_value, t_two_sided_p_value
from tallyloom.operators.joins import is_broadcastable, join_on_group_keys, skew_join
from tallyloom.operators.profile import moments
from tallyloom.workspace import materialise

# An empty cell contributes its expected count to the statistic. In a 2x2 table all four cells have the same absolute
# residual, so Yates' correction only needs the sum of 1 / expected, which is derived from the marginal totals.
_CHI_SQUARE_EXPR = """
    CASE dof
        WHEN 0 THEN 0D
        WHEN 1 THEN pow(greatest(max(abs(observed - expected)) - 0.5D, 0D), 2) * _inverse_expected
        ELSE sum(pow(observed - expected, 2) / expected) + if(count(*) < _cells, greatest(n - sum(expected), 0D), 0D)
    END AS chi2
"""


def chi_square(
    df: DataFrame,
    col_a: str,
    col_b: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run a chi-square test of independence between ``col_a`` and ``col_b`` per group: n, chi2, dof and p.

    The contingency table covers the levels observed in the group, including null. Yates' correction applies at one
    degree of freedom; at zero, chi2 is 0 and p is 1. ``weight`` names a count column for pre-aggregated rows.
    Only non-empty cells are computed, so the columns may have any cardinality.
    """
    return (
        _ContingencyTables(df, col_a, col_b, keys, weight)
        .tests()
        .select(*keys, "n", "chi2", "dof", "p")
    )


def build_contingency_table(
    df: DataFrame,
    col_a: str,
    col_b: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return all ``chi_square`` cells, including empty ones, with observed and expected counts and the test result."""
    tables = _ContingencyTables(df, col_a, col_b, keys, weight)
    cells_df = tables.join(tables.all_cells(), tables.tests(), tables.keys)
    return cells_df.select(
        *keys, col_a, col_b, "observed", tables.expected, "chi2", "dof", "p"
    )


def with_t_test(pairs_df: DataFrame) -> DataFrame:
    """Add Student's pooled-variance t-test of ``mean_a - mean_b``: t, dof and the two-sided p.

    Each row summarises two samples as n_a, mean_a, std_a and n_b, mean_b, std_b. If both samples have zero
    variance, t and p are null.
    """
    sum_of_squares = "coalesce((n_a - 1) * std_a * std_a, 0) + coalesce((n_b - 1) * std_b * std_b, 0)"
    standard_error = f"sqrt(try_divide({sum_of_squares}, dof) * (try_divide(1, n_a) + try_divide(1, n_b)))"
    return (
        pairs_df.withColumn("dof", F.expr("bigint(n_a) + n_b - 2"))
        .withColumn("t", F.expr(f"try_divide(mean_a - mean_b, {standard_error})"))
        .withColumn("p", t_two_sided_p_value("t", "dof"))
    )


def t_test(
    df: DataFrame, value_col: str, sample_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run pairwise t-tests on ``value_col`` between the samples in each group that have at least two values.

    ``sample_col`` identifies each row's sample, and ``sample_a`` sorts before ``sample_b``. The self-join is on
    the samples' moments, never on their raw rows.
    """
    moments_df = materialise(
        moments(df.dropna(subset=sample_col), value_col, [*keys, sample_col])
        .filter(F.col("n") >= 2)
        .select(
            *keys,
            F.lit(value_col).alias("_measure"),
            F.col(sample_col).alias("sample"),
            "n",
            "mean",
            "std",
        )
    )
    left_df, right_df = (
        moments_df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("sample", "n", "mean", "std")}
        )
        for suffix in "ab"
    )
    pairs_df = skew_join(left_df, right_df, [*keys, "_measure"]).filter(
        "sample_a < sample_b"
    )
    return with_t_test(pairs_df).select(
        *keys, "sample_a", "sample_b", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p"
    )


class _ContingencyTables:
    """Sparse per-group contingency tables: the non-empty ``cells`` and the marginal totals ``rows`` and ``columns``."""

    def __init__(
        self,
        df: DataFrame,
        col_a: str,
        col_b: str,
        keys: Sequence[str],
        weight: str | None,
    ):
        self.keys = [*keys, "_table"]
        self.a = col_a
        self.b = col_b
        counts_df = (
            df.groupBy(*keys, col_a, col_b)
            .agg(F.sum(weight or F.lit(1)).alias("_n"))
            .filter("_n > 0")
        )
        grouping_sets = [[*keys, col_a, col_b], [*keys, col_a], [*keys, col_b]]
        grouping_id = (2 * F.grouping(col_a) + F.grouping(col_b)).alias("_part")
        sums_df = materialise(
            counts_df.groupingSets(grouping_sets, *keys, col_a, col_b).agg(
                grouping_id, F.sum("_n").alias("_n"), F.lit(0).alias("_table")
            )
        )
        self._is_small = is_broadcastable(sums_df)
        self._margins = sums_df.filter("_part > 0")
        self.cells = sums_df.filter("_part = 0").select(
            *self.keys, col_a, col_b, F.col("_n").alias("observed")
        )
        self.rows = sums_df.filter("_part = 1").select(
            *self.keys, col_a, F.col("_n").alias("_row")
        )
        self.columns = sums_df.filter("_part = 2").select(
            *self.keys, col_b, F.col("_n").alias("_column")
        )
        self.expected = F.expr("double(_row) * _column / n AS expected")

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``right``, which must have no more rows than the materialised sums to reuse their broadcast check."""
        if self._is_small:
            return join_on_group_keys(left, F.broadcast(right), keys, how)
        return skew_join(left, materialise(right), keys, how)

    def tests(self) -> DataFrame:
        n_rows = "count_if(_part = 1)"
        n_columns = "count_if(_part = 2)"
        n = "sum(_n) FILTER (WHERE _part = 1)"
        reciprocal_product = " * ".join(
            f"sum(1 / _n) FILTER (WHERE _part = {grouping_id})"
            for grouping_id in (1, 2)
        )
        totals_df = self._margins.groupBy(*self.keys).agg(
            F.expr(f"{n} AS n"),
            F.expr(f"int(({n_rows} - 1) * ({n_columns} - 1)) AS dof"),
            F.expr(f"{n_rows} * {n_columns} AS _cells"),
            F.expr(f"{n} * {reciprocal_product} AS _inverse_expected"),
        )
        cells_df = self.join(
            self.join(self.cells, self.rows, [*self.keys, self.a]),
            self.columns,
            [*self.keys, self.b],
        )
        results_df = (
            self.join(cells_df, totals_df, self.keys)
            .select("*", self.expected)
            .groupBy(*totals_df.columns)
            .agg(F.expr(_CHI_SQUARE_EXPR))
        )
        return results_df.withColumn("p", chi_square_p_value("chi2", "dof"))

    def all_cells(self) -> DataFrame:
        grid_df = self.join(self.rows, self.columns, self.keys)
        return self.join(
            grid_df, self.cells, [*self.keys, self.a, self.b], "left"
        ).fillna(0, ["observed"])
