"""Statistical aggregates with explicit edge-case handling, and p-values for test statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.numbers import snap_to_zero

# P-values at or below this threshold are reported as 0.
MIN_P_VALUE = 1e-12

# The computed skewness of a symmetric sample falls within this tolerance of 0.
_SKEWNESS_TOLERANCE = 1e-12

# Apache Commons Math ships with Spark, so its special functions can be called without leaving the JVM.
_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"
_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def is_constant(value: ColumnOrName) -> Column:
    """Aggregate: check whether all values are equal.

    Moments are unreliable for this because merging partial aggregates introduces floating-point error.
    """
    return F.min(value) == F.max(value)


def mean(value: ColumnOrName) -> Column:
    """Aggregate: compute the mean, which is exact if all values are equal."""
    return F.when(is_constant(value), F.min(value)).otherwise(F.avg(value))


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate: compute the sample standard deviation; null for fewer than two values, exactly 0 if all are equal."""
    return F.stddev_samp(value) * (~is_constant(value)).cast("int")


def population_deviation(value: ColumnOrName) -> Column:
    """Aggregate: compute the population standard deviation; exactly 0 if all values are equal."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))


def sample_skewness(value: ColumnOrName) -> Column:
    """Aggregate: compute the bias-corrected skewness; null for fewer than three values, 0 if all are equal."""
    n = F.count(value).cast("double")
    corrected = snap_to_zero(
        F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2),
        _SKEWNESS_TOLERANCE,
    )
    return F.when(n < 3, None).when(is_constant(value), 0.0).otherwise(corrected)


def skew_direction(skewness: ColumnOrName) -> Column:
    """Label the skewness as 'right', 'left' or 'symmetric' by its sign. Null input gives null."""
    skewness = as_column(skewness)
    return (
        F.when(skewness > 0, "right")
        .when(skewness < 0, "left")
        .when(skewness == 0, "symmetric")
    )


def chi_square_p_value(chi2: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 if there are no degrees of freedom."""
    chi2, dof = as_column(chi2), as_column(dof)
    p_value = _call_special_function(
        _GAMMA_CLASS, "regularizedGammaQ", dof / 2, chi2 / 2
    )
    return F.when(dof == 0, 1.0).when(
        chi2.isNotNull() & (dof > 0), snap_to_zero(p_value, MIN_P_VALUE)
    )


def t_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    t, dof = as_column(t), as_column(dof)
    p_value = _call_special_function(
        _BETA_CLASS,
        "regularizedBeta",
        F.try_divide(dof, dof + t * t),
        dof / 2,
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & (dof > 0), snap_to_zero(p_value, MIN_P_VALUE))


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    double_args = (argument.cast("double") for argument in arguments)
    return F.java_method(F.lit(class_name), F.lit(method), *double_args).cast("double")
