"""Shared DuckDB SQL fragments for statistical queries.

DuckDB has no distribution functions, so tail probabilities are integrated numerically by Simpson's rule.
"""

_INTEGRATION_STEPS = 4000


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def skewness(value: str) -> str:
    """Build an aggregate for bias-corrected skewness: null for fewer than three values, otherwise 0 if all are equal."""
    return f"CASE WHEN count({value}) < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0 ELSE skewness({value}) END"


def fences(source: str, value: str, key: str) -> str:
    """Build a query for quartiles and interquartile range (IQR) fences per ``key``."""
    return f"""
        SELECT {key}, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
            quantile_cont({value}, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {source} GROUP BY {key}
    """


def is_outside_fences(value: str) -> str:
    """Build a predicate that flags outliers using the ``low_fence`` and ``high_fence`` columns from ``fences``."""
    return f"({value} < low_fence - 1e-9 OR {value} > high_fence + 1e-9)"


def chi_square_ctes(source: str) -> str:
    """Build the ``cells`` and ``tests`` CTEs for a chi-square test of independence per group.

    ``source`` must have a group key ``k`` and categorical columns ``a`` and ``b``.
    """
    density = "2 * pow(u, dof - 1) * exp(-u * u / 2 - dof / 2 * ln(2) - lgamma(greatest(dof, 1) / 2))"
    return f"""
    observed AS (SELECT k, a, b, count(*) AS observed FROM {source} GROUP BY ALL),
    cells AS (
        SELECT k, a, b, coalesce(observed, 0) AS observed, n, n_a::DOUBLE * n_b / n AS expected, dof
        FROM (SELECT k, a, count(*) AS n_a FROM {source} GROUP BY ALL)
        JOIN (SELECT k, b, count(*) AS n_b FROM {source} GROUP BY ALL) USING (k)
        JOIN (SELECT k, count(*) AS n, ((count(DISTINCT a) - 1) * (count(DISTINCT b) - 1))::INT AS dof
            FROM {source} GROUP BY k) USING (k)
        LEFT JOIN observed USING (k, a, b)),
    statistics AS (
        SELECT k, n, dof, sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected) AS chi2
        FROM cells GROUP BY k, n, dof),
    tests AS (SELECT *, if(dof = 0, 1, {_integrate(density, "sqrt(chi2)", "(12 + sqrt(dof))")}) AS p FROM statistics)
    """


def student_t_p_value(t: str, dof: str) -> str:
    """Build an expression for the two-sided Student's t p-value, integrating over u where t = sqrt(dof) * tan(u)."""
    density = f"2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * pow(abs(cos(u)), {dof} - 1)"
    start = f"atan(abs({t}) / sqrt({dof}))"
    return _integrate(density, start, f"least(pi() / 2 - {start}, 12 / sqrt({dof}))")


def _integrate(density: str, start: str, length: str) -> str:
    points = f"list_transform(range({_INTEGRATION_STEPS + 1}), lambda i: {start} + {length} * i / {_INTEGRATION_STEPS})"
    weight = f"CASE WHEN i IN (1, {_INTEGRATION_STEPS + 1}) THEN 1 WHEN i % 2 = 0 THEN 4 ELSE 2 END"
    area = f"list_sum(list_transform({points}, lambda u, i: {weight} * {density})) * {length} / {3 * _INTEGRATION_STEPS}"
    return f"list_transform([{area}], lambda area: if(area < 1e-12, 0, area))[1]"
