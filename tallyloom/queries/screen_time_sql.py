"""DuckDB SQL for the screen time queries."""

from tallyloom.operators.impute import uniform_draw
from tallyloom.queries.statistics_sql import (
    chi_square_ctes,
    fences,
    is_outside_fences,
    skewness,
    student_t_p_value,
)

_TIMES_CTE = """
    times AS (
        SELECT *, CASE WHEN isfinite(raw) AND raw <> -1 THEN raw END AS x
        FROM (
            SELECT *, unnest(['actual', 'perceived']) AS measure,
                unnest([actual_average_screen_time, perceived_average_screen_time]) AS raw
            FROM participants)),
    actual AS (SELECT * FROM times WHERE measure = 'actual')
"""
_TIMES_WITH_FENCES = f"times JOIN ({fences('times', 'x', 'measure')}) USING (measure)"
_INTENSE_USE_THRESHOLD = "(SELECT avg(x) + stddev_samp(x) FROM actual)"


def _histogram_query(source: str, key: str) -> str:
    return f"""
        WITH ranges AS (
            SELECT {key}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM {source} WHERE x IS NOT NULL GROUP BY {key}),
        bins AS (
            SELECT {key}, i::INT AS bin_no, i * ((hi - lo) / 30) + lo AS low_edge,
                if(i = 29, hi, (i + 1) * ((hi - lo) / 30) + lo) AS high_edge
            FROM (SELECT *, unnest(range(30)) AS i FROM ranges))
        SELECT bins.*, count(x) AS n
        FROM bins LEFT JOIN {source} s ON s.{key} = bins.{key} AND x >= low_edge AND (x < high_edge OR bin_no = 29)
        GROUP BY ALL
    """


SCREEN_TIME_REPORT = f"""
    WITH {_TIMES_CTE}
    SELECT *, CASE sign(skewness) WHEN 1 THEN 'right' WHEN -1 THEN 'left' WHEN 0 THEN 'symmetric' END AS direction
    FROM (
        SELECT measure, count(*) FILTER (raw = -1) AS n_sentinel, count(x) AS n_valid, avg(x) AS mean,
            median(x) AS median, min(x) AS minimum, max(x) AS maximum, stddev_samp(x) AS std, min(q1) AS q1,
            min(q3) AS q3, count(*) FILTER ({is_outside_fences("x")}) AS n_outliers, {skewness("x")} AS skewness
        FROM {_TIMES_WITH_FENCES} RIGHT JOIN (SELECT unnest(['actual', 'perceived']) AS measure) USING (measure) GROUP BY measure)
"""

SCREEN_TIME_MISSING = f"""
    WITH {_TIMES_CTE}
    SELECT participant_id, measure, if(raw = -1, 'sentinel', 'absent') AS reason FROM times WHERE x IS NULL
"""

SCREEN_TIME_HISTOGRAM = (
    f"WITH {_TIMES_CTE} SELECT * FROM ({_histogram_query('times', 'measure')})"
)

SCREEN_TIME_OUTLIERS = f"""
    WITH {_TIMES_CTE}
    SELECT participant_id, measure, x AS screen_time, low_fence, high_fence FROM {_TIMES_WITH_FENCES} WHERE {is_outside_fences("x")}
"""

INTENSE_USERS = f"""
    WITH {_TIMES_CTE}
    SELECT participant_id, subject_uuid, x AS screen_time, {_INTENSE_USE_THRESHOLD} AS threshold FROM actual WHERE x >= {_INTENSE_USE_THRESHOLD}
"""

MISSINGNESS_TEST = f"""
    WITH {_TIMES_CTE},
    flags AS MATERIALIZED (
        SELECT k, coalesce(perceived_average_screen_time = -1, false) AS a, x >= k AS b
        FROM (SELECT *, {_INTENSE_USE_THRESHOLD} AS k FROM actual) WHERE b IS NOT NULL),
    {chi_square_ctes("flags")}
    SELECT a AS perceived_missing, b AS intense, observed, expected, k AS threshold, chi2, dof, p
    FROM cells JOIN tests USING (k, dof)
"""

SCREEN_TIME_T_TEST = f"""
    WITH {_TIMES_CTE},
    systems AS (
        SELECT measure, phone_system, count(x) AS n, avg(x) AS mean, var_samp(x) * (count(x) - 1) AS squares
        FROM times GROUP BY ALL HAVING n >= 2),
    pairs AS (
        SELECT measure, a.phone_system AS system_a, b.phone_system AS system_b, a.n AS n_a, b.n AS n_b,
            a.mean AS mean_a, b.mean AS mean_b,
            (a.mean - b.mean) / sqrt(nullif(a.squares + b.squares, 0) / (a.n + b.n - 2) * (1 / a.n + 1 / b.n)) AS t,
            a.n + b.n - 2 AS dof
        FROM systems a JOIN systems b USING (measure) WHERE a.phone_system < b.phone_system)
    SELECT *, {student_t_p_value("t", "dof")} AS p FROM pairs
"""

IMPUTATION_HISTOGRAMS = f"""
    WITH {_TIMES_CTE},
    fills AS (SELECT [NULL, median(x), avg(x), min(x) + 0.25 * (max(x) - min(x))] AS fills FROM actual),
    versions AS (
        SELECT method, if(raw = -1, fill, x) AS x
        FROM (SELECT raw, x, unnest(['original', 'median', 'mean', 'random']) AS method, unnest(fills) AS fill
            FROM (SELECT *, (SELECT fills FROM fills) AS fills FROM actual)))
    SELECT * FROM ({_histogram_query("versions", "method")})
    JOIN (SELECT method, {skewness("x")} AS skewness FROM versions GROUP BY method) USING (method)
"""

PERCEIVED_TIME_FILLED = f"""
    WITH {_TIMES_CTE}
    SELECT participant_id, phone_system, if(raw = -1, median(x) OVER same, x) AS filled_median,
        if(raw = -1, avg(x) OVER same, x) AS filled_mean,
        if(raw = -1, min(x) OVER same + {uniform_draw(0)} * (max(x) OVER same - min(x) OVER same), x) AS filled_random
    FROM times WHERE measure = 'perceived' WINDOW same AS (PARTITION BY phone_system)
"""

SCREEN_TIME_GROUP_FILL = f"""
    WITH {_TIMES_CTE},
    medians AS (
        SELECT *, median(x) OVER (PARTITION BY age, phone_system) AS own, median(x) OVER () AS overall FROM actual)
    SELECT participant_id, if(raw = -1, coalesce(own, overall), x) AS screen_time,
        CASE WHEN x IS NOT NULL THEN 'observed' WHEN screen_time IS NULL THEN 'absent'
            WHEN own IS NOT NULL THEN 'group' ELSE 'overall' END AS origin
    FROM medians
"""

SCREEN_TIME_REGRESSION_FILL = f"""
    WITH {_TIMES_CTE},
    people AS (
        SELECT participant_id, a.raw, a.x AS y, p.x AS u, a.age AS v
        FROM actual a JOIN times p USING (participant_id) WHERE p.measure = 'perceived'),
    fit AS (
        SELECT avg(y) AS y0, avg(u) AS u0, avg(v) AS v0, var_pop(u) AS uu, var_pop(v) AS vv, covar_pop(u, v) AS uv,
            covar_pop(u, y) AS uy, covar_pop(v, y) AS vy, uu * vv - uv * uv AS det
        FROM people WHERE y + u + v IS NOT NULL),
    predicted AS (
        SELECT participant_id, y0 + ((u - u0) * (uy * vv - vy * uv) + (v - v0) * (vy * uu - uy * uv)) / det AS guess
        FROM people LEFT JOIN fit ON det > 1e-12 * uu * vv WHERE raw = -1)
    SELECT participant_id, coalesce(guess, (SELECT avg(x) FROM actual)) AS screen_time,
        if(guess IS NULL, 'mean', 'model') AS origin
    FROM predicted
"""
