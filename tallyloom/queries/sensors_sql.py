"""DuckDB SQL for the sensor queries and for the final output of the sensor streams."""

from tallyloom.queries.statistics_sql import (
    chi_square_ctes,
    fences,
    finite_or_null,
    is_outside_fences,
)

_READINGS_CTE = f"""
    readings AS (
        SELECT *, battery_level < 0.2 AS low, raw_latitude IS NULL AS missing,
            row_number() OVER (PARTITION BY subject_uuid ORDER BY ts, reading_id) - 1 AS row_no
        FROM (
            SELECT DISTINCT reading_id, subject_uuid, ts, received_at, {finite_or_null("battery_level")} AS battery_level,
                {finite_or_null("raw_latitude")} AS raw_latitude, {finite_or_null("raw_longitude")} AS raw_longitude
            FROM sensor_readings))
"""


def _nearest_non_null(direction: str, value: str, select_expr: str) -> str:
    """Build a window expression for ``select_expr`` at the subject's nearest row with a non-null ``value``.

    ASC searches earlier rows and DESC searches later rows. The current row is excluded.
    """
    window_spec = f"PARTITION BY subject_uuid ORDER BY row_no {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"last_value(CASE WHEN {value} IS NOT NULL THEN {select_expr} END IGNORE NULLS) OVER ({window_spec})"


def _linear_estimate(value: str, axis: str = "row_no") -> str:
    y0, y1, x0, x1 = (
        _nearest_non_null(direction, value, select_expr)
        for select_expr in (value, axis)
        for direction in ("ASC", "DESC")
    )
    return f"({y0} + ({y1} - {y0}) * coalesce(({axis} - {x0}) / nullif({x1} - {x0}, 0), 0))"


def _interpolate(value: str, axis: str = "row_no") -> str:
    return f"coalesce({value}, {_linear_estimate(value, axis)}, {_nearest_non_null('ASC', value, value)})"


_BEFORE, _AFTER = (
    _nearest_non_null(direction, "raw_latitude", "raw_latitude")
    for direction in ("ASC", "DESC")
)

SENSOR_SERIES_STORE = f"""
    WITH {_READINGS_CTE}
    SELECT subject_uuid, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
        count(battery_level) AS n_battery, count(raw_latitude) AS n_latitude
    FROM readings GROUP BY subject_uuid
"""

SUBJECT_SERIES = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, row_no, ts, battery_level, raw_latitude FROM readings
    WHERE subject_uuid = (SELECT subject_uuid FROM readings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

SENSOR_SUBJECT_SUMMARY = f"""
    WITH {_READINGS_CTE}
    SELECT subject_uuid, measure, count(x) AS n_known, count(*) - count(x) AS n_missing, avg(x) AS mean,
        median(x) AS median, min(x) AS minimum, max(x) AS maximum, stddev_samp(x) AS std
    FROM (
        SELECT subject_uuid, unnest(['battery_level', 'raw_latitude', 'raw_longitude']) AS measure,
            unnest([battery_level, raw_latitude, raw_longitude]) AS x
        FROM readings)
    GROUP BY subject_uuid, measure
"""

LOW_BATTERY_STATUS = f"""
    WITH {_READINGS_CTE}
    SELECT subject_uuid, count(*) AS n_low, count(*) FILTER (missing) AS n_missing, max(ts) AS last_low_ts,
        bool_and(missing) AS always_missing
    FROM readings WHERE low GROUP BY subject_uuid
"""

LOW_BATTERY_LOCATIONS = f"""
    SELECT subject_uuid, n_low AS missing_minutes FROM ({LOW_BATTERY_STATUS}) WHERE always_missing
"""

LOW_BATTERY_CHI_SQUARE = f"""
    WITH {_READINGS_CTE},
    flags AS (SELECT subject_uuid AS k, low AS a, missing AS b FROM readings WHERE low IS NOT NULL),
    {chi_square_ctes("flags")}
    SELECT k AS subject_uuid, n, n_low, n_missing, n_both, chi2, dof, p
    FROM tests JOIN (
        SELECT k, count(*) FILTER (a) AS n_low, count(*) FILTER (b) AS n_missing, count(*) FILTER (a AND b) AS n_both
        FROM flags GROUP BY k) USING (k)
"""

LOCATION_MISSING_BY_BATTERY = f"""
    WITH {_READINGS_CTE}
    SELECT phone_system,
        CASE WHEN battery_level IS NOT NULL
            THEN least(greatest(floor(10 * battery_level), 0), 9)::INT END AS battery_band,
        count(*) AS n_readings, count(DISTINCT subject_uuid) AS n_subjects, count(*) FILTER (missing) AS n_missing,
        n_missing / n_readings AS missing_share
    FROM readings LEFT JOIN participants USING (subject_uuid) GROUP BY 1, 2
"""

LOCATION_GAPS = f"""
    WITH {_READINGS_CTE},
    runs AS (
        SELECT *, count(raw_latitude) OVER (PARTITION BY subject_uuid ORDER BY row_no) AS known_before,
            count(raw_latitude) OVER (PARTITION BY subject_uuid) AS known
        FROM readings)
    SELECT arg_min(reading_id, row_no) AS first_reading_id, subject_uuid, min(ts) AS start_ts, max(ts) AS end_ts,
        count(*) AS n_readings, count(*) FILTER (low) AS n_low,
        CASE WHEN known = 0 THEN 'whole' WHEN known_before = 0 THEN 'leading'
            WHEN known_before = known THEN 'trailing' ELSE 'inner' END AS gap_kind
    FROM runs WHERE missing GROUP BY subject_uuid, known_before, known
"""

LATITUDE_FILLS = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, ts, raw_latitude AS latitude, coalesce(raw_latitude, {_BEFORE}) AS forward_filled,
        coalesce(raw_latitude, {_AFTER}) AS backward_filled, {_interpolate("raw_latitude")} AS interpolated
    FROM readings
"""

LATITUDE_FILL_ERRORS = f"""
    WITH {_READINGS_CTE},
    estimates AS (SELECT raw_latitude, [{_BEFORE}, {_AFTER}, {_linear_estimate("raw_latitude")}] AS guesses FROM readings),
    errors AS (
        SELECT unnest(['forward', 'backward', 'linear']) AS method, abs(unnest(guesses) - raw_latitude) AS error
        FROM estimates WHERE guesses[3] IS NOT NULL
        UNION ALL SELECT unnest(['forward', 'backward', 'linear']), NULL)
    SELECT method, count(error) AS n, avg(error) AS mae, sqrt(avg(error * error)) AS rmse, max(error) AS max_error
    FROM errors GROUP BY method
"""

LOCATION_TIME_INTERPOLATION = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, ts, {_interpolate("raw_latitude", "epoch_us(ts)")} AS latitude,
        {_interpolate("raw_longitude", "epoch_us(ts)")} AS longitude
    FROM readings
"""

BATTERY_LEVEL_FILLED = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, ts, coalesce(
        battery_level, {_nearest_non_null("ASC", "battery_level", "battery_level")},
        {_nearest_non_null("DESC", "battery_level", "battery_level")}) AS battery_level
    FROM readings
"""

LATITUDE_CLEAN_AND_FILL = f"""
    WITH {_READINGS_CTE},
    judged AS (
        SELECT *,
            CASE WHEN missing THEN 'missing'
                WHEN {is_outside_fences("raw_latitude")} THEN 'outlier' ELSE 'kept' END AS status,
            CASE WHEN status = 'kept' THEN raw_latitude END AS kept
        FROM readings JOIN ({fences("readings", "raw_latitude", "subject_uuid")}) USING (subject_uuid))
    SELECT reading_id, subject_uuid, status, {_interpolate("kept")} AS latitude FROM judged
"""

LANDED_READINGS = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, ts, battery_level, raw_latitude, raw_longitude,
        floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay_seconds
    FROM readings
"""

HOURLY_HEALTH = f"""
    WITH {_READINGS_CTE}
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_readings, count(*) FILTER (missing) AS n_missing,
        count(*) FILTER (low) AS n_low, count(*) FILTER (low AND missing) AS n_low_missing,
        count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late
    FROM readings GROUP BY 1
"""

LOW_BATTERY_EPISODES = f"""
    WITH {_READINGS_CTE},
    marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY subject_uuid ORDER BY row_no) + INTERVAL 10 MINUTE AS after_pause
        FROM readings WHERE low),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY subject_uuid ORDER BY row_no) AS episode FROM marked)
    SELECT subject_uuid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
        bool_and(missing) AS location_off
    FROM numbered GROUP BY subject_uuid, episode
"""

LATITUDE_FORWARD_FILL = f"""
    WITH {_READINGS_CTE}
    SELECT reading_id, subject_uuid, ts, coalesce(raw_latitude, {_BEFORE}) AS latitude,
        if(missing, {_nearest_non_null("ASC", "raw_latitude", "reading_id")}, reading_id) AS source_reading_id
    FROM readings
"""
