"""Missing-location analysis and imputation for phone readings of battery level and location.

A reading may be uploaded more than once, so readings are deduplicated. A series is one subject's readings ordered
by timestamp, with ties broken by reading id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import hour_start, seconds_between
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators import profile, series
from tallyloom.operators.ranking import with_row_index
from tallyloom.operators.significance import chi_square
from tallyloom.workspace import materialise, materialise_bulk

SUBJECT = "subject_uuid"
ORDER = ["ts", "reading_id"]
READING_KEY = ["reading_id", SUBJECT, "ts"]
MEASURES = ["battery_level", "raw_latitude", "raw_longitude"]

LOW_BATTERY_THRESHOLD = 0.20
LATE_UPLOAD_SECONDS = 3600


def clean(readings: DataFrame) -> DataFrame:
    """Replace non-finite measurements with null. All other plans in this module expect cleaned readings."""
    return readings.withColumns({name: finite_or_null(name) for name in MEASURES})


def is_low_battery(threshold: float = LOW_BATTERY_THRESHOLD) -> Column:
    """Return whether the battery level is below ``threshold``, or null if the level is null."""
    return F.col("battery_level") < threshold


def is_location_missing() -> Column:
    """Return whether the reading's latitude is null."""
    return F.isnull("raw_latitude")


def compute_low_battery_status(
    readings: DataFrame, threshold: float = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Aggregate low-battery readings per subject into n_low, n_missing, last_low_ts and always_missing.

    Supports streaming input.
    """
    return (
        _deduplicate_readings(
            readings.filter(is_low_battery(threshold)),
            SUBJECT,
            "ts",
            is_location_missing().alias("unlocated"),
        )
        .groupBy(SUBJECT)
        .agg(
            F.count("*").alias("n_low"),
            F.count_if("unlocated").alias("n_missing"),
            F.max("ts").alias("last_low_ts"),
        )
        .withColumn("always_missing", F.col("n_missing") == F.col("n_low"))
    )


def always_missing(
    readings: DataFrame, threshold: float = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Return the subjects whose low-battery readings all lack a latitude.

    Each low-battery reading counts as one minute in missing_minutes.
    """
    status = compute_low_battery_status(readings, threshold)
    return status.filter("always_missing").select(
        SUBJECT, F.col("n_low").alias("missing_minutes")
    )


def compute_hourly_health(readings: DataFrame) -> DataFrame:
    """Count readings per event-time hour: total, missing location, low battery, both, and uploaded late.

    Supports streaming input.
    """
    derived_columns = {
        "hour_start": hour_start("ts"),
        "unlocated": is_location_missing(),
        "low": is_low_battery(),
        "late": seconds_between("ts", "received_at") > LATE_UPLOAD_SECONDS,
    }
    return (
        _deduplicate_readings(readings.withColumns(derived_columns), *derived_columns)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if("unlocated").alias("n_missing"),
            F.count_if("low").alias("n_low"),
            F.count_if(F.col("low") & F.col("unlocated")).alias("n_low_missing"),
            F.count_if("late").alias("n_late"),
        )
    )


def run_low_battery_tests(readings: DataFrame) -> DataFrame:
    """Return counts and a chi-square test of independence between missing location and low battery, per subject."""
    flags = _deduplicate_readings(
        readings.dropna(subset="battery_level"),
        SUBJECT,
        is_low_battery().alias("low"),
        is_location_missing().alias("gap"),
    )
    cells = materialise(flags.groupBy(SUBJECT, "low", "gap").count())
    conditions = {"n_low": "low", "n_missing": "gap", "n_both": "low AND gap"}
    aggregates = (
        F.expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    subject_totals = cells.groupBy(SUBJECT).agg(*aggregates)
    tests = chi_square(cells, "low", "gap", [SUBJECT], weight="count")
    return tests.join(subject_totals, SUBJECT).select(
        SUBJECT, "n", *conditions, "chi2", "dof", "p"
    )


def compute_missing_rate_by_battery(
    readings: DataFrame, participants: DataFrame
) -> DataFrame:
    """Compute the fraction of readings without a location, by phone system and 10% battery bucket."""
    scaled_level = F.least(
        F.greatest(F.col("battery_level") * 10, F.lit(0.0)), F.lit(9.0)
    )
    battery_band = F.when(
        F.isnotnull("battery_level"), F.floor(scaled_level).cast("int")
    ).alias("battery_band")
    # Pre-aggregate to one row per subject and band so that high-volume subjects do not skew the join.
    per_subject = (
        _deduplicate_readings(
            readings, SUBJECT, battery_band, is_location_missing().alias("unlocated")
        )
        .groupBy(SUBJECT, "battery_band")
        .agg(
            F.count("*").alias("n_readings"), F.count_if("unlocated").alias("n_missing")
        )
    )
    return (
        per_subject.join(participants.select(SUBJECT, "phone_system"), SUBJECT, "left")
        .groupBy("phone_system", "battery_band")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("n_subjects"),
            F.sum("n_missing").alias("n_missing"),
        )
        .withColumn("missing_share", F.col("n_missing") / F.col("n_readings"))
    )


def summarise_subjects(readings: DataFrame) -> DataFrame:
    """Compute non-null and null counts and summary statistics per subject and measure."""
    deduplicated = materialise_bulk(
        _deduplicate_readings(readings, SUBJECT, *MEASURES).drop("reading_id")
    )
    values = deduplicated.unpivot(SUBJECT, MEASURES, "measure", "value")
    return profile.summary_stats(values, "value", [SUBJECT, "measure"]).selectExpr(
        SUBJECT,
        "measure",
        "n AS n_known",
        "n_null AS n_missing",
        "mean",
        "median",
        "minimum",
        "maximum",
        "std",
    )


def summarise_series_store(stored_readings: DataFrame) -> DataFrame:
    """Summarise a series store per subject: reading count, time range and non-null battery and latitude counts."""
    return stored_readings.groupBy(SUBJECT).agg(
        F.count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("battery_level").alias("n_battery"),
        F.count("raw_latitude").alias("n_latitude"),
    )


def find_most_active_subject(readings: DataFrame) -> str | None:
    """Return the subject with the most readings, breaking ties by byte order, or None if the input is empty."""
    top_row = (
        _deduplicate_readings(readings, SUBJECT)
        .groupBy(SUBJECT)
        .count()
        .orderBy(F.desc("count"), SUBJECT)
        .first()
    )
    return top_row[SUBJECT] if top_row else None


def get_subject_series(readings: DataFrame, subject: str | None) -> DataFrame:
    """Return one subject's deduplicated readings with their row index, ``row_no``."""
    subject_readings = readings.filter(F.col(SUBJECT) == subject).select(
        *READING_KEY, "battery_level", "raw_latitude"
    )
    indexed = with_row_index(
        subject_readings, ORDER, "row_no", [SUBJECT], drop_copies=True
    )
    return indexed.select(
        "reading_id", SUBJECT, "row_no", "ts", "battery_level", "raw_latitude"
    )


def compare_latitude_fills(readings: DataFrame) -> DataFrame:
    """Return each reading's latitude as measured, forward-filled, backward-filled and interpolated by row position."""
    return series.compare_fills(
        _select_latitudes(readings), "latitude", [SUBJECT], ORDER
    )


def compute_latitude_fill_errors(readings: DataFrame) -> DataFrame:
    """Compute the leave-one-out errors of the three fill methods on known latitudes."""
    return series.compute_fill_errors(
        _select_latitudes(readings), "latitude", [SUBJECT], ORDER
    )


def interpolate_locations_by_time(readings: DataFrame) -> DataFrame:
    """Linearly interpolate missing latitudes and longitudes by elapsed time."""
    locations = readings.selectExpr(
        *READING_KEY, "raw_latitude AS latitude", "raw_longitude AS longitude"
    )
    return series.interpolate(
        locations, ["latitude", "longitude"], [SUBJECT], ORDER, time="ts"
    )


def fill_battery_levels(readings: DataFrame) -> DataFrame:
    """Forward-fill missing battery levels, and backward-fill any leading nulls."""
    levels = series.with_neighbours(
        readings.select(*READING_KEY, "battery_level"),
        ["battery_level"],
        [SUBJECT],
        ORDER,
    )
    filled_level = F.coalesce(
        series.carried_forward("battery_level"),
        series.carried_backward("battery_level"),
    )
    return levels.select(*READING_KEY, filled_level.alias("battery_level"))


def clean_latitudes(readings: DataFrame) -> DataFrame:
    """Replace each subject's outlier and missing latitudes by interpolation; ``status`` records which case applied."""
    flagged = profile.with_fences(
        materialise_bulk(_select_latitudes(readings).distinct()), "latitude", [SUBJECT]
    )
    status = (
        F.when(F.isnull("latitude"), "missing")
        .when(F.isnull("side"), "kept")
        .otherwise("outlier")
    )
    inlier_latitude = F.when(F.isnull("side"), F.col("latitude"))
    masked = flagged.select(
        *READING_KEY, status.alias("status"), inlier_latitude.alias("latitude")
    )
    return series.interpolate(masked, ["latitude"], [SUBJECT], ORDER).drop("ts")


def find_location_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive readings without a latitude, with their start, end, length and low-battery count."""
    gaps = series.find_gaps(
        readings.select(*READING_KEY, "raw_latitude", is_low_battery().alias("low")),
        "raw_latitude",
        [SUBJECT],
        ORDER,
        F.min_by("reading_id", series.POSITION).alias("first_reading_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_readings"),
        F.count_if("low").alias("n_low"),
    )
    return gaps.select(
        "first_reading_id",
        SUBJECT,
        "start_ts",
        "end_ts",
        "n_readings",
        "n_low",
        "gap_kind",
    )


def _deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reading_id`` and the given columns, and drop duplicates.

    Duplicate readings are identical in these columns, so it is safe to project first and shuffle less data.
    """
    return readings.select("reading_id", *columns).distinct()


def _select_latitudes(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_KEY, F.col("raw_latitude").alias("latitude"))
