"""Queries on phone sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import sensors as jobs
from tallyloom.plans import sensors
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import make_unique_path


def sensor_series_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new time series store and summarise its contents per subject."""
    return jobs.sensor_store(
        spark,
        get_table_path(data_dir, "sensor_readings"),
        make_unique_path(spark, "sensor-store"),
    )


def subject_series(
    spark: SparkSession, data_dir: str, subject: str | None = None
) -> DataFrame:
    """Return one subject's readings with row numbers, defaulting to the subject with the most readings."""
    readings = _load_readings(spark, data_dir)
    return sensors.get_subject_series(
        readings,
        sensors.find_most_active_subject(readings) if subject is None else subject,
    )


def sensor_subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for each subject's battery level, latitude and longitude."""
    return sensors.summarise_subjects(_load_readings(spark, data_dir))


def low_battery_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects whose location is always missing on low battery, with the number of minutes missing."""
    return jobs.low_battery_locations(
        spark, get_table_path(data_dir, "sensor_readings")
    )


def low_battery_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between missing location and low battery for each subject."""
    return sensors.run_low_battery_tests(_load_readings(spark, data_dir))


def location_missing_by_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings with a missing location, by phone system and battery level."""
    return sensors.compute_missing_rate_by_battery(
        _load_readings(spark, data_dir), load(spark, data_dir, "participants")
    )


def location_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive readings with a missing location."""
    return sensors.find_location_gaps(_load_readings(spark, data_dir))


def latitude_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured, forward-filled, backward-filled and interpolated latitude for each reading."""
    return jobs.latitude_fill(spark, get_table_path(data_dir, "sensor_readings"))


def latitude_fill_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each fill method against known latitudes."""
    return sensors.compute_latitude_fill_errors(_load_readings(spark, data_dir))


def location_time_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing latitudes and longitudes by linear interpolation over elapsed time."""
    return sensors.interpolate_locations_by_time(_load_readings(spark, data_dir))


def battery_level_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill battery levels and backward-fill the leading nulls of each series."""
    return sensors.fill_battery_levels(_load_readings(spark, data_dir))


def latitude_clean_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each subject's outlier and missing latitudes with interpolated values."""
    return sensors.clean_latitudes(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.clean(load(spark, data_dir, "sensor_readings"))
