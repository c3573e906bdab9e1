"""Batch jobs for phone sensor readings, stored as plain Parquet or as the output of ``sensor_store``.

Use ``columns`` to map canonical column names to source names: 'battery_level=battery,raw_latitude=location:lat'.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyloom.plans import sensors
from tallyloom.sources import series_store
from tallyloom.sources.tables import SCHEMAS


def sensor_store(
    spark: SparkSession, readings_table: str, store_path: str, columns: str = ""
) -> DataFrame:
    """Deduplicate readings and write them to a store that supports per-subject reads, replacing any existing one."""
    readings = sensors.clean(_load_readings(spark, readings_table, columns)).distinct()
    return sensors.summarise_series_store(
        series_store.write_series(readings, store_path, sensors.SUBJECT, sensors.ORDER)
    )


def low_battery_locations(
    spark: SparkSession,
    readings_table: str,
    limit: float = sensors.LOW_BATTERY_THRESHOLD,
    columns: str = "",
) -> DataFrame:
    """Find subjects whose location is always missing on low battery, and count the affected minutes."""
    # Filter before cleaning to allow predicate pushdown.
    low_battery_df = _load_readings(spark, readings_table, columns).filter(
        sensors.is_low_battery(limit)
    )
    return sensors.always_missing(sensors.clean(low_battery_df), limit)


def latitude_fill(
    spark: SparkSession,
    readings_table: str,
    subject: str | None = None,
    columns: str = "",
) -> DataFrame:
    """Impute missing latitudes by forward fill, backward fill and linear interpolation, for one or all subjects."""
    return sensors.compare_latitude_fills(
        sensors.clean(_load_readings(spark, readings_table, columns, subject))
    )


def _load_readings(
    spark: SparkSession, path: str, columns: str, subject: str | None = None
) -> DataFrame:
    canonical_schema = StructType.fromDDL(SCHEMAS["sensor_readings"])
    source_names = {name: name for name in canonical_schema.names} | dict(
        pair.split("=", 1) for pair in columns.split(",") if pair
    )
    if unknown := sorted(source_names.keys() - set(canonical_schema.names)):
        raise ValueError(
            f"Readings have no column {', '.join(unknown)}; they have {', '.join(canonical_schema.names)}."
        )
    schema = StructType(
        [
            StructField(source_names[field.name], field.dataType)
            for field in canonical_schema
        ]
    )
    if subject is None:
        source_df = series_store.read_series(spark, path, schema)
    else:
        source_df = series_store.read_series_by_key(
            spark, path, f"`{source_names[sensors.SUBJECT]}`", subject, schema
        )
    canonical_names = {
        source_name.lower(): name for name, source_name in source_names.items()
    }
    return source_df.toDF(
        *(
            canonical_names.get(source_name.lower(), source_name)
            for source_name in source_df.columns
        )
    )
