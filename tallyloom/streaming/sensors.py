"""Streaming jobs for phone sensor readings, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.clock import epoch_day, epoch_period, seconds_between
from tallyloom.operators import series
from tallyloom.operators.blocks import count_rows_to_partition
from tallyloom.operators.joins import join_lookup
from tallyloom.plans import sensors
from tallyloom.plans.sensors import READING_KEY, ORDER, SUBJECT
from tallyloom.sources.versioned import DAY, UpsertTable
from tallyloom.streaming.base import (
    StreamJob,
    append_to,
    foreach_batch_idempotent,
    upsert_into,
)
from tallyloom.workspace import materialise, materialise_bulk

EPISODE_GAP_SECONDS = 600

_READING_KEY_SCHEMA = "reading_id bigint, subject_uuid string, ts timestamp_ntz"


class ReadingIngest(StreamJob):
    """Ingest each reading exactly once, adding its upload delay in whole seconds."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.readings_path = f"{job_dir}/readings"

    def writer(self, stream):
        delay = (
            F.floor(seconds_between("ts", "received_at"))
            .cast("bigint")
            .alias("delay_seconds")
        )
        readings = sensors.clean(stream).select(*READING_KEY, *sensors.MEASURES, delay)
        return append_to(readings.dropDuplicates(["reading_id"]), self.readings_path)

    def result(self):
        measure_fields = ", ".join(f"{name} double" for name in sensors.MEASURES)
        schema = f"{_READING_KEY_SCHEMA}, {measure_fields}, delay_seconds bigint"
        return self.spark.read.schema(schema).parquet(self.readings_path)


class LowBatteryMonitor(StreamJob):
    """Track each subject's low-battery reading count, how many of those lack a location, and whether all do."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = f"{SUBJECT} string, n_low bigint, n_missing bigint, last_low_ts timestamp_ntz, always_missing boolean"
        self.status = UpsertTable(spark, f"{job_dir}/status", schema, [SUBJECT])

    def writer(self, stream):
        return upsert_into(
            sensors.compute_low_battery_status(sensors.clean(stream)), self.status
        )

    def result(self):
        return self.status.read()


class HourlyHealth(StreamJob):
    """Count readings, missing locations, low-battery readings and late uploads per event-time hour."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        count_fields = ", ".join(
            f"n_{name} bigint"
            for name in ("readings", "missing", "low", "low_missing", "late")
        )
        self.hours = UpsertTable(
            spark,
            f"{job_dir}/hours",
            f"hour_start timestamp_ntz, {count_fields}",
            ["hour_start"],
        )

    def writer(self, stream):
        return upsert_into(
            sensors.compute_hourly_health(sensors.clean(stream)), self.hours
        )

    def result(self):
        return self.hours.read()


class LowBatteryEpisodes(StreamJob):
    """Sessionise each subject's low-battery readings into episodes, splitting on gaps of over ten minutes.

    Each episode records whether the location was missing throughout. Readings are pre-aggregated into ten-minute
    buckets, which are too short to contain such a gap. The per-subject sort is therefore bounded by the time range,
    regardless of how many readings the subject has.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        interval_fields = "start_ts timestamp_ntz, end_ts timestamp_ntz"
        schema = f"{SUBJECT} string, {interval_fields}, n_readings bigint, location_off boolean"
        self.episodes = UpsertTable(
            spark,
            f"{job_dir}/episodes",
            schema,
            [SUBJECT, "start_ts"],
            filed_by=SUBJECT,
        )

    def writer(self, stream):
        low_battery = sensors.clean(stream).filter(sensors.is_low_battery())
        deduplicated = low_battery.select(
            *READING_KEY, sensors.is_location_missing().alias("unlocated")
        ).dropDuplicates(["reading_id"])
        return foreach_batch_idempotent(deduplicated, self.episodes, self._extend)

    def result(self):
        return self.episodes.read()

    def _extend(self, new_readings: DataFrame, version: int) -> None:
        time_buckets = materialise(
            new_readings.groupBy(
                SUBJECT, epoch_period("ts", EPISODE_GAP_SECONDS).alias("slot")
            )
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.count("*").alias("n_readings"),
                F.bool_and("unlocated").alias("location_off"),
            )
            .drop("slot")
        )
        max_gap = F.expr(f"INTERVAL {EPISODE_GAP_SECONDS} SECONDS")
        bounds = (F.min("start_ts") - max_gap).alias("since"), (
            F.max("end_ts") + max_gap
        ).alias("until")
        time_ranges = materialise(time_buckets.groupBy(SUBJECT).agg(*bounds))
        existing = join_lookup(
            self.episodes.read(within=time_ranges.select(SUBJECT)),
            time_ranges,
            [SUBJECT],
            stored=True,
        )
        overlapping = existing.filter("end_ts >= since AND start_ts <= until")
        intervals = time_buckets.unionByName(
            overlapping.withColumn("stored_as", F.col("start_ts")),
            allowMissingColumns=True,
        )

        subject_window = Window.partitionBy(SUBJECT).orderBy("start_ts")
        prev_max_end = F.max("end_ts").over(
            subject_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        episode_start = F.when(
            F.col("start_ts") <= prev_max_end + max_gap, None
        ).otherwise(F.col("start_ts"))
        episodes = (
            intervals.withColumn("opening", episode_start)
            .withColumn("opening", F.max("opening").over(subject_window))
            .groupBy(SUBJECT, "opening")
            .agg(
                F.max("end_ts").alias("end_ts"),
                F.sum("n_readings").alias("n_readings"),
                F.bool_and("location_off").alias("location_off"),
                F.collect_set("stored_as").alias("stored_as"),
            )
        )
        # When a stored episode is merged into one that starts earlier, delete the row under its old key.
        changes = episodes.withColumn(
            "start_ts", F.explode(F.array_union(F.array("opening"), "stored_as"))
        )
        self.episodes.upsert(
            changes, version, delete_where=F.col("start_ts") != F.col("opening")
        )


class LatitudeForwardFill(StreamJob):
    """Forward-fill each reading's latitude and record the source_reading_id that supplied the value.

    A small state table holds the last location fix per subject and day. Each micro-batch is filled together with the
    stored readings from the same days, plus any later days that a new fix propagates to. A stored row is rewritten
    only if its source is now a reading in the batch. Days are filled independently, each seeded with the last fix
    before it.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = f"{_READING_KEY_SCHEMA}, latitude double, source_reading_id bigint"
        self.filled = UpsertTable(
            spark,
            f"{job_dir}/filled",
            schema,
            ["reading_id"],
            filed_by=SUBJECT,
            dated_by="ts",
        )
        schema = f"{SUBJECT} string, {DAY} bigint, fix struct<ts: timestamp_ntz, reading_id: bigint, latitude: double>"
        self.last_fixes = UpsertTable(
            spark, f"{job_dir}/last_fixes", schema, [SUBJECT, DAY], filed_by=SUBJECT
        )

    def writer(self, stream):
        readings = sensors.clean(stream).select(
            *READING_KEY, F.col("raw_latitude").alias("latitude")
        )
        return foreach_batch_idempotent(readings, self.filled, self._fill)

    def result(self):
        return self.filled.read()

    def _fill(self, batch: DataFrame, version: int) -> None:
        affected_days = self._days_reached(batch, version)
        batch_days = affected_days.filter("is_touched").withColumn(
            "fix", F.greatest("fix", "new_fix")
        )
        self.last_fixes.upsert(batch_days, version)

        raw_latitude = F.when(
            F.col("source_reading_id") == F.col("reading_id"), F.col("latitude")
        )
        existing = self.filled.read(
            within=affected_days.select(SUBJECT, DAY)
        ).withColumn("latitude", raw_latitude)
        readings = batch.selectExpr("*", "true AS is_new").union(
            existing.selectExpr(*batch.columns, "false")
        )
        seed_rows = affected_days.withColumn(
            "opener", F.greatest("anchor", "new_anchor")
        ).dropna(subset="opener")
        seed_rows = seed_rows.selectExpr(
            SUBJECT, DAY, "opener.*", "NOT (opener <=> anchor) AS is_new"
        )
        fill_input = materialise_bulk(
            readings.withColumn(DAY, epoch_day("ts")).unionByName(seed_rows)
        )

        # The batch's rows are already counted in n_new, so the filter lets the scan skip their files.
        row_counts = (
            fill_input.filter("NOT is_new")
            .selectExpr(SUBJECT, DAY, "1 AS n")
            .union(affected_days.select(SUBJECT, DAY, "n_new"))
        )
        n_rows = count_rows_to_partition(
            row_counts.groupBy(SUBJECT, DAY).agg(F.sum("n").alias("n"))
        )
        updates = (
            series.with_neighbours(
                fill_input,
                ["latitude"],
                [SUBJECT, DAY],
                ORDER,
                ["reading_id", "is_new"],
                n_rows,
            )
            .filter(epoch_day("ts").eqNullSafe(F.col(DAY)))
            .filter("is_new OR (latitude IS NULL AND latitude_before.is_new)")
            .select(
                *READING_KEY,
                series.carried_forward("latitude").alias("latitude"),
                F.nvl2("latitude", "reading_id", "latitude_before.reading_id").alias(
                    "source_reading_id"
                ),
            )
        )
        self.filled.upsert(updates, version)

    def _days_reached(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the batch's days and later days seeded by its fixes, each with the last stored fix before it."""
        new_fix = F.max(
            F.when(F.isnotnull("latitude"), F.struct(*ORDER, "latitude"))
        ).alias("new_fix")
        batch_days = batch.groupBy(SUBJECT, epoch_day("ts").alias(DAY)).agg(
            new_fix, F.count("*").alias("n_new")
        )
        batch_days = materialise(batch_days.withColumn("is_touched", F.lit(True)))
        days = self.last_fixes.read(version, within=batch_days.select(SUBJECT)).join(
            batch_days, [SUBJECT, DAY], "full"
        )
        prior_window = (
            Window.partitionBy(SUBJECT)
            .orderBy(DAY)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        days = days.withColumns(
            {
                "anchor": F.max("fix").over(prior_window),
                "new_anchor": F.max("new_fix").over(prior_window),
            }
        )
        return materialise(
            days.filter(
                "is_touched OR nvl(new_anchor > anchor, new_anchor IS NOT NULL)"
            )
        )
