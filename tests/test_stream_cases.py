"""Check each streaming job against hand-computed results, and check which files its micro-batches read and write."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyloom import filesystem, workspace
from tallyloom.sources.tables import SCHEMAS, load, read_table_stream
from tallyloom.streaming.catalogue import STREAMS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    get_query_plan,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
BUSINESSES = [(0, "a", True), (1, "b", True), (2, "c", False), (3, "d", False)]


class StreamFeeder:
    """Send rows to a streaming job, one micro-batch per call."""

    def __init__(self, spark, base_dir: Path, name: str, **tables):
        job_cls, self.source, static_tables = STREAMS[name]
        data_dir = write_tables(base_dir / "data", **tables)
        self.spark = spark
        self.arrivals = base_dir / "arrivals"
        self.store = base_dir / "job"
        self.job = job_cls(
            spark,
            str(self.store),
            *(load(spark, data_dir, table) for table in static_tables),
        )
        self.arrivals.mkdir()

    def __call__(self, *rows):
        batch_id = len(list(self.arrivals.iterdir()))
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[self.source]),
            self.arrivals / f"{batch_id}.parquet",
        )
        self.job.start(
            read_table_stream(self.spark, str(self.arrivals), self.source)
        ).awaitTermination()
        return self.job.result()

    def without_reading(self, table: str, is_needed, *rows):
        """Send a batch while partitions of `table` with no row matching `is_needed` are corrupted, to verify pruning."""
        partition_by_file = {
            file: [part for part in file.parts if "=" in part]
            for file in self.store.glob(f"{table}/**/*.parquet")
        }
        needed_partitions = [
            partition_by_file[file]
            for file in partition_by_file
            if any(map(is_needed, pq.ParquetFile(file).read().to_pylist()))
        ]
        backups = {
            file: file.read_bytes()
            for file, partition in partition_by_file.items()
            if partition not in needed_partitions
        }
        assert backups
        for file, content in backups.items():
            file.write_bytes(bytes(len(content)))
        result = self(*rows)
        for file, content in backups.items():
            file.write_bytes(content)
        return result


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name, **tables: StreamFeeder(spark, tmp_path, name, **tables)


def at(minute: float) -> datetime:
    return datetime(2024, 3, 9) + timedelta(minutes=minute)


def make_reading(reading_id, minute, latitude=None, battery=0.1, subject="s", delay=0):
    return reading_id, subject, at(minute), battery, latitude, None, at(minute + delay)


def make_rating_change(change_id, user_id, business_id, rating, minute):
    return change_id, user_id, business_id, rating, at(minute), at(change_id)


def test_word_counts_accumulate_and_track_first_line(feed):
    send_batch = feed("word_counts")
    send_batch((5, "f", "a  b"))
    assert_rows_equal(
        send_batch((2, "f", "b B")), [("a", 1, 5), ("", 1, 5), ("b", 2, 2), ("B", 1, 2)]
    )


def test_new_batch_updates_existing_bigram_probabilities(feed):
    send_batch = feed("bigram_model")
    assert_rows_equal(send_batch((1, "f", "A b")), [("a", "b", 1, 1, 1.0)])
    assert_rows_equal(
        send_batch((2, "f", "a, a a")), [("a", "b", 1, 4, 0.25), ("a", "a", 2, 4, 0.5)]
    )


def test_each_interview_joins_all_phone_records_in_its_cell(feed):
    send_batch = feed(
        "survey_prevalence", phone_survey=[(n, 0, 1.0, 9.0, 1.0, 2.0) for n in range(3)]
    )
    send_batch((1, 0, "1", "2", "12", "20", "1"))
    report = send_batch(
        (2, 0, "1", "2", "12", "24", None), (3, 0, "2", "2", "12", "20", "1")
    )
    assert_rows_equal(
        report,
        [
            (*code, 6, 3, 50.0)
            for code in [("sex", 1.0), ("ageg5yr", 1.0), ("imprace", 2.0)]
        ],
    )


def test_ingest_deduplicates_readings_across_batches(feed):
    send_batch = feed("sensor_ingest")
    send_batch(make_reading(1, 0, float("nan"), delay=2))
    ingested = send_batch(
        make_reading(1, 0, float("nan"), delay=2), make_reading(2, 5, 7.0, delay=-1)
    )
    assert_rows_equal(
        ingested.select("reading_id", "raw_latitude", "delay_seconds"),
        [(1, None, 120), (2, 7.0, -60)],
    )


def test_late_low_battery_reading_with_location_clears_subject_flag(feed):
    send_batch = feed("low_battery_watch")
    assert_rows_equal(
        send_batch(make_reading(1, 9), make_reading(2, 10, 5.0, battery=0.2)),
        [("s", 1, 1, at(9), True)],
    )
    assert_rows_equal(
        send_batch(make_reading(1, 9), make_reading(3, 0, 5.0)),
        [("s", 2, 1, at(9), False)],
    )


def test_late_reading_is_aggregated_by_event_time(feed):
    send_batch = feed("hourly_missing_location")
    send_batch(make_reading(1, 59), make_reading(2, 60, 5.0, battery=0.9))
    assert_rows_equal(
        send_batch(make_reading(3, 0, 5.0, delay=9 * MINUTES_PER_DAY)),
        [(at(0), 2, 1, 2, 1, 1), (at(60), 1, 0, 0, 0, 0)],
    )


def test_late_reading_merges_two_episodes(spark, feed):
    send_batch = feed("low_battery_episodes")
    other_readings = [make_reading(100 + n, 0, subject=str(n)) for n in range(20)]
    initial = send_batch(
        make_reading(1, 0),
        make_reading(2, 5),
        make_reading(3, 25),
        make_reading(4, 36),
        *other_readings,
    )
    assert initial.filter("subject_uuid = 's'").count() == 3
    dirs_before = set(filesystem.glob(spark, f"{workspace.get_shared_dir(spark)}/*"))
    merged = send_batch.without_reading(
        "episodes", lambda row: row["subject_uuid"] == "s", make_reading(5, 15, 5.0)
    )
    assert_rows_equal(
        merged.filter("subject_uuid = 's'"),
        [("s", at(0), at(25), 4, False), ("s", at(36), at(36), 1, True)],
    )
    assert (
        set(filesystem.glob(spark, f"{workspace.get_shared_dir(spark)}/*"))
        <= dirs_before
    )


def test_episode_batch_writes_one_file_per_bucket(feed):
    send_batch = feed("low_battery_episodes")
    episodes = send_batch(*(make_reading(n, 0, subject=str(n)) for n in range(200)))
    assert_rows_equal(episodes, [(str(n), at(0), at(0), 1, True) for n in range(200)])
    bucket_dirs = [
        file.parent for file in send_batch.store.glob("episodes/**/*.parquet")
    ]
    assert len(bucket_dirs) == len(set(bucket_dirs)) > 1


def test_late_location_rewrites_only_affected_gap(spark, feed):
    send_batch = feed("latitude_forward_fill")
    other_readings = [
        make_reading(100 + n, 2 * MINUTES_PER_DAY, subject=str(n)) for n in range(20)
    ]
    minutes = [
        0,
        MINUTES_PER_DAY,
        2 * MINUTES_PER_DAY,
        2 * MINUTES_PER_DAY + 9,
        3 * MINUTES_PER_DAY,
        5 * MINUTES_PER_DAY,
        5 * MINUTES_PER_DAY + 1,
        5 * MINUTES_PER_DAY + 2,
        6 * MINUTES_PER_DAY,
    ]
    send_batch(
        *(
            make_reading(n, minute, {0: 1.0, 6: 3.0}.get(n))
            for n, minute in enumerate(minutes)
        ),
        *other_readings,
    )
    late_readings = make_reading(20, 2 * MINUTES_PER_DAY + 5, 2.0), make_reading(
        21, 2 * MINUTES_PER_DAY + 1
    )
    filled = send_batch.without_reading(
        "filled", lambda row: 2 <= row["reading_id"] <= 7, *late_readings
    )
    ids_by_source = {0: [0, 1, 2, 21], 20: [20, 3, 4, 5], 6: [6, 7, 8]}
    expected = [
        (n, latitude, source_id)
        for latitude, source_id in enumerate(ids_by_source, 1)
        for n in ids_by_source[source_id]
    ]
    assert_rows_equal(
        filled.filter("subject_uuid = 's'").select(
            "reading_id", "latitude", "source_reading_id"
        ),
        expected,
    )
    (rewritten_dir,) = send_batch.store.glob("filled/*-0000000002-*")
    assert {
        row.reading_id for row in spark.read.parquet(str(rewritten_dir)).collect()
    } == {3, 4, 5, 20, 21}


@pytest.mark.parametrize(
    "minutes_apart, scans", [(10, 1), (0.1, 2)], ids=["many days", "one crowded day"]
)
def test_forward_fill_scans_once_unless_skewed_day_is_split(
    feed, monkeypatch, minutes_apart, scans
):
    send_batch = feed("latitude_forward_fill")
    plans = []

    def spy_upsert(df, version, original_upsert=send_batch.job.filled.upsert):
        plans.append(get_query_plan(df))
        original_upsert(df, version)

    monkeypatch.setattr(send_batch.job.filled, "upsert", spy_upsert)
    filled = send_batch(
        *(
            make_reading(n, n * minutes_apart, None if n % 1000 else float(n))
            for n in range(9000)
        )
    )
    assert_rows_equal(
        filled.select("reading_id", "source_reading_id"),
        [(n, n - n % 1000) for n in range(9000)],
    )
    assert [plan.count(") Scan parquet") for plan in plans] == [scans]


def test_forward_fill_handles_duplicates_and_null_subject_or_timestamp(feed):
    send_batch = feed("latitude_forward_fill")
    null_time_reading = (1, "s", None, 0.1, 1.0, None, at(0))
    null_subject_readings = make_reading(4, 0, 4.0, subject=None), make_reading(
        5, MINUTES_PER_DAY, subject=None
    )
    send_batch(
        null_time_reading,
        make_reading(2, MINUTES_PER_DAY),
        make_reading(2, MINUTES_PER_DAY),
        make_reading(3, 3 * MINUTES_PER_DAY, float("nan")),
        *null_subject_readings,
    )
    send_batch(
        make_reading(6, 2 * MINUTES_PER_DAY, 6.0), make_reading(2, MINUTES_PER_DAY)
    )
    filled = send_batch(
        make_reading(6, 2 * MINUTES_PER_DAY, 6.0), make_reading(7, 4 * MINUTES_PER_DAY)
    )
    expected = [
        (n, float(source_id), source_id)
        for n, source_id in enumerate([1, 1, 6, 4, 4, 6, 6], 1)
    ]
    assert_rows_equal(
        filled.select("reading_id", "latitude", "source_reading_id"), expected
    )


def test_forward_fill_writes_one_file_per_day_across_subjects(feed):
    send_batch = feed("latitude_forward_fill")
    filled = send_batch(
        *(
            make_reading(n, (n % 3 - 1) * MINUTES_PER_DAY, 1.0, subject=str(n // 3))
            for n in range(120)
        )
    )
    assert_rows_equal(
        filled.select("reading_id", "source_reading_id"), [(n, n) for n in range(120)]
    )
    assert len(list(send_batch.store.glob("filled/**/*.parquet"))) == 3


def test_book_outliers_use_historical_iqr_bounds(feed):
    def make_book(book_id, pages, price):
        return book_id, None, None, None, None, pages, None, price

    send_batch = feed(
        "book_outliers", books=[make_book(n, str(100 * n), str(n)) for n in range(1, 6)]
    )
    send_batch(make_book(10, "700", "7"), make_book(11, "1,000", "N/A"))
    assert_rows_equal(
        send_batch(make_book(12, "701", "-1.5")),
        [(11, "number_of_pages", 1), (12, "number_of_pages,price", 2)],
    )


def test_late_update_does_not_restore_deleted_rating(feed):
    send_batch = feed(
        "ratings_upsert", ratings=[(user_id, 0, 1.0) for user_id in range(20)]
    )
    assert_rows_equal(
        send_batch(make_rating_change(1, 7, 0, None, 50)), [(0, 19, 19.0, 0)]
    )
    totals = send_batch.without_reading(
        "cells",
        lambda row: row["user_id"] == 7,
        make_rating_change(2, 7, 0, 3.0, 40),
        make_rating_change(3, 7, 1, 2.0, 40),
    )
    assert_rows_equal(totals, [(0, 19, 19.0, 0), (1, 1, 2.0, 1)])


def test_rating_change_updates_business_cosine_similarities(feed):
    ratings = [
        (0, 0, 1.0),
        (0, 2, 1.0),
        *((user_id, 3, 1.0) for user_id in range(1, 17)),
    ]
    send_batch = feed("item_similarity_refresh", ratings=ratings, businesses=BUSINESSES)
    assert_rows_equal(
        send_batch(make_rating_change(1, 0, 0, 3.0, 1)), [(0, 2, 1.0, 1.0)]
    )
    similarities = send_batch.without_reading(
        "cells", lambda row: row["user_id"] == 1, make_rating_change(2, 1, 0, 4.0, 2)
    )
    assert_rows_equal(similarities, [(0, 2, 1.0, 0.6), (0, 3, 0.0, 0.2)])


def test_recommendations_use_full_user_rating_history(feed):
    send_batch = feed(
        "new_user_recommendations",
        ratings=[(0, 0, 1.0), (0, 2, 1.0), (1, 1, 1.0), (1, 3, 1.0)],
        businesses=BUSINESSES,
    )
    initial = send_batch(*((user_id, 2, 1.0) for user_id in range(20)))
    assert_rows_equal(
        initial.filter("new_user_id = 7"), [(7, 1, 0, "a", 1.0), (7, 2, 1, "b", 0.0)]
    )
    updated = send_batch.without_reading(
        "cells", lambda row: row["new_user_id"] == 7, (7, 3, 2.0)
    )
    assert_rows_equal(
        updated.filter("new_user_id = 7"), [(7, 1, 1, "b", 2.0), (7, 2, 0, "a", 1.0)]
    )
