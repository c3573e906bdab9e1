"""Check that every streaming job matches its batch result despite out-of-order input and a mid-batch failure."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom import filesystem
from tallyloom.queries import books_sql, ratings_sql, sensors_sql, surveys_sql, text_sql
from tallyloom.sources.tables import load, read_table_stream, get_table_path
from tallyloom.streaming.catalogue import STREAMS
from tests.support import assert_matches_sql

FINAL_RESULT_SQL = {
    "word_counts": text_sql.WORD_COUNTS_WITH_FIRST_LINE,
    "bigram_model": text_sql.BIGRAM_DISTRIBUTION_WITH_TOTALS,
    "survey_prevalence": surveys_sql.SURVEY_PREVALENCE,
    "sensor_ingest": sensors_sql.LANDED_READINGS,
    "low_battery_watch": sensors_sql.LOW_BATTERY_STATUS,
    "hourly_missing_location": sensors_sql.HOURLY_HEALTH,
    "low_battery_episodes": sensors_sql.LOW_BATTERY_EPISODES,
    "latitude_forward_fill": sensors_sql.LATITUDE_FORWARD_FILL,
    "book_outliers": books_sql.BOOK_ALERTS,
    "ratings_upsert": ratings_sql.BUSINESS_TOTALS,
    "item_similarity_refresh": ratings_sql.SIMILARITY_BEFORE_AND_AFTER_EDITS,
    "new_user_recommendations": ratings_sql.NEW_USER_LISTS,
}

# These jobs use Spark's built-in file sink, so the test only stops them between micro-batches.
APPEND_ONLY_STREAMS = {"sensor_ingest", "book_outliers"}


def catch_up(spark, name, data_dir, tmp_path):
    job_cls, source, static_tables = STREAMS[name]
    job = job_cls(
        spark,
        str(tmp_path / "job"),
        *(load(spark, data_dir, table) for table in static_tables),
    )
    job.catch_up(
        read_table_stream(spark, str(tmp_path / "arrivals"), source, files_per_batch=1)
    )
    return job


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, small_pieces, name
):
    table = pq.read_table(get_table_path(awkward_dir, STREAMS[name].source))
    shuffled_indices = random.Random(8).sample(range(len(table)), len(table))
    (tmp_path / "arrivals").mkdir()

    def write_batch(batch_id):
        pq.write_table(
            table.take(shuffled_indices[batch_id::3]),
            tmp_path / "arrivals" / f"{batch_id}.parquet",
        )

    def commit_then_fail(session, path, commit=filesystem.touch):
        commit(session, path)
        if "-0000000002-" in path:
            raise ConnectionError("stopped right after the second batch's first commit")

    write_batch(0)
    write_batch(1)
    if name in APPEND_ONLY_STREAMS:
        catch_up(spark, name, awkward_dir, tmp_path)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped right after"
        ):
            patch.setattr(filesystem, "touch", commit_then_fail)
            catch_up(spark, name, awkward_dir, tmp_path)
    write_batch(2)
    job = catch_up(spark, name, awkward_dir, tmp_path)

    assert_matches_sql(job.result(), FINAL_RESULT_SQL[name], awkward_dir)
    if hasattr(job, "store"):
        assert_matches_sql(
            job.store.rejected.read(),
            "SELECT DISTINCT * FROM rating_changes WHERE business_id IS NULL",
            awkward_dir,
        )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_stream_returns_empty_result(spark, empty_dir, tmp_path, name):
    (tmp_path / "arrivals").mkdir()
    pq.write_table(
        pq.read_table(get_table_path(empty_dir, STREAMS[name].source)),
        tmp_path / "arrivals" / "0.parquet",
    )
    assert catch_up(spark, name, empty_dir, tmp_path).result().collect() == []
