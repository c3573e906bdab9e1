import csv
import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallyloom import filesystem
from tallyloom.sources import series_store, tables, versioned, writers
from tallyloom.sources.versioned import UpsertTable, AggregateTable
from tests.support import assert_rows_equal, make_df, read_output_lines, get_query_plan


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def with_runtime_error(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(
        F.isnull(F.raise_error(F.concat(F.lit("stopped at "), F.col(df.columns[0]))))
    )


def test_ordered_output_respects_max_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "MAX_ORDERED_FILES", 3)
    writers.write_matrix(
        spark.range(99, -1, -1).selectExpr("id", "array(id) AS cells"),
        "id",
        "cells",
        str(tmp_path / "out"),
    )
    assert (
        read_output_lines(tmp_path / "out") == [*map(str, range(100))]
        and len([*tmp_path.glob("out/part-*")]) == 3
    )


def test_missing_column_raises_only_when_selected(spark, tmp_path):
    path = str(tmp_path / "ratings")
    spark.range(2).selectExpr(
        "id AS user_id", "id AS business_id", "1D AS stars"
    ).write.parquet(path)
    for ratings in (
        tables.read_as(spark, path, "ratings"),
        series_store.read_series(spark, path, tables.SCHEMAS["ratings"]),
    ):
        assert ratings.select("user_id").count() == 2
        with pytest.raises(AnalysisException, match="rating"):
            ratings.select("rating")


def test_failed_replace_restores_previous_output(spark, tmp_path):
    writers.write_csv(spark.range(1), str(tmp_path / "out"), header=False)
    with pytest.raises((OSError, Py4JJavaError)), filesystem.replacing(
        spark, str(tmp_path / "out")
    ):
        pass
    assert read_output_lines(tmp_path / "out") == ["0"]


def test_overwrite_requires_successful_write_and_keeps_backup(spark, tmp_path):
    path = tmp_path / "out"
    writers.write_csv(spark.range(1), str(path), header=False)
    with pytest.raises(PySparkException):
        writers.write_csv(
            with_runtime_error(spark.range(5, 6)), str(path), header=False
        )
    assert read_output_lines(path) == ["0"]
    writers.write_csv(spark.range(7, 8), str(path), header=False)
    assert read_output_lines(path) == ["7"]
    assert [
        read_output_lines(backup_dir) for backup_dir in tmp_path.glob(".out.replaced-*")
    ] == [["0"]]


def test_read_series_by_key_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "store")
    series_store.write_series(
        spark.range(5).selectExpr("'gone' AS key", "id"), path, "key", ["id"]
    )
    series_store.write_series(
        spark.range(200).selectExpr("concat('é/', id % 50) AS key", "id"),
        path,
        "key",
        ["id"],
    )
    series_df = series_store.read_series_by_key(spark, path, "key", "é/7")
    assert_rows_equal(series_df, [("é/7", n) for n in range(7, 200, 50)])
    assert re.search(
        r"PartitionFilters: .*\(bucket", get_query_plan(series_df)
    ) and "EqualTo(key," in get_query_plan(series_df)
    assert series_store.read_series(spark, path).count() == 200


def test_versioned_upsert_is_idempotent_and_atomic(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, v string", ["id"])
    assert table.read().collect() == []
    table.upsert(spark.range(2).selectExpr("id", "'first' AS v"), 0)
    table.upsert(spark.range(2).selectExpr("id", "'replayed' AS v"), 0)
    with pytest.raises(PySparkException):
        table.upsert(
            with_runtime_error(spark.range(2).selectExpr("id", "'stopped' AS v")), 1
        )
    assert_rows_equal(table.read(), [(0, "first"), (1, "first")])
    table.upsert(spark.range(1, 3).selectExpr("id", "'second' AS v"), 1)
    assert_rows_equal(table.read(), [(0, "first"), (1, "second"), (2, "second")])
    assert_rows_equal(table.read(before=1), [(0, "first"), (1, "first")])


@pytest.mark.parametrize(
    "first_size", [3, 20_000], ids=["all folders", "the later folders"]
)
def test_compaction_preserves_updates_deletes_and_totals(
    spark, tmp_path, monkeypatch, first_size
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    schema = "id bigint, n bigint"
    rng = random.Random(6)
    upsert_table = UpsertTable(spark, str(tmp_path / "keyed"), schema, ["id"])
    aggregate_table = AggregateTable(
        spark, str(tmp_path / "tally"), schema, ["id"], "n"
    )
    latest, totals = {}, {}
    for version in range(6):
        batch = {
            key: rng.choice([-1, 1])
            for key in (
                rng.sample([None, *range(5)], 4) if version else range(first_size)
            )
        }
        upsert_table.upsert(
            make_df(spark, batch.items(), schema), version, delete_where=F.col("n") < 0
        )
        aggregate_table.add(make_df(spark, batch.items(), schema), version)
        latest |= batch
        totals |= {key: totals.get(key, 0) + n for key, n in batch.items()}
    assert_rows_equal(
        upsert_table.read(), [row for row in latest.items() if row[1] > 0]
    )
    assert_rows_equal(
        aggregate_table.read(), [row for row in totals.items() if row[1] != 0]
    )
    for table in (upsert_table, aggregate_table):
        active_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
        assert len(active_dirs) <= 2 and table.superseded()
        assert active_dirs.isdisjoint(
            path.split("/")[-1] for path in table.superseded()
        )
