"""End-to-end tests for the batch jobs and the CLI that runs them."""

import ast
import csv
import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tallyloom import cli
from tallyloom.jobs import books, screen_time, sensors, surveys, text
from tallyloom.queries import books_sql, screen_time_sql, sensors_sql, surveys_sql
from tallyloom.sources.tables import load, get_table_path
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_output_lines,
    run_sql,
    write_tables,
)


@pytest.fixture(autouse=True)
def job_log(caplog):
    caplog.set_level(logging.INFO, "tallyloom")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def write(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_word_counts_are_saved_as_tuples_and_never_overwritten(spark, tmp_path, out):
    corpus_path = write(tmp_path / "corpus.txt", "a  b ", "it's a back\\slash")
    expected = [("", 2), ("a", 2), ("b", 1), ("back\\slash", 1), ("it's", 1)]
    assert_rows_equal(
        text.word_count(spark, corpus_path, str(out), single_file=True), expected
    )
    with pytest.raises(FileExistsError):
        text.word_count(spark, write(tmp_path / "other.txt", "z"), str(out))
    assert (
        sorted(map(ast.literal_eval, read_output_lines(out / "word_counts")))
        == expected
    )
    assert len(list(out.glob("word_counts/part-*"))) == 1


def test_bigram_model_writes_counts_and_conditional_distribution(spark, tmp_path, out):
    corpus_path = write(tmp_path / "corpus.txt", "A b, a", "c " * 101)
    text.bigram_model(spark, corpus_path, str(out))
    assert sorted(read_output_lines(out / "bigram_counts")) == [
        "(('a', 'b'), 1)",
        "(('b', 'a'), 1)",
        "(('c', 'c'), 99)",
    ]
    distribution = dict(
        map(ast.literal_eval, read_output_lines(out / "conditional_distribution"))
    )
    assert distribution == {("a", "b"): 0.5, ("b", "a"): 1, ("c", "c"): 99 / 101}


def test_bigram_model_writes_nothing_if_an_output_dir_exists(spark, tmp_path, out):
    (out / "conditional_distribution").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        text.bigram_model(spark, write(tmp_path / "corpus.txt", "a b"), str(out))
    assert [path.name for path in out.rglob("*")] == ["conditional_distribution"]


@pytest.mark.parametrize(
    "job, sql",
    [
        (surveys.interview_ingest, "SURVEY_CSV_INGEST"),
        (surveys.phone_ingest, "SURVEY_JSON_INGEST"),
    ],
)
def test_malformed_lines_are_quarantined(spark, awkward_dir, out, job, sql):
    job(spark, get_table_path(awkward_dir, "survey_lines"), str(out))
    expected_sql = f"""
        SELECT DISTINCT file_name, line_no, line_text
        FROM ({getattr(surveys_sql, sql)}) JOIN survey_lines USING (file_name, line_no) WHERE NOT well_formed
    """
    assert_matches_sql(
        spark.read.parquet(str(out / "quarantine")), expected_sql, awkward_dir
    )


def test_audits_write_rejected_files_and_invalid_values(spark, awkward_dir, out):
    surveys.delivery_audit(spark, get_table_path(awkward_dir, "survey_lines"), str(out))
    assert_rows_equal(
        spark.read.parquet(str(out / "refused_files")), [("g", " csv"), ("h", None)]
    )
    counts_df = surveys.survey_code_audit(
        spark, get_table_path(awkward_dir, "interview_survey"), str(out)
    )
    invalid_pdf = pd.read_parquet(out / "offending_values")
    assert len(invalid_pdf) == sum(
        row.n for row in counts_df.filter("status != 'ok'").collect()
    )
    assert set(invalid_pdf.status[invalid_pdf.raw_value == "1d"]) == {"not_numeric"}


def test_screen_time_jobs_write_output_tables(spark, awkward_dir, out, caplog):
    table_path = get_table_path(awkward_dir, "participants")
    screen_time.screen_time_report(spark, table_path, str(out))
    assert_matches_sql(
        spark.read.parquet(str(out / "histograms")),
        screen_time_sql.SCREEN_TIME_HISTOGRAM,
        awkward_dir,
    )
    unmeasured_sql = "SELECT participant_id, subject_uuid FROM participants WHERE actual_average_screen_time = -1"
    assert_matches_sql(
        spark.read.parquet(str(out / "unmeasured_participants")),
        unmeasured_sql,
        awkward_dir,
    )

    rankings = [
        screen_time.screen_time_imputation(spark, table_path, str(out), seed).collect()
        for seed in (1, 1, 2)
    ]
    assert_rows_equal(rankings[0], rankings[1])
    assert rankings[0][0].sample_mean != rankings[2][0].sample_mean
    imputed_pdf = pd.read_parquet(out / "participants")
    bin_counts = pd.read_parquet(out / "histograms").groupby("method").n
    assert all(
        bin_counts.sum()[method] == imputed_pdf[f"filled_{method}"].count()
        for method in ("median", "mean", "random")
    )
    assert set(bin_counts.size()) == {30} and imputed_pdf.shape == (
        len(pd.read_parquet(table_path)),
        9,
    )

    screen_time.missingness_test(spark, table_path)
    assert (
        f"Intense users: {len(run_sql(screen_time_sql.INTENSE_USERS, awkward_dir)[1])}"
        in caplog.text
    )


def test_imputation_ranks_all_methods_against_custom_distribution_on_empty_input(
    spark, empty_dir, out
):
    table_path = get_table_path(empty_dir, "participants")
    ranking_df = screen_time.screen_time_imputation(
        spark, table_path, str(out), expected_mean=9, expected_std=0, draws=12
    )
    expected = [
        (method, None, 0, 0, 9.0, None, 10, rank)
        for rank, method in enumerate(["mean", "median", "random"], 1)
    ]
    assert_rows_equal(
        ranking_df.select(
            "method",
            "fill_value",
            "n_filled",
            "n",
            "sample_mean",
            "t",
            "dof",
            "rank_no",
        ),
        expected,
    )


def test_custom_sensor_column_names_require_a_mapping(spark, awkward_dir, out):
    column_mapping = {
        "subject_uuid": "phone.id",
        "battery_level": "power:level",
        "raw_latitude": "gps:lat",
    }
    load(spark, awkward_dir, "sensor_readings").withColumnsRenamed(
        column_mapping
    ).write.parquet(str(out))
    with pytest.raises(AnalysisException, match="battery_level"):
        sensors.low_battery_locations(spark, str(out))
    columns = ",".join(
        f"{name}={source_name}" for name, source_name in column_mapping.items()
    )
    assert_matches_sql(
        sensors.low_battery_locations(spark, str(out), columns=columns),
        sensors_sql.LOW_BATTERY_LOCATIONS,
        awkward_dir,
    )
    subject_sql = f"FROM ({sensors_sql.LATITUDE_FILLS}) WHERE subject_uuid = 's2'"
    assert_matches_sql(
        sensors.latitude_fill(spark, str(out), "s2", columns), subject_sql, awkward_dir
    )


def test_density_jobs_apply_parameters_and_write_values_with_labels(
    spark, tmp_path, out
):
    rows = [
        (book_id, None, None, "4", "7", "100", "Hardcover", price)
        for book_id, price in enumerate(["10", "11", "30"])
    ]
    table_path = get_table_path(write_tables(tmp_path / "data", books=rows), "books")
    listing_path = str(tmp_path / "listing")
    books.book_clusters(spark, table_path, str(out), size=2, radius=0.2, min_points=2)
    labels_df = (
        spark.read.parquet(str(out / "labels"))
        .filter("features = 'price,rating'")
        .drop("features")
    )
    assert_rows_equal(
        labels_df,
        [(0, 0, True, 10.0, 4.0), (1, 0, True, 11.0, 4.0), (2, -1, False, 30.0, 4.0)],
    )
    books.book_export(spark, table_path, listing_path)
    outliers_df = books.book_density_outliers(
        spark, listing_path, str(out), radius=0.1, min_points=2
    )
    assert_rows_equal(
        outliers_df.groupBy("book_id", "value1").count(),
        [(0, 10.0, 10), (1, 11.0, 10), (2, 30.0, 10)],
    )


def test_latitude_fill_reads_one_subject_from_store_or_table(spark, awkward_dir, out):
    table_path = get_table_path(awkward_dir, "sensor_readings")
    sensors.sensor_store(spark, table_path, str(out))
    for source in (table_path, str(out)):
        subject_sql = f"FROM ({sensors_sql.LATITUDE_FILLS}) WHERE subject_uuid = 's2'"
        assert_matches_sql(
            sensors.latitude_fill(spark, source, "s2"), subject_sql, awkward_dir
        )
    assert_matches_sql(
        sensors.low_battery_locations(spark, str(out)),
        sensors_sql.LOW_BATTERY_LOCATIONS,
        awkward_dir,
    )


def test_listing_without_ids_uses_row_index_as_book_id(
    spark, awkward_dir, tmp_path, out
):
    listing_pdf = (
        pd.read_parquet(get_table_path(awkward_dir, "books"))
        .sort_values("book_id")
        .drop(columns="book_id")
    )
    path = str(tmp_path / "listing.csv")
    listing_pdf.rename(columns={"book_type": "Type", "price": "Price"}).to_csv(
        path, index=False, quoting=csv.QUOTE_ALL
    )

    def replace_id_with_index(sql, column="book_id"):
        row_index_sql = f"SELECT count(*) FROM books b WHERE b.book_id < t.{column}"
        return f"SELECT * REPLACE (({row_index_sql}) AS {column}) FROM ({sql}) t"

    assert_matches_sql(
        books.book_fence_outliers(spark, path, str(out)),
        replace_id_with_index(books_sql.BOOK_IQR_OUTLIERS),
        awkward_dir,
    )
    assert_matches_sql(
        spark.read.parquet(str(out / "box_plots")),
        books_sql.BOOK_BOX_STATS,
        awkward_dir,
    )
    outliers_df = books.book_density_outliers(spark, path, str(out))
    assert_matches_sql(
        outliers_df, replace_id_with_index(books_sql.BOOK_SUBSET_OUTLIERS), awkward_dir
    )
    type_codes_sql = replace_id_with_index(books_sql.BOOK_TYPE_CODES, "first_book_id")
    assert_matches_sql(
        spark.read.parquet(str(out / "type_codes")), type_codes_sql, awkward_dir
    )


def test_cli_runs_jobs_queries_and_streams(spark, awkward_dir, tmp_path, out, capsys):
    cli.main(
        [
            "word-count",
            write(tmp_path / "corpus.txt", "hello hello"),
            str(out),
            "--single-file",
        ]
    )
    assert (
        read_output_lines(out / "word_counts") == ["('hello', 2)"]
        and "hello" in capsys.readouterr().out
    )

    cli.main(["query", "book_type_codes", awkward_dir, "--save", str(out / "codes")])
    assert_matches_sql(
        spark.read.parquet(str(out / "codes")), books_sql.BOOK_TYPE_CODES, awkward_dir
    )

    load(spark, awkward_dir, "books").write.parquet(str(out / "arrivals"))
    cli.main(
        [
            "stream",
            "book_outliers",
            str(out / "arrivals"),
            str(out / "job"),
            "--data-dir",
            awkward_dir,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(out / "job" / "alerts")),
        books_sql.BOOK_ALERTS,
        awkward_dir,
    )
