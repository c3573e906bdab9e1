"""Test options and edge cases of the text operators and survey plans that the table queries do not cover."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom import workspace
from tallyloom.operators import next_word, ngrams
from tallyloom.plans import surveys
from tallyloom.queries import sensors, sensors_sql, text, text_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_query_plan,
    write_tables,
)


def lines(spark, *texts):
    return make_df(spark, [[line] for line in texts], "line_text string")


def harmonise_answers(spark, column, answers):
    rows = [(index, "1", *answer) for index, answer in enumerate(answers)]
    interviews = make_df(
        spark,
        rows,
        "at int, sex string, mracbpi2 string, hispan_i string, age_p string",
    )
    return [
        row[column] for row in surveys.harmonise(interviews).orderBy("at").collect()
    ]


@pytest.mark.parametrize("chunk_size, n", [(100, 99), (2, 50), (None, 100)])
def test_bigrams_do_not_cross_chunks(spark, chunk_size, n):
    corpus = lines(spark, "a " * 101, "", None)
    assert_rows_equal(
        ngrams.bigram_counts(corpus, chunk_size=chunk_size), [("a", "a", n)]
    )
    assert_rows_equal(
        ngrams.bigram_distribution(corpus, chunk_size=chunk_size),
        [("a", "a", n, n / 101)],
    )


def test_transition_counts_group_word_pairs_by_single_string_key(spark):
    rows = [
        (None, "A b"),
        (None, "A b"),
        ("x", "a bc, ab c"),
        ("x", "a"),
        ("", "a"),
        ("x", None),
        ("y", " ?"),
    ]
    counts = ngrams.transition_counts(
        make_df(spark, rows, "lang string, line_text string"), ["lang"]
    )
    assert set(re.findall(r"Keys \[(\d)\]", get_query_plan(counts))) == {"2"}
    seen_once = [
        ("x", "a", "bc"),
        ("x", "bc", "ab"),
        ("x", "ab", "c"),
        ("x", "c", None),
        ("x", "a", None),
        ("", "a", None),
    ]
    assert_rows_equal(
        counts,
        [(None, "a", "b", 2), (None, "b", None, 2), *((*row, 1) for row in seen_once)],
    )


def test_language_model_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    rng, lines_per_partition = random.Random(0), []
    texts = [
        "\n".join("".join(rng.choices("abc  ", k=40)) for _ in range(10))
        for _ in range(1000)
    ]
    edge_cases = [
        (1, None, "x"),
        (2, "", None),
        (3, "a b\r\na b", None),
        (3, "a b\r\na b", None),
        (None, "É b", ""),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[
            *((n, body, "xy"[n % 2]) for n, body in enumerate(texts)),
            *edge_cases,
        ],
    )

    def spy_transition_counts(corpus, *args, original_fn=ngrams.transition_counts):
        lines_per_partition.extend(
            row[1] for row in corpus.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fn(corpus, *args)

    monkeypatch.setattr(ngrams, "transition_counts", spy_transition_counts)
    monkeypatch.setattr(
        workspace,
        "SMALL_TASK_BYTES",
        (tmp_path / "documents.parquet").stat().st_size // 40,
    )
    original_conf = spark.conf.getAll
    assert_matches_sql(
        text.bigram_model_by_language(spark, data_dir),
        text_sql.BIGRAM_MODEL_BY_LANGUAGE,
        data_dir,
    )
    assert max(lines_per_partition) < sum(lines_per_partition) / 25
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_words", [1, 2, 5])
def test_phrase_completion_respects_max_words(spark, max_words):
    phrases = next_word.complete_phrases(lines(spark, "a b c d e f g"), max_words)
    assert_rows_equal(
        phrases.filter("word = 'a'"),
        [("a", " ".join("abcdefg"[:max_words]), max_words, 1.0)],
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (text.bigram_model_by_language, text_sql.BIGRAM_MODEL_BY_LANGUAGE),
        (text.phrase_completion, text_sql.PHRASE_COMPLETION),
        (sensors.latitude_clean_and_fill, sensors_sql.LATITUDE_CLEAN_AND_FILL),
    ],
    ids=["bigrams", "phrases", "fences per subject"],
)
def test_queries_match_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_bigram_model_reads_counts_from_zstd_parquet(spark):
    model = ngrams.bigram_distribution(lines(spark, "a b a", None))
    assert {file.endswith(".zstd.parquet") for file in model.inputFiles()} == {True}
    assert_rows_equal(model, [("a", "b", 1, 0.5), ("b", "a", 1, 1.0)])
    assert_rows_equal(ngrams.bigram_distribution(lines(spark, "", None)), [])


def test_race_groups(spark):
    codes = [
        ("17", "12"),
        ("17", "0"),
        ("9", "0"),
        ("1", None),
        ("7", "12"),
        ("3", "12.0"),
        (" 02", "12"),
    ]
    assert harmonise_answers(spark, "imprace", [(*pair, "40") for pair in codes]) == [
        6,
        5,
        6,
        6,
        3,
        4,
        2,
    ]


def test_age_bands(spark):
    ages = ["17", "18", "24.5", "25", "79", "80", "99", "100", "85+", None]
    assert harmonise_answers(spark, "ageg5yr", [("1", "12", age) for age in ages]) == [
        14,
        1,
        1,
        2,
        12,
        13,
        13,
        14,
        14,
        14,
    ]


def test_decimal_pair_counts_stay_exact_beyond_bigint_range(spark):
    key_schema = "sex double, ageg5yr double, imprace double"
    interviews = make_df(
        spark,
        [(1, 1, 1, 10**12 + 1, 10**11)],
        f"{key_schema}, n_interview bigint, n_diabetic bigint",
    )
    pairs = surveys.join_cell_counts(
        interviews, make_df(spark, [(1, 1, 1, 10**12)], f"{key_schema}, n_phone bigint")
    )
    report = surveys.prevalence(pairs, "decimal(38, 0)").filter("dimension = 'sex'")
    assert_rows_equal(
        report, [("sex", 1.0, Decimal(10**24 + 10**12), Decimal(10**23), 10.0)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_pair_count_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cell_counts = session.range(1).selectExpr(
        *(f"1D AS {name}" for name in surveys.CELL_KEYS), "4000000000L + id AS n"
    )
    interviews = cell_counts.selectExpr(
        *surveys.CELL_KEYS, "n AS n_interview", "1L AS n_diabetic"
    )
    with pytest.raises(SparkRuntimeException, match="does not fit a bigint"):
        surveys.prevalence(
            surveys.join_cell_counts(
                interviews, cell_counts.withColumnRenamed("n", "n_phone")
            )
        ).collect()
