import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import clock, coding, numbers, records, statistics, text
from tests.support import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression over values in column x, with ANSI mode on and off."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, data_type="string"):
        return [
            row[0]
            for row in make_df(spark, [[value] for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    yield evaluate_expression
    spark.conf.unset("spark.sql.ansi.enabled")


def test_split_words_preserves_empty_strings_and_tabs(evaluate):
    assert evaluate(text.split_words("x"), ["a  b ", "", "a\tB."]) == [
        ["a", "", "b", ""],
        [""],
        ["a\tB."],
    ]


def test_tokenise_returns_lowercase_ascii_letter_sequences(evaluate):
    assert evaluate(text.tokenise("x"), ["It's Café x9y", "12"]) == [
        ["it", "s", "caf", "x", "y"],
        [],
    ]


def test_chunks_and_bigrams_of_short_arrays(evaluate):
    arrays = [[], ["a"], ["a", "b", "c"]]
    assert evaluate(text.chunk_tokens("x", 2), arrays, "array<string>") == [
        [],
        [["a"]],
        [["a", "b"], ["c"]],
    ]
    assert evaluate(text.to_bigrams("x"), arrays, "array<string>") == [
        [],
        [],
        [("a", "b"), ("b", "c")],
    ]


def test_format_score_uses_three_decimal_places(evaluate):
    assert evaluate(text.format_score("x", F.lit(43.0404)), ["Café: 100%"]) == [
        "Café: 100%: 43.040"
    ]


def test_parse_number_accepts_commas_and_exponents_and_rejects_invalid_input(evaluate):
    assert evaluate(numbers.parse_number("x"), ["1,234", " -2.5e1 ", ".5", "3."]) == [
        1234,
        -25,
        0.5,
        3,
    ]
    assert set(
        evaluate(
            numbers.parse_number("x"),
            ["1d", "abc", "NaN", "1e999", "$5", "", ".", "1\n", "\t1", None],
        )
    ) == {None}


def test_parse_integer_truncates_towards_zero(evaluate):
    assert evaluate(
        numbers.parse_integer("x"), [" 01", "24.5", "-1.9", "1e1", "85+"]
    ) == [1, 24, -1, None, None]


def test_sentinel_and_non_finite_values_become_null(evaluate):
    values = [-1.0, math.nan, math.inf, None, 0.0, -2.0]
    assert evaluate(numbers.valid_or_null("x"), values, "double") == [
        None,
        None,
        None,
        None,
        0,
        -2,
    ]
    assert evaluate(numbers.positive_part("x"), [-1.0, 2.0], "double") == [0, 2]


def test_band_uses_first_matching_range(evaluate):
    assert evaluate(
        coding.band("x", [(0, 5), (5, 9)], 7.0), [0, 5, 6, 10, None], "int"
    ) == [1, 1, 2, 7, 7]


def test_hour_start_ignores_dst_and_floors_pre_epoch_timestamps(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(clock.hour_start("x"), timestamps, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
    ]


def test_chi_square_p_values_match_closed_forms(evaluate):
    values = [0.0, 0.446429, 3.84, 30.0]
    p_dof_1, p_dof_2 = (
        evaluate(statistics.chi_square_p_value("x", F.lit(dof)), values, "double")
        for dof in (1, 2)
    )
    assert p_dof_1 == pytest.approx(
        [math.erfc(math.sqrt(value / 2)) for value in values], rel=1e-10
    )
    assert p_dof_2 == pytest.approx(
        [math.exp(-value / 2) for value in values], rel=1e-10
    )
    assert evaluate(
        statistics.chi_square_p_value("x", F.lit(1)), [80.0, 1e12, None], "double"
    ) == [0, 0, None]


def test_student_t_p_values_match_closed_forms(evaluate):
    values = [0.0, -math.sqrt(2), 5.0]
    p_dof_2, p_dof_large = (
        evaluate(statistics.t_two_sided_p_value("x", F.lit(dof)), values, "double")
        for dof in (2, 10**9)
    )
    assert p_dof_2 == pytest.approx(
        [1 - abs(t) / math.sqrt(2 + t * t) for t in values], rel=1e-10
    )
    assert p_dof_large == pytest.approx(
        [math.erfc(abs(t) / math.sqrt(2)) for t in values], rel=1e-5
    )


def test_parses_csv_fields_of_any_length(evaluate):
    fields = F.transform(records.split_csv_fields("x"), records.unquote)
    lines = ['a,"b,""c""", d ,,""', "", '"' + 'x""' * 50_000 + '",1']
    assert evaluate(fields, lines) == [
        ["a", 'b,"c"', " d ", None, None],
        [None],
        ['x"' * 50_000, "1"],
    ]


def test_is_json_object_requires_exactly_one_complete_object(evaluate):
    # The malformed lines are synthetic test data.
    lines = [
        '{"a":1,"a":2}',
        ' {"a":"}"} , ',
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1}]}',
        '{"a":1},"x"',
        '"{"',
        ",",
    ]
    lines += [
        '{"a":"',
        '{"a":[{}',
        "{} {}",
        "null",
        '{"a":{"b":[1,{"c":null}]}}',
        '{"a":1}],"items":[{}',
    ]

    def is_object(line):
        try:
            return isinstance(
                json.loads(line.strip(" ").removesuffix(","), parse_constant=int), dict
            )
        except ValueError:
            return False

    assert dict(zip(lines, evaluate(records.is_json_object("x"), lines))) == {
        line: is_object(line) for line in lines
    }
