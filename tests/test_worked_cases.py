"""Check queries against hand-computed results on small synthetic datasets."""

import itertools
import math
from datetime import datetime

from tallyloom.queries import books, sensors, surveys, text
from tests.support import assert_rows_equal, write_tables


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1, 0, minute)


def make_reading_series(
    subject: str, first_id: int, latitudes: list, low: tuple[int, ...] = ()
) -> list[tuple]:
    """Build readings one minute apart, with descending IDs so that queries must order by timestamp."""
    return [
        (
            first_id - minute,
            subject,
            timestamp_at_minute(minute),
            0.1 if minute in low else 0.2,
            latitude,
            None,
            timestamp_at_minute(minute),
        )
        for minute, latitude in enumerate(latitudes)
    ]


def write_survey_tables(data_dir) -> str:
    """Write two survey cells that differ only by sex, with diabetes prevalence of 50% in the first and 0% in the second."""
    answers = [("1", "1"), ("1.0", "3"), ("2", "2"), (None, "1")]
    weights = [
        (1.0, 100.0),
        (1.0, 200.0),
        (1.0, -5.0),
        (2.0, 700.0),
        (3.0, 50.0),
        (None, 50.0),
    ]
    interviews = [
        (n, 0, sex, "1", "12", "18", outcome)
        for n, (sex, outcome) in enumerate(answers)
    ]
    phone_records = [
        (n, 1, sex, weight, 1.0, 1.0) for n, (sex, weight) in enumerate(weights)
    ]
    return write_tables(
        data_dir, interview_survey=interviews, phone_survey=phone_records
    )


def write_priced_books(data_dir) -> str:
    """Write books that differ only in price. The stddev is about 33.6, so the four radii are 4.2, 8.4, 16.8 and 33.6."""
    prices = [30, 30, 30, 30, 40, 55, 130, 5, 25]
    return write_tables(
        data_dir,
        books=[
            (n, None, None, "4", "7", "90", "ebook", str(price))
            for n, price in enumerate(prices)
        ],
    )


def test_next_word_accuracy(spark, tmp_path):
    lines = [(0, "f", "a b a c"), (1, "f", "A, b!"), (6, "f", "d a")]
    # Fold 0 learns a → b and d → a. Fold 1 learns b → a and, by tie-break, a → b.
    assert_rows_equal(
        text.next_word_accuracy(spark, write_tables(tmp_path, corpus_lines=lines)),
        [(0, 3, 2, 1, 1 / 3), (1, 2, 1, 1, 0.5)],
    )


def test_weighted_prevalence(spark, tmp_path):
    by_sex = [("sex", 1.0, 2, 300.0, 50.0), ("sex", 2.0, 1, 700.0, 0.0)]
    overall = [
        (dimension, 1.0, 3, 1000.0, 15.0) for dimension in ("ageg5yr", "imprace")
    ]
    assert_rows_equal(
        surveys.survey_weighted_prevalence(spark, write_survey_tables(tmp_path)),
        by_sex + overall,
    )


def test_prevalence_cube(spark, tmp_path):
    by_sex = {1.0: (6, 3, 50.0), 2.0: (1, 0, 0.0), None: (7, 3, 300 / 7)}
    expected = [
        (*cell, *by_sex[cell[0]])
        for cell in itertools.product(by_sex, [1.0, None], [1.0, None])
    ]
    assert_rows_equal(
        surveys.survey_prevalence_cube(spark, write_survey_tables(tmp_path)), expected
    )


def test_location_gaps(spark, tmp_path):
    rows = make_reading_series(
        "a", 10, [None, 1.0, math.nan, None, 2.0, None], low=(1, 3)
    ) * 2 + make_reading_series("b", 20, [None, math.inf])
    gaps = [
        (10, "a", 0, 0, 1, 0, "leading"),
        (8, "a", 2, 3, 2, 1, "inner"),
        (5, "a", 5, 5, 1, 0, "trailing"),
    ]
    gaps.append((20, "b", 0, 1, 2, 0, "whole"))
    expected = [
        (first_id, subject, timestamp_at_minute(start), timestamp_at_minute(end), *rest)
        for first_id, subject, start, end, *rest in gaps
    ]
    assert_rows_equal(
        sensors.location_gaps(spark, write_tables(tmp_path, sensor_readings=rows)),
        expected,
    )


def test_latitude_fill_errors(spark, tmp_path):
    rows = make_reading_series(
        "a", 10, [0.0, 3.0, None, 6.0, 12.0]
    ) + make_reading_series("b", 20, [1.0, 50.0])
    # Linear interpolation estimates 3 as 2 (1/3 of the way from 0 to 6) and 6 as 9 (2/3 of the way from 3 to 12).
    expected = [
        ("forward", 2, 3.0, 3.0, 3.0),
        ("backward", 2, 4.5, math.sqrt(22.5), 6.0),
        ("linear", 2, 2.0, math.sqrt(5), 3.0),
    ]
    assert_rows_equal(
        sensors.latitude_fill_errors(
            spark, write_tables(tmp_path, sensor_readings=rows)
        ),
        expected,
    )


def test_radius_sweep(spark, tmp_path):
    sweep = books.book_radius_sweep(spark, write_priced_books(tmp_path)).collect()
    expected_with_price = {
        0.125: (0, 0, 9),
        0.25: (5, 0, 4),
        0.5: (6, 1, 2),
        1.0: (8, 0, 1),
    }
    assert len(sweep) == 40
    assert all(
        row[2:]
        == (expected_with_price[row.radius] if "price" in row.features else (9, 0, 0))
        for row in sweep
    )


def test_noise_in_all_features(spark, tmp_path):
    expected = [(6, 130.0, 90.0, 4.0, 7.0, 0, 1), (7, 5.0, 90.0, 4.0, 7.0, 0, 1)]
    assert_rows_equal(
        books.book_noise_all_features(spark, write_priced_books(tmp_path)), expected
    )
