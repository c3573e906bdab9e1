"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from tallyloom.llm import personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_query_plan


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}

MODEL_DETECTION_CASES = {
    'The api token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" is new.': [
        ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0")
    ],
    "It came with commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0.": [],
    "Dear Maria Quillfeather, your parcel left.": [("name", "Maria Quillfeather")],
    "Released under the General Public License in Upper Valley.": [],
    "They live at 12 Brambling Street now.": [("address", "12 Brambling Street")],
    "Please call (555) 010-4477 today.": [("localphone", "(555) 010-4477")],
    "On 2024-01-31 we saw 1 200 300 birds.": [],
    "Visa 4111111111111111, not visa 4111111111111112.": [
        ("card", "4111111111111111"),
        ("account", "4111111111111112"),
    ],
    "ssn: 123-45-6789": [("ssn", "123-45-6789")],
    "Pay to GB82 WEST 1234 5698 7654 32, not to GB00 WEST 1234 5698 7654 32.": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "Bank account 12345678. That settles all of it but for order 87654321.": [
        ("account", "12345678")
    ],
    "Write to quill [at] nowhere [dot] org.": [
        ("maskedmail", "quill [at] nowhere [dot] org")
    ],
}


def find_spans_by_rule(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train_span_model(
        with_clashing_columns(
            documents(
                spark, [*enumerate([*MODEL_DETECTION_CASES] * 20), *EDGE_CASE_ROWS]
            )
        )
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a.@-+ 019()😀\n_",
        "x@y.z",
        "10.0.0.1",
        "256.",
        "00000000000255.",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    rows = [
        *(
            (i, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
            for i in range(1500)
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = personal_data.find_personal_data(
        with_clashing_columns(documents(spark, rows)), model
    )
    result_rows = result_df.collect()
    assert [row[:2] for row in result_rows] == rows
    for row in result_rows:
        assert [
            span[:3] for span in row.spans if span.kind in PII_RULES
        ] == find_spans_by_rule(row.text)
    assert_extra_columns_preserved(result_rows, "spans")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))


def test_classifier_detects_additional_pii_spans(spark, model):
    result = personal_data.find_personal_data(
        documents(spark, enumerate(MODEL_DETECTION_CASES)), model
    ).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in result
    } == MODEL_DETECTION_CASES


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 500_000 + " a@b.c",
        "1" * 300_000 + " x",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd, " * 20_000,
    ]
    result = personal_data.find_personal_data(
        documents(spark, enumerate(texts)), model
    ).collect()
    expected = [
        [(500_001, 500_006)],
        [],
        [],
        [(0, 200_003)],
        [(offset + 2, offset + 8) for offset in range(0, 200_000, 10)],
    ]
    assert [[span[1:3] for span in row.spans] for row in result] == expected


def test_estimates_labeling_function_accuracy_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    estimates = personal_data.estimate_reliability(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimates == pytest.approx(accuracies, abs=0.02)
