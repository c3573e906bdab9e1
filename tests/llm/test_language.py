import itertools
import random

import numpy as np
import pytest

from tallyloom.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnpt", "bb": "aeourstzß", "cc": "абвгдеиоae"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, letters=ALPHABETS[lang]), lang)
        for lang in ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 3
    ]
    rows += [(None, "dd"), ("", "dd"), ("no label", None), ("123", "aa"), (" ", "aa")]
    return language.train_language_model(
        with_clashing_columns(make_df(spark, rows, "text string, lang string")),
        max_rows=40,
    )


def test_forward_backward_matches_brute_force_path_sum():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 8))
    transitions = 3 * rng.normal(size=(3, 3))
    is_sequence_start = np.isin(np.arange(8), [0, 5])
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=8):
        steps = [
            (path[pos - 1], path[pos]) for pos in range(8) if not is_sequence_start[pos]
        ]
        weight = np.exp(
            scores[path, range(8)].sum() + sum(transitions[step] for step in steps)
        )
        marginals[path, range(8)] += weight
        np.add.at(transition_counts, tuple(zip(*steps)), weight)
    result = language.forward_backward(scores, transitions, is_sequence_start)
    normalizer = marginals[:, 0].sum()
    assert np.allclose(result[0], marginals / normalizer, atol=1e-5) and np.allclose(
        result[1], transition_counts / normalizer, atol=1e-5
    )


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng, labels = random.Random(2), [*ALPHABETS] * 30
    docs = documents(
        spark,
        [
            (i, generate_text(rng, 12, letters=ALPHABETS[lang]))
            for i, lang in enumerate(labels)
        ],
    )
    result = language.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in result] == labels and all(
        0.5 < row.score <= 1 for row in result
    )
    assert (
        model.languages == [*ALPHABETS]
        and (model.transitions.argmax(1) == range(3)).all()
    )


def test_detects_language_boundary_in_long_text(spark, model):
    rng = random.Random(3)
    first = generate_text(rng, 100_000, letters="iklmnp")
    second = generate_text(rng, 200_000, letters="бвгд")
    (row,) = language.identify_languages(
        documents(spark, [(1, f"😀{first}, {second}")]), model
    ).collect()
    assert row.lang_pred == "cc" and row.score == pytest.approx(2 / 3, abs=0.02)
    assert list(map(tuple, row.segments)) == [
        (1, len(first) + 1, "aa"),
        (len(first) + 3, len(row.text), "cc"),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "12 ́"), *EDGE_CASE_ROWS]
    result = language.identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert [(row.lang_pred, row.score, row.segments) for row in result[:6]] == [
        ("und", 0, [])
    ] * 6
    assert all(row.lang_pred in ALPHABETS for row in result[6:])
    assert_extra_columns_preserved(result, "score", "segments")


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    model = language.train_language_model(
        make_df(spark, [], "text string, lang string")
    )
    assert (
        language.identify_languages(documents(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )
