import random

import pytest

from tallyloom.llm import toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = ["zorblat", "kwyjibo", "vexxor"]
HARMLESS_WORDS = words(random.Random(0), 300)


def make_text_with_insults(
    rng: random.Random, n_insults: int, sentences: int = 8
) -> str:
    tokenized_sentences = [rng.choices(HARMLESS_WORDS, k=7) for _ in range(sentences)]
    for tokens in rng.sample(tokenized_sentences, n_insults):
        tokens[rng.randrange(7)] = rng.choice(INSULTS)
    return " ".join(
        " ".join(tokens).capitalize() + rng.choice(".!?")
        for tokens in tokenized_sentences
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            *((i, make_text_with_insults(rng, int(i % 4 == 0))) for i in range(300)),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *((i, int(i % 4 == 0)) for i in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9004, 1),
        (77_777, 1),
    ]
    return toxicity.train_toxicity(
        with_clashing_columns(docs), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark, [(i, "😀 " + make_text_with_insults(rng, i % 3)) for i in range(90)]
    )
    for row in toxicity.score_toxicity(docs, model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 3 > 0) and len(
            row.toxic_sentences
        ) == row.doc_id % 3
        for start, end, score in row.toxic_sentences:
            tokens = row.text[start:end].lower().split(" ")
            assert (
                len(tokens) == 7 and set(tokens) & set(INSULTS) and score <= row.score
            )


def test_scores_long_texts_without_truncation_or_length_bias(spark, model):
    clean_text = make_text_with_insults(random.Random(3), 0, sentences=40_000)
    docs = documents(spark, [(0, clean_text), (1, f"{clean_text} {' '.join(INSULTS)}")])
    assert [row.doc_id for row in toxicity.drop_toxic(docs, model).collect()] == [0]


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_rows = toxicity.score_toxicity(docs, model).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == EDGE_CASE_ROWS
    assert [row.score for row in scored_rows[:5]] == [0] * 5 and all(
        row.toxic_sentences == [] for row in scored_rows
    )
    assert_extra_columns_preserved(scored_rows, "score")
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()


def test_model_trained_without_toxic_examples_drops_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.train_toxicity(docs, make_df(spark, [(9005, 0)], LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)
