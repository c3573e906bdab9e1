"""Weakly supervised detection of personal data (PII), using only built-in Spark functions.

High-recall regexes generate candidate spans. Three types of labeling function (labeler) then vote for or against each
span, or abstain: format and checksum rules, gazetteers, and preceding context words. No hand-labelled data is needed.
Spark counts the vote patterns in the corpus, expectation-maximisation estimates each labeler's reliability from their
agreement, and the resulting soft labels train a logistic regression span classifier. The fitted detector is a single
column expression, so inference needs no shuffle.

Email addresses, IP addresses, card numbers and international phone numbers are detected by rules alone. The classifier
handles the remaining entity types.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.personal_kinds import (
    ENTITY_TYPES,
    NOT_PERSONAL_CUES,
    PLACEHOLDERS,
    EntityType,
)
from tallyloom.llm.tables import text_or_empty

LABELERS = ("format", "check", "gazetteer", "placeholder", "cue", "counter_cue")

_SPAN_FEATURES = ("long", "quoted", "assigned", "monotonous")
_CONTEXT_CHARS = 32
# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class SpanModel:
    """Per-labeler ``reliability``, classifier ``weights`` for votes and span features, and a bias per entity type."""

    reliability: dict[str, float]
    weights: list[float]
    biases: dict[str, float]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train a model on the candidate spans in ``text``. With no candidates, the model is a simple majority vote.

    Only pattern counts are collected to the driver: at most entity types * 3^labelers * 2^span features rows,
    regardless of corpus size.
    """
    spans = _map_candidate_spans(
        lambda entity, span: F.struct(
            F.lit(entity.name).alias("kind"),
            _extract_span_features(entity, span).alias("evidence"),
        )
    )
    patterns = sorted(
        docs.select(F.inline(spans)).groupBy("kind", "evidence").count().collect()
    )
    features = np.array([row.evidence for row in patterns], float).reshape(
        -1, len(LABELERS) + len(_SPAN_FEATURES)
    )
    entity_one_hot = np.array(
        [[row.kind == entity.name for entity in ENTITY_TYPES] for row in patterns],
        float,
    ).reshape(-1, len(ENTITY_TYPES))
    votes = features[:, : len(LABELERS)]
    counts = np.array([row["count"] for row in patterns], float)

    reliability = estimate_reliability(votes, counts)
    # A labeler that is worse than chance on this corpus gets zero weight rather than having its votes inverted.
    labeler_weights = _logit(reliability).clip(0)
    soft_labels = _sigmoid(votes @ labeler_weights)
    # Ties and spans with no positive votes are treated as non-PII.
    prior = np.concatenate(
        [
            labeler_weights,
            np.zeros(len(_SPAN_FEATURES)),
            np.full(len(ENTITY_TYPES), -0.5),
        ]
    )
    coefficients = _fit_classifier(
        np.hstack([features, entity_one_hot]),
        soft_labels * (votes > 0).any(1),
        counts,
        prior,
    ).tolist()
    biases = {
        entity.name: bias
        for entity, bias in zip(ENTITY_TYPES, coefficients[-len(ENTITY_TYPES) :])
    }
    return SpanModel(
        dict(zip(LABELERS, reliability.tolist())),
        coefficients[: -len(ENTITY_TYPES)],
        biases,
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, score) structs for the personal data found in ``text``.

    Spans follow the order of ``ENTITY_TYPES``, then start offset. Offsets are in code points, and ends are exclusive.
    Spans of the same entity type never overlap, but spans of different types may. Rule-based matches score 1. Null text
    is treated as empty and has no spans. Each row is scanned independently and in full, so duplicate rows get the same
    spans. An existing ``spans`` column is replaced, other columns are preserved, and empty input gives empty output.
    """

    def score_span(entity: EntityType, span: Column) -> Column:
        if entity.by_rule:
            score = entity.check(span["value"]).cast("double")
        else:
            terms = F.zip_with(
                _extract_span_features(entity, span),
                F.lit(model.weights),
                lambda value, weight: value * weight,
            )
            score = 1 / (
                1
                + F.exp(
                    -F.aggregate(
                        terms, F.lit(model.biases[entity.name]), lambda acc, x: acc + x
                    )
                )
            )
        if entity.unless:
            score = F.when(entity.unless(span["value"]), 0.0).otherwise(score)
        return F.struct(
            F.lit(entity.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            score.alias("score"),
        )

    return docs.withColumn(
        "spans",
        F.filter(_map_candidate_spans(score_span), lambda span: span["score"] > 0.5),
    )


def estimate_reliability(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the fraction of each labeler's votes that are correct, using expectation-maximisation.

    Each row of ``votes`` is a vote pattern (1, -1, or 0 to abstain), and ``counts`` gives its frequency.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # A single vote trivially agrees with itself, so only spans with multiple votes are informative.
    sample_weights = counts * (np.abs(votes).sum(1) > 1)
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(votes @ _logit(reliability))[:, None]
        expected_correct = sample_weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        updated = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            sample_weights @ np.abs(votes) + _PRIOR_VOTES
        )
        if np.allclose(updated, reliability, rtol=0, atol=1e-9):
            break
        reliability = updated
    return reliability


def _fit_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets with clipped Newton steps, L2-regularised towards ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (targets - probs)) - (weights - prior)
        step = np.linalg.solve(
            (features.T * (counts * probs * (1 - probs))) @ features
            + np.eye(len(prior)),
            gradient,
        )
        weights += step / max(1.0, 2 * np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_span_features(entity: EntityType, span: Column) -> Column:
    """Return a span's feature vector: the ``LABELERS`` votes followed by the ``_SPAN_FEATURES``."""
    value = span["value"]
    left_context = span["before"]

    def keyword_vote(text: Column, keywords: str, vote: int) -> Column:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"
        return text.rlike(pattern).cast("int") * vote if keywords else F.lit(0)

    return F.array(
        (
            value.rlike(rf"\A(?:{entity.format})\z").cast("int")
            if entity.format
            else F.lit(0)
        ),
        entity.check(value).cast("int") * 2 - 1 if entity.check else F.lit(0),
        keyword_vote(value, entity.gazetteer, 1),
        keyword_vote(value, PLACEHOLDERS, -1),
        keyword_vote(left_context, entity.cues, 1),
        keyword_vote(left_context, NOT_PERSONAL_CUES, -1),
        (F.length(value) >= 24).cast("int"),
        left_context.rlike(r"[\"']\z").cast("int"),
        left_context.rlike(r"[:=][\s\"']*\z").cast("int"),
        value.rlike(r"(.)\1\1\1\1").cast("int"),
    )


def _map_candidate_spans(span_fn: Callable[[EntityType, Column], Column]) -> Column:
    """Apply ``span_fn`` to each candidate span in ``text``.

    Each span is a struct with its ``start``, ``end``, ``value`` and preceding context, ``before``.
    """
    text = text_or_empty()

    def map_entity_spans(entity: EntityType, has_digit: Column) -> Column:
        def map_matches(matches: Column) -> Column:
            parts = F.zip_with(
                F.slice(F.split(text, entity.finder), 1, F.size(matches)),
                matches,
                _part,
            )
            spans = _evaluate_once(
                parts,
                lambda parts: F.zip_with(
                    parts, _cumulative_sums(parts["length"]), _with_span_offsets
                ),
            )
            return F.when(
                F.size(matches) > 0,
                F.transform(spans, lambda span: span_fn(entity, span)),
            )

        passes_prefilter = text.rlike(entity.sign) if entity.sign else has_digit
        return F.when(
            passes_prefilter,
            _evaluate_once(
                F.regexp_extract_all(text, F.lit(entity.finder), 0), map_matches
            ),
        )

    return _evaluate_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.flatten(
            F.array_compact(
                F.array(
                    *(map_entity_spans(entity, has_digit) for entity in ENTITY_TYPES)
                )
            )
        ),
    )


def _part(gap: Column, value: Column) -> Column:
    length = F.length(gap) + F.length(value)
    return F.struct(
        value.alias("value"),
        F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
        length.alias("length"),
    )


def _with_span_offsets(part: Column, end: Column) -> Column:
    return part.withField("start", end - F.length(part["value"])).withField("end", end)


def _cumulative_sums(lengths: Column) -> Column:
    """Return the prefix sums of ``lengths``, built in about sqrt(n) blocks because appending to an array copies it."""

    def prefix_sums(lengths: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(lengths))).cast("int")

        def block_sums(start: Column) -> Column:
            initial = F.array(
                F.aggregate(
                    F.slice(lengths, 1, start - 1), F.lit(0), lambda acc, x: acc + x
                )
            )
            sums = F.aggregate(
                F.slice(lengths, start, block_size),
                initial,
                lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
            )
            return F.slice(sums, 2, block_size)

        return F.flatten(
            F.transform(F.sequence(F.lit(1), F.size(lengths), block_size), block_sums)
        )

    return _evaluate_once(lengths, prefix_sums)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to ``value``, evaluating ``value`` only once however often ``fn`` references it."""
    return F.transform(F.array(value), fn)[0]
