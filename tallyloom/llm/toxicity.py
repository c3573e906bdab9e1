"""Toxicity classification by multiple-instance learning: train on document labels, score individual sentences.

Each sentence is scored by logistic regression on its cues, and the document score is the noisy-OR of its sentence
probabilities. Training on document labels therefore attributes toxicity to the sentences that best explain the
label, which lets the model flag them at inference time. Cues are the model's features: the words and word stems
that are most significantly over-represented in toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    make_arrow_udf,
    lists,
    temp_column_name,
    to_python_strings,
    make_struct_array,
    text_slices,
    iter_text_chunks,
    with_struct_fields,
)
from tallyloom.llm.tables import store, sample_training_data
from tallyloom.llm.words import TokenisedTexts, letters_and_digits, mix64
from tallyloom.workspace import temporary_results

_SENTENCE_TERMINATORS = ".!?\n。！？؟।"
_STEM_LENGTH = 5
_PREDICTION_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)

_STEPS, _STEP_SIZE = 400, 0.15
# Regularisation of cue weights: a fixed penalty towards the count-based prior, which helps on small training sets,
# and an L1 penalty scaled by the number of toxic examples, which prunes cues that merely co-occur with toxic words.
_PULL_TO_COUNTS, _PULL_TO_ZERO = 0.5, 0.001
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and minimum likelihood-ratio (G) statistic.
_MIN_RATIO, _MIN_EVIDENCE = 2, 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. A sentence's logit sums ``bias``, the ``weights`` of its ``cues`` and a document length term."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_bytes: int = 96 << 20,
    max_cues: int = 2000,
    max_hits: int = 500_000,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have a row (doc_id, toxic) in ``labels``.

    The model is fitted on a deterministic sample of at most ``max_rows`` documents and ``max_bytes`` of text. It
    keeps up to ``max_cues`` of the most significant cues, with at most ``max_hits`` total occurrences in the sample.

    Rows with a null id, label or text are ignored, and a document is toxic if any of its labels is 1. If either
    class is missing from the sample, the model predicts a constant score.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic) = 1) AS label"))
    )
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    with temporary_results(docs.sparkSession):
        labelled = store(
            docs.select("doc_id", "text").join(F.broadcast(doc_labels), "doc_id")
        )
        sample = store(sample_training_data(labelled, max_rows, max_bytes))
        n_toxic, n_clean = sample.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        if not (n_toxic and n_clean):
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), 5.0 if n_toxic else -20.0, 0.0
            )
        cues, priors = _select_cues(sample, n_toxic, n_clean, max_cues, max_hits)
        return _fit(cues, priors, _build_bags(sample, cues).toArrow().sort_by("draw"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``toxic_sentences`` as (start, end, score).

    Offsets are in code points, with exclusive ends. Sentences scoring at least ``threshold`` are listed; if only the
    document as a whole reaches it, its highest-scoring sentences are listed instead. Null texts and texts without
    words score 0. Each row is scored independently on its full text, so duplicate rows get the same result.
    Existing columns with the output names are overwritten, others are preserved, and empty input gives empty output.
    """
    return with_struct_fields(docs, _make_scoring_udf(model, threshold)("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with their columns unchanged."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, _make_scoring_udf(model, threshold)("text"))
        .filter(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )


class _Sentences:
    """Sentence segmentation of a batch of texts. Text i spans sentences ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: list[str]):
        self.words = words = TokenisedTexts(texts, letters_and_digits)
        terminators = np.flatnonzero(
            np.isin(
                words.points, [ord(char) for char in _SENTENCE_TERMINATORS], kind="sort"
            )
        )
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[[0, -1]] = is_boundary[
            np.searchsorted(words.starts, terminators)
        ] = True
        self.word_bounds = np.flatnonzero(is_boundary)
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def features(self) -> list[np.ndarray]:
        """Return two feature arrays over the vocabulary: word hashes and stem hashes."""
        hashes = self.words.vocabulary_hashes(), mix64(
            self.words.vocabulary_hashes(_STEM_LENGTH)
        )
        return [values.view(np.int64) for values in hashes]

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each cue occurrence, in text order. ``cues`` must be sorted."""
        cue_lookup = np.stack(
            [
                np.where(np.isin(f, cues), np.searchsorted(cues, f), -1)
                for f in self.features()
            ],
            1,
        )
        positions = np.flatnonzero((cue_lookup >= 0).any(1).take(self.words.ids))
        cue_idx = cue_lookup[self.words.ids[positions]]
        match_idx, _ = np.nonzero(cue_idx >= 0)
        return (
            np.searchsorted(self.word_bounds, positions[match_idx], "right") - 1,
            cue_idx[cue_idx >= 0],
        )


def _select_cues(
    sample: DataFrame, n_toxic: int, n_clean: int, max_cues: int, max_hits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select cues by G-test and return them sorted, with a lower bound on each toxic-to-clean log frequency ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                sentences = _Sentences(to_python_strings(batch["text"][chunk]))
                is_toxic, words = (
                    batch["label"][chunk].to_numpy(zero_copy_only=False),
                    sentences.words,
                )
                for features in sentences.features():
                    distinct, inverse = np.unique(features, return_inverse=True)
                    pair_keys = np.sort(
                        inverse[words.ids] * len(is_toxic) + words.owners()
                    )
                    feature_idx, doc_idx = np.divmod(
                        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(is_toxic)
                    )
                    doc_freqs = [
                        np.bincount(feature_idx[mask], minlength=len(distinct))
                        for mask in (is_toxic[doc_idx], ~is_toxic[doc_idx])
                    ]
                    hits = np.bincount(inverse[words.ids], minlength=len(distinct))
                    yield pa.record_batch(
                        [distinct, *doc_freqs, hits],
                        names=["cue", "toxic", "clean", "hits"],
                    )

    counts = sample.mapInArrow(
        count_features, "cue bigint, toxic bigint, clean bigint, hits bigint"
    )
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    contingency = [(toxic, pooled_rate * n_toxic), (clean, pooled_rate * n_clean)]
    contingency += [
        (n_toxic - toxic, (1 - pooled_rate) * n_toxic),
        (n_clean - clean, (1 - pooled_rate) * n_clean),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in contingency
    )
    candidates = counts.filter(
        toxic * n_clean >= _MIN_RATIO * clean * n_toxic
    ).withColumn("evidence", g_statistic)
    candidates = (
        candidates.filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "cue")
        .take(max_cues)
    )
    selected = []
    for row in candidates:
        if row.hits <= max_hits:
            selected.append((row.cue, row.toxic, row.clean))
            max_hits -= row.hits
    cues, toxic, clean = np.array(sorted(selected), np.int64).reshape(-1, 3).T
    return cues, _log_ratio_lower_bound(toxic, clean, n_toxic, n_clean)


def _log_ratio_lower_bound(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    std_error = np.sqrt(1 / toxic_counts + 1 / (clean_counts + 1))
    return (
        np.log(toxic_counts / n_toxic * (n_clean + 1) / (clean_counts + 1)) - std_error
    ).clip(0)


def _build_bags(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Encode each document as its sentence count and cue occurrences, the only features needed for training."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                sentences = _Sentences(to_python_strings(batch["text"][chunk]))
                sentence_idx, cue_idx = sentences.hits(cues)
                offsets = np.searchsorted(sentence_idx, sentences.bounds)
                idx_in_doc = (
                    sentence_idx - sentences.bounds[sentences.owners[sentence_idx]]
                )
                hits = lists(offsets, idx_in_doc.astype(np.int32)), lists(
                    offsets, cue_idx.astype(np.int32)
                )
                columns = [
                    batch["draw"][chunk],
                    batch["label"][chunk],
                    np.diff(sentences.bounds),
                    *hits,
                ]
                yield pa.record_batch(
                    columns, names=["draw", "label", "size", "sentences", "cues"]
                )

    schema = (
        "draw bigint, label boolean, size bigint, sentences array<int>, cues array<int>"
    )
    return sample.mapInArrow(encode_batches, schema).filter("size > 0")


def _fit(cues: np.ndarray, priors: np.ndarray, bags: pa.Table) -> ToxicityModel:
    """Maximise the penalised likelihood with Adam. A document's sentences without cues form one weighted instance."""
    is_toxic = bags["label"].to_numpy()
    bag_sizes = bags["size"].to_numpy()
    hits = bags["cues"].combine_chunks()
    hit_cue = hits.flatten().to_numpy()
    hit_bag = hits.value_parent_indices().to_numpy()
    hit_sentence = bags["sentences"].combine_chunks().flatten().to_numpy()
    is_first_hit = (np.diff(hit_bag, prepend=-1) != 0) | (
        np.diff(hit_sentence, prepend=-1) != 0
    )
    hit_instance = np.cumsum(is_first_hit) - 1
    bag_idx = np.concatenate([hit_bag[is_first_hit], np.arange(len(bag_sizes))])
    instance_weights = np.concatenate(
        [
            np.ones(is_first_hit.sum()),
            bag_sizes - np.bincount(hit_bag[is_first_hit], minlength=len(bag_sizes)),
        ]
    )
    log_length = np.log(bag_sizes)[bag_idx]

    # Parameter layout: cue weights, bias, length weight. The initial length weight cancels the effect of text length.
    initial_params = np.concatenate([priors, [-3.0, -1.0]])
    params = initial_params.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(hit_instance, params[hit_cue], len(bag_idx))
            + params[-2]
            + params[-1] * log_length
        )
        hazard = np.logaddexp(0, logits)
        bag_hazard = np.bincount(
            bag_idx, instance_weights * hazard, len(bag_sizes)
        ).clip(1e-12, 500)
        logit_grad = (
            np.where(is_toxic, 1 / np.expm1(bag_hazard), -1.0)[bag_idx]
            * instance_weights
            * -np.expm1(-hazard)
        )
        grad = np.concatenate(
            [
                np.bincount(hit_cue, logit_grad[hit_instance], len(cues)),
                [logit_grad.sum(), logit_grad @ log_length],
            ]
        )
        grad[:-2] -= (
            _PULL_TO_COUNTS * np.tanh(4 * (params[:-2] - priors))
            + _PULL_TO_ZERO * is_toxic.sum()
        )
        grad[-2:] -= params[-2:] - initial_params[-2:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = _STEP_SIZE * min(1, 3 * (1 - step / _STEPS))
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step) + 1e-12)
        )
        params[:-2] = params[:-2].clip(0)
    is_active = params[:-2] > 0
    return ToxicityModel(
        cues[is_active], params[:-2][is_active], float(params[-2]), float(params[-1])
    )


def _make_scoring_udf(model: ToxicityModel, threshold: float):
    def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(arrays):
            sentences = _Sentences(texts)
            words, doc_idx, (sentence_idx, cue_idx) = (
                sentences.words,
                sentences.owners,
                sentences.hits(model.cues),
            )
            logits = (
                np.bincount(sentence_idx, model.weights[cue_idx], len(doc_idx))
                + model.bias
            )
            hazard = np.logaddexp(
                0,
                logits
                + model.length_weight * np.log(np.diff(sentences.bounds)[doc_idx]),
            )
            sentence_scores = -np.expm1(-hazard)
            doc_scores = 0.0 - np.expm1(-np.bincount(doc_idx, hazard, len(texts)))
            max_scores = np.zeros(len(texts))
            np.maximum.at(max_scores, doc_idx, sentence_scores)
            flagged = np.flatnonzero(
                (doc_scores >= threshold)[doc_idx]
                & (sentence_scores >= max_scores.clip(max=threshold)[doc_idx])
            )
            doc_offsets = words.text_starts[doc_idx[flagged]]
            start = (words.starts[sentences.word_bounds[flagged]] - doc_offsets).astype(
                np.int32
            )
            end = (
                words.ends[sentences.word_bounds[flagged + 1] - 1] - doc_offsets
            ).astype(np.int32)
            spans = lists(
                np.searchsorted(flagged, sentences.bounds),
                make_struct_array(start=start, end=end, score=sentence_scores[flagged]),
            )
            yield make_struct_array(score=doc_scores, toxic_sentences=spans)

    return make_arrow_udf(score_batches, _PREDICTION_SCHEMA)
