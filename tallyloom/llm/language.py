"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams and its entry in a lexicon built from the training
data. Transition weights model language switches between adjacent words, and the forward-backward algorithm combines
both into per-word language probabilities. Training sequences are built by concatenating segments in different
languages, so document-level labels are enough to learn code-switching.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import (
    sizes_to_offsets,
    make_arrow_udf,
    slices_by_size,
    lists,
    make_struct_array,
    iter_text_chunks,
    with_struct_fields,
)
from tallyloom.llm.tables import sample_training_data
from tallyloom.llm.words import TokenisedTexts, letters_only, mix64
from tallyloom.workspace import temporary_results

UNDETERMINED = "und"

_FEATURE_BITS, _LONGEST_GRAM = 17, 4
_WORD_START, _WORD_END = ord("<"), ord(">")
_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start: int, end: int, lang: string>>"

# Training hyperparameters: epochs, characters per segment, characters per mini-batch and AdaGrad learning rate.
_PASSES = 2
_RUN_CHARS = 200
_STEP_CHARS = 40_000
_STEP_SIZE = 0.15
# Divided by the number of languages, this gives the number of characters per inference chunk.
_CHUNK_CELLS = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Trained CRF parameters.

    ``weights`` has one row per hashed feature, then one per ``lexicon`` word, then one for out-of-vocabulary words.
    """

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame, max_rows: int = 20_000, max_bytes: int = 4 << 20
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is null or the text is empty.

    The model is fitted on a deterministic, class-balanced sample of whole texts, limited to ``max_rows`` rows and
    ``max_bytes`` bytes. With no training examples, it predicts ``UNDETERMINED`` for every text.
    """
    with temporary_results(docs.sparkSession):
        sample = sample_training_data(
            docs.selectExpr("text", "string(lang) AS label"),
            max_rows,
            max_bytes,
            balanced=True,
        )
        sample = sorted(sample.collect(), key=lambda row: row.draw)
    languages = sorted({row.label for row in sample})
    segments = [
        (segment, languages.index(row.label))
        for row in sample
        for segment in _split_into_segments(row.text)
    ]
    sizes = np.array([len(segment) for segment, _ in segments], int)
    word_hashes = [
        TokenisedTexts(
            [segment for segment, _ in segments[batch_slice]], letters_only
        ).hashes()
        for batch_slice in slices_by_size(sizes, _STEP_CHARS)
    ]
    vocabulary, counts = np.unique(
        np.concatenate([np.empty(0, np.uint64), *word_hashes]), return_counts=True
    )
    lexicon = vocabulary[counts > 1]
    weights = np.zeros(
        ((1 << _FEATURE_BITS) + len(lexicon) + 1, len(languages)), np.float32
    )
    model = LanguageModel(
        languages, lexicon, weights, np.zeros((len(languages),) * 2, np.float32)
    )

    squared_grad_sums = np.full_like(weights, 1.0), np.full_like(model.transitions, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(_PASSES):
        order = rng.permutation(len(segments))
        for batch_slice in slices_by_size(
            sizes[order], min(_STEP_CHARS, sizes.sum() // 20 + 4 * _RUN_CHARS)
        ):
            _train_step(
                model,
                squared_grad_sums,
                *zip(*(segments[i] for i in order[batch_slice])),
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` (single-language word spans as start, end, lang) columns.

    The prediction is the language with the highest expected fraction of the words, and the score is that fraction.
    Ties are broken alphabetically. Offsets are in code points, with exclusive ends. Texts that are null or contain no
    letters are ``UNDETERMINED`` with score 0. Each row is labelled independently, using its full text.
    Existing columns with the output names are replaced, others are preserved, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def label_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        crf = LanguageModel(*broadcast_model.value)
        for texts in iter_text_chunks(
            arrays, _CHUNK_CELLS // max(len(crf.languages), 4)
        ):
            yield _predict_batch(
                crf,
                [
                    text if crf.languages and any(map(str.isalpha, text)) else ""
                    for text in texts
                ],
            )

    return with_struct_fields(
        docs, make_arrow_udf(label_texts, _PREDICTION_SCHEMA)("text")
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities for each word and the expected transition counts.

    ``scores`` has one row per label and one column per word. ``is_start`` marks the first word of each sequence.
    """
    emissions = np.exp(scores - scores.max(0))
    transition_potentials = np.exp(transitions - transitions.max())
    alpha = _forward_messages(emissions, transition_potentials.T, is_start) * emissions
    beta = _forward_messages(
        emissions[:, ::-1], transition_potentials, np.append(is_start[1:], True)[::-1]
    )[:, ::-1]
    marginals = alpha * beta
    left = alpha[:, :-1]
    right = (beta * emissions)[:, 1:]
    left = left * (~is_start[1:] / (transition_potentials.T @ left * right).sum(0))
    return marginals / marginals.sum(0), transition_potentials * (left @ right.T)


def _forward_messages(
    emissions: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from the preceding words in its sequence.

    Words are split into contiguous chunks that are processed as one vectorised batch. Each chunk is initialised with
    the previous chunk's final message, and the pass repeats until these boundary messages converge. This usually takes
    two passes, because the influence of earlier words decays quickly.
    """
    num_labels, num_words = emissions.shape
    chunk_size = min(math.isqrt(num_words) + 1, 128)
    num_chunks = -(-num_words // chunk_size)
    emissions = np.pad(
        emissions, ((0, 0), (0, num_chunks * chunk_size - num_words)), constant_values=1
    )
    emissions = np.ascontiguousarray(
        emissions.reshape(num_labels, num_chunks, chunk_size).transpose(2, 0, 1)
    )
    is_start = (
        np.pad(is_start, (0, num_chunks * chunk_size - num_words))
        .reshape(num_chunks, chunk_size)
        .T
    )
    incoming_messages = np.empty_like(emissions)
    boundary_messages = np.ones((num_labels, num_chunks), emissions.dtype)
    for _ in range(num_chunks):
        message = boundary_messages.copy()
        for step in range(chunk_size):
            message[:, is_start[step]] = 1
            incoming_messages[step] = message
            belief = message * emissions[step]
            message = transition_potentials @ (belief / belief.sum(0))
        if np.allclose(message[:, :-1], boundary_messages[:, 1:], rtol=1e-5, atol=0):
            break
        boundary_messages[:, 1:] = message[:, :-1]
    return incoming_messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def _extract_features(
    words: TokenisedTexts, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature ids (weight matrix rows) of all distinct words, and each word's offsets into them.

    Words are padded with start and end markers, so n-grams that include a marker represent prefixes and suffixes.
    """
    code_points, word_offsets = words.spellings()
    sizes = np.diff(word_offsets) + 2
    markers = np.tile(np.array([_WORD_START, _WORD_END], np.uint32), len(sizes))
    padded = np.insert(code_points, np.repeat(word_offsets, 2)[1:-1], markers).astype(
        np.uint64
    )
    ends = np.cumsum(sizes)
    remaining = np.repeat(ends, sizes) - np.arange(len(padded))
    feature_ids = np.empty((len(padded), _LONGEST_GRAM), np.int32)
    ngram_hashes = np.zeros_like(padded)
    for n in range(_LONGEST_GRAM):
        ngram_hashes = mix64(ngram_hashes + np.roll(padded, -n))
        feature_ids[:, n] = ngram_hashes >> (64 - _FEATURE_BITS)
    # The end marker unigram carries no information, so reuse its slot for the lexicon feature.
    word_hashes = words.vocabulary_hashes()
    lexicon_indices = np.searchsorted(lexicon, word_hashes)
    in_lexicon = np.append(lexicon, np.uint64(0))[lexicon_indices] == word_hashes
    feature_ids[ends - 1, 0] = (1 << _FEATURE_BITS) + np.where(
        in_lexicon, lexicon_indices, len(lexicon)
    )
    ngram_offsets = sizes_to_offsets(remaining.clip(max=_LONGEST_GRAM))
    return (
        feature_ids[remaining[:, None] > np.arange(_LONGEST_GRAM)],
        ngram_offsets[sizes_to_offsets(sizes)],
    )


def _score_words(
    model: LanguageModel,
    words: TokenisedTexts,
    feature_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    scores_by_language = [
        np.add.reduceat(weights.take(feature_ids), offsets[:-1])
        for weights in model.weights.T
    ]
    return np.stack(scores_by_language).take(words.ids, axis=1)


def _split_into_segments(text: str) -> list[str]:
    words = text.split()
    return [
        " ".join(words[word_slice])
        for word_slice in slices_by_size(
            np.array([len(word) + 1 for word in words], int), _RUN_CHARS
        )
    ]


def _train_step(
    model: LanguageModel,
    squared_grad_sums: tuple[np.ndarray, np.ndarray],
    segments: tuple[str],
    labels: tuple[int],
) -> None:
    """Take one AdaGrad ascent step on the conditional log-likelihood, treating ``segments`` as a single sequence."""
    words = TokenisedTexts(segments, letters_only)
    if not len(words):
        return
    feature_ids, offsets = _extract_features(words, model.lexicon)
    targets = (
        np.array(labels)[words.owners()] == np.arange(len(model.languages))[:, None]
    ).astype(np.float32)
    is_start = np.arange(len(words)) == 0
    marginals, expected_transitions = forward_backward(
        _score_words(model, words, feature_ids, offsets), model.transitions, is_start
    )
    active_features, inverse_indices = np.unique(feature_ids, return_inverse=True)
    errors = (
        np.repeat(np.bincount(words.ids, error), np.diff(offsets))
        for error in targets - marginals
    )
    gradient = np.stack(
        [np.bincount(inverse_indices, error) for error in errors], axis=1
    )
    squared_grad_sums[0][active_features] += gradient**2
    model.weights[active_features] += (
        _STEP_SIZE * gradient / np.sqrt(squared_grad_sums[0][active_features])
    )
    gradient = targets[:, :-1] @ targets[:, 1:].T - expected_transitions
    squared_grad_sums[1][:] += gradient**2
    # Use a higher learning rate for transitions: each is a single weight, while a word's score sums dozens.
    model.transitions[:] += 4 * _STEP_SIZE * gradient / np.sqrt(squared_grad_sums[1])


def _predict_batch(model: LanguageModel, texts: list[str]) -> pa.StructArray:
    words = TokenisedTexts(texts, letters_only)
    label_names = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.diff(words.bounds)
    text_indices = words.owners()
    is_start = np.diff(text_indices, prepend=-1) > 0
    text_labels = np.full(len(texts), len(model.languages))
    text_scores = np.zeros(len(texts))
    word_labels = np.empty(0, int)
    if len(words):
        word_scores = _score_words(
            model, words, *_extract_features(words, model.lexicon)
        )
        marginals, _ = forward_backward(word_scores, model.transitions, is_start)
        mean_probs = (
            np.add.reduceat(marginals, np.flatnonzero(is_start), axis=1, dtype=float)
            / word_counts[word_counts > 0]
        )
        text_labels[word_counts > 0], text_scores[word_counts > 0], word_labels = (
            mean_probs.argmax(0),
            mean_probs.max(0).clip(max=1),
            marginals.argmax(0),
        )
    segment_offsets = np.append(
        np.flatnonzero(is_start | (np.diff(word_labels, prepend=-1) != 0)), len(words)
    )
    first_words = segment_offsets[:-1]
    last_words = segment_offsets[1:] - 1
    text_offsets = words.text_starts[text_indices[first_words]]
    start = (words.starts[first_words] - text_offsets).astype(np.int32)
    end = (words.ends[last_words] - text_offsets).astype(np.int32)
    segments = lists(
        np.searchsorted(first_words, words.bounds),
        make_struct_array(
            start=start, end=end, lang=label_names.take(word_labels[first_words])
        ),
    )
    return make_struct_array(
        lang_pred=label_names.take(text_labels), score=text_scores, segments=segments
    )
