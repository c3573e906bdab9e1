"""Vectorised tokenisation of text batches, so that tasks avoid per-word Python loops."""

import itertools
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import xxhash

from tallyloom.llm.batches import sizes_to_offsets, make_binary_array, concat_ranges

_SPACE = ord(" ")


class TokenisedTexts:
    """Word tokens of ``texts``, in order. ``normalise`` maps a character to its normal form, or a separator to a space.

    ``points`` holds the concatenated code points, with a newline after each text. ``text_starts``, ``starts`` and
    ``ends`` are offsets into it. Text i spans words ``bounds[i]`` to ``bounds[i + 1]``. Words are dictionary-encoded:
    ``ids`` index into ``vocabulary``, the distinct normalised words in UTF-32.
    """

    def __init__(self, texts: Sequence[str], normalise: Callable[[str], str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        code_points = self.points.astype(np.intp)
        lookup_table = np.bincount(code_points).astype(np.uint32)
        distinct_code_points = np.flatnonzero(lookup_table)
        lookup_table[distinct_code_points] = [
            ord(normalise(chr(code_point))) for code_point in distinct_code_points
        ]
        normalised = lookup_table.take(code_points)
        is_word_char = normalised != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        encoded = make_binary_array(
            sizes_to_offsets(self.ends - self.starts), normalised[is_word_char]
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.ids)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary as a flat array of code points, and the word offsets into that array."""
        _, byte_offsets, data = self.vocabulary.buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(self.vocabulary) + 1) // 4
        return np.frombuffer(data, np.uint32, offsets[-1]), offsets

    def vocabulary_hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, or of its first ``prefix_length`` characters."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        if prefix_length:
            words = [word[: 4 * prefix_length] for word in words]
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes().take(self.ids)


def letters_only(character: str) -> str:
    """Lowercase letters and combining marks, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def letters_and_digits(character: str) -> str:
    """Lowercase letters, combining marks and numerals, and map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text, and the per-text offsets into them.

    ``offsets`` delimits the texts in ``hashes``. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text without words yields none.
    """
    word_counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size), 0)
    multipliers = mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    combined = sum(
        padded[i : len(padded) - shingle_size + i] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = mix64(
        combined[
            concat_ranges(
                offsets[:-1] + shingle_size * np.arange(len(word_counts)),
                shingle_counts,
            )
        ]
    ).view(np.int64)
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.diff(shingles, prepend=0, append=0) != 0
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
