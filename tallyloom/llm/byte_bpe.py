"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's concatenated bytes encode to the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Instead of replaying merges, the encoder takes the longest token at each position and backtracks to shorter ones
until all pairs are compatible. An Aho-Corasick automaton over the bytes, read as Latin-1, finds the longest matches.
"""

import base64
import functools
import itertools
import math
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    make_arrow_udf,
    slices_by_size,
    lists,
    make_struct_array,
    iter_text_chunks,
    with_struct_fields,
)

# Pre-tokenisation regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache limits: number of encoded pieces, piece length in characters, and number of pair compatibility results.
_MEMO_PIECES = 1 << 18
_MEMO_PIECE_LENGTH = 64
_MEMO_PAIRS = 1 << 17
_NO_TOKEN = -1


class Vocabulary:
    """BPE token ranks, keyed by Latin-1 string, and the two derived lookup tables used by the encoder.

    ``halves`` maps each merged token to the pair it is merged from. ``shorter`` maps each token reachable by merges
    to its longest proper prefix that is also a reachable token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.halves = {
            rank: pair
            for token, rank in self.ranks.items()
            if (pair := self._last_merge(token))
        }
        reachable = {
            token: rank
            for token, rank in self.ranks.items()
            if len(token) == 1 or rank in self.halves
        }
        self.shorter = {
            rank: next(
                (
                    reachable[token[:n]]
                    for n in range(len(token) - 1, 0, -1)
                    if token[:n] in reachable
                ),
                _NO_TOKEN,
            )
            for token, rank in reachable.items()
        }
        if any(
            part in self.halves and part > rank
            for rank, pair in self.halves.items()
            for part in pair
        ):
            raise ValueError(
                "Every token must rank after the tokens that it is merged from."
            )

    def _last_merge(self, token: str) -> tuple[int, int] | None:
        parts = list(token)
        while len(parts) > 2:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(itertools.pairwise(parts))
            )
            if rank == math.inf:
                return None
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file on the driver. Each line contains a base64-encoded token and its rank."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column with the concatenated BPE encodings of all matches of ``pattern`` in ``text``.

    If ``verify`` is set, the ids are decoded in the same task and ``round_trip`` reports whether they match the text.

    There are no special tokens. Null and empty texts produce no ids. Rows are encoded independently without a
    shuffle, so duplicate rows are preserved. There is no length limit on a text or a single match.
    Existing columns with the output names are overwritten and others are kept. Empty input produces empty output.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.halves, vocabulary.shorter)
    )

    def encode_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenise = regex.compile(pattern).findall
        encoder = _Encoder(*vocab_broadcast.value)
        tokens = _tokens_by_rank(encoder.ranks) if verify else None
        for texts in iter_text_chunks(arrays):
            encoded = [
                b"".join(map(encoder.__getitem__, pretokenise(text))) for text in texts
            ]
            ids = lists(
                sizes_to_offsets([len(packed) // 4 for packed in encoded]),
                np.frombuffer(b"".join(encoded), np.int32),
            )
            verify_fields = (
                {
                    "round_trip": pc.equal(
                        _decode_batch(tokens, ids), pa.array(texts, pa.binary())
                    )
                }
                if verify
                else {}
            )
            yield make_struct_array(token_ids=ids, **verify_fields)

    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return with_struct_fields(docs, make_arrow_udf(encode_texts, schema)("text"))


def decode_token_ids(
    spark: SparkSession, token_ids: Column, vocabulary: Vocabulary
) -> Column:
    """Decode ``token_ids`` to bytes. The result is null if the array is null or contains a null or unknown id."""
    ranks_broadcast = spark.sparkContext.broadcast(vocabulary.ranks)

    def decode_ids(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens_by_rank(ranks_broadcast.value)
        for id_lists in arrays:
            for row_slice in slices_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                yield _decode_batch(tokens, id_lists[row_slice])

    return make_arrow_udf(decode_ids, "binary")(token_ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column using ``decode_token_ids``. It is binary because the ids may end mid-character."""
    return encoded_df.withColumn(
        "decoded",
        decode_token_ids(encoded_df.sparkSession, encoded_df["token_ids"], vocabulary),
    )


def _tokens_by_rank(ranks: dict[str, int]) -> pa.Array:
    """Return token bytes indexed by rank, with nulls for unused ranks and a trailing null for unknown ids."""
    by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 2)], pa.binary()
    )


def _decode_batch(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    decoded = pc.binary_join(
        lists(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            token_bytes,
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


class _Encoder(dict):
    """Maps a pre-tokenised piece of text to its packed 32-bit token ids, caching the results for short pieces."""

    def __init__(
        self,
        ranks: dict[str, int],
        halves: dict[int, tuple[int, int]],
        longest_prefixes: dict[int, int],
    ):
        super().__init__()
        self.ranks, self.shorter = ranks, longest_prefixes
        merges = {pair: rank for rank, pair in halves.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if rank in longest_prefixes:
                self.automaton.add_word(token, (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.compatible = functools.lru_cache(_MEMO_PAIRS)(
            functools.partial(_is_compatible_pair, halves, merges)
        )

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        packed = array(
            "i", [self.ranks[data]] if data in self.ranks else self._search(data)
        ).tobytes()
        if len(piece) <= _MEMO_PIECE_LENGTH:
            if len(self) == _MEMO_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def _search(self, data: str) -> list[int]:
        """Encode ``data`` by greedy longest match with backtracking.

        Every prefix has exactly one compatible token sequence, so a failed position is never retried.
        """
        lengths = self.lengths
        longest_prefixes = self.shorter
        is_compatible = self.compatible
        longest_matches = [_NO_TOKEN] * (len(data) + 1)
        for last_pos, (offset, token) in self.automaton.iter(data):
            longest_matches[last_pos - offset] = token
        failed = bytearray(len(data) + 1)
        tokens = []
        pos = 0
        token = longest_matches[0]
        while pos < len(data):
            if token == _NO_TOKEN:
                failed[pos] = True
                token = tokens.pop()
                pos = pos - lengths[token]
                token = longest_prefixes[token]
            elif failed[end := pos + lengths[token]] or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = longest_prefixes[token]
            else:
                tokens.append(token)
                pos, token = end, longest_matches[end]
        return tokens


def _is_compatible_pair(halves: dict, merges: dict, left: int, right: int) -> bool:
    """Return whether the concatenated bytes of two tokens encode to the same pair.

    Undoes the merges at the token boundary in reverse order and checks whether a merge across the boundary would
    have taken priority. Ties in rank go to the leftmost merge.
    """
    next_merge_rank = math.inf
    while merges.get((left, right), math.inf) >= next_merge_rank:
        if left in halves and (right not in halves or left > right):
            next_merge_rank, left = left, halves[left][1]
        elif right in halves:
            next_merge_rank = right + 1
            right = halves[right][0]
        else:
            return True
    return False
