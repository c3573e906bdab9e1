import base64
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from tallyloom.llm import byte_bpe
from tallyloom.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import make_df

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    alphabets = [
        "ab",
        "a ",
        "01",
        "-=*. ",
        "thein' s",
        " \n\t\r\x1c\x85\xa0 x",
        "éñß東京😀́a",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 300)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    return [
        *random_texts,
        "a" * 50_001,
        "".join(rng.choices("acgt", k=50_000)),
        "word " * 300_000,
        "<|endoftext|>",
        "\0",
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    lines = Path(get_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [*enumerate(make_edge_case_texts()), *EDGE_CASE_ROWS]
    vocabulary = byte_bpe.read_vocabulary(get_tokenizer_path(name))
    result = byte_bpe.decode(
        byte_bpe.encode(with_clashing_columns(documents(spark, rows)), vocabulary),
        vocabulary,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(result, "token_ids", "decoded")


def test_merge_rank_takes_precedence_over_longest_match(spark):
    vocabulary = byte_bpe.Vocabulary(
        BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded = byte_bpe.encode(
        documents(spark, enumerate(["abc", "aaab", "xyz", "xyzx"])), vocabulary
    )
    assert [row.token_ids for row in encoded.orderBy("doc_id").collect()] == [
        [97, 256],
        [258, 257],
        [259],
        [*b"xyzx"],
    ]


def test_verify_detects_text_skipped_by_split_pattern(spark):
    encoded = byte_bpe.encode(
        documents(spark, enumerate(["ab", "a b", None])),
        byte_bpe.Vocabulary(BYTE_VOCAB),
        r"\w+",
        verify=True,
    )
    assert [row.round_trip for row in encoded.collect()] == [True, False, True]


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_ids_df = make_df(
        spark,
        [([104, 105],), ([],), (None,), ([104, None],), ([-1],), ([999],), ([195],)],
        "token_ids array<int>",
    )
    decoded = byte_bpe.decode(token_ids_df, byte_bpe.Vocabulary(BYTE_VOCAB)).collect()
    assert [row.decoded for row in decoded] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})
