import io
import random
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyloom.llm import seekable
from tallyloom.llm.queries import get_tokenizer_path
from tallyloom.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    fragments = [
        " ",
        "  ",
        "\n",
        "\xa0",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "a",
        "the",
        "é",
        "東",
        "1",
        "<",
        "<|endoftext|>",
        "\0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)
    ] + [generate_text(rng, 60_000)]
    return [*zip(rng.sample(range(-50, 1000), len(texts)), texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "name, as_text, end_id",
    [
        ("byte_bpe_50k.json", False, 0),
        ("byte_bpe_50k.json", True, 70_000),
        ("word_bpe_49k.json", False, 0),
    ],
)
def test_shards_store_token_ids_in_doc_id_order(spark, tmp_path, name, as_text, end_id):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "token shards"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = as_text
    docs = with_clashing_columns(documents(spark, rows))
    write_token_shards(
        docs,
        str(output_dir),
        get_tokenizer_path(name),
        end_id,
        shards=3,
        frame_tokens=500,
        special_strings_as_text=as_text,
    )

    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, len(token_stream), token_ids))
        token_stream += token_ids
    assert (
        list(
            map(
                tuple,
                read_token_shards(spark, str(output_dir)).orderBy("start").collect(),
            )
        )
        == expected
    )
    compressed = b"".join(
        file.read_bytes() for file in sorted(output_dir.glob("shards/*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert (
        np.frombuffer(decompressed, "<u2" if end_id == 0 else "<u4").tolist()
        == token_stream
    )


def test_empty_texts_produce_only_eos_tokens(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_shards(
        documents(spark, [(1, ""), (2, None)]),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=7,
    )
    assert_rows_equal(
        read_token_shards(spark, output_dir, packed=True),
        [(1, 0, b"\7\0\0\0"), (2, 1, b"\7\0\0\0")],
    )


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    rng = random.Random(3)
    output_dir = str(tmp_path / "tokens")
    docs = documents(spark, [(i, generate_text(rng, 200)) for i in range(20)])
    write_token_shards(
        docs,
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        shards=1,
        frame_tokens=256,
    )
    (shard,) = Path(output_dir).glob("shards/*.zst")
    corrupted = bytearray(shard.read_bytes())
    corrupted[100] ^= 1  # Deliberately corrupt the first frame.
    shard.write_bytes(corrupted)
    requested_ids_df = make_df(spark, [(7,), (19,), (19,), (500,)], "doc_id bigint")
    assert sorted(
        row.doc_id
        for row in read_token_shards(spark, output_dir, requested_ids_df).collect()
    ) == [7, 19]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_shards(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, get_tokenizer_path("byte_bpe_50k.json"))


def test_frame_reader_reads_any_range_and_rejects_truncated_files():
    data = random.Random(4).randbytes(100)
    file = io.BytesIO()
    writer = seekable.FrameWriter(file, frame_bytes=16, level=1)
    writer.write(data)
    writer.finish()
    reader = seekable.FrameReader(file)
    assert all(
        reader.read(start, end - start) == data[start:end]
        for start in range(101)
        for end in range(start, 101)
    )
    for length in (3, len(file.getvalue()) - 1):
        with pytest.raises(seekable.CorruptFileError):
            seekable.FrameReader(io.BytesIO(file.getvalue()[:length]))
