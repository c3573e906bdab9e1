"""Tests for the built-in queries and the pipeline on sample data, empty tables and synthetic edge-case rows."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tallyloom.llm import queries
from tests.llm.test_jaccard import brute_force_jaccard_join
from tests.llm.test_personal_data import find_spans_by_rule
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import make_arrow_table, assert_rows_equal

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def write_data_dir(output_dir, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def column(data_dir: str, table: str, value_col: str, key_col: str = "doc_id") -> dict:
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


def test_flags_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = column(sample_dir, "benchmark", "text", "item_id").values()
    expected = [
        (i, any(item.casefold() in text.casefold() for item in items))
        for i, text in texts.items()
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_repeated_bytes(spark, sample_dir, texts):
    expected_by_text = brute_force_remove_repeats(list(texts.values()), 200)
    expected_docs = [
        (i, len(text.encode()), *expected_by_text[text]) for i, text in texts.items()
    ]
    assert_rows_equal(
        queries.repeated_bytes(spark, sample_dir),
        [
            (
                i,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                sha256(retained_bytes),
            )
            for i, n_bytes, spans, retained_bytes in expected_docs
        ],
    )


def test_personal_spans(spark, sample_dir, texts):
    rows = queries.personal_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_spans_by_rule(texts[row.doc_id])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = Counter(span[0] for span in spans)
        assert row[1:6] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            sha256(serialized_spans.encode()),
        )
        assert row.spans.startswith(serialized_spans)


def test_near_duplicate_groups(spark, sample_dir, texts):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_jaccard_join(list(texts.items()), 3, 90),
    )


def test_nearest_embeddings(spark, sample_dir):
    vectors = {
        i: np.floor(64 * np.array(v))
        for i, v in column(sample_dir, "embeddings", "embedding", "vec_id").items()
    }
    top_k = {
        q: sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        for q in vectors
        if q % 20 == 0
    }
    expected = [
        (q, rank, i, -score)
        for q, neighbors in top_k.items()
        for rank, (score, i) in enumerate(neighbors, 1)
    ]
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir), expected)


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {
        i: np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4")
        for i in sorted(texts)
    }
    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_dir),
        [
            (i, len(token_ids), sha256(token_ids), sha256(texts[i].encode()))
            for i, token_ids in tokens_by_doc.items()
        ],
    )
    offsets = np.cumsum(
        [0, *(len(token_ids) + 1 for token_ids in tokens_by_doc.values())]
    )
    expected = [
        (i, offset, len(token_ids) + 1, zlib.crc32(token_ids.tobytes() + bytes(4)))
        for (i, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_split(spark, larger_sample_dir):
    labels = column(larger_sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(i, zlib.crc32(str(i).encode()) % 4 == 2) for i in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_toxicity_accuracy_on_held_out_split(spark, larger_sample_dir):
    labels = column(larger_sample_dir, "labels", "toxic")
    rows = queries.document_toxicity(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )
