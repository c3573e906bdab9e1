"""Predefined corpus queries over the tables in a data directory. Each takes ``(spark, data_dir)``.

Each query runs one operator on a full table and returns one row per document, with hashes in place of large outputs.
Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    byte_bpe,
    decontamination,
    inner_products,
    jaccard,
    language,
    line_dedup,
    personal_data,
    repeats,
    token_shards,
    toxicity,
)
from tallyloom.llm.batches import make_arrow_udf
from tallyloom.llm.personal_kinds import ENTITY_TYPES
from tallyloom.llm.tables import document_key
from tallyloom.sources.tables import get_table_path
from tallyloom.workspace import make_unique_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, listing the matches as item_id:start:end."""
    docs = read(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read(spark, data_dir, "benchmark")
    ).groupBy("document")
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.expr(
            "array_join(sort_array(collect_list(concat_ws(':', item_id, start, end))), ',') AS matches"
        ),
    )
    report = docs.select("doc_id", document_key().alias("document")).join(
        matches, "document", "left"
    )
    report = report.fillna({"n_items": 0, "similarity": 0.0, "matches": ""})
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity", "matches"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and the number of lines removed."""
    return line_dedup.dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (25%)."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(4, 2).alias("held_out")
    )
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(segments) AS n_segments"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return repeats.remove_repeated_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text"), 200
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a hash for the rule-based entity types."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    detections = personal_data.find_personal_data(
        docs, personal_data.train_span_model(docs)
    )
    rule_based_types = tuple(
        entity_type.name for entity_type in ENTITY_TYPES if entity_type.by_rule
    )
    format_spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{entity_type}'))) AS n_{entity_type}"
            for entity_type in rule_based_types
        ),
        f"sha2({format_spans_sql(f'filter(spans, s -> s.kind IN {rule_based_types})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and edge count, linking at 90% Jaccard similarity of 3-word shingles."""
    groups = jaccard.group_similar_documents(
        read(spark, data_dir, "documents"), width=3, percent=90
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by integer inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return inner_products.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, read them back, and report each one's offset, length and checksum."""
    output_dir = make_unique_path(spark, "tokens")
    token_shards.write_token_shards(
        read(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    tokens = token_shards.read_token_shards(spark, output_dir, packed=True)
    return tokens.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and locate toxic sentences with a model trained without the ``held_out`` fold's labels (20%)."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(
        docs, read(spark, data_dir, "labels").filter(~in_fold(5, 0))
    )
    scored = toxicity.score_toxicity(docs, model).withColumn("held_out", in_fold(5, 0))
    spans_sql = "array_join(transform(toxic_sentences, s -> concat(s.start, ':', s.end)), ',') AS toxic_sentences"
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", spans_sql
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and of the decoded bytes."""
    vocabulary = byte_bpe.read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "token_ids"
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(
            byte_bpe.decode_token_ids(spark, F.col("token_ids"), vocabulary), 256
        ).alias("decoded_sha256"),
    )


def _sha256_of_ids(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in arrays:
        yield pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )
