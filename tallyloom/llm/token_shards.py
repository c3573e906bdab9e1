"""Store a tokenized corpus in compressed shards with random access to individual documents.

A dataset directory contains ``shards/*.zst``, seekable zstandard files of little-endian token ids, and ``index``, a
Parquet table of document locations. Read in filename order, the shards hold the documents in ascending ``doc_id``.
The index is committed last, so its presence marks the dataset as complete.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyloom.filesystem import resolve_hadoop_path, require_paths_absent
from tallyloom.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    make_binary_array,
    get_string_buffers,
    slices_by_size,
    lists,
    text_slices,
)
from tallyloom.llm.seekable import FrameReader, FrameWriter
from tallyloom.llm.tables import store, text_or_empty
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import with_exclusive_cumsum
from tallyloom.workspace import get_parallelism, temporary_results

_LOCATION_SCHEMA = "doc_id bigint, shard int, position bigint, n_tokens bigint"
_INDEX_SCHEMA = f"{_LOCATION_SCHEMA}, start bigint, id_bytes int"

# Bytes of text whose words are deduplicated together, and bytes of distinct words per tokenizer call.
_GROUP_BYTES, _CALL_BYTES = 20 << 20, 1 << 10

# Lead bytes of the UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
    frame_tokens: int = 1 << 16,
    level: int = 1,
    special_strings_as_text: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new ``output_dir`` on shared storage.

    The directory may be on any file system accessible to both Spark and PyArrow; the tokenizer file is read on the
    driver. The default is one shard per shuffle partition. Token ids are stored in two bytes if they all fit.

    A null or empty text is encoded as just ``end_id``. Every row is written, including duplicates. Null document ids
    sort first, and rows with the same id are ordered by text. A document may span any number of frames. Empty input
    produces an empty index. No special tokens are added, but special-token strings in a text are encoded as their
    ids unless ``special_strings_as_text`` is set.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, output_dir)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    uri = _shards_uri(spark, output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _WordCachingEncoder(
            tokenizer_broadcast.value, special_strings_as_text, f"<u{id_bytes}"
        )
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filesystem, path = FileSystem.from_uri(uri)
        filesystem.create_dir(path)
        # Retries are idempotent: every attempt writes the same bytes, and the file is only renamed once complete.
        temp_path = f"{path}/.attempt-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            writer = FrameWriter(file, frame_tokens * id_bytes, level)
            for batch in itertools.chain([first_batch], batches):
                for chunk in text_slices(batch["text"], _GROUP_BYTES):
                    ids, end_offsets = encoder.encode(batch["text"][chunk])
                    writer.write(np.insert(ids, end_offsets, end_id).tobytes())
                    token_counts = np.diff(end_offsets, prepend=0) + 1
                    offsets = tokens_written + sizes_to_offsets(token_counts)
                    tokens_written = offsets[-1]
                    columns = (
                        batch["doc_id"][chunk],
                        np.full(len(token_counts), shard, np.int32),
                        offsets[:-1],
                        token_counts,
                    )
                    yield pa.record_batch(
                        list(columns), names=["doc_id", "shard", "position", "n_tokens"]
                    )
            writer.finish()
        filesystem.move(temp_path, _shard_path(path, shard))

    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Partitioning on a text prefix lets a hot id span shards while keeping the sampled range bounds small.
    partitioned = rows.repartitionByRange(
        shards or get_parallelism(spark), "doc_id", F.substring("text", 1, 32)
    )
    with temporary_results(spark):
        locations = store(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_shard, _LOCATION_SCHEMA
            )
        )
        shard_sizes = store(
            locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        shard_offsets = store(
            with_exclusive_cumsum(shard_sizes, "size", ["shard"], "before")
        )
        index = locations.join(broadcast_if_small(shard_offsets), "shard")
        index = index.selectExpr(
            *locations.columns, "before + position AS start", f"{id_bytes} AS id_bytes"
        )
        index.write.parquet(f"{output_dir}/index")


def read_token_shards(
    spark: SparkSession,
    input_dir: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read (doc_id, start, token_ids) for all documents, or only those whose ``doc_id`` is in ``doc_ids``.

    ``start`` is the total token count of all preceding documents. ``token_ids`` includes the end id. It is an array,
    or if ``packed``, a binary value of little-endian 32-bit integers as a training data loader expects. Only frames
    containing the requested documents are decompressed. A checksum mismatch fails the job.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index")
    uri = _shards_uri(spark, input_dir)
    if doc_ids is not None:
        index = index.join(
            doc_ids.selectExpr("doc_id AS wanted"),
            F.expr("doc_id <=> wanted"),
            "left_semi",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        for batch in batches:
            for shard, first_row, num_rows in zip(
                *np.unique(batch["shard"], return_index=True, return_counts=True)
            ):
                with filesystem.open_input_file(_shard_path(path, shard)) as file:
                    yield from _read_documents(
                        FrameReader(file), batch.slice(first_row, num_rows), packed
                    )

    sort_cols = ["shard", "position"]
    locations = index.repartitionByRange(
        get_parallelism(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return locations.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}",
    )


def _read_documents(
    reader: FrameReader, locations: pa.RecordBatch, packed: bool
) -> Iterator[pa.RecordBatch]:
    id_bytes = locations["id_bytes"][0].as_py()
    token_counts = locations["n_tokens"].to_numpy()
    for chunk in slices_by_size(token_counts, CHUNK_BYTES):
        spans = zip(
            locations["position"][chunk].to_pylist(), token_counts[chunk].tolist()
        )
        ids = np.frombuffer(
            b"".join(
                reader.read(position * id_bytes, count * id_bytes)
                for position, count in spans
            ),
            f"<u{id_bytes}",
        )
        offsets = sizes_to_offsets(token_counts[chunk])
        ids = ids.astype("<i4")
        token_ids = (
            make_binary_array(offsets, ids).cast(pa.binary())
            if packed
            else lists(offsets, ids)
        )
        yield locations[chunk].select(["doc_id", "start"]).append_column(
            "token_ids", token_ids
        )


def _shards_uri(spark: SparkSession, dataset_dir: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, f"{dataset_dir}/shards")
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _shard_path(shards_dir: str, shard: int) -> str:
    return f"{shards_dir}/{shard:010d}.zst"


class _WordCachingEncoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word in a batch of texts only once.

    Regardless of surrounding context, a standard byte-level tokenizer splits before a space followed by
    non-whitespace, and between a letter and a non-letter. Texts are pre-split wherever such a boundary can be detected
    from the raw bytes. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self, tokenizer_json: str, special_strings_as_text: bool, id_type: str
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = id_type
        self.tokenizer.encode_special_tokens = special_strings_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.added_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.can_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )
        # Lookup tables: whether to split between two bytes, and whether to split before a space followed by a byte.
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self.splits_between = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
        self.starts_word = np.ones(256, bool)
        self.starts_word[[*_WHITESPACE_LEAD_BYTES]] = False
        for content in self.added_bytes.values():
            self.splits_between[[*content[:-1]], [*content[1:]]] = False
            self.starts_word[[part[0] for part in content.split()]] = False
            self.can_cut &= content == content.strip()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the end offset of each text."""
        if not self.can_cut:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])
        word_chunks = [self._cut(texts[chunk]) for chunk in text_slices(texts)]
        if not any(len(words) for words, _ in word_chunks):
            return np.empty(0, self.id_type), np.zeros(len(texts), np.int64)
        encoded = (
            pa.chunked_array([words for words, _ in word_chunks])
            .dictionary_encode()
            .combine_chunks()
        )
        ids_by_word = self._encode_words(encoded.dictionary)
        word_offset = 0
        ids, token_counts = [], []
        for words, text_offsets in word_chunks:
            chunk_ids = ids_by_word.take(
                encoded.indices[word_offset : word_offset + len(words)]
            )
            ids.append(chunk_ids.values.to_numpy())
            token_counts.append(np.diff(chunk_ids.offsets.to_numpy()[text_offsets]))
            word_offset += len(words)
        return np.concatenate(ids), np.cumsum(
            np.concatenate(token_counts), dtype=np.int64
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _splits(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over the offsets in ``data``, including both ends, marking guaranteed token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.splits_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & self.starts_word.take(data[1:])
        return is_boundary

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into words, keeping leading spaces. Return the words and each text's offset into them."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = self._splits(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return make_binary_array(word_offsets, data), np.searchsorted(
            word_offsets, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words as single strings, then map the tokens back to words by their byte lengths."""
        data, word_offsets = get_string_buffers(words)
        word_starts = word_offsets[:-1]
        run_offsets = [
            *word_starts[
                ~self._splits(data)[word_starts]
                | (np.diff(word_starts // _CALL_BYTES, prepend=-1) > 0)
            ].tolist(),
            len(data),
        ]
        encoded_runs = [
            self._ids(data[start:end].tobytes().decode())
            for start, end in itertools.pairwise(run_offsets)
        ]
        ids = np.concatenate([np.empty(0, self.id_type), *encoded_runs])
        token_lengths = np.bincount(ids)
        for token_id in np.flatnonzero(token_lengths).tolist():
            token_lengths[token_id] = len(
                self.added_bytes.get(token_id) or self.tokenizer.id_to_token(token_id)
            )
        token_offsets = sizes_to_offsets(token_lengths[ids])
        if token_offsets[-1] != len(data):
            raise ValueError(
                "The tokenizer is byte-level, but its tokens do not spell the text."
            )
        return lists(np.searchsorted(token_offsets, word_offsets), ids)
