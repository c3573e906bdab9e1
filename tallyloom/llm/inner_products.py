"""Exact top-k maximum inner product search, with vectors bucketed by norm.

An inner product is the product of two norms and a cosine. Once a query has k results, its k-th score therefore implies
a minimum cosine for each bucket of vectors with similar norms: the local threshold. If it exceeds 1, the bucket is
skipped. A high threshold restricts individual coordinates to narrow ranges, while a low one still excludes vectors with
small norms. Each bucket uses coordinate-based or norm-based pruning accordingly, and the remaining candidates are
scored exactly (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

Spark range-partitions the vectors by norm into bands. The largest-norm vectors give every query an initial threshold,
and each block of queries is then joined only with the bands that can still reach it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.tables import store, store_and_count
from tallyloom.operators.ranking import top_k
from tallyloom.workspace import get_parallelism, temporary_results

# Approximate target sizes. A task scores a block of queries against a band of vectors, one bucket at a time.
BAND_VECTORS = 8192
BLOCK_QUERIES = 2048
BUCKET_VECTORS = 512

# The smallest and largest norms in a bucket are within this ratio, unless the bucket would fall below the minimum size.
_BUCKET_RATIO, _MIN_BUCKET = 0.9, 32
# At or above this local threshold, pruning on a query's largest coordinates is more effective than pruning on norms.
_COORDINATE_THRESHOLD, _FOCUS_COORDINATES = 0.8, 3
# Relax the bounds by much more than their rounding error so that ties are never pruned.
_SLACK = 1e-6
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, scale: float = 64
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product, as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantised to floor(``scale`` * x), so
    scores are exact integers; ties go to the smaller id. A query never matches its own id, and gets all candidates if
    there are fewer than ``k``. Rows with a null id, a null vector, or a null or non-finite component are skipped.
    Shorter vectors are zero-padded. Neither input is deduplicated. Scores that overflow a bigint are clamped to its
    range before ranking. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    with temporary_results(spark):
        vectors, n_vectors = store_and_count(_quantise(candidates, scale))
        top_norm_vectors = (
            vectors.orderBy(F.desc("length"), "vec_id")
            .limit(max(2 * BUCKET_VECTORS, 2 * k))
            .toArrow()
        )
        query_vectors, n_queries = store_and_count(
            _with_score_threshold(_quantise(queries, scale), top_norm_vectors, k)
        )
        n_bands = max(-(-n_vectors // BAND_VECTORS), 1)
        n_blocks = max(
            -(-n_queries // BLOCK_QUERIES),
            min(get_parallelism(spark) // n_bands, n_queries // _MIN_BUCKET),
            1,
        )
        vectors = _assign_range_partitions(vectors, n_bands, "length", "band")
        query_vectors = _assign_range_partitions(
            query_vectors, n_blocks, "needed", "block"
        )

        blocks = query_vectors.groupBy("block").agg(
            F.min("needed").alias("least_needed")
        )
        tiles = blocks.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
        )
        tiles = tiles.join(
            vectors.groupBy("band").agg(F.max("length").alias("longest")), "band"
        )
        tiles = store(tiles.filter("longest >= least_needed").select("block", "band"))

        def search_tile(block: pa.Table, band: pa.Table) -> pa.Table:
            query_idx, vec_id, score = _search_top_k(
                block, band, block["floor"].to_numpy(), k
            )
            query_keys = block.select(["row", "vec_id"]).take(query_idx)
            return pa.table(
                [*query_keys.columns, vec_id, score],
                ["row", "query_id", "vec_id", "score"],
            )

        cogrouped = _group_by_tile(query_vectors, tiles, "block").cogroup(
            _group_by_tile(vectors, tiles, "band")
        )
        tile_results = cogrouped.applyInArrow(
            search_tile, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )
        ranked = top_k(
            tile_results, ["row"], [F.desc("score"), F.col("vec_id")], k, "rank"
        )
        return store(ranked.select("query_id", "rank", "vec_id", "score"), outlive=True)


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantise valid embeddings and add their norms. Components stay doubles, as large ones would overflow a bigint."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    floored = F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double"))
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    quantised_df = valid_df.select(
        F.col("vec_id").cast("bigint"),
        floored.alias("vector"),
        F.monotonically_increasing_id().alias("row"),
    )
    return quantised_df.withColumn(
        "length", F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    )


def _assign_range_partitions(
    df: DataFrame, n_partitions: int, range_col: str, output_col: str
) -> DataFrame:
    return store(
        df.repartitionByRange(n_partitions, range_col, "row").withColumn(
            output_col, F.spark_partition_id() % n_partitions
        )
    )


def _group_by_tile(df: DataFrame, tiles: DataFrame, join_key: str) -> GroupedData:
    """Replicate each row to every tile of its block or band, then group by tile."""
    tile_ids = tiles.selectExpr(join_key, "shiftleft(bigint(block), 32) + band AS tile")
    return (
        df.join(tile_ids, join_key)
        .repartition(get_parallelism(df.sparkSession), "tile")
        .groupBy("tile")
    )


def _with_score_threshold(
    queries: DataFrame, top_norm_vectors: pa.Table, k: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best score, and ``needed``, the minimum norm to reach it."""

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BLOCK_QUERIES):
                block = batch.slice(offset, BLOCK_QUERIES)
                min_scores = np.full(len(block), _LEAST)
                _update_score_threshold(
                    min_scores,
                    *_search_top_k(pa.table(block), top_norm_vectors, min_scores, k)[
                        ::2
                    ],
                    k,
                )
                min_norms = np.divide(
                    min_scores * (1 - _SLACK),
                    block["length"].to_numpy(),
                    out=np.zeros(len(block)),
                    where=min_scores > 0,
                )
                yield block.append_column("floor", pa.array(min_scores)).append_column(
                    "needed", pa.array(min_norms)
                )

    return queries.mapInArrow(
        add_thresholds, f"{queries.schema.toDDL()}, floor bigint, needed double"
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray

    def __getitem__(self, rows) -> "_Vectors":
        return _Vectors(self.ids[rows], self.lengths[rows], self.matrix[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / self.lengths.clip(1)[:, None]


def _unpack_vectors(*tables: pa.Table) -> list[_Vectors]:
    columns = [table["vector"].combine_chunks() for table in tables]
    dims_by_table = [column.value_lengths().to_numpy() for column in columns]
    max_dim = max(dims.max(initial=1) for dims in dims_by_table)
    unpacked = []
    for table, column, dims in zip(tables, columns, dims_by_table):
        matrix = np.zeros((len(table), max_dim))
        matrix[np.arange(max_dim) < dims[:, None]] = column.flatten().to_numpy()
        unpacked.append(
            _Vectors(table["vec_id"].to_numpy(), table["length"].to_numpy(), matrix)
        )
    return unpacked


def _search_top_k(
    query_table: pa.Table, vector_table: pa.Table, min_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the query indices, vector ids and scores of each query's top ``k`` results that reach ``min_scores``."""
    queries, vectors = _unpack_vectors(query_table, vector_table)
    min_scores = min_scores.copy()
    results = np.empty((3, 0), np.int64)
    for bucket in _bucket_by_norm(vectors):
        # Minimum cosine each query needs with the bucket's largest-norm vector. A non-positive bound prunes nothing.
        max_scores = (queries.lengths * bucket.lengths[0]).clip(_SLACK)
        min_cosines = np.where(
            min_scores > 0, min_scores / max_scores * (1 - _SLACK), -np.inf
        )
        active = np.flatnonzero(min_cosines <= 1)
        if not len(active):
            break
        if np.median(min_cosines[active].clip(-1)) >= _COORDINATE_THRESHOLD:
            candidate_mask = _prune_by_coordinates(
                queries[active], bucket, min_cosines[active]
            )
        else:
            candidate_mask = (
                bucket.lengths >= min_cosines[active, None].clip(0) * bucket.lengths[0]
            )
        active = active[candidate_mask.any(1)]
        bucket = bucket[candidate_mask.any(0)]
        scores = _exact_inner_products(queries[active], bucket)
        query_idx, vector_idx = np.nonzero(
            (scores >= min_scores[active, None])
            & (queries.ids[active, None] != bucket.ids)
        )
        results = np.hstack(
            [
                results,
                [
                    active[query_idx],
                    bucket.ids[vector_idx],
                    scores[query_idx, vector_idx],
                ],
            ]
        )
        results = results[:, np.lexsort([results[1], ~results[2], results[0]])]
        results = results[
            :, np.arange(results.shape[1]) - results[0].searchsorted(results[0]) < k
        ]
        _update_score_threshold(min_scores, results[0], results[2], k)
    return np.ascontiguousarray(results)


def _update_score_threshold(
    min_scores: np.ndarray, query_idx: np.ndarray, score: np.ndarray, k: int
) -> None:
    is_kth = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) == k - 1
    min_scores[query_idx[is_kth]] = score[is_kth]


def _bucket_by_norm(vectors: _Vectors) -> Iterator[_Vectors]:
    vectors = vectors[np.argsort(-vectors.lengths)]
    start = 0
    while start < len(vectors.ids):
        n_within_ratio = np.count_nonzero(
            vectors.lengths[start : start + BUCKET_VECTORS]
            >= _BUCKET_RATIO * vectors.lengths[start]
        )
        size = max(n_within_ratio, _MIN_BUCKET)
        yield vectors[start : start + size]
        start += size


def _prune_by_coordinates(
    queries: _Vectors, bucket: _Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the (query, vector) pairs that can still reach ``min_cosines``.

    If two unit vectors are within a given angle of each other, their angles to any axis differ by at most that much.
    """
    query_dirs = queries.directions()
    bucket_dirs = bucket.directions().T
    max_angle = np.arccos(min_cosines.clip(-1)) + _SLACK
    candidate_mask = np.ones((len(query_dirs), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES].T:
        angle = np.arccos(query_dirs[np.arange(len(query_dirs)), axis].clip(-1, 1))
        low, high = (
            np.cos((angle + sign * max_angle).clip(0, np.pi))[:, None]
            for sign in (1, -1)
        )
        candidate_mask &= (bucket_dirs[axis] >= low - _SLACK) & (
            bucket_dirs[axis] <= high + _SLACK
        )
    return candidate_mask


def _exact_inner_products(queries: _Vectors, bucket: _Vectors) -> np.ndarray:
    """Compute exact inner products, clamped to the bigint range.

    Doubles are exact while the product of the norms is below 2^52; larger products fall back to Python integers.
    """
    exceeds_precision = np.outer(queries.lengths, bucket.lengths) >= 2.0**52
    scores = np.where(exceeds_precision, 0, queries.matrix @ bucket.matrix.T).astype(
        np.int64
    )
    for query_idx, vector_idx in zip(*np.nonzero(exceeds_precision)):
        exact_score = sum(
            int(x) * int(y)
            for x, y in zip(queries.matrix[query_idx], bucket.matrix[vector_idx])
        )
        scores[query_idx, vector_idx] = min(max(exact_score, _LEAST), _GREATEST)
    return scores
