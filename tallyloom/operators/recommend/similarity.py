"""Exact cosine similarity between all items, and between one user and all others. Ratings are not mean-centred."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import (
    TOLERANCE,
    to_millionths,
    ratio_or_zero,
    snap_to_zero,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import top_k
from tallyloom.operators.recommend import packed
from tallyloom.operators.recommend.candidates import (
    IS_CANDIDATE,
    CandidateItems,
    Candidates,
    split_ratings,
)
from tallyloom.operators.recommend.cells import (
    ITEM,
    RATING,
    USER,
    matmul,
    drop_zero_ratings,
    transpose,
    l2_normalise,
)
from tallyloom.workspace import materialise


def compute_item_dot_products(
    cells: DataFrame, candidates: CandidateItems | None = None
) -> DataFrame:
    """Compute the entries of R^T R for co-rated item pairs: item_a, item_b, n_shared and dot_product.

    Returns all pairs with item_a <= item_b or, if ``candidates`` is given, the (candidate, profile item) pairs.
    """
    cells = drop_zero_ratings(cells)
    candidates = (
        None if candidates is None else Candidates.of(cells.sparkSession, candidates)
    )
    index = (
        packed.build_item_index(cells)
        if candidates is None or candidates.ids is not None
        else None
    )
    if index is None:
        right_df, left_df = (
            (cells, cells) if candidates is None else split_ratings(cells, candidates)
        )
        product_df = matmul(transpose(left_df), right_df, count_terms=True)
        pairs_df = (
            product_df.filter("row <= column") if candidates is None else product_df
        )
        return pairs_df.selectExpr(
            "row AS item_a",
            "column AS item_b",
            "terms AS n_shared",
            "value AS dot_product",
        )

    left_selector = (
        slice(None) if candidates is None else np.isin(index, candidates.ids)
    )
    left_ids = index[left_selector]
    all_pairs = candidates is None

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dot_products, shared_counts = np.zeros((2, len(left_ids), len(index)))
        for block in packed.iter_blocks(batches, len(index)):
            ratings = block.dense(index)
            is_rated = (ratings != 0).astype(np.float32)
            dot_products += ratings[:, left_selector].T @ ratings
            shared_counts += is_rated[:, left_selector].T @ is_rated
        i, j = np.nonzero(
            np.triu(shared_counts) if all_pairs else shared_counts * ~left_selector
        )
        n_shared = shared_counts[i, j].astype(np.int64)
        yield pa.record_batch(
            {
                "item_a": left_ids[i],
                "item_b": index[j],
                "n": n_shared,
                "dot": dot_products[i, j],
            }
        )

    partials_df = packed.pack_rows(cells).mapInArrow(
        compute_partial_products, "item_a bigint, item_b bigint, n bigint, dot double"
    )
    return partials_df.groupBy("item_a", "item_b").agg(
        F.sum("n").alias("n_shared"), F.sum("dot").alias("dot_product")
    )


def compute_item_similarity(cells: DataFrame) -> DataFrame:
    """Return ``compute_item_dot_products`` plus the ``cosine`` between the two items' full rating vectors."""
    pairs_df = products_df = materialise(compute_item_dot_products(cells))
    norms_df = materialise(
        products_df.filter("item_a = item_b").select("item_a", F.sqrt("dot_product"))
    )
    for item_col in ("item_a", "item_b"):
        pairs_df = join_lookup(
            pairs_df,
            norms_df.toDF(item_col, f"{item_col}_length"),
            [item_col],
            stored=True,
        )
    cosine = ratio_or_zero(
        "dot_product", F.col("item_a_length") * F.col("item_b_length")
    )
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    return pairs_df.select(
        *products_df.columns,
        F.when(F.expr("item_a = item_b"), 1.0).otherwise(clamped).alias("cosine"),
    )


def find_similar_items(cells: DataFrame, k: int = 5) -> DataFrame:
    """Return each item's top ``k`` other items by positive cosine: item_id, similar_id, cosine and rank_no."""
    # Dot products of L2-normalised vectors are already cosines, so the pairs can be ranked without materialising them.
    pairs_df = compute_item_dot_products(l2_normalise(cells, ITEM)).withColumn(
        "cosine", F.least("dot_product", F.lit(1.0))
    )
    pairs_df = pairs_df.filter(
        (F.col("item_a") != F.col("item_b")) & (F.col("cosine") > TOLERANCE)
    )
    symmetric_df = pairs_df.selectExpr(
        f"stack(2, item_a, item_b, item_b, item_a) AS ({ITEM}, similar_id)", "cosine"
    )
    return top_k(
        symmetric_df, [ITEM], [to_millionths("cosine").desc(), F.desc("similar_id")], k
    )


def compute_user_similarity(
    cells: DataFrame, target_user: int | None, candidates: CandidateItems
) -> DataFrame:
    """Compare ``target_user`` with every other user over profile items: ``cosine`` and co-rated count ``n_shared``."""
    candidates = Candidates.of(cells.sparkSession, candidates)
    target_profile_df, _ = split_ratings(
        cells.filter(F.col(USER) == target_user), candidates
    )
    weights_df = l2_normalise(target_profile_df, USER).select(
        ITEM, F.col(RATING).alias("weight")
    )
    rating = F.when(~F.col(IS_CANDIDATE) & (F.col(RATING) != 0), F.col(RATING))
    cosine = ratio_or_zero(
        F.sum(rating * F.col("weight")), F.sqrt(F.sum(rating * rating))
    )
    return (
        join_lookup(
            candidates.mark(cells.filter(F.col(USER) != target_user)),
            weights_df,
            [ITEM],
            "left",
        )
        .groupBy(USER)
        .agg(
            snap_to_zero(cosine).alias("cosine"),
            F.count(rating * F.col("weight")).alias("n_shared"),
        )
    )
