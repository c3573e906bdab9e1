"""Word and bigram statistics for a table with one line of text per row, in the column ``line_text``.

A bigram is two adjacent tokens within the same chunk of a line. ``chunk_size=None`` disables chunking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import (
    CHUNK_SIZE,
    to_bigrams,
    chunk_tokens,
    split_lines,
    split_words,
    tokenise,
    pair_with_next_token,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import default_settings, materialise, materialise_bulk

TEXT = "line_text"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch overcounts by at most 3.5 times the input row count, divided by the number of tracked items.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256

# Most bigrams in a diverse corpus are rare, so the counts are about as large as the input and the shuffle is larger.
_COUNTING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def explode_lines(
    documents: DataFrame, text: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each document into one row per line."""
    return documents.select(*keep, F.explode(split_lines(text)).alias(TEXT))


def explode_raw_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each line into one row per raw ``word``, including empty strings."""
    return lines.select(*keep, F.explode(split_words(TEXT)).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each raw word and its count, ``n``."""
    return explode_raw_words(lines).groupBy("word").agg(F.count("*").alias("n"))


def unigram_counts(lines: DataFrame) -> DataFrame:
    """Return each token (``word``) and its count, ``n``."""
    return (
        lines.select(F.explode(tokenise(TEXT)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def explode_token_chunks(
    lines: DataFrame, keep: Sequence[str] = (), chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Explode each line into one row per chunk, with columns chunk_no (zero-based), tokens and n_bigrams."""
    chunks = chunk_tokens(
        "_tokens", chunk_size or F.greatest(F.size("_tokens"), F.lit(1))
    )
    return (
        lines.select(*keep, tokenise(TEXT).alias("_tokens"))
        .select(*keep, F.posexplode(chunks).alias("chunk_no", "tokens"))
        .withColumn("n_bigrams", F.size("tokens") - 1)
    )


def transitions(
    lines: DataFrame, keep: Sequence[str] = (), chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Return one row per token ``w1`` with the next token ``w2``, which is null at the end of a chunk.

    Counting these rows gives the bigram counts and the token counts from a single pass over the text.
    """
    is_chunk_end = (
        F.col("_at") % chunk_size == chunk_size - 1 if chunk_size else F.lit(False)
    )
    return (
        lines.select(*keep, tokenise(TEXT).alias("_tokens"))
        .select(
            *keep, F.posexplode(pair_with_next_token("_tokens")).alias("_at", "_pair")
        )
        .select(*keep, "_pair.w1", F.when(~is_chunk_end, F.col("_pair.w2")).alias("w2"))
    )


def transition_counts(
    lines: DataFrame, keys: Sequence[str] = (), chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Return each distinct row of ``transitions`` and its count, ``n``."""
    # Tokens contain no spaces, and one string key is smaller than two in both the aggregation hash map and the shuffle.
    pair_key = F.concat("w1", F.lit(" "), F.coalesce("w2", F.lit(""))).alias("_pair")
    counts = (
        transitions(lines, keys, chunk_size)
        .groupBy(*keys, pair_key)
        .agg(F.count("*").alias("n"))
    )
    w1 = F.substring_index("_pair", " ", 1)
    w2 = F.substring_index("_pair", " ", -1)
    return counts.select(
        *keys, w1.alias("w1"), F.nullif(w2, F.lit("")).alias("w2"), "n"
    )


def bigram_counts(
    lines: DataFrame, keys: Sequence[str] = (), chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Return each bigram (w1, w2) and its count, ``n``."""
    bigrams_df = explode_token_chunks(lines, keys, chunk_size).select(
        *keys, F.inline(to_bigrams("tokens"))
    )
    return bigrams_df.groupBy(*keys, "w1", "w2").agg(F.count("*").alias("n"))


def token_totals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``transition_counts`` to a total ``n_w1`` per token, including occurrences that end a chunk."""
    return counts.groupBy(*keys, "w1").agg(F.sum("n").alias("n_w1"))


def with_bigram_probabilities(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each bigram in materialised ``transition_counts`` with n, n_w1 and ``p``, the probability P(w2 | w1).

    No smoothing is applied, and a token's probabilities sum to less than 1 if it ever ends a chunk.
    """
    bigrams_df = join_lookup(
        counts.filter(F.isnotnull("w2")), token_totals(counts, keys), [*keys, "w1"]
    )
    return bigrams_df.withColumn("p", F.col("n") / F.col("n_w1"))


def bigram_distribution(
    lines: DataFrame, keys: Sequence[str] = (), chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Build a bigram model for each group of ``keys``, with columns w1, w2, n and p."""
    with default_settings(lines.sparkSession, _COUNTING_SETTINGS):
        counts = materialise_bulk(transition_counts(lines, keys, chunk_size))
    return with_bigram_probabilities(counts, keys).drop("n_w1")


def frequent_bigrams(
    lines: DataFrame, share: float = 0.0002, chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``share``, shuffling only fixed-size sketches.

    ``n_estimate`` never undercounts, and overcounts by at most ``share / 2`` of ``n_total``. There are therefore no
    false negatives, and no bigram with a frequency below ``share / 2`` is reported.
    """
    max_items_tracked = int(_SKETCH_ERROR_FACTOR / (share / 2)) + 1
    bigrams_df = (
        transitions(lines, chunk_size=chunk_size)
        .select(_bigram_text().alias("bigram"))
        .dropna()
    )
    # Merge sketches in two stages, so that no single task receives one from every task of a large scan.
    sketches_df = bigrams_df.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("_group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(bigram, {max_items_tracked}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Grouping by a constant returns no rows, rather than an empty sketch, when the text has no bigrams.
    merged_df = sketches_df.groupBy(F.col("n") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    words = F.split("item", " ")
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "n_total"
        )
        .filter(F.col("count") >= F.col("n_total") * share * (1 - 1e-12))
        .select(
            words[0].alias("w1"),
            words[1].alias("w2"),
            F.col("count").alias("n_estimate"),
            "n_total",
        )
    )


def vocabulary_sizes(
    lines: DataFrame, group_col: str, chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Return n_tokens and approximate distinct_words and distinct_bigrams per ``group_col``, plus a grand total row.

    The total row has a null ``group_col``. It merges the per-group sketches, so the text is scanned only once.
    """
    sketch_inputs = {"distinct_words": F.col("w1"), "distinct_bigrams": _bigram_text()}
    per_group_df = materialise(
        transitions(lines, [group_col], chunk_size)
        .unionByName(lines.select(group_col), allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            F.count("w1").alias("n_tokens"),
            *(
                F.hll_sketch_agg(column, _DISTINCT_SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    total_df = per_group_df.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        *(F.hll_union_agg(name, True).alias(name) for name in sketch_inputs),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    return per_group_df.unionByName(total_df, allowMissingColumns=True).withColumns(
        estimates
    )


def _bigram_text() -> Column:
    return F.concat("w1", F.lit(" "), "w2")
