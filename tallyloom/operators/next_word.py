"""Next-word prediction with the bigram model: suggestions, phrase completion and held-out accuracy.

Next words are ranked by count, with ties broken alphabetically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ngrams import token_totals, transition_counts, transitions
from tallyloom.operators.ranking import top_k
from tallyloom.workspace import materialise


def top_next_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent next words for every token, with columns w1, rank_no, w2, n and p."""
    counts_df = materialise(transition_counts(lines))
    return _rank_next_words(counts_df, k, "inner").select(
        "w1", "rank_no", "w2", "n", "p"
    )


def complete_phrases(lines: DataFrame, max_words: int = 10) -> DataFrame:
    """Greedily extend every token with the most frequent next word, returning word, phrase, n_words and p.

    A phrase ends at ``max_words``, at a word with no next word, or before a word would repeat. ``p`` is the product
    of its transition probabilities. Walks are built by path doubling: each self-join doubles their length.
    """
    first_steps_df = _rank_next_words(materialise(transition_counts(lines)), 1, "left")
    step = F.struct(F.col("w2").alias("word"), "p")
    steps = F.array_repeat(step, F.isnotnull("w2").cast("int"))
    prefixes_df = materialise(
        first_steps_df.select(F.col("w1").alias("word"), steps.alias("steps"))
    )
    # After the first step a walk only visits words that are some token's top next word, which is a much smaller set.
    suffixes_df = materialise(
        prefixes_df.join(
            prefixes_df.select(F.inline("steps")).select("word").distinct(), "word"
        )
    )
    suffix_length = 1
    while suffix_length < max_words - 2:
        suffixes_df = materialise(_extend_walks(suffixes_df, suffixes_df))
        suffix_length = 2 * suffix_length
    walks_df = _extend_walks(prefixes_df, suffixes_df)

    # Each word has a single top next word, so a walk that revisits a word is in a cycle and never reaches a new one.
    return (
        walks_df.withColumn(
            "words", F.expr(f"slice(concat(array(word), steps.word), 1, {max_words})")
        )
        .withColumn("n_words", F.size(F.array_distinct("words")))
        .selectExpr(
            "word",
            "array_join(slice(words, 1, n_words), ' ') AS phrase",
            "n_words",
            "aggregate(slice(steps, 1, n_words - 1), 1D, (product, step) -> product * step.p) AS p",
        )
    )


def cross_validated_accuracy(
    lines: DataFrame, line_id_col: str = "line_id", n_folds: int = 5
) -> DataFrame:
    """Compute k-fold cross-validated next-word accuracy, with one row per fold that contains a bigram.

    Bigrams are aggregated once with a count column per fold, so all models are trained in one pass without a join.
    """
    fold_ids = range(n_folds)
    counts_df = (
        transitions(
            lines.withColumn("fold", F.pmod(line_id_col, F.lit(n_folds))), ["fold"]
        )
        .filter(F.isnotnull("w2"))
        .groupBy("w1", "w2")
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"count_if(fold = {f}) AS n{f}") for f in fold_ids),
        )
    )
    # The minimum struct is the most frequent next word in the training folds, along with its held-out count.
    per_token_df = counts_df.groupBy("w1").agg(
        *(F.expr(f"sum(n{f}) AS tested{f}") for f in fold_ids),
        *(
            F.expr(
                f"min(struct(n{f} - n AS minus_trained, w2, n{f} AS hits)) AS best{f}"
            )
            for f in fold_ids
        ),
    )
    fold_structs_sql = ", ".join(
        f"struct({f} AS fold, tested{f} AS tested, best{f} AS best)" for f in fold_ids
    )
    return (
        per_token_df.selectExpr(f"inline(array({fold_structs_sql}))")
        .filter("tested > 0")
        .groupBy("fold")
        .agg(
            F.sum("tested").alias("n_bigrams"),
            F.expr("sum(if(best.minus_trained < 0, tested, 0)) AS n_predicted"),
            F.expr("sum(if(best.minus_trained < 0, best.hits, 0)) AS n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_bigrams"))
    )


def _rank_next_words(counts_df: DataFrame, k: int, how: str) -> DataFrame:
    top_k_df = top_k(
        counts_df.filter(F.isnotnull("w2")), ["w1"], [F.desc("n"), F.asc("w2")], k
    )
    return (
        token_totals(counts_df)
        .join(top_k_df, "w1", how)
        .withColumn("p", F.col("n") / F.col("n_w1"))
    )


def _extend_walks(walks_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Append to each walk the suffix that starts at its last word. ``suffixes_df`` must be materialised."""
    keyed_walks_df = walks_df.withColumn(
        "end", F.try_element_at("steps", F.lit(-1))["word"]
    )
    suffixes_df = suffixes_df.select(
        F.col("word").alias("end"), F.col("steps").alias("onward")
    )
    joined_df = join_lookup(keyed_walks_df, suffixes_df, ["end"], "left", stored=True)
    return joined_df.select(
        "word", F.coalesce(F.concat("steps", "onward"), "steps").alias("steps")
    )
