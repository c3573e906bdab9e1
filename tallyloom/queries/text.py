"""Queries on the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.filesystem import get_size_in_bytes
from tallyloom.operators import next_word, ngrams
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import small_tasks, repartition_small_scan


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw, space-separated word."""
    return ngrams.word_counts(_load_corpus_lines(spark, data_dir))


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each normalised word."""
    return ngrams.unigram_counts(_load_corpus_lines(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each pair of adjacent words."""
    return ngrams.bigram_counts(_load_corpus_lines(spark, data_dir))


def bigram_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional probability of each word given the previous word."""
    return ngrams.bigram_distribution(_load_corpus_lines(spark, data_dir))


def line_token_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into chunks of at most 100 tokens. Bigrams do not cross chunk boundaries."""
    return ngrams.explode_token_chunks(_load_corpus_lines(spark, data_dir), ["line_id"])


def next_word_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most likely next words for each word."""
    return next_word.top_next_words(_load_corpus_lines(spark, data_dir))


def phrase_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a phrase from each word by greedily appending the most likely next word."""
    return next_word.complete_phrases(_load_corpus_lines(spark, data_dir))


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure next-word prediction accuracy on held-out lines using five-fold cross-validation."""
    return next_word.cross_validated_accuracy(_load_corpus_lines(spark, data_dir))


def bigram_model_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bigram model per language from the multi-line documents."""
    documents_df = repartition_small_scan(load(spark, data_dir, "documents"))
    lines_df = ngrams.explode_lines(documents_df, "text", ["lang"])
    # A task's counts are about ten times the size of its input text, so a full file split is too large for one task.
    # Rebalancing by text sends identical lines to the same task, unless Spark splits the partition because of skew.
    with small_tasks(
        spark, get_size_in_bytes(spark, get_table_path(data_dir, "documents"))
    ):
        return ngrams.bigram_distribution(
            lines_df.hint("rebalance", ngrams.TEXT), ["lang"]
        )


def frequent_bigrams_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams with a relative frequency of at least 0.02%, with approximate counts."""
    return ngrams.frequent_bigrams(_load_corpus_lines(spark, data_dir))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts per file and overall, to size a model before building it."""
    return ngrams.vocabulary_sizes(_load_corpus_lines(spark, data_dir), "file_name")


def _load_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "corpus_lines"))
