"""Batch jobs for a corpus of text files."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.filesystem import require_paths_absent
from tallyloom.functions.text import quoted, format_tuple
from tallyloom.operators import ngrams
from tallyloom.sources.readers import read_lines
from tallyloom.sources.writers import write_text
from tallyloom.workspace import materialise, repartition_small_scan


def word_count(
    spark: SparkSession, input_path: str, output_folder: str, single_file: bool = False
) -> DataFrame:
    """Count raw words in text files, and write the counts to word_counts as ('word', n) lines.

    Fails before writing anything if that directory already exists.
    """
    path = f"{output_folder}/word_counts"
    require_paths_absent(spark, path)
    counts = materialise(
        ngrams.word_counts(repartition_small_scan(read_lines(spark, input_path)))
    )
    write_text(counts, format_tuple(quoted("word"), "n"), path, single_file)
    return counts


def bigram_model(
    spark: SparkSession, input_path: str, output_folder: str, single_file: bool = False
) -> DataFrame:
    """Build a bigram language model from text files, and write it to bigram_counts and conditional_distribution.

    Lines are formatted as (('w1', 'w2'), n) and (('w1', 'w2'), p) respectively. Fails before writing anything if
    either directory already exists.
    """
    paths = {
        "n": f"{output_folder}/bigram_counts",
        "p": f"{output_folder}/conditional_distribution",
    }
    require_paths_absent(spark, *paths.values())
    model = ngrams.bigram_distribution(
        repartition_small_scan(read_lines(spark, input_path))
    )
    for value_col, path in paths.items():
        write_text(
            model,
            format_tuple(format_tuple(quoted("w1"), quoted("w2")), value_col),
            path,
            single_file,
        )
    return model
