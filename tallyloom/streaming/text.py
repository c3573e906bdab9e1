"""Word and bigram counts over a stream of lines."""

from pyspark.sql import SparkSession

from tallyloom.operators import ngrams
from tallyloom.sources.versioned import AggregateTable
from tallyloom.streaming.base import StreamJob, foreach_batch_idempotent
from tallyloom.workspace import materialise


class WordCounts(StreamJob):
    """Maintain the count of each raw word and the lowest line_id it appears in."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = "word string, n bigint, first_line_id bigint"
        self.counts = AggregateTable(
            spark, f"{job_dir}/counts", schema, ["word"], "n", {"first_line_id": "min"}
        )

    def writer(self, stream):
        words = ngrams.explode_raw_words(stream, keep=["line_id"]).selectExpr(
            "word", "1 AS n", "line_id AS first_line_id"
        )
        return foreach_batch_idempotent(words, self.counts, self.counts.add)

    def result(self):
        return self.counts.read()


class BigramModel(StreamJob):
    """Maintain a bigram model with columns w1, w2, n, n_w1 and p.

    Bigram and end-of-chunk counts share one table, so they always reflect the same micro-batches. Probabilities are
    computed at read time; otherwise, each new occurrence of a word like "the" would rewrite every bigram it starts.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.counts = AggregateTable(
            spark,
            f"{job_dir}/counts",
            "w1 string, w2 string, n bigint",
            ["w1", "w2"],
            "n",
        )

    def writer(self, stream):
        return foreach_batch_idempotent(
            ngrams.transitions(stream).selectExpr("*", "1 AS n"),
            self.counts,
            self.counts.add,
        )

    def result(self):
        return ngrams.with_bigram_probabilities(materialise(self.counts.read()))
