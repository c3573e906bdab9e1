"""Streaming prevalence report over interview records."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import surveys
from tallyloom.sources.versioned import UpsertTable, AggregateTable
from tallyloom.streaming.base import StreamJob, foreach_batch_idempotent
from tallyloom.workspace import materialise


class PrevalenceReport(StreamJob):
    """Report diabetes prevalence against a static phone survey, storing only two counts per demographic cell."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        phone_survey: DataFrame,
        count_type: str = "bigint",
    ):
        super().__init__(spark, job_dir)
        self.phones = phone_survey
        self.count_type = count_type
        schema = "sex double, ageg5yr double, imprace double, n_interview bigint, n_diabetic bigint"
        self.cells = AggregateTable(
            spark, f"{job_dir}/cells", schema, surveys.CELL_KEYS, "n_interview"
        )
        schema = f"dimension string, code double, n_pairs {count_type}, n_positive {count_type}, prevalence double"
        self.report = UpsertTable(
            spark, f"{job_dir}/report", schema, ["dimension", "code"]
        )

    def writer(self, stream):
        phone_counts = materialise(surveys.count_phone_records_by_cell(self.phones))

        def process_batch(interviews: DataFrame, version: int) -> None:
            self.cells.add(surveys.count_interviews_by_cell(interviews), version)
            joined_counts = surveys.join_cell_counts(self.cells.read(), phone_counts)
            self.report.replace(
                surveys.prevalence(joined_counts, self.count_type), version
            )

        return foreach_batch_idempotent(stream, self.report, process_batch)

    def result(self):
        return self.report.read()
