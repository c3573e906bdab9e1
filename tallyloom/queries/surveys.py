"""Queries on the interview and phone surveys and their delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import surveys as jobs
from tallyloom.plans import surveys
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import make_unique_path


def survey_harmonise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode sex, race and age in the interview records to match the phone survey's coding."""
    return surveys.harmonise(load(spark, data_dir, "interview_survey")).drop(
        "extract_id"
    )


def survey_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence among the joined pairs, separately by sex, age band and race."""
    return surveys.prevalence(_load_joined_cell_counts(spark, data_dir))


def survey_prevalence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence among the joined pairs for every combination of sex, age band and race."""
    return surveys.compute_prevalence_cube(_load_joined_cell_counts(spark, data_dir))


def survey_weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population diabetes prevalence using the phone survey's sampling weights."""
    return surveys.compute_weighted_prevalence(*_load_surveys(spark, data_dir))


def survey_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined pairs and unmatched records in each demographic cell."""
    return surveys.compute_cell_coverage(*_load_surveys(spark, data_dir))


def survey_outcome_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between diabetes and each of sex, age band and race in the interviews."""
    return surveys.run_outcome_tests(load(spark, data_dir, "interview_survey"))


def survey_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing, non-numeric and unknown codes for each interview field."""
    return jobs.survey_code_audit(
        spark,
        get_table_path(data_dir, "interview_survey"),
        make_unique_path(spark, "code-audit"),
    )


def survey_join_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join interview and phone records within each extract, write the matched pairs to CSV and return them."""
    table_paths = get_table_path(data_dir, "interview_survey"), get_table_path(
        data_dir, "phone_survey"
    )
    return jobs.survey_pairs(
        spark, *table_paths, make_unique_path(spark, "survey-pairs")
    )


def survey_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is accepted, with its line, duplicate and record counts."""
    return jobs.delivery_audit(
        spark,
        get_table_path(data_dir, "survey_lines"),
        make_unique_path(spark, "file-audit"),
    )


def survey_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered interview CSV files into records, flagging malformed lines."""
    return jobs.interview_ingest(
        spark,
        get_table_path(data_dir, "survey_lines"),
        make_unique_path(spark, "interviews"),
    )


def survey_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered phone survey JSON files into records, flagging corrupt lines."""
    return jobs.phone_ingest(
        spark,
        get_table_path(data_dir, "survey_lines"),
        make_unique_path(spark, "phone-records"),
    )


def survey_delivery_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence report from the raw lines of the delivered files."""
    return jobs.delivery_prevalence(
        spark,
        get_table_path(data_dir, "survey_lines"),
        make_unique_path(spark, "deliveries"),
    )


def _load_surveys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "interview_survey"), load(
        spark, data_dir, "phone_survey"
    )


def _load_joined_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    interviews, phone_records = _load_surveys(spark, data_dir)
    return surveys.join_cell_counts(
        surveys.count_interviews_by_cell(interviews),
        surveys.count_phone_records_by_cell(phone_records),
    )
