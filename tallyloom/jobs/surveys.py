"""Batch jobs that ingest, validate, join and report on the two health surveys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans import surveys
from tallyloom.sources import deliveries
from tallyloom.sources.readers import read_table
from tallyloom.sources.tables import read_as
from tallyloom.sources.writers import write_csv, write_parquet
from tallyloom.workspace import materialise, materialise_bulk

log = logging.getLogger(__name__)

_PHONE_SCHEMA = ", ".join(f"{key} double" for key in surveys.PHONE_JSON_KEYS.values())


def survey_prevalence(
    spark: SparkSession,
    interview_path: str,
    phone_path: str,
    output_folder: str | None = None,
    interview_format: str = "csv",
    phone_format: str = "json",
    multi_line: bool = False,
    count_type: str = "bigint",
) -> DataFrame:
    """Join interviews to phone records on demographics, and report diabetes prevalence by sex, age and race.

    If an output folder is given, all joined pairs are written there as CSV, replacing any existing output. Set
    multi_line if quoted CSV fields may contain line breaks.
    """
    interviews = read_table(
        spark, interview_path, interview_format, multiLine=multi_line
    )
    interviews = interviews.select(
        *(F.col(name).cast("string").alias(name) for name in surveys.INTERVIEW_FIELDS)
    )
    phones = surveys.normalise_phone_columns(
        read_table(spark, phone_path, phone_format, _PHONE_SCHEMA, multiLine=multi_line)
    )
    if output_folder:
        # The files have no IDs, so add surrogate keys to let identical rows of a skewed join key spread across tasks.
        dfs_by_id_col = {
            "interview_id": surveys.harmonise(interviews),
            "phone_id": phones,
        }
        dfs_with_ids = (
            df.withColumn(id_col, F.monotonically_increasing_id())
            for id_col, df in dfs_by_id_col.items()
        )
        pairs = surveys.join_surveys(*map(materialise_bulk, dfs_with_ids))
        write_csv(
            pairs.select("llcpwt", "sex", "dibev1", "imprace", "ageg5yr"), output_folder
        )
    return _compute_prevalence(interviews, phones, count_type)


def survey_pairs(
    spark: SparkSession, interview_table: str, phone_table: str, output_folder: str
) -> DataFrame:
    """Join interviews to phone records within each extract, and write all pairs as CSV, replacing existing output."""
    interviews = surveys.harmonise(read_as(spark, interview_table, "interview_survey"))
    interviews = materialise_bulk(
        interviews.withColumnRenamed("record_id", "interview_id")
    )
    phones = read_as(spark, phone_table, "phone_survey").withColumnRenamed(
        "record_id", "phone_id"
    )
    pairs = surveys.join_surveys(interviews, phones, within=["extract_id"])
    pairs = pairs.select(
        "interview_id",
        "phone_id",
        "extract_id",
        "llcpwt",
        "sex",
        "dibev1",
        "imprace",
        "ageg5yr",
    )
    write_csv(pairs, output_folder)
    log.info(
        "Joined pairs: %d",
        surveys.count_pairs(interviews, phones, within=["extract_id"]),
    )
    return pairs


def survey_code_audit(
    spark: SparkSession, interview_table: str, output_folder: str
) -> DataFrame:
    """Validate interview fields against the codebook, and write values that fail to offending_values."""
    statuses = surveys.validate_fields(
        read_as(spark, interview_table, "interview_survey")
    )
    write_parquet(
        statuses.filter("status != 'ok'"), f"{output_folder}/offending_values"
    )
    return surveys.count_statuses(statuses)


def delivery_audit(
    spark: SparkSession, lines_table: str, output_folder: str
) -> DataFrame:
    """Audit line counts for each delivered file, and record files with unsupported formats in refused_files."""
    lines = read_as(spark, lines_table, "survey_lines")
    _report_rejected_files(lines, output_folder)
    return deliveries.audit_files(lines)


def interview_ingest(
    spark: SparkSession, lines_table: str, output_folder: str
) -> DataFrame:
    """Parse delivered CSV lines into the records table, and write the raw text of malformed lines to quarantine."""
    lines = read_as(spark, lines_table, "survey_lines")
    return _write_parsed_records(
        deliveries.parse_csv_lines(lines, surveys.INTERVIEW_FIELDS), output_folder
    )


def phone_ingest(
    spark: SparkSession, lines_table: str, output_folder: str
) -> DataFrame:
    """Parse delivered JSON lines into the records table, and write the raw text of malformed lines to quarantine."""
    lines = read_as(spark, lines_table, "survey_lines")
    return _write_parsed_records(
        deliveries.parse_json_lines(lines, surveys.PHONE_JSON_KEYS), output_folder
    )


def delivery_prevalence(
    spark: SparkSession,
    lines_table: str,
    output_folder: str,
    count_type: str = "bigint",
) -> DataFrame:
    """Report diabetes prevalence directly from delivered lines, and record rejected files in refused_files."""
    lines = read_as(spark, lines_table, "survey_lines")
    _report_rejected_files(lines, output_folder)
    interviews = deliveries.parse_csv_lines(lines, surveys.INTERVIEW_FIELDS)
    return _compute_prevalence(
        interviews,
        deliveries.parse_json_lines(lines, surveys.PHONE_JSON_KEYS),
        count_type,
    )


def _compute_prevalence(
    interviews: DataFrame, phones: DataFrame, count_type: str
) -> DataFrame:
    counts = materialise(surveys.count_interviews_by_cell(interviews)), materialise(
        surveys.count_phone_records_by_cell(phones)
    )
    cell_counts = surveys.join_cell_counts(*counts)
    log.info("Joined pairs: %d", cell_counts.agg(F.sum("n_pairs")).first()[0] or 0)
    return surveys.prevalence(cell_counts, count_type)


def _report_rejected_files(lines: DataFrame, output_folder: str) -> None:
    rejected_df = write_parquet(
        deliveries.refused_files(lines), f"{output_folder}/refused_files"
    )
    if count := rejected_df.count():
        log.warning(
            "Refused %d files of unsupported formats; see %s/refused_files",
            count,
            output_folder,
        )


def _write_parsed_records(parsed_df: DataFrame, output_folder: str) -> DataFrame:
    parsed_df = materialise_bulk(
        parsed_df.withColumn(
            "line_text", F.when(~F.col("well_formed"), F.col("line_text"))
        )
    )
    malformed_df = parsed_df.filter("NOT well_formed").select(
        "file_name", "line_no", "line_text"
    )
    write_parquet(malformed_df, f"{output_folder}/quarantine")
    return write_parquet(parsed_df.drop("line_text"), f"{output_folder}/records")
