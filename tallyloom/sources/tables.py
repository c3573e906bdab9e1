"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_lines": "line_id bigint, file_name string, line_text string",
    "documents": "doc_id bigint, text string, lang string",
    "interview_survey": (
        "record_id bigint, extract_id bigint, sex string, mracbpi2 string, hispan_i string, age_p string, dibev1 string"
    ),
    "phone_survey": "record_id bigint, extract_id bigint, sex double, llcpwt double, ageg5yr double, imprace double",
    "survey_lines": "file_name string, line_no bigint, file_format string, line_text string",
    "participants": (
        "participant_id bigint, subject_uuid string, age int, phone_system string, "
        "actual_average_screen_time double, perceived_average_screen_time double"
    ),
    "sensor_readings": (
        "reading_id bigint, subject_uuid string, ts timestamp_ntz, battery_level double, "
        "raw_latitude double, raw_longitude double, received_at timestamp_ntz"
    ),
    "books": (
        "book_id bigint, book_title string, blurb string, rating string, reviews string, "
        "number_of_pages string, book_type string, price string"
    ),
    "businesses": "business_id bigint, business_name string, is_candidate boolean",
    "ratings": "user_id bigint, business_id bigint, rating double",
    "new_user_ratings": "new_user_id bigint, business_id bigint, rating double",
    "matrix_lines": "file_name string, line_no bigint, line_text string",
    "rating_changes": (
        "change_id bigint, user_id bigint, business_id bigint, rating double, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def get_stored_schema(
    spark: SparkSession, path: str, schema: str | StructType
) -> StructType:
    """Return the fields of ``schema`` present in the Parquet files at ``path``, or all fields if there are no files.

    Spark would silently read a missing column as nulls. Omitting it instead fails only the queries that reference it.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema
    return StructType(
        [field for field in declared_schema if field.name.lower() in stored_columns]
    )


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(
        get_stored_schema(spark, path, SCHEMAS[table_name])
    ).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_as(spark, get_table_path(data_dir, table_name), table_name)


def read_table_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of ``table_name``."""
    schema = get_stored_schema(spark, source_dir, SCHEMAS[table_name])
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
