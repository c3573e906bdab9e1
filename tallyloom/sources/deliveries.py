"""Audit and parse delivered files stored as raw lines: file_name, line_no, file_format and line_text.

Lines delivered more than once are deduplicated. Malformed lines are flagged, never dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.records import (
    split_csv_fields,
    is_json_object,
    extract_json_numbers,
    unquote,
)
from tallyloom.operators.joins import join_lookup


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return an accepted flag and line, duplicate and record counts for each file and lowercased format."""
    file_format = F.col("file_format")
    is_supported = _is_supported_format()
    is_header = (file_format == "csv") & (F.col("line_no") == 1)
    return (
        lines_df.groupBy(
            "file_name", F.lower(file_format).alias("file_format"), "line_no"
        )
        .agg(
            F.count("*").alias("copies"), F.bool_or(_has_content()).alias("has_content")
        )
        .groupBy("file_name", "file_format", is_supported.alias("accepted"))
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            F.count_if(is_supported & F.col("has_content") & ~is_header).alias(
                "n_records"
            ),
        )
    )


def refused_files(lines_df: DataFrame) -> DataFrame:
    """Return the name and lowercased format of each file that is neither CSV nor JSON."""
    return (
        lines_df.filter(~_is_supported_format())
        .select("file_name", F.lower("file_format").alias("file_format"))
        .distinct()
    )


def parse_csv_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse CSV lines into string columns, resolving the lowercase ``fields`` against each file's header.

    A record is ``well_formed`` if its file has a header with the same number of fields.
    """
    lines_df = _filter_by_format(lines_df, "csv")
    header_names = F.transform(
        split_csv_fields("line_text"), lambda name: F.lower(unquote(name))
    )
    headers_df = (
        lines_df.filter(F.col("line_no") == 1)
        .distinct()
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            F.size("names").alias("_width"),
            *(
                (F.array_position("names", field) - 1).cast("int").alias(f"_at_{field}")
                for field in fields
            ),
        )
    )
    records_df = lines_df.filter((F.col("line_no") > 1) & _has_content()).distinct()
    return (
        join_lookup(records_df, headers_df, ["file_name"], "left")
        .withColumn("_fields", split_csv_fields("line_text"))
        .select(
            "file_name",
            "line_no",
            *(
                unquote(F.get("_fields", f"_at_{field}")).alias(field)
                for field in fields
            ),
            F.size("_fields").eqNullSafe(F.col("_width")).alias("well_formed"),
            "line_text",
        )
    )


def parse_json_lines(
    lines_df: DataFrame, column_to_key: Mapping[str, str]
) -> DataFrame:
    """Parse JSON lines into numeric columns, using ``column_to_key`` to map output columns to JSON keys.

    A record is ``well_formed`` if its line is a single complete JSON object; otherwise its numeric columns are null.
    """
    return (
        _filter_by_format(lines_df, "json")
        .filter(_has_content())
        .distinct()
        .withColumn("well_formed", is_json_object("line_text"))
        .withColumn(
            "_numbers",
            extract_json_numbers(
                F.when(F.col("well_formed"), F.col("line_text")), column_to_key.values()
            ),
        )
        .select(
            "file_name",
            "line_no",
            *(
                F.col("_numbers")[key].alias(column)
                for column, key in column_to_key.items()
            ),
            "well_formed",
            "line_text",
        )
    )


def _is_supported_format() -> Column:
    return F.coalesce(F.lower("file_format").isin("csv", "json"), F.lit(False))


def _filter_by_format(lines_df: DataFrame, file_format: str) -> DataFrame:
    return lines_df.filter(F.lower("file_format") == file_format).select(
        "file_name", "line_no", "line_text"
    )


def _has_content() -> Column:
    return F.trim("line_text") != ""
