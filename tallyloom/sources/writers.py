"""Writers for text, CSV and Parquet. All write multiple files in parallel unless a single file is requested."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.filesystem import replacing

# Spark pads part file numbers to five digits, so beyond this limit file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000

# Standard CSV with field values unchanged; by default Spark trims whitespace and escapes quotes with a backslash.
_VERBATIM_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_text(
    df: DataFrame, line_expr: Column, path: str, single_file: bool = False
) -> None:
    """Write ``line_expr`` for each row, in no guaranteed order. Fails if ``path`` exists."""
    lines_df = df.select(line_expr)
    (lines_df.repartition(1) if single_file else lines_df).write.mode(
        "errorifexists"
    ).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV, escaping embedded quotes by doubling them. Overwrites existing output."""
    with replacing(df.sparkSession, path) as target_path:
        df.write.csv(target_path, header=header, **_VERBATIM_CSV)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, overwriting existing output, and return a DataFrame that reads it back."""
    with replacing(df.sparkSession, path) as target_path:
        df.write.partitionBy(*partition_by).parquet(target_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sort_for_write(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort by ``sort_col`` and drop it, so that reading the output files in name order yields sorted rows."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    ):
        return (
            df.repartitionByRange(MAX_ORDERED_FILES, sort_col)
            .sortWithinPartitions(sort_col)
            .drop(sort_col)
        )
    return df.orderBy(sort_col).drop(sort_col)


def write_single_column_csv(names: DataFrame, path: str) -> None:
    """Write one column as headerless CSV, overwriting existing output.

    Unlike Spark's CSV writer, this also quotes a leading U+FEFF, which a reader would mistake for a byte order mark.
    """
    value = F.coalesce(names.columns[0], F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = value.rlike(r'[",\x00-\x1F]|\A(\uFEFF| |\z)| \z')
    with replacing(names.sparkSession, path) as target_path:
        names.select(F.when(needs_quotes, quoted).otherwise(value)).write.text(
            target_path
        )


def write_matrix(df: DataFrame, sort_col: str, values_col: str, path: str) -> None:
    """Write each row's ``values_col`` array as one line of headerless CSV, ordered by ``sort_col`` and without IDs."""
    lines_df = df.select(
        sort_col, F.array_join(F.col(values_col).cast("array<string>"), ",")
    )
    with replacing(df.sparkSession, path) as target_path:
        sort_for_write(lines_df, sort_col).write.text(target_path)
