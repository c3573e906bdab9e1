"""Expressions for parsing individual CSV and JSON lines whose schema can vary by row."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyloom.functions.columns import ColumnOrName

# Match a comma and the following field, which is either fully quoted (with inner quotes doubled) or unquoted.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*)"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field without trimming it. Empty fields become null."""
    unescaped = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)
    return F.when(text != "", text)


def is_json_object(line: ColumnOrName) -> Column:
    """Check whether the line is exactly one JSON object, ignoring surrounding spaces and one trailing comma.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is wrapped in an
    array with its own hash appended: the hash is the second element only if the line is a single complete value.
    """
    body = F.regexp_replace(F.trim(line), r",\z", "")
    line_hash = F.xxhash64(line).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), body, F.lit(',"'), line_hash, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return body.startswith("{") & F.get(items, 1).eqNullSafe(line_hash)


def extract_json_numbers(line: ColumnOrName, keys: Iterable[str]) -> Column:
    """Extract the top-level ``keys`` into a struct of doubles. Non-numeric values become null."""
    return F.from_json(
        line, StructType([StructField(key, DoubleType()) for key in keys]), _STRICT_JSON
    )
