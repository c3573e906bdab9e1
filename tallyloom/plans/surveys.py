"""Diabetes prevalence from an interview survey joined to a phone survey by sex, age band and race.

The join key has only a few hundred distinct values (demographic cells), so the join output grows quadratically.
Reports therefore count each side per cell and multiply the counts; only exports run the row-level join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.functions.coding import band, recode
from tallyloom.functions.numbers import finite_or_null, parse_decimal, parse_integer
from tallyloom.operators.joins import skew_join
from tallyloom.operators.significance import chi_square

CELL_KEYS = ["sex", "ageg5yr", "imprace"]
INTERVIEW_FIELDS = ["sex", "mracbpi2", "hispan_i", "age_p", "dibev1"]

# Maps phone survey column names to their JSON keys in the source files.
PHONE_JSON_KEYS = {
    "sex": "SEX",
    "llcpwt": "_LLCPWT",
    "ageg5yr": "_AGEG5YR",
    "imprace": "_IMPRACE",
}

# Interview survey codebook: the allowed values of each field.
CODE_BOOK = {
    "sex": [1, 2],
    "mracbpi2": [1, 2, 3, 6, 7, 12, 16, 17],
    "hispan_i": range(0, 13),
    "age_p": range(18, 100),
    "dibev1": [1, 2, 3, 7, 9],
}
NOT_HISPANIC = 12
HAS_DIABETES = 1

# Phone survey codebook: the interview race codes in each non-Hispanic race group, and the age bands, numbered from 1.
RACE_GROUPS = {1.0: [1], 2.0: [2], 3.0: [6, 7, 12], 4.0: [3]}
HISPANIC_GROUP = 5.0
OTHER_GROUP = 6.0
AGE_BANDS = [(18, 24), *((age, age + 4) for age in range(25, 80, 5)), (80, 99)]
UNKNOWN_AGE_BAND = 14.0


def harmonise(interviews: DataFrame) -> DataFrame:
    """Recode raw interview strings to the phone survey's numeric sex, imprace and ageg5yr. No record is dropped."""
    race = F.col("mracbpi2")
    hispanic_origin = F.col("hispan_i")
    race_rules = [
        ((hispanic_origin == NOT_HISPANIC) & race.isin(codes), group)
        for group, codes in RACE_GROUPS.items()
    ]
    race_rules.append(
        (
            (hispanic_origin != NOT_HISPANIC) & race.isin(CODE_BOOK["mracbpi2"]),
            HISPANIC_GROUP,
        )
    )
    return (
        interviews.withColumns(
            {
                field: _parse_numeric_field(field)
                for field in ("sex", "mracbpi2", "hispan_i", "age_p")
            }
        )
        .withColumn("imprace", recode(race_rules, OTHER_GROUP))
        .withColumn("ageg5yr", band("age_p", AGE_BANDS, UNKNOWN_AGE_BAND))
        .drop("mracbpi2", "hispan_i", "age_p")
    )


def normalise_phone_columns(
    records: DataFrame, json_keys: Mapping[str, str] = PHONE_JSON_KEYS
) -> DataFrame:
    """Rename raw phone survey fields to this module's column names and cast them to double."""
    return records.select(
        *(
            F.col(key).try_cast("double").alias(column)
            for column, key in json_keys.items()
        )
    )


def count_interviews_by_cell(interviews: DataFrame) -> DataFrame:
    """Count all records (n_interview) and those reporting diabetes (n_diabetic) per cell, including null keys.

    Identical answers are pre-aggregated, so their strings are parsed once rather than once per record.
    """
    answer_counts = harmonise(interviews.groupBy(*INTERVIEW_FIELDS).count())
    diabetic_count = F.when(
        _parse_numeric_field("dibev1") == HAS_DIABETES, F.col("count")
    ).otherwise(0)
    return answer_counts.groupBy(*CELL_KEYS).agg(
        F.sum("count").alias("n_interview"), F.sum(diabetic_count).alias("n_diabetic")
    )


def count_phone_records_by_cell(phone_records: DataFrame) -> DataFrame:
    """Count records (n_phone) per cell, including null keys. Non-finite codes are treated as null."""
    return phone_records.groupBy(
        *(finite_or_null(name).alias(name) for name in CELL_KEYS)
    ).agg(F.count("*").alias("n_phone"))


def join_cell_counts(interview_counts: DataFrame, phone_counts: DataFrame) -> DataFrame:
    """Compute the join cardinality (n_pairs) and the pairs with diabetes (n_positive) per cell in both surveys."""
    n_phone = F.col("n_phone").cast("decimal(19, 0)")
    return interview_counts.join(phone_counts, CELL_KEYS).select(
        *CELL_KEYS,
        (n_phone * F.col("n_interview")).alias("n_pairs"),
        (n_phone * F.col("n_diabetic")).alias("n_positive"),
    )


def prevalence(pair_counts: DataFrame, count_type: str = "bigint") -> DataFrame:
    """Compute the unweighted percentage of pairs with diabetes by dimension and code, from ``join_cell_counts``.

    With billions of records on each side the counts overflow a bigint, which raises an error; in that case
    set ``count_type`` to 'decimal(38, 0)'.
    """
    return _aggregate_prevalence(
        _unpivot_dimensions(pair_counts).groupBy("dimension", "code"), count_type
    )


def compute_prevalence_cube(
    pair_counts: DataFrame, count_type: str = "bigint"
) -> DataFrame:
    """Compute ``prevalence`` for every combination of dimensions; a null marks a rollup over all codes."""
    return _aggregate_prevalence(pair_counts.cube(*CELL_KEYS), count_type)


def compute_weighted_prevalence(
    interviews: DataFrame, phone_records: DataFrame
) -> DataFrame:
    """Estimate prevalence by dimension and code, weighting each cell's interview rate by its phone survey weights."""
    weights = (
        phone_records.filter(finite_or_null("llcpwt") > 0)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("n_phone"), F.sum("llcpwt").alias("population"))
    )
    diabetic_population = F.col("population") * (
        F.col("n_diabetic") / F.col("n_interview")
    )
    return (
        _unpivot_dimensions(
            count_interviews_by_cell(interviews).join(weights, CELL_KEYS)
        )
        .groupBy("dimension", "code")
        .agg(
            F.sum("n_phone").alias("n_phone"),
            F.sum("population").alias("population"),
            (100 * F.sum(diabetic_population) / F.sum("population")).alias(
                "prevalence"
            ),
        )
    )


def compute_cell_coverage(
    interviews: DataFrame, phone_records: DataFrame, count_type: str = "bigint"
) -> DataFrame:
    """Return n_interview, n_phone and n_pairs for each cell in either survey. n_pairs is 0 if a join key is null."""
    cell_counts = count_interviews_by_cell(interviews).unionByName(
        count_phone_records_by_cell(phone_records), allowMissingColumns=True
    )
    aggregates = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_interview", "n_phone")
    )
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in CELL_KEYS)
    n_pairs = F.expr(
        f"if({keys_not_null}, CAST(n_interview AS decimal(19, 0)) * n_phone, 0)"
    )
    return (
        cell_counts.groupBy(*CELL_KEYS)
        .agg(*aggregates)
        .withColumn("n_pairs", _cast_count(n_pairs, count_type))
    )


def join_surveys(
    interviews: DataFrame, phone_records: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Inner join harmonised interviews to phone records on the cell keys and any extra join keys in ``within``.

    Skewed keys are split across tasks. Null keys never match.
    """
    join_keys = [*within, *CELL_KEYS]
    return skew_join(
        phone_records.dropna(subset=join_keys),
        interviews.dropna(subset=join_keys),
        join_keys,
    )


def count_pairs(
    interviews: DataFrame, phone_records: DataFrame, within: Sequence[str] = ()
) -> int:
    """Return the row count of ``join_surveys`` without running the row-level join."""
    join_keys = [*within, *CELL_KEYS]
    interview_counts, phone_counts = (
        df.groupBy(*join_keys).agg(F.count("*").alias(name))
        for df, name in ((interviews, "m"), (phone_records, "n"))
    )
    return int(
        interview_counts.join(phone_counts, join_keys)
        .selectExpr("sum(CAST(m AS decimal(19, 0)) * n)")
        .first()[0]
        or 0
    )


def run_outcome_tests(interviews: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between diabetes and each dimension."""
    outcomes = "stack(2, true, n_diabetic, false, n_interview - n_diabetic) AS (diabetic, count)"
    cells = (
        count_interviews_by_cell(interviews)
        .selectExpr(*CELL_KEYS, outcomes)
        .filter("count > 0")
    )
    return chi_square(
        _unpivot_dimensions(cells).dropna(subset="code"),
        "code",
        "diabetic",
        ["dimension"],
        weight="count",
    )


def validate_fields(interviews: DataFrame) -> DataFrame:
    """Validate the interview fields against the codebook.

    Returns one row per record and field, with its raw_value and status ('ok', 'missing', 'not_numeric' or
    'unknown_code').
    """
    stack_args = []
    for field, codes in CODE_BOOK.items():
        parsed_value = F.col(f"_{field}")
        is_valid_code = (
            parsed_value.between(codes[0], codes[-1])
            if isinstance(codes, range)
            else parsed_value.isin(codes)
        )
        status = (
            F.when(is_valid_code, "ok")
            .when(parsed_value.isNotNull(), "unknown_code")
            .when(F.trim(field) != "", "not_numeric")
            .otherwise("missing")
        )
        stack_args += [F.lit(field), F.col(field), status]
    parsed_columns = {f"_{field}": _parse_numeric_field(field) for field in CODE_BOOK}
    per_field = F.stack(F.lit(len(CODE_BOOK)), *stack_args).alias(
        "field_name", "raw_value", "status"
    )
    return interviews.withColumns(parsed_columns).select("record_id", per_field)


def count_statuses(statuses: DataFrame) -> DataFrame:
    """Return the record count and lowest record id per field and status, from the output of ``validate_fields``."""
    return statuses.groupBy("field_name", "status").agg(
        F.count("*").alias("n"), F.min("record_id").alias("first_record_id")
    )


def _parse_numeric_field(field: str) -> Column:
    return parse_decimal(field) if field == "sex" else parse_integer(field)


def _unpivot_dimensions(cells: DataFrame) -> DataFrame:
    return cells.unpivot(
        [name for name in cells.columns if name not in CELL_KEYS],
        CELL_KEYS,
        "dimension",
        "code",
    )


def _aggregate_prevalence(grouped: GroupedData, count_type: str) -> DataFrame:
    n_pairs = F.sum("n_pairs")
    n_positive = F.sum("n_positive")
    return grouped.agg(
        _cast_count(n_pairs, count_type).alias("n_pairs"),
        _cast_count(n_positive, count_type).alias("n_positive"),
        (100 * n_positive.cast("double") / n_pairs.cast("double")).alias("prevalence"),
    )


def _cast_count(count: Column, count_type: str) -> Column:
    """Cast a count to ``count_type``, raising on overflow. A plain cast would wrap around when ANSI mode is off."""
    converted = count.try_cast(count_type)
    return F.when(converted.isNotNull(), converted).otherwise(
        F.raise_error(f"The number of pairs does not fit a {count_type}.")
    )
