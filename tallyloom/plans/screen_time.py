"""Measured and self-reported screen time of study participants, where -1 marks a missing answer."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import (
    finite_or_null,
    is_sentinel,
    valid_or_null,
    linear_interpolate,
)
from tallyloom.functions.statistics import skew_direction
from tallyloom.operators import impute, profile, significance
from tallyloom.operators.joins import with_global_aggregate
from tallyloom.operators.quantiles import QUARTILES, exact_quantiles
from tallyloom.workspace import materialise

ID = "participant_id"
ACTUAL = "actual_average_screen_time"
PERCEIVED = "perceived_average_screen_time"
MEASURES = {"actual": ACTUAL, "perceived": PERCEIVED}
FILL_METHODS = ("median", "mean", "random")


@dataclass(frozen=True)
class Benchmark:
    """The reference normal distribution for daily screen time, and the sample size to draw from it."""

    mean: float = 3.85
    std: float = 1.25
    draws: int = 400


def get_valid_times(
    participants: DataFrame, id_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``screen_time`` (null if invalid) and a ``was_sentinel`` flag per participant and ``measure``."""
    times = _unpivot_measures(participants, id_columns)
    return times.withColumns(
        {
            "was_sentinel": is_sentinel("screen_time"),
            "screen_time": valid_or_null("screen_time"),
        }
    )


def find_missing_times(participants: DataFrame) -> DataFrame:
    """Return each participant and measure that has no valid value, with the reason."""
    return impute.find_missing(
        _unpivot_measures(participants, (ID,)), "screen_time"
    ).drop("screen_time")


def summarise_times(participants: DataFrame) -> DataFrame:
    """Compute n_sentinel and the moments of the valid values per measure in one pass, and materialise the result."""
    # Null rows do not affect the aggregates, and guarantee a row per measure even if the input is empty.
    null_row = participants.sparkSession.range(1).select(
        *(F.lit(None).cast("double") for _ in MEASURES)
    )
    grouped = get_valid_times(
        participants.select(*MEASURES.values()).union(null_row)
    ).groupBy("measure")
    return materialise(
        grouped.agg(
            F.count_if("was_sentinel").alias("n_sentinel"),
            *profile.moment_aggregates("screen_time"),
        )
    )


def report(participants: DataFrame, summary: DataFrame) -> DataFrame:
    """Report sentinel counts, summary statistics, quartiles, outlier counts and skewness per measure.

    ``summary`` is the output of ``summarise_times``.
    """
    times = get_valid_times(participants)
    n_values = sum(row.n for row in summary.collect())
    # Safe to broadcast: one row for each of the two measures.
    fences = F.broadcast(
        profile.fences_from_quartiles(
            exact_quantiles(times, "screen_time", QUARTILES, ["measure"], n_values)
        )
    )
    side = profile.outlier_side(
        F.col("screen_time"), F.col("low_fence"), F.col("high_fence")
    )
    outlier_counts = (
        times.join(fences, "measure")
        .groupBy("measure", *QUARTILES)
        .agg(F.count(side).alias("n_outliers"))
    )
    return (
        summary.withColumnRenamed("n", "n_valid")
        .join(F.broadcast(outlier_counts), "measure", "left")
        .fillna(0, ["n_outliers"])
        .select(
            *(
                "measure",
                "n_sentinel",
                "n_valid",
                "mean",
                "median",
                "minimum",
                "maximum",
                "std",
                "q1",
                "q3",
            ),
            *("n_outliers", "skewness", skew_direction("skewness").alias("direction")),
        )
    )


def histograms(participants: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Compute a histogram of each measure's valid values. Pass the output of ``summarise_times`` to avoid a scan."""
    return profile.histogram(
        get_valid_times(participants), "screen_time", ["measure"], described=summary
    )


def find_outliers(participants: DataFrame) -> DataFrame:
    """Return the screen times outside their measure's IQR fences."""
    outliers = profile.iqr_outliers(
        get_valid_times(participants, (ID,)), "screen_time", ["measure"]
    )
    return outliers.select(ID, "measure", "screen_time", "low_fence", "high_fence")


def find_intense_users(participants: DataFrame) -> DataFrame:
    """Return the participants whose measured time is at least one sample standard deviation above the mean."""
    times = impute.drop_sentinel(participants, ACTUAL).select(
        ID, "subject_uuid", finite_or_null(ACTUAL).alias("screen_time")
    )
    return profile.sigma_outliers(times, "screen_time")


def run_missingness_test(participants: DataFrame) -> DataFrame:
    """Test whether a missing self-report is independent of intense use. Returns a row per contingency table cell."""
    times = participants.select(
        valid_or_null(ACTUAL).alias("hours"),
        is_sentinel(PERCEIVED).alias("perceived_missing"),
    )
    flagged = (
        profile.with_sigma_threshold(times, "hours")
        .withColumn("intense", F.col("hours") >= F.col("threshold"))
        .dropna(subset="intense")
    )
    cells = significance.build_contingency_table(
        flagged, "perceived_missing", "intense", ["threshold"]
    )
    return cells.select(
        "perceived_missing",
        "intense",
        "observed",
        "expected",
        "threshold",
        "chi2",
        "dof",
        "p",
    )


def run_phone_system_t_tests(participants: DataFrame) -> DataFrame:
    """Run pairwise t-tests of mean screen time between phone systems, for each measure."""
    times = get_valid_times(participants, ("phone_system",))
    tests = significance.t_test(times, "screen_time", "phone_system", ["measure"])
    return tests.withColumnsRenamed({"sample_a": "system_a", "sample_b": "system_b"})


def with_imputations(participants: DataFrame, random_fraction: float) -> DataFrame:
    """Add ``was_filled`` and, per method, the fill value ``fill_<method>`` and the imputed ``filled_<method>``.

    ``random_fraction`` interpolates the single random fill value between the minimum (0) and maximum (1) valid time.
    """
    times = participants.select(valid_or_null(ACTUAL).alias("time"))
    n, *stats = (
        profile.moments(times, "time").select("n", "mean", "minimum", "maximum").first()
    )
    mean, minimum, maximum = (F.lit(stat).cast("double") for stat in stats)
    with_fill_values = with_global_aggregate(
        participants, exact_quantiles(times, "time", {"fill_median": 0.5}, n_values=n)
    )
    with_fill_values = with_fill_values.withColumns(
        {
            "fill_mean": mean,
            "fill_random": linear_interpolate(minimum, maximum, random_fraction),
        }
    )
    imputed_columns = {
        f"filled_{method}": impute.filled(ACTUAL, F.col(f"fill_{method}"))
        for method in FILL_METHODS
    }
    return with_fill_values.withColumns(
        {"was_filled": is_sentinel(ACTUAL), **imputed_columns}
    )


def summarise_imputations(imputed: DataFrame) -> DataFrame:
    """Compute fill_value, n_filled and moments per method and for the 'original' times, and materialise the result.

    ``imputed`` is the output of ``with_imputations``.
    """
    # A null row does not affect the aggregates, and guarantees a row per method even if the input is empty.
    null_row = imputed.sparkSession.range(1).select(
        *(F.lit(None).cast(field.dataType) for field in imputed.schema)
    )
    aggregates = F.max("fill").alias("fill_value"), F.count_if("was_filled").alias(
        "n_filled"
    )
    return materialise(
        _unpivot_imputations(imputed.union(null_row))
        .groupBy("method")
        .agg(*aggregates, *profile.moment_aggregates("time"))
    )


def compare_imputations(imputed: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the histogram and skewness of the original times and of each method's imputed times.

    ``imputed`` is the output of ``with_imputations``, and ``summary`` is the output of ``summarise_imputations``.
    """
    skewness = F.broadcast(summary.select("method", "skewness"))
    return profile.histogram(
        _unpivot_imputations(imputed), "time", ["method"], described=summary
    ).join(skewness, "method")


def rank_imputations(
    summary: DataFrame, seed: int, benchmark: Benchmark = Benchmark()
) -> DataFrame:
    """Rank the imputation methods by a t-test against one seeded benchmark sample, smallest absolute t first.

    ``summary`` is the output of ``summarise_imputations``.
    """
    sample = np.random.default_rng(seed).normal(
        benchmark.mean, benchmark.std, benchmark.draws
    )
    summary = summary.filter("method != 'original'")
    sample_stats = {
        "n_a": sample.size,
        "mean_a": float(sample.mean()),
        "std_a": float(sample.std(ddof=1)),
    }
    tests = significance.with_t_test(
        summary.withColumns(
            {name: F.lit(value) for name, value in sample_stats.items()}
        ).withColumns({f"{name}_b": F.col(name) for name in ("n", "mean", "std")})
    ).selectExpr(
        *("method", "fill_value", "n_filled", "n", "mean", "std", "skewness"),
        *("mean_a AS sample_mean", "std_a AS sample_std", "t", "dof", "p"),
    )
    distance = F.coalesce(F.abs("t"), F.lit(float("inf"))).alias("distance")
    ranked = tests.agg(
        F.sort_array(F.collect_list(F.struct(distance, "*"))).alias("methods")
    )
    return (
        ranked.select(F.posexplode("methods"))
        .selectExpr("col.*", "pos + 1 AS rank_no")
        .drop("distance")
    )


def impute_perceived_times(participants: DataFrame, seed: int) -> DataFrame:
    """Impute self-reported times of -1 with the median, the mean and one random draw per phone system."""
    times = participants.select(ID, "phone_system", PERCEIVED)
    group_keys = ["phone_system"]
    times = impute.impute_median(times, PERCEIVED, "filled_median", group_keys)
    times = impute.impute_mean(times, PERCEIVED, "filled_mean", group_keys)
    return impute.impute_random(
        times, PERCEIVED, "filled_random", seed, group_keys
    ).drop(PERCEIVED)


def impute_by_group_median(participants: DataFrame) -> DataFrame:
    """Impute measured times with the median by age and phone system, falling back to the overall median.

    ``origin`` records the source of each value.
    """
    times = participants.select(ID, "age", "phone_system", ACTUAL)
    times = impute.with_median(times, ACTUAL, "overall")
    times = impute.with_median(times, ACTUAL, "group", ["age", "phone_system"])
    origin = (
        F.when(F.isnull("screen_time"), "absent")
        .when(~is_sentinel(ACTUAL), "observed")
        .when(F.isnotnull("group"), "group")
        .otherwise("overall")
    )
    times = times.withColumn(
        "screen_time", impute.filled(ACTUAL, F.coalesce("group", "overall"))
    )
    return times.select(ID, "screen_time", origin.alias("origin"))


def impute_by_regression(participants: DataFrame) -> DataFrame:
    """Predict each missing measured time by linear regression on self-report and age, falling back to the mean."""
    times = participants.select(
        ID,
        ACTUAL,
        "age",
        valid_or_null(ACTUAL).alias("hours"),
        valid_or_null(PERCEIVED).alias("said"),
    )
    prediction = impute.fit_linear_predictor(times, "hours", ["said", "age"])
    return (
        impute.with_mean(times, ACTUAL, "mean")
        .filter(is_sentinel(ACTUAL))
        .select(
            ID,
            F.coalesce(prediction, "mean").alias("screen_time"),
            F.when(prediction.isNotNull(), "model").otherwise("mean").alias("origin"),
        )
    )


def _unpivot_measures(
    participants: DataFrame, id_columns: tuple[str, ...]
) -> DataFrame:
    columns = {measure: F.col(column) for measure, column in MEASURES.items()}
    return profile.unpivot_columns(
        participants, columns, "measure", "screen_time", id_columns
    )


def _unpivot_imputations(imputed: DataFrame) -> DataFrame:
    """Unpivot to one row per participant and ``method``, including 'original', with its ``fill`` value and ``time``."""
    stack_args = [F.lit("original"), F.lit(None).cast("double"), valid_or_null(ACTUAL)]
    for method in FILL_METHODS:
        stack_args += [
            F.lit(method),
            F.col(f"fill_{method}"),
            F.col(f"filled_{method}"),
        ]
    return imputed.select(
        "was_filled",
        F.stack(F.lit(len(FILL_METHODS) + 1), *stack_args).alias(
            "method", "fill", "time"
        ),
    )
