"""Queries on participant screen time."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import screen_time as jobs
from tallyloom.operators.impute import uniform_draw
from tallyloom.plans import screen_time
from tallyloom.sources.tables import load, get_table_path
from tallyloom.workspace import make_unique_path


def screen_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, summary statistics, outliers and skewness for measured and self-reported screen time."""
    return jobs.screen_time_report(
        spark,
        get_table_path(data_dir, "participants"),
        make_unique_path(spark, "screen-time"),
    )


def screen_time_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing screen times by participant and measure, distinguishing the -1 sentinel from other missing values."""
    return screen_time.find_missing_times(_load_participants(spark, data_dir))


def screen_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of measured and self-reported screen time with 30 equal-width bins."""
    return screen_time.histograms(_load_participants(spark, data_dir))


def screen_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screen times outside their measure's interquartile range (IQR) fences."""
    return screen_time.find_outliers(_load_participants(spark, data_dir))


def intense_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participants whose measured screen time is at least one standard deviation above the mean."""
    return screen_time.find_intense_users(_load_participants(spark, data_dir))


def missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between a missing self-report and being an intense user."""
    return jobs.missingness_test(spark, get_table_path(data_dir, "participants"))


def screen_time_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests comparing mean screen time between each pair of phone systems."""
    return screen_time.run_phone_system_t_tests(_load_participants(spark, data_dir))


def screen_time_filled(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Impute -1 sentinels in measured screen time with the median, the mean and a single random value."""
    imputed_df = screen_time.with_imputations(
        _load_participants(spark, data_dir), uniform_draw(seed)
    )
    return imputed_df.select(
        screen_time.ID,
        "was_filled",
        *(f"filled_{method}" for method in screen_time.FILL_METHODS),
    )


def imputation_histograms(
    spark: SparkSession, data_dir: str, draw: float = 0.25
) -> DataFrame:
    """Compare the distribution and skewness of measured screen time before and after each imputation method."""
    imputed_df = screen_time.with_imputations(_load_participants(spark, data_dir), draw)
    return screen_time.compare_imputations(
        imputed_df, screen_time.summarise_imputations(imputed_df)
    )


def screen_time_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three imputation methods by a t-test against a sample from the expected distribution."""
    return jobs.screen_time_imputation(
        spark,
        get_table_path(data_dir, "participants"),
        make_unique_path(spark, "imputation"),
    )


def perceived_time_filled(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Impute -1 sentinels in self-reported screen time with the median, mean and a random value per phone system."""
    return screen_time.impute_perceived_times(_load_participants(spark, data_dir), seed)


def screen_time_group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute -1 sentinels in measured screen time with the median for the same age and phone system."""
    return screen_time.impute_by_group_median(_load_participants(spark, data_dir))


def screen_time_regression_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing measured screen times by regression on self-reported screen time and age."""
    return screen_time.impute_by_regression(_load_participants(spark, data_dir))


def _load_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "participants")
