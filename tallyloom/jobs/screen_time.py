"""Batch jobs for the screen time study's participants table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import is_sentinel
from tallyloom.operators.impute import uniform_draw
from tallyloom.plans import screen_time
from tallyloom.sources.tables import read_as
from tallyloom.sources.writers import write_parquet
from tallyloom.workspace import materialise

log = logging.getLogger(__name__)


def screen_time_report(
    spark: SparkSession, participant_table: str, output_folder: str
) -> DataFrame:
    """Profile actual and self-reported screen time, and write the histograms and unmeasured_participants tables."""
    participants = read_as(spark, participant_table, "participants")
    unmeasured_df = participants.filter(is_sentinel(screen_time.ACTUAL)).select(
        screen_time.ID, "subject_uuid"
    )
    write_parquet(unmeasured_df, f"{output_folder}/unmeasured_participants")
    summary_df = screen_time.summarise_times(participants)
    write_parquet(
        screen_time.histograms(participants, summary_df), f"{output_folder}/histograms"
    )
    return screen_time.report(participants, summary_df)


def screen_time_imputation(
    spark: SparkSession,
    participant_table: str,
    output_folder: str,
    seed: int = 0,
    expected_mean: float = screen_time.Benchmark.mean,
    expected_std: float = screen_time.Benchmark.std,
    draws: int = screen_time.Benchmark.draws,
) -> DataFrame:
    """Impute missing screen time with three methods, write the imputed data and histograms, and rank the methods.

    Methods are ranked by a t-test against the given number of draws from the expected normal distribution.
    """
    participants = read_as(spark, participant_table, "participants")
    imputed_df = screen_time.with_imputations(participants, uniform_draw(seed))
    output_df = imputed_df.select(
        *participants.columns,
        *(f"filled_{method}" for method in screen_time.FILL_METHODS),
    )
    write_parquet(output_df, f"{output_folder}/participants")
    summary_df = screen_time.summarise_imputations(imputed_df)
    write_parquet(
        screen_time.compare_imputations(imputed_df, summary_df),
        f"{output_folder}/histograms",
    )
    return screen_time.rank_imputations(
        summary_df, seed, screen_time.Benchmark(expected_mean, expected_std, draws)
    )


def missingness_test(spark: SparkSession, participant_table: str) -> DataFrame:
    """Test whether missingness in self-reported screen time is independent of intense phone use."""
    contingency_df = materialise(
        screen_time.run_missingness_test(
            read_as(spark, participant_table, "participants")
        )
    )
    log.info(
        "Intense users: %d",
        contingency_df.filter("intense").agg(F.sum("observed")).first()[0] or 0,
    )
    return contingency_df
