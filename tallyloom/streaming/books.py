"""Outlier alerts on a stream of book records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.profile import outlier_side, iqr_fences
from tallyloom.plans import books
from tallyloom.sources.versioned import UpsertTable
from tallyloom.streaming.base import StreamJob, append_to


class OutlierAlerts(StreamJob):
    """Emits one alert per book with a value outside the stored IQR fences: book_id, outlier features and count."""

    def __init__(self, spark: SparkSession, base_dir: str, history_df: DataFrame):
        """Set up the job. Fences are computed from the books in ``history_df`` on first start and reused afterwards."""
        super().__init__(spark, base_dir)
        self.history = history_df
        schema = "feature string, low_fence double, high_fence double"
        self.fences = UpsertTable(spark, f"{base_dir}/fences", schema, ["feature"])
        self.alerts_path = f"{base_dir}/alerts"

    def writer(self, stream_df):
        if not self.fences.has(0):
            feature_values_df = books.unpivot_features(books.parsed(self.history))
            self.fences.replace(
                iqr_fences(feature_values_df, "feature_value", ["feature"]), 0
            )
        fences = {
            feature: (F.lit(low), F.lit(high))
            for feature, low, high in self.fences.read().collect()
        }
        feature_cols = [name for name in books.NUMERIC_FIELDS if name in fences]
        outlier_features = F.array(
            *(
                F.when(outlier_side(F.col(name), *fences[name]).isNotNull(), name)
                for name in feature_cols
            )
        )
        alerts_df = (
            books.parse_numeric_fields(stream_df)
            .select(
                books.ID,
                F.array_compact(outlier_features.cast("array<string>")).alias("names"),
            )
            .select(
                books.ID,
                F.array_join("names", ",").alias("features"),
                F.size("names").alias("n_features"),
            )
            .filter("n_features > 0")
        )
        return append_to(alerts_df, self.alerts_path)

    def result(self):
        return self.spark.read.schema(
            "book_id bigint, features string, n_features int"
        ).parquet(self.alerts_path)
