"""Registry of streaming jobs, keyed by name."""

from typing import NamedTuple

from tallyloom.streaming import books, ratings, sensors, surveys, text
from tallyloom.streaming.base import StreamJob


class StreamSpec(NamedTuple):
    """A job class, the table that defines its stream's schema, and the static tables passed to its constructor."""

    job: type[StreamJob]
    source: str
    fixed: tuple[str, ...] = ()


STREAMS = {
    "word_counts": StreamSpec(text.WordCounts, "corpus_lines"),
    "bigram_model": StreamSpec(text.BigramModel, "corpus_lines"),
    "survey_prevalence": StreamSpec(
        surveys.PrevalenceReport, "interview_survey", ("phone_survey",)
    ),
    "sensor_ingest": StreamSpec(sensors.ReadingIngest, "sensor_readings"),
    "low_battery_watch": StreamSpec(sensors.LowBatteryMonitor, "sensor_readings"),
    "hourly_missing_location": StreamSpec(sensors.HourlyHealth, "sensor_readings"),
    "low_battery_episodes": StreamSpec(sensors.LowBatteryEpisodes, "sensor_readings"),
    "latitude_forward_fill": StreamSpec(sensors.LatitudeForwardFill, "sensor_readings"),
    "book_outliers": StreamSpec(books.OutlierAlerts, "books", ("books",)),
    "ratings_upsert": StreamSpec(
        ratings.BusinessTotals, "rating_changes", ("ratings",)
    ),
    "item_similarity_refresh": StreamSpec(
        ratings.SimilarityModel, "rating_changes", ("ratings", "businesses")
    ),
    "new_user_recommendations": StreamSpec(
        ratings.NewUserRecommendations, "new_user_ratings", ("ratings", "businesses")
    ),
}
