"""Plans that train and apply a model in one run. Predictive models hold out all data from ``cutoff`` onward."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import epoch_ms
from footfall.models import (
    forecast,
    next_click,
    recommendations,
    segments,
    unusual_sessions,
    user_return,
)
from footfall.sources.dataset import Dataset

CUTOFF_DATE = "2025-03-24"


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments by activity level and behaviour.

    Runs k-means on three standardised features: log event count, click share and scroll share.
    Segments are numbered in ascending order of activity.
    """
    return segments.segment_users(Dataset(spark, folder).site_events())


def predict_user_return(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each recently active user returns in the next week.

    Scores users active in the two weeks before the cutoff, using logistic regression on recency, tenure,
    active days and event volume. ``returned`` is the observed label.
    """
    return user_return.predict_return(
        Dataset(spark, folder).site_events(), epoch_ms(cutoff)
    )


def predict_next_click(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict, for each event, the probability that the user's next event is a click.

    The click must occur within 30 minutes. Events from the cutoff onward are scored using only the current
    and previous event, so no future data leaks in. ``next_click`` is the observed label.
    """
    return next_click.predict_next_click(
        Dataset(spark, folder).site_events(), epoch_ms(cutoff)
    )


def recommend_pages(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten unseen item pages to each user.

    Pages are ranked by popularity among users who viewed the same items. Only views before the cutoff
    are used.
    """
    return recommendations.recommend_pages(
        Dataset(spark, folder).site_events(), epoch_ms(cutoff)
    )


def forecast_hourly_traffic(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Forecast each company's hourly event count for the next week.

    The model is fitted on the three weeks before the cutoff and multiplies a company's baseline by weekday
    and hour seasonality factors. ``actual`` is the observed count.
    """
    return forecast.forecast_traffic(
        Dataset(spark, folder).site_events(), epoch_ms(cutoff)
    )


def detect_unusual_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each session an anomaly score and a reason, to detect scrapers and click fraud.

    Sessions are compared by size, event rate, timing regularity, action mix and page diversity. The most
    anomalous 1% are flagged as ``unusual`` for review.
    """
    return unusual_sessions.score_sessions(Dataset(spark, folder).site_events())
