"""Predict whether recently active users will return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, WEEK, floor_to
from footfall.models import logistic
from footfall.sources.scratch import materialize

_FEATURES = ["idle_share", "known_share", "log_days", "log_daily_events"]


def predict_return(
    events: DataFrame, cutoff_ms: int, lookback: int = 2 * WEEK, horizon: int = WEEK
) -> DataFrame:
    """Predict the probability that each user active in the ``lookback`` before the cutoff returns within ``horizon``.

    The model is trained on a cutoff one horizon earlier, so all training labels are known at
    ``cutoff_ms``. ``returned`` is the ground truth, included for evaluation.
    """
    event_ms = F.col("timestamp")
    cutoff = F.col("cutoff")
    cutoffs = F.explode(F.array(F.lit(cutoff_ms - horizon), F.lit(cutoff_ms)))
    window_events = events.where(
        F.col("user").isNotNull()
        & event_ms.between(cutoff_ms - horizon - lookback, cutoff_ms + horizon)
    )
    window_events = window_events.withColumn("cutoff", cutoffs).where(
        (event_ms >= cutoff - lookback) & (event_ms < cutoff + horizon)
    )
    past_event_ms = F.when(event_ms < cutoff, event_ms)
    active_days = F.count_distinct(floor_to(past_event_ms, DAY))
    user_features = window_events.groupBy("user", "cutoff").agg(
        F.bool_or(event_ms >= cutoff).alias("returned"),
        ((cutoff - F.max(past_event_ms)) / lookback).alias("idle_share"),
        ((cutoff - F.min(past_event_ms)) / lookback).alias("known_share"),
        F.log(active_days).alias("log_days"),
        F.log(F.try_divide(F.count(past_event_ms), active_days)).alias(
            "log_daily_events"
        ),
    )
    user_features = materialize(user_features.where(F.col("idle_share").isNotNull()))
    training_set = user_features.where(cutoff < cutoff_ms).withColumns(
        {"label": F.col("returned"), "weight": F.lit(1)}
    )
    intercept, weights = logistic.fit(
        training_set, F.array(*_FEATURES), len(_FEATURES), penalty=0.01
    )
    log_odds = sum(
        (weight * F.col(feature) for feature, weight in zip(_FEATURES, weights)),
        F.lit(intercept),
    )
    return user_features.where(cutoff == cutoff_ms).select(
        "user", "returned", logistic.sigmoid(log_odds).alias("probability")
    )
