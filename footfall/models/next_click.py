"""Predict whether a user's next event is a click."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.sessions import is_within_gap, user_timelines
from footfall.functions.actions import SESSION_GAP
from footfall.functions.times import SECOND
from footfall.models import logistic
from footfall.operators.ordered import following, lag_scan
from footfall.sources.scratch import materialize

# Number of buckets for feature hashing.
FEATURE_SLOTS = 2**16
_PENALTY = 0.001


def predict_next_click(
    events: DataFrame, cutoff_ms: int, gap: int = SESSION_GAP
) -> DataFrame:
    """Score each event at or after the cutoff with the probability that the user's next is a click within ``gap``.

    The features are the event's action and site section, the previous action, and the time since that action.
    Training uses events before the cutoff, aggregated by features and label, so the training set does not grow
    with event volume. ``next_click`` is the observed outcome, for evaluation.
    """
    section = F.substring_index("page", "/", 2).alias("section")
    neighbour_scans = {
        "before": lag_scan("timestamp", "action"),
        "after": following("timestamp", "action"),
    }
    gap_bucket = (
        F.when(is_within_gap("before", SECOND), "at_once")
        .when(is_within_gap("before", 10 * SECOND), "quick")
        .when(is_within_gap("before", gap), "slow")
        .otherwise("first")
    )
    next_click = is_within_gap("after", gap) & F.col("after.action").eqNullSafe("click")
    features = _hash_features(
        action=F.col("action"),
        section=F.col("section"),
        action_before=F.when(is_within_gap("before", gap), F.col("before.action")),
        pace=gap_bucket,
    )
    with_neighbours = (
        user_timelines(events, "action", section).scan(**neighbour_scans).rows
    )
    # To avoid label leakage, the next event counts in training only if it is also before the cutoff.
    label = (next_click & (F.col("after.timestamp") < cutoff_ms)).alias("label")
    columns = [
        "event_id",
        "timestamp",
        features.alias("facts"),
        next_click.alias("next_click"),
        label,
    ]
    features_df = materialize(with_neighbours.select(columns))
    is_training = F.col("timestamp") < cutoff_ms

    examples = materialize(
        features_df.where(is_training)
        .groupBy("facts", "label")
        .agg(F.count("*").alias("weight"))
    )
    log_odds = logistic.fit_hashed(examples, F.col("facts"), FEATURE_SLOTS, _PENALTY)
    return features_df.where(~is_training).select(
        "event_id", "next_click", logistic.sigmoid(log_odds).alias("probability")
    )


def _hash_features(**features: Column) -> Column:
    """Return an array with one hash per (feature name, value) pair, including null values."""
    return F.array(
        *[F.xxhash64(F.lit(name), value) for name, value in features.items()]
    )
