"""Session anomaly detection using the Mahalanobis distance."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.sessions import user_timelines
from footfall.functions.actions import SESSION_GAP, is_action, is_click
from footfall.sources.scratch import materialize

# Maps each session feature to its reason labels for unusually low and unusually high values.
_FEATURE_REASONS = {
    "volume": ("few_events", "many_events"),
    "pause": ("fast_pace", "slow_pace"),
    "rhythm": ("even_pace", "erratic_pace"),
    "clicking": ("few_clicks", "mostly_clicks"),
    "viewing": ("few_views", "mostly_views"),
    "variety": ("same_pages", "ever_new_pages"),
}

# Features computed from fewer events than this are mostly noise, so they are shrunk toward the mean.
_PRIOR_EVENTS = 5


def score_sessions(
    events: DataFrame, contamination: float = 0.01, gap: int = SESSION_GAP
) -> DataFrame:
    """Return each session with an anomaly ``score``, an ``unusual`` flag and its most extreme feature as ``reason``.

    The score is the Mahalanobis distance of the session's features from the overall distribution. The
    model is refit without the first fit's outliers so that bots do not distort the baseline.
    """
    sessions = materialize(_extract_session_features(events, gap))
    feature_means = sessions.agg(
        *[F.avg(feature) for feature in _FEATURE_REASONS]
    ).first()
    shrinkage_factor = F.col("events") / (F.col("events") + _PRIOR_EVENTS)
    deviations = {
        feature: F.coalesce(
            (F.col(feature) - F.lit(mean)) * shrinkage_factor, F.lit(0.0)
        )
        for feature, mean in zip(_FEATURE_REASONS, feature_means)
    }
    features = sessions.withColumns(deviations)
    initial_score, _ = _fit_mahalanobis(features)
    score, reason = _fit_mahalanobis(
        features.where(
            initial_score <= _quantile(features, initial_score, 1 - contamination)
        )
    )
    scored = features.withColumns({"score": score, "reason": reason})
    is_outlier = F.col("score") > _quantile(features, score, 1 - contamination)
    return scored.select(
        "user",
        "start_ms",
        "end_ms",
        "events",
        "score",
        is_outlier.alias("unusual"),
        "reason",
    )


def _extract_session_features(events: DataFrame, gap: int) -> DataFrame:
    event_count = F.count("*")
    log_pause = F.log1p(F.col("pause_ms") / 100)
    sessionized = user_timelines(
        events, "action", F.xxhash64("page").alias("page")
    ).runs(gap)
    return sessionized.groupBy("user", "start_ms").agg(
        F.max("timestamp").alias("end_ms"),
        event_count.alias("events"),
        F.log(event_count).alias("volume"),
        F.avg(log_pause).alias("pause"),
        F.stddev_samp(log_pause).alias("rhythm"),
        (F.count_if(is_click()) / event_count).alias("clicking"),
        (F.count_if(is_action("view")) / event_count).alias("viewing"),
        F.log(F.count_distinct("page") / event_count).alias("variety"),
    )


def _fit_mahalanobis(sessions: DataFrame) -> tuple[Column, Column]:
    """Fit the mean and covariance, and return expressions for the distance and the most extreme feature's label."""
    means = ", ".join(f"avg({feature})" for feature in _FEATURE_REASONS)
    products = ", ".join(
        f"avg({min(left, right)} * {max(left, right)})"
        for left in _FEATURE_REASONS
        for right in _FEATURE_REASONS
    )
    moments = sessions.selectExpr(f"array({means})", f"array({products})").collect()[0]
    mean, second_moment = (np.nan_to_num(np.array(values, float)) for values in moments)
    # Ridge regularization keeps the matrix invertible when a feature has zero variance.
    covariance = (
        second_moment.reshape(len(_FEATURE_REASONS), -1)
        - np.outer(mean, mean)
        + 1e-4 * np.eye(len(_FEATURE_REASONS))
    )
    centered = [
        f"({feature} - {feature_mean}D)"
        for feature, feature_mean in zip(_FEATURE_REASONS, mean)
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = [
        " + ".join(f"{weight}D * {term}" for weight, term in zip(row, centered))
        for row in whitening
    ]
    score = F.sqrt(
        F.expr(" + ".join(f"pow({component}, 2)" for component in components))
    )
    labeled_z_scores = [
        F.expr(
            f"struct(abs({term}) / {stddev}D AS distance, if({term} < 0, '{low}', '{high}') AS name)"
        )
        for term, stddev, (low, high) in zip(
            centered, np.sqrt(np.diag(covariance)), _FEATURE_REASONS.values()
        )
    ]
    return score, F.greatest(*labeled_z_scores)["name"]


def _quantile(sessions: DataFrame, score: Column, probability: float) -> Column:
    return F.lit(sessions.agg(F.percentile_approx(score, probability)).first()[0])
