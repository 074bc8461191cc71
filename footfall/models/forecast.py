"""Forecast each company's hourly event counts for the next week."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.traffic import hourly_series
from footfall.functions.times import HOUR, WEEK
from footfall.sources.scratch import materialize

# Prior strength: at this many events, a company's hourly profile has the same weight as the global profile.
_PRIOR_EVENTS = 5_000


def forecast_traffic(events: DataFrame, cutoff_ms: int, weeks: int = 3) -> DataFrame:
    """Return next week's hourly ``forecast`` for each company active in the ``weeks`` before the cutoff.

    The forecast is the company's mean daily event count times a day-of-week factor, distributed by an
    hour-of-day profile. Day-of-week factors are estimated across all companies. Each company's hourly
    profile is shrunk towards the global one, which dominates until the company has enough events.
    ``actual`` is the observed count, for evaluation.
    """
    start_ms = cutoff_ms - weeks * WEEK
    end_ms = cutoff_ms + WEEK
    recent_events = events.where(F.col("timestamp").between(start_ms, end_ms - 1))
    hour_of_week = (F.pmod(F.col("hour_ms") - start_ms, F.lit(WEEK)) / HOUR).cast("int")
    training_count = F.when(F.col("hour_ms") < cutoff_ms, F.col("events")).otherwise(0)
    series = materialize(
        hourly_series(recent_events, start_ms, end_ms).withColumns(
            {"hour": hour_of_week, "known": training_count}
        )
    )

    global_counts = np.zeros(168)
    for hour, count in series.groupBy("hour").agg(F.sum("known")).collect():
        global_counts[hour] = count
    shares = global_counts.reshape(7, 24) / max(global_counts.sum(), 1)
    weekday_factors = 7 * shares.sum(axis=1)
    global_profile = shares.sum(axis=0)
    global_profile = (
        np.roll(global_profile, 1) + 2 * global_profile + np.roll(global_profile, -1)
    ) / 4

    company_window = Window.partitionBy("company")
    hour_of_day = F.col("hour") % 24
    ordered_window = company_window.orderBy("hour_ms")
    smoothed = (
        F.lag("known", 1, 0).over(ordered_window)
        + 2 * F.col("known")
        + F.lead("known", 1, 0).over(ordered_window)
    ) / 4
    history = series.withColumns(
        {"smoothed": smoothed, "total": F.sum("known").over(company_window)}
    )
    company_hour_count = F.sum("smoothed").over(
        Window.partitionBy("company", hour_of_day)
    )
    hour_share = (
        company_hour_count
        + _PRIOR_EVENTS * _lookup_by_index(global_profile, hour_of_day)
    ) / (F.col("total") + _PRIOR_EVENTS)
    daily_forecast = (
        F.col("total")
        / (7 * weeks)
        * _lookup_by_index(weekday_factors, (F.col("hour") / 24).cast("int"))
    )
    predictions = (
        history.where("total > 0")
        .withColumn("forecast", daily_forecast * hour_share)
        .where(F.col("hour_ms") >= cutoff_ms)
    )
    return predictions.select(
        "company", "hour_ms", F.col("events").alias("actual"), "forecast"
    )


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    return F.lit(values.tolist())[index]
