"""Batch jobs for the profile topic, a changelog keyed by user whose values are full profile snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import (
    OrderedGroups,
    following,
    latest,
    lag_scan,
    running_sum,
)
from footfall.operators.records import classify_records
from footfall.sources.registry import Subject
from footfall.sources.scratch import materialize_counted

# A key can appear in more than one partition, so offsets alone do not order its changes.
CHANGE_ORDER = ("record_ms", "partition", "offset")


def to_profile_changes(classified: DataFrame) -> DataFrame:
    """Convert classified records to change rows with ``user``, the ordering columns, ``deleted`` and the decoded fields.

    Records with corrupt values or keys that are not valid UTF-8 are skipped. Deletions have null fields.
    """
    user = F.try_validate_utf8(F.col("key").cast("string"))
    is_tombstone = F.col("value").isNull()
    return classified.where(user.isNotNull() & (F.col("sound") | is_tombstone)).select(
        user.alias("user"),
        F.unix_millis("timestamp").alias("record_ms"),
        "partition",
        "offset",
        is_tombstone.alias("deleted"),
        "record.*",
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each user, which may be a deletion."""
    change = F.struct(*[name for name in changes.columns if name != "user"])
    return (
        changes.groupBy("user")
        .agg(F.max_by(change, F.struct(*CHANGE_ORDER)).alias("last"))
        .select("user", "last.*")
    )


def get_current_profiles(
    records: DataFrame, subject: Subject, fields: Sequence[str]
) -> DataFrame:
    """Return the current ``fields`` of every profile that has not been deleted."""
    changes = to_profile_changes(classify_records(records, subject, fields=fields))
    return get_latest_changes(changes).where(~F.col("deleted")).select("user", *fields)


def get_deleted_users(records: DataFrame) -> DataFrame:
    """Return users whose latest record is a tombstone. Values are not decoded, so any later value undoes a deletion."""
    latest_record = F.max(
        F.struct(
            "timestamp", "partition", "offset", F.col("value").isNull().alias("deleted")
        )
    )
    latest_by_key = (
        records.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(latest_record.alias("last"))
    )
    return latest_by_key.where("last.deleted").select(
        F.col("key").cast("string").alias("user")
    )


def build_tier_history(records: DataFrame, subject: Subject) -> DataFrame:
    """Build each user's tier history (SCD Type 2), with periods numbered from 1. ``to_ms`` is null for an open period."""
    tier = F.col("tier")
    changes, row_count = materialize_counted(_get_tier_changes(records, subject))
    transitions = (
        OrderedGroups.of(changes, ["user"], CHANGE_ORDER, size=row_count)
        .scan(before=lag_scan("tier"))
        .where(~tier.eqNullSafe(F.col("before.tier")))
        .scan(
            period=running_sum(tier.isNotNull().cast("int")),
            after=following("record_ms"),
        )
    )
    return transitions.rows.where(tier.isNotNull()).select(
        "user",
        "period",
        "tier",
        F.col("record_ms").alias("from_ms"),
        F.col("after.record_ms").alias("to_ms"),
    )


def clicks_by_tier(
    clicks: DataFrame, records: DataFrame, subject: Subject
) -> DataFrame:
    """Count clicks and distinct users by company and the user's tier at click time.

    This as-of join avoids generating click-change pairs: clicks and changes are unioned into one
    sorted timeline per user, and the latest change is forward-filled onto each click.
    """
    # Clicks with a null event time sort before every change, so they match none.
    click_ms = F.coalesce(F.unix_millis("event_time"), F.lit(-(2**63)))
    click_counts = clicks.groupBy("user", "company", click_ms.alias("at")).agg(
        F.count("*").alias("clicks")
    )
    changes = (
        _get_tier_changes(records, subject)
        .groupBy("user", F.col("record_ms").alias("at"))
        .agg(
            F.max_by(F.struct("tier"), F.struct("partition", "offset")).alias("change")
        )
        .withColumns({"company": F.lit(""), "clicks": F.lit(0)})
    )
    timeline, row_count = materialize_counted(
        changes.unionByName(click_counts, allowMissingColumns=True)
    )
    groups = OrderedGroups.of(
        timeline, ["user"], ["at", "clicks", "company"], size=row_count
    )
    matched = groups.scan(profile=latest(F.col("change"))).rows.where(
        F.col("clicks") > 0
    )
    return matched.groupBy("company", "profile.tier").agg(
        F.sum("clicks").alias("clicks"), F.count_distinct("user").alias("users")
    )


def _get_tier_changes(records: DataFrame, subject: Subject) -> DataFrame:
    return to_profile_changes(classify_records(records, subject, fields=["tier"])).drop(
        "deleted"
    )
