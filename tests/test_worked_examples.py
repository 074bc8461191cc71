"""Test reports on small inputs against hand-computed results. All rows, clock errors and corruption are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from footfall.analytics import audience, conversion, sessions, traffic
from footfall.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from footfall.operators import clocks, schema_audits
from footfall.operators.clicks import with_epoch_ms
from footfall.operators.records import decode
from footfall.operators.topic_audits import find_conflicting_events
from footfall.sources.dataset import SCHEMAS
from tests.compare import assert_same_rows
from tests.records import (
    EVENTS_SUBJECT,
    NOON_MS,
    avro,
    encode_event,
    field,
    to_wire_format,
    record_schema,
    create_records_df,
    make_subject,
)


@pytest.fixture
def events(spark):
    """Return a factory that builds one company's events from (user, action, page, ms after noon), duplicating each."""

    def build_events(*specs: tuple) -> DataFrame:
        rows = [
            (f"e{n:03}", user, action, NOON_MS + ms, "acme", page)
            for n, (user, action, page, ms) in enumerate(specs)
        ]
        return (
            spark.createDataFrame(rows * 2, SCHEMAS["site_events"]).coalesce(2).cache()
        )

    return build_events


@pytest.fixture
def decoded(spark):
    """Return a factory that builds decoded events produced at noon, one per dict of field overrides."""
    return lambda *overrides: decode(
        create_records_df(spark, [encode_event(**fields) for fields in overrides]),
        EVENTS_SUBJECT,
    )


@pytest.mark.parametrize("hot", [False, True])
def test_high_rate_users_detects_peak_across_minute_boundary(request, events, hot):
    if hot:
        request.getfixturevalue("tiny_slices")
    times = {
        "robot": [30_000, 59_999, 60_000, 89_999, 90_000],
        "person": [30_000, 59_999, 60_000, 90_000],
    }
    df = events(*[(user, "view", "/", ms) for user in times for ms in times[user]])
    assert_same_rows(
        audience.high_rate_users(df, threshold=4), [("robot", 4, NOON_MS + 89_999, 5)]
    )


def test_cart_abandonment_counts_carts_by_final_funnel_stage(events):
    df = events(
        *[
            (user, "view", "/cart", MINUTE)
            for user in ("buys", "wavers", "leaves", "late", "early", None)
        ],
        ("buys", "purchase", None, 31 * MINUTE),
        ("wavers", "view", "/checkout", 2 * MINUTE),
        ("leaves", "click", "/checkout", 2 * MINUTE),
        ("late", "purchase", "/checkout", 31 * MINUTE + 1),
        ("early", "purchase", "/checkout", MINUTE),
        ("no cart", "purchase", "/checkout", 0),
    )
    assert_same_rows(
        conversion.cart_abandonment(df).drop("day"), [("acme", 5, 3, 1, 1, 0.8)]
    )


def test_attribution_splits_credit_across_clicks_since_previous_purchase(events):
    df = events(
        ("ann", "click", "/item/old", -DAY + 3),
        ("ann", "click", "/item/a", 1),
        ("ann", "click", "/item/b", 2),
        ("ann", "click", "/item/b", 3),
        ("ann", "purchase", "/checkout", 4),
        ("ann", "click", "/item/a", 4),
        ("ann", "purchase", "/checkout", 5),
        ("ann", "click", "/item/after", 6),
    )
    expected = [
        ("acme", "/item/a", 2, 2, 1, 4 / 3),
        ("acme", "/item/b", 2, 0, 1, 2 / 3),
    ]
    assert_same_rows(conversion.multi_touch_attribution(df), expected)


def test_session_is_active_in_every_hour_from_first_to_last_event(events):
    times = {"ann": [40, 65], "bob": [50, 55], "cy": [55], "dee": [66]}
    df = events(
        *[
            (user, None, None, minute * MINUTE)
            for user in times
            for minute in times[user]
        ]
    )
    expected = [
        ("acme", NOON_MS, 3, 3, NOON_MS + 55 * MINUTE),
        ("acme", NOON_MS + HOUR, 2, 1, NOON_MS + HOUR),
    ]
    assert_same_rows(sessions.concurrent_sessions(df), expected)


def test_users_are_classified_as_new_retained_lapsed_or_returning(events):
    weeks = {"loyal": [0, 1, 2], "fickle": [0, 2], "once": [1]}
    flows = audience.weekly_user_flows(
        events(*[(user, "view", "/", n * WEEK) for user in weeks for n in weeks[user]])
    )
    assert_same_rows(
        flows.drop("company").withColumn("week", flows["week"].cast("string")),
        [
            ("2025-03-17", 2, 2, 0, 0, 0),
            ("2025-03-24", 2, 1, 1, 0, 1),
            ("2025-03-31", 2, 0, 1, 1, 1),
        ],
    )


def test_repair_times_converts_units_and_replaces_invalid_timestamps(decoded):
    event_ms = NOON_MS - 5 * SECOND
    expected = [
        (event_ms, "sound", event_ms),
        (NOON_MS - WEEK, "sound", NOON_MS - WEEK),
        (event_ms // 1_000, "seconds", event_ms),
        (event_ms * 1_000 + 999, "microseconds", event_ms),
        (NOON_MS + MINUTE + 1, "ahead", NOON_MS),
        (2**63 - 1, "ahead", NOON_MS),
        (NOON_MS - WEEK - 1, "behind", NOON_MS),
        (-(2**63), "behind", NOON_MS),
    ]
    repaired = clocks.repair_times(
        decoded(*[{"timestamp": raw_timestamp} for raw_timestamp, _, _ in expected])
    )
    assert_same_rows(
        with_epoch_ms(repaired).select("timestamp", "clock", "event_ms"), expected
    )


def test_repair_times_leaves_tombstone_event_time_null(spark):
    repaired = clocks.repair_times(
        decode(create_records_df(spark, [None]), EVENTS_SUBJECT)
    )
    assert_same_rows(repaired.select("clock", "event_time"), [(None, None)])


def test_event_at_watermark_is_not_late_and_invalid_timestamp_does_not_advance_watermark(
    decoded,
):
    df = decoded(*[{"timestamp": NOON_MS + ms} for ms in (0, DAY, -5_000, -5_001, 1)])
    assert_same_rows(
        clocks.count_late_events_by_delay(df, [0, 5_000]),
        [(0, 4, 2, 0.5), (5_000, 4, 1, 0.25)],
    )


def test_conflict_audit_ignores_exact_duplicates_and_flags_changed_or_nulled_fields(
    decoded,
):
    retried = {"event_id": "retried", "page": None}
    changed = {"event_id": "changed"}
    df = decoded(retried, retried, changed, {**changed, "company": "", "page": None})
    expected = [("changed", 2, "company,page", NOON_MS, NOON_MS)]
    assert_same_rows(find_conflicting_events(df, ["user", "company", "page"]), expected)


def test_reader_impact_reports_incompatible_records_and_defaulted_or_dropped_fields(
    spark,
):
    base = record_schema(field("n", "int"))
    with_note = record_schema(
        field("n", "int"), field("note", ["null", "string"], default=None)
    )
    renamed_and_widened = record_schema(field("total", "long", aliases=["n"]))
    values = [
        to_wire_format(1, avro({"n": 1}, base)),
        to_wire_format(3, avro({"total": 1}, renamed_and_widened)),
        None,
        to_wire_format(2, b""),
    ]
    values += [
        to_wire_format(2, avro({"n": 1, "note": note}, with_note))
        for note in (None, "")
    ]
    impact = schema_audits.reader_impact(
        create_records_df(spark, values),
        make_subject(base, with_note, renamed_and_widened),
    )
    assert_same_rows(impact, [(1, 4, 1, 0, 1), (2, 4, 1, 1, 0), (3, 4, 0, 0, 1)])


def test_cube_counts_distinct_users_and_distinguishes_nulls_from_subtotals(spark):
    specs = [("ann", "view", 0, "acme")] * 2 + [
        ("ann", None, DAY, "acme"),
        ("ann", "view", DAY, None),
    ]
    specs += [
        ("", "view", DAY, None),
        (None, None, 0, "acme"),
        ("bob", "view", 2**63 - 1, "acme"),
    ]
    df = spark.createDataFrame(
        [(f"e{specs.index(spec)}", *spec, "/") for spec in specs],
        SCHEMAS["site_events"],
    )
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    levels = [
        [
            (day1, "acme", "view", 2, 1),
            (day1, "acme", None, 1, 0),
            (day2, "acme", None, 1, 1),
            (day2, None, "view", 2, 2),
        ],
        [
            (day1, "acme", None, 3, 1),
            (day2, "acme", None, 1, 1),
            (day2, None, None, 2, 2),
        ],
        [
            (day1, None, "view", 2, 1),
            (day1, None, None, 1, 0),
            (day2, None, None, 1, 1),
            (day2, None, "view", 2, 2),
        ],
        [(day1, None, None, 3, 1), (day2, None, None, 3, 2)],
        [
            (None, "acme", "view", 2, 1),
            (None, "acme", None, 2, 1),
            (None, None, "view", 2, 2),
        ],
        [(None, "acme", None, 4, 1), (None, None, None, 2, 2)],
        [(None, None, "view", 4, 2), (None, None, None, 2, 1)],
        [(None, None, None, 6, 2)],
    ]
    expected = [
        (level, *group) for level, groups in enumerate(levels) for group in groups
    ]
    assert_same_rows(traffic.action_cube(df), expected)
    assert_same_rows(traffic.action_cube(df.limit(0)), [])
