"""Tests for streaming jobs that pick up new schema versions. Registry outages and corrupt records are simulated."""

import logging

import pytest
from pyspark.errors import StreamingQueryException

from footfall.sources.registry import Subject
from footfall.streaming import evolution, monitoring
from footfall.streaming.aggregates import start_user_totals
from footfall.streaming.dedupe import start_deduplication
from footfall.streaming.evolution import follow_registry, start_outcome_counts
from footfall.streaming.ingest import start_click_ingest
from footfall.streaming.landing import start_typed_landing
from footfall.streaming.sinks import AVAILABLE_NOW
from tests.compare import assert_same_rows
from tests.records import (
    EVENTS_SUBJECT,
    append_to_topic,
    encode_event,
    to_wire_format,
    record,
)

OLDER_EVENTS_SUBJECT = EVENTS_SUBJECT.without(3, 4, 5, 6)


def make_stub_registry(*responses):
    """Build a fetch function that returns or raises each response in order, then repeats the last one."""
    remaining = list(responses)

    def fetch():
        response = remaining.pop(0) if len(remaining) > 1 else remaining[0]
        if isinstance(response, Exception):
            raise response
        return response

    return fetch


def test_strict_ingest_retries_on_unknown_schema_version_but_fails_on_corrupt_record(
    work,
):
    topic = work.topic("events", maxFilesPerTrigger="1")
    clicks = work.table("clicks")
    for offset, version in enumerate([2, 5, 2]):
        append_to_topic(topic, record(offset, encode_event(f"e{offset}", version)))

    def start_query(subject):
        return start_click_ingest(
            topic, subject, clicks, work.checkpoint, trigger=AVAILABLE_NOW
        )

    follow_registry(
        start_query, make_stub_registry(OLDER_EVENTS_SUBJECT, EVENTS_SUBJECT)
    )
    assert_same_rows(clicks.read().select("event_id"), [("e0",), ("e1",), ("e2",)])
    append_to_topic(topic, record(9, b"cut"))
    with pytest.raises(StreamingQueryException, match="offset 9"):
        follow_registry(start_query, make_stub_registry(EVENTS_SUBJECT))


def test_typed_landing_survives_registry_outage_and_adds_new_column(
    spark, work, monkeypatch
):
    topic = work.topic("events").create()
    events = work.table("events")
    started_subjects = []
    monkeypatch.setattr(monitoring, "_POLL_SECONDS", 0.2)

    def start_query(subject):
        started_subjects.append(subject)
        append_to_topic(
            topic,
            record(
                len(started_subjects),
                encode_event(version=subject.version().version, page="/new"),
            ),
        )
        trigger = (
            AVAILABLE_NOW
            if subject == EVENTS_SUBJECT
            else {"processingTime": "0 seconds"}
        )
        query = start_typed_landing(
            topic, subject, events, work.checkpoint, start="earliest", trigger=trigger
        )
        query.processAllAvailable()
        return query

    follow_registry(
        start_query,
        make_stub_registry(
            OLDER_EVENTS_SUBJECT,
            OSError("made-up outage"),
            OLDER_EVENTS_SUBJECT,
            EVENTS_SUBJECT,
        ),
    )
    assert (
        started_subjects == [OLDER_EVENTS_SUBJECT, EVENTS_SUBJECT]
        and not spark.streams.active
    )
    assert_same_rows(events.read().select("offset", "page"), [(1, None), (2, "/new")])


@pytest.mark.parametrize("job", [start_user_totals, start_deduplication])
def test_lenient_job_refreshes_schemas_before_skipping_and_logs_skipped_count(
    work, caplog, job
):
    topic = work.topic("events")
    table = work.table("table")
    values = [
        encode_event("a", 2),
        encode_event("b", 5, user="bob"),
        to_wire_format(99, b""),
        to_wire_format(98, b""),
        b"cut",
    ]
    append_to_topic(
        topic, *[record(offset, value) for offset, value in enumerate(values)]
    )

    def start_query(subject):
        return job(topic, subject, table, work.checkpoint, trigger=AVAILABLE_NOW)

    with caplog.at_level(logging.WARNING, "footfall"):
        follow_registry(
            start_query, make_stub_registry(OLDER_EVENTS_SUBJECT, EVENTS_SUBJECT)
        )
    assert_same_rows(table.read().select("user"), [("ann",), ("bob",)])
    assert "'damaged_values': 3" in caplog.text or "3 damaged values" in caplog.text


def test_outcome_counts_skip_no_records_during_registry_outage(work, monkeypatch):
    topic = work.topic("events")
    counts = work.table("counts")
    monkeypatch.setattr(evolution, "_RETRY_SECONDS", (0,))

    def run_job(*responses):
        fetch = make_stub_registry(*responses)
        monkeypatch.setattr(Subject, "load", lambda *_: fetch())
        monitoring.catch_up(
            start_outcome_counts,
            topic,
            "https://registry.example",
            counts,
            work.checkpoint,
        )

    append_to_topic(
        topic, record(0, encode_event(version=2)), record(1, None), record(2, b"cut")
    )
    run_job(OLDER_EVENTS_SUBJECT)
    values = [
        encode_event(version=2),
        encode_event(version=5),
        to_wire_format(99, b""),
        None,
    ]
    append_to_topic(
        topic, *[record(offset, value) for offset, value in enumerate(values, 3)]
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_job(OLDER_EVENTS_SUBJECT, OSError("made-up outage"))
    assert counts.read().count() == 3
    run_job(OLDER_EVENTS_SUBJECT, OSError("made-up outage"), EVENTS_SUBJECT)
    expected_skipped = [
        ("tombstone", None, None, 2),
        ("damaged", None, None, 1),
        ("unknown_schema", None, None, 1),
    ]
    assert_same_rows(
        counts.read(),
        [("decoded", 2, "click", 2), ("decoded", 5, "click", 1), *expected_skipped],
    )
