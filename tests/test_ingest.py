"""End-to-end tests from producer to topic to table: restarts, failures and schema evolution. All faults are simulated."""

import json
import logging
import zlib
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.functions.avro_types import SchemaError
from footfall.functions.times import MINUTE
from footfall.operators import click_table
from footfall.operators.batch_consumer import consume
from footfall.operators.publishing import publish, register_and_publish
from footfall.operators.records import decode
from footfall.operators.recovery import redrive
from footfall.session import configured
from footfall.sources import tables, topics
from footfall.sources.dataset import SCHEMAS
from footfall.sources.paths import SharedPath
from footfall.sources.positions import OFFSETS_SCHEMA, end_positions
from footfall.sources.tables import Table
from footfall.sources.topics import StoredTopic
from footfall.streaming.checkpoints import CheckpointMismatch
from footfall.streaming.ingest import rebuild_clicks, start_click_ingest
from footfall.streaming.landing import (
    start_preview,
    start_raw_landing,
    start_typed_landing,
)
from footfall.streaming.monitoring import MonitoredTopic, catch_up, monitor_query
from footfall.streaming.publishing import start_publishing
from footfall.streaming.quarantine import start_validation
from footfall.streaming.sinks import AVAILABLE_NOW
from footfall.streaming.sql import start_sql_insert
from tests.compare import assert_same_rows, collect_rows
from tests.records import (
    EVENT_VERSIONS,
    EVENTS_SUBJECT,
    NOON_MS,
    append_to_topic,
    encode_event,
    field,
    record,
    record_schema,
    make_subject,
)

IMMEDIATE_TRIGGER = {"processingTime": "0 seconds"}

SENT_EVENTS = [
    ("a", "ann", "click", -1, "", "/"),
    ("b", "", "view", 2**63 - 1, "acme", None),
    ("c", None, "click", 0, "acme", "/"),
]


@pytest.fixture
def topic(work) -> StoredTopic:
    return work.topic("events").create()


@pytest.fixture
def table(work) -> Table:
    return work.table("landed")


@pytest.fixture(params=["one table", "with quarantine"])
def on_damage(request, work) -> str | Table:
    """Run with and without a quarantine table, since quarantining adds a second stream to the ingest."""
    return "skip" if request.param == "one table" else work.table("quarantine")


@pytest.fixture
def ingest(work, topic, table, on_damage):
    def run_ingest(checkpoint: str = work.checkpoint, **options) -> None:
        catch_up(
            start_click_ingest,
            topic,
            EVENTS_SUBJECT,
            table,
            checkpoint,
            on_damage=on_damage,
            **options,
        )

    return run_ingest


def send(topic: StoredTopic, event_ids: str, **fields) -> None:
    """Append one event per character of `event_ids`, using the character's code point as the offset."""
    append_to_topic(
        topic,
        *[
            record(ord(event_id), encode_event(event_id, **fields))
            for event_id in event_ids
        ],
    )


def ids(table: Table) -> str:
    return "".join(sorted(row.event_id or "?" for row in table.read().collect()))


def test_publish_round_trips_valid_events_and_stores_rejected_events(
    spark, work, topic
):
    events_df = spark.createDataFrame(SENT_EVENTS, SCHEMAS["site_events"])
    rejected_table = work.table("refused")
    for _ in range(2):
        assert publish(
            events_df, EVENTS_SUBJECT.version(), topic, refused=rejected_table
        ) == (2, 1)
    assert_same_rows(
        decode(topic.read(), EVENTS_SUBJECT).select(*events_df.columns),
        SENT_EVENTS[:2] * 2,
    )
    assert_same_rows(rejected_table.read(), [(*SENT_EVENTS[2], "user is null")] * 2)
    records = topic.read().collect()
    assert all(row.partition == zlib.crc32(row.key) % 3 for row in records)
    assert len({row.offset for row in records}) == 4


def test_publish_rescans_end_offsets_only_after_external_write(
    spark, topic, monkeypatch
):
    events_df = spark.createDataFrame(SENT_EVENTS[:2], SCHEMAS["site_events"])
    scans = []
    monkeypatch.setattr(
        topics,
        "end_positions",
        lambda records: scans.append(records) or end_positions(records),
    )
    for batch_df in (events_df, events_df.where("event_id = 'none'"), events_df):
        publish(batch_df, EVENTS_SUBJECT.version(), topic)
    assert len(scans) == 1
    append_to_topic(topic, record(2**50, None))
    publish(events_df, EVENTS_SUBJECT.version(), topic)
    assert len(scans) == 2
    assert collect_rows(topic.read().orderBy("offset").select("key")) == [
        (b"a",),
        (b"b",),
    ] * 2 + [(None,), (b"a",), (b"b",)]
    assert topic.read().select("offset").distinct().count() == 7


def test_batch_publish_does_not_move_files(spark, topic, monkeypatch):
    monkeypatch.delattr(SharedPath, "move_to")
    assert publish(
        spark.createDataFrame(SENT_EVENTS, SCHEMAS["site_events"]),
        EVENTS_SUBJECT.version(),
        topic,
    ) == (2, 1)


@pytest.mark.parametrize(
    ("value", "sent"),
    [
        ("timestamp_micros(1742558400123999)", 1742558400123),
        ("timestamp_micros(-1)", -1),
        # This local time does not exist in the session time zone (DST gap).
        ("TIMESTAMP_NTZ '2025-03-30 02:30:00.123'", 1743301800123),
        ("DATE '1970-01-02'", 86_400_000),
        ("12.0D", 12),
        ("12.5D", None),
        ("12.5BD", None),
        ("1E30D", None),
    ],
)
def test_publish_converts_timestamps_to_epoch_millis_and_rejects_lossy_casts(
    spark, topic, value, sent
):
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        events_df = spark.sql(
            f"SELECT 'e' AS event_id, 'ann' AS user, 'click' AS action, {value} AS timestamp"
        )
        assert publish(events_df, EVENTS_SUBJECT.version(), topic) == (
            sent is not None,
            sent is None,
        )
    assert collect_rows(decode(topic.read(), EVENTS_SUBJECT).select("timestamp")) == [
        (sent,)
    ] * (sent is not None)


def test_producer_registers_schema_once_and_publishes_nothing_if_incompatible(
    spark, work, topic
):
    events_df = spark.createDataFrame(SENT_EVENTS[:1], SCHEMAS["site_events"])
    registry = work.table("registry")
    schema = EVENT_VERSIONS[2][1]
    for _ in range(2):
        assert register_and_publish(events_df, json.dumps(schema), registry, topic) == (
            1,
            0,
        )
    incompatible_schema = record_schema(*schema["fields"], field("page", "string"))
    with pytest.raises(SchemaError):
        register_and_publish(
            events_df, json.dumps(incompatible_schema), registry, topic
        )
    assert (registry.read().count(), topic.read().count()) == (1, 2)


def test_pinned_reader_version_ignores_default_from_later_schema(
    work, topic, table, on_damage
):
    schema_v1 = EVENT_VERSIONS[1][1]
    schema_v2 = EVENT_VERSIONS[2][1]
    subject = make_subject(
        schema_v1,
        schema_v2,
        record_schema(
            *schema_v1["fields"], field("company", "string", default="unknown")
        ),
    )
    send(topic, "a", version=1)
    catch_up(
        start_click_ingest,
        topic,
        subject,
        table,
        work.checkpoint,
        on_damage=on_damage,
        version=2,
    )
    assert collect_rows(table.read().select("company")) == [("",)]


def test_stream_is_published_once_across_restarts(spark, work, topic):
    input_path = str(work.folder / "inbox")
    rejected_table = work.table("refused")
    for rows in (SENT_EVENTS[:1], SENT_EVENTS[1:]):
        spark.createDataFrame(rows, SCHEMAS["site_events"]).coalesce(1).write.mode(
            "append"
        ).parquet(input_path)
        events_df = spark.readStream.schema(SCHEMAS["site_events"]).parquet(input_path)
        catch_up(
            start_publishing,
            events_df,
            EVENTS_SUBJECT.version(),
            topic,
            work.checkpoint,
            refused=rejected_table,
        )
    assert collect_rows(topic.read().orderBy("offset").select("key")) == [
        (b"a",),
        (b"b",),
    ]
    assert ids(rejected_table) == "c"


def test_ingest_keeps_late_and_duplicate_events_and_writes_each_record_once(
    topic, table, ingest
):
    send(topic, "ab", timestamp=NOON_MS)
    ingest()
    append_to_topic(
        topic,
        record(200, encode_event("b", timestamp=NOON_MS)),
        record(201, encode_event("c", timestamp=NOON_MS - MINUTE)),
    )
    ingest()
    ingest()
    assert ids(table) == "abbc"
    assert table.read().columns == [
        "event_id",
        "user",
        "action",
        "event_time",
        "company",
    ]


def test_running_ingest_processes_new_records_and_tracks_watermark(
    work, topic, table, on_damage
):
    query = start_click_ingest(
        topic,
        EVENTS_SUBJECT,
        table,
        work.checkpoint,
        on_damage=on_damage,
        trigger=IMMEDIATE_TRIGGER,
    )
    try:
        for event_id in "ab":
            send(topic, event_id)
            query.processAllAvailable()
        assert ids(table) == "ab"
        assert query.lastProgress.eventTime["watermark"] == "2025-03-21T11:59:55.000Z"
    finally:
        query.stop()


def test_task_failure_mid_batch_exposes_no_partial_writes(
    work, topic, table, ingest, monkeypatch
):
    send(topic, "a")
    ingest()
    for event_id in "bcd":
        send(topic, event_id)
    original_stream = StoredTopic.stream
    failing_filter = F.assert_true(
        F.col("offset") != ord("d"), "made-up crash"
    ).isNull()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(
            StoredTopic,
            "stream",
            lambda *args: original_stream(*args).where(failing_filter),
        )
        ingest()
    assert ids(table) == "a"
    ingest()
    assert ids(table) == "abcd"


def test_strict_ingest_does_not_commit_batch_with_corrupt_record(work, topic, table):
    send(topic, "a")
    catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    send(topic, "b")
    append_to_topic(topic, record(300, b"cut", partition=2))
    with pytest.raises(StreamingQueryException, match="partition 2, offset 300"):
        catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    assert ids(table) == "a"


def test_ingest_rejects_mismatched_checkpoint_and_table(work, topic, table, ingest):
    send(topic, "a")
    ingest()
    with pytest.raises(CheckpointMismatch):
        ingest(f"{work.checkpoint}-new")
    with pytest.raises(CheckpointMismatch):
        catch_up(
            start_click_ingest,
            topic,
            EVENTS_SUBJECT,
            work.table("new"),
            work.checkpoint,
        )
    populated_table = work.table("filled").create_from(table.read())
    with pytest.raises(CheckpointMismatch):
        catch_up(
            start_click_ingest,
            topic,
            EVENTS_SUBJECT,
            populated_table,
            f"{work.checkpoint}-new",
        )


def test_ingest_resumes_after_table_is_dropped_from_catalog(
    spark, topic, table, ingest
):
    send(topic, "a")
    ingest()
    spark.sql(f"DROP TABLE {table.name}")
    send(topic, "b")
    ingest()
    assert ids(table) == "ab"


def test_ingest_resumes_after_erasure_and_compaction(spark, topic, table, ingest):
    send(topic, "a")
    send(topic, "b", user="bob")
    ingest()
    click_table.erase(table, spark.sql("SELECT 'bob' AS user"))
    send(topic, "c")
    ingest()
    click_table.compact(table)
    send(topic, "d", timestamp=0)
    ingest()
    assert_same_rows(
        table.read().selectExpr("event_id", "string(day)"),
        [("a", "2025-03-21"), ("c", "2025-03-21"), ("d", "1970-01-01")],
    )


def test_ingest_rejects_table_rewritten_during_uncommitted_batch(work, topic, table):
    send(topic, "a")
    catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    append_to_topic(topic, record(300, b"cut"))
    with pytest.raises(StreamingQueryException):
        catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    table.replace(table.read())
    with pytest.raises(CheckpointMismatch, match="batch 1 was unfinished"):
        catch_up(
            start_click_ingest,
            topic,
            EVENTS_SUBJECT,
            table,
            work.checkpoint,
            on_damage="skip",
        )


@pytest.mark.parametrize("compacted", [False, True])
def test_table_maintenance_is_blocked_between_crash_and_restart(
    spark, work, topic, table, ingest, compacted
):
    send(topic, "a")
    ingest()
    if compacted:
        click_table.compact(table)
    send(topic, "bcd")
    ingest()
    # Simulate a crash after the batch is committed to the table but before the checkpoint commit.
    SharedPath(spark, work.checkpoint).first("/*/commits/1").discard()
    for run_maintenance in (
        lambda: click_table.compact(table),
        lambda: click_table.merge(table, topic.read(), EVENTS_SUBJECT),
        lambda: click_table.backfill(
            table, topic.read(), EVENTS_SUBJECT, [date(2025, 3, 21)]
        ),
        lambda: click_table.erase(table, spark.sql("SELECT 'ann' AS user")),
    ):
        with pytest.raises(CheckpointMismatch, match="batch 1 .* is unfinished"):
            run_maintenance()
    ingest()
    click_table.compact(table)
    assert ids(table) == "abcd"


def test_target_and_quarantine_tables_commit_through_sink_metadata_log(
    spark, work, topic, table
):
    quarantine = work.table("quarantine")
    append_to_topic(topic, record(0, encode_event("a")), record(1, b"cut"))
    catch_up(
        start_click_ingest,
        topic,
        EVENTS_SUBJECT,
        table,
        work.checkpoint,
        on_damage=quarantine,
    )
    assert all(
        (sink.folder() / "_spark_metadata").exists() and sink.read().count() == 1
        for sink in (table, quarantine)
    )
    assert not spark.streams.active


def test_erasure_removes_user_from_all_table_versions_after_rebuild_and_compaction(
    spark, work, topic, table
):
    send(topic, "a")
    send(topic, "b", user="bob")
    for _ in range(3):
        rebuild_clicks(topic, EVENTS_SUBJECT, table, work.checkpoint)
        assert table.superseded_folders() == []
    click_table.merge(table, topic.read(), EVENTS_SUBJECT)
    click_table.compact(table)
    click_table.erase(table, spark.sql("SELECT 'bob' AS user"))
    files = Path(urlparse(str(work.folder)).path).glob("landed*/**/*.parquet")
    assert {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user"].to_pylist()
    } == {"ann"}


def test_erasure_reports_table_versions_from_earlier_runs_without_deleting_them(
    spark, work, topic, table, monkeypatch
):
    send(topic, "a")
    catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    monkeypatch.setattr(tables, "_own_folders", set())
    click_table.compact(table)
    with pytest.raises(click_table.ErasureIncomplete, match="remove .*/landed$"):
        click_table.erase(table, spark.sql("SELECT 'ann' AS user"))
    assert ids(table) == "" and spark.read.parquet(table.location).count() == 1


def test_rebuild_resets_table_and_checkpoint_and_ingest_resumes(
    spark, work, topic, table, ingest, on_damage
):
    send(topic, "ab")
    send(topic, "c", action="view")
    ingest(action="view")
    for table_ref in (table, Table(spark, table.name)):
        rebuild_clicks(
            topic, EVENTS_SUBJECT, table_ref, work.checkpoint, on_damage=on_damage
        )
        assert ids(table) == "ab" and not spark.streams.active
    send(topic, "d")
    ingest()
    assert ids(table) == "abd"


def test_managed_table_supports_ingest_and_rebuild(spark, work, topic):
    table = Table(
        spark, f"{work.folder.name}_managed.clicks", properties={"owner.team": "web's"}
    )
    send(topic, "ab")
    catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    rebuild_clicks(topic, EVENTS_SUBJECT, table, work.checkpoint)
    assert ids(table) == "ab"
    assert ("owner.team", "web's") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_orc_table_supports_ingest_before_and_after_compaction(
    spark, work, topic, table
):
    table = Table(spark, table.name, table.location, provider="orc")
    for event_ids in ("ab", "c"):
        send(topic, event_ids)
        catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
        click_table.compact(table)
    assert ids(table) == "abc"
    assert [file.rpartition(".")[2] for file in table.read().inputFiles()] == ["orc"]


def test_landing_respects_starting_offsets_across_many_partitions(work, topic, table):
    append_to_topic(
        topic,
        *[
            record(offset, encode_event(), partition=partition)
            for partition in range(100)
            for offset in (4, 5)
        ],
    )
    catch_up(
        start_typed_landing,
        topic,
        EVENTS_SUBJECT,
        table,
        work.checkpoint,
        start=dict.fromkeys(range(99), 5),
    )
    assert_same_rows(
        table.read().select("partition", "offset"),
        [(99, 4), *[(partition, 5) for partition in range(100)]],
    )


@pytest.mark.parametrize("job", [start_raw_landing, start_typed_landing])
def test_landing_skips_backlog_only_on_first_start(work, topic, table, job):
    for event_ids in ("ab", "c", "d"):
        send(topic, event_ids)
        catch_up(job, topic, EVENTS_SUBJECT, table, work.checkpoint)
    assert ids(table) == "cd"


@pytest.mark.parametrize("job", [start_raw_landing, start_typed_landing])
def test_schema_evolution_adds_column_without_rewriting_files(work, topic, table, job):
    send(topic, "a", version=2)
    catch_up(
        job,
        topic,
        EVENTS_SUBJECT.without(3, 4, 5, 6),
        table,
        work.checkpoint,
        start="earliest",
    )
    original_files = set(table.read().inputFiles())
    send(topic, "b", page="/new")
    catch_up(job, topic, EVENTS_SUBJECT, table, work.checkpoint)
    assert_same_rows(
        table.read().select("event_id", "page"), [("a", None), ("b", "/new")]
    )
    assert original_files < set(table.read().inputFiles())
    assert table.add_missing_columns(table.read().schema) == []


def test_raw_landing_logs_undecodable_value_count(work, topic, table, caplog):
    append_to_topic(
        topic, record(0, encode_event("a")), record(1, None), record(2, b"cut")
    )
    with caplog.at_level(logging.WARNING):
        catch_up(
            start_raw_landing,
            topic,
            EVENTS_SUBJECT,
            table,
            work.checkpoint,
            start="earliest",
        )
    assert ids(table) == "??a"
    assert "'unreadable_values': 1" in caplog.text


def test_preview_prints_new_records_untruncated_and_does_not_persist_offsets(
    topic, tmp_path
):
    console_path = tmp_path / "console"
    page = "/long" * 4_000
    for backlog_id, new_id in ("ab", "cd"):
        send(topic, backlog_id)
        query = start_preview(
            topic, EVENTS_SUBJECT, console=str(console_path), trigger=IMMEDIATE_TRIGGER
        )
        send(topic, new_id, page=page)
        query.processAllAvailable()
        query.stop()
    printed_rows = [json.loads(line) for line in console_path.read_text().splitlines()]
    assert [(row["event_id"], row["page"]) for row in printed_rows] == [
        ("b", page),
        ("d", page),
    ]


def test_preview_transcript_matches_console_output(topic, table, tmp_path):
    console_path = tmp_path / "console"
    append_to_topic(
        topic,
        record(0, encode_event("a")),
        record(1, None),
        record(2, encode_event("b")),
    )
    catch_up(
        start_preview,
        topic,
        EVENTS_SUBJECT,
        start="earliest",
        console=str(console_path),
        transcript=table,
    )
    assert_same_rows(
        [
            tuple(json.loads(line).values())
            for line in console_path.read_text().splitlines()
        ],
        table.read(),
    )
    assert ids(table) == "?ab"


def test_streaming_sql_closes_windows_at_watermark_and_logs_late_rows(
    work, topic, table, caplog
):
    query = """SELECT unix_millis(window.start) AS ms, "user", count(*) AS n
               FROM event_stream GROUP BY window(event_time, '1 minute'), "user" """
    send(topic, "ab", timestamp=NOON_MS)
    append_to_topic(
        topic,
        record(
            200, encode_event(timestamp=NOON_MS + 2 * MINUTE), ms=NOON_MS + 2 * MINUTE
        ),
    )
    catch_up(
        start_sql_insert, topic, EVENTS_SUBJECT, table, work.checkpoint, query=query
    )
    append_to_topic(
        topic, record(201, encode_event(timestamp=NOON_MS), ms=NOON_MS + 3 * MINUTE)
    )
    with caplog.at_level(logging.WARNING):
        catch_up(
            start_sql_insert, topic, EVENTS_SUBJECT, table, work.checkpoint, query=query
        )
    assert_same_rows(table.read(), [(NOON_MS, "ann", 2)])
    assert "1 rows were dropped as late" in caplog.text


def test_client_clock_skew_does_not_close_windows_early(work, topic, table):
    query = "SELECT count(*) AS n FROM event_stream GROUP BY window(event_time, '10 seconds')"
    for event_id, timestamp_ms in zip(
        "abc", [NOON_MS + 500_000 * MINUTE, NOON_MS, NOON_MS + MINUTE]
    ):
        send(topic, event_id, timestamp=timestamp_ms)
        catch_up(
            start_sql_insert, topic, EVENTS_SUBJECT, table, work.checkpoint, query=query
        )
    assert_same_rows(table.read(), [(2,)])


def test_redrive_rejects_click_table_and_leaves_it_unchanged(work, topic, table):
    quarantine = work.table("quarantine")
    send(topic, "a", version=5)
    catch_up(
        start_click_ingest,
        topic,
        EVENTS_SUBJECT.without(5),
        table,
        work.checkpoint,
        on_damage=quarantine,
    )
    with pytest.raises(ValueError, match="partition"):
        redrive(quarantine, table, EVENTS_SUBJECT)
    assert len(table.read().columns) == 5 and quarantine.read().count() == 1


def test_batch_consumer_writes_no_duplicates_after_failed_offset_commit(
    work, topic, table, monkeypatch
):
    offsets_table = work.table("offsets").declare(OFFSETS_SCHEMA)
    send(topic, "ab")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        consume(topic, EVENTS_SUBJECT, table, offsets_table, "export")
    append_to_topic(topic, record(200, encode_event("c")), record(7, None, partition=1))
    for _ in range(2):
        assert consume(topic, EVENTS_SUBJECT, table, offsets_table, "export") == {
            0: 201,
            1: 8,
        }
    assert ids(table) == "abc"


def test_redrive_recovers_each_record_once_after_partial_failure(
    work, topic, table, monkeypatch
):
    quarantine = work.table("quarantine")
    values = [encode_event("a"), encode_event("b", version=5), b"cut", None]
    append_to_topic(
        topic, *[record(offset, value) for offset, value in enumerate(values)]
    )
    catch_up(
        start_validation,
        topic,
        EVENTS_SUBJECT.without(5),
        table,
        work.checkpoint,
        quarantine=quarantine,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        redrive(quarantine, table, EVENTS_SUBJECT)
    assert_same_rows(
        redrive(quarantine, table, EVENTS_SUBJECT).select("offset", "recovered"),
        [(1, True), (2, False)],
    )
    assert_same_rows(
        redrive(quarantine, table, EVENTS_SUBJECT).select("offset", "recovered"),
        [(2, False)],
    )
    send(topic, "c", version=5)
    catch_up(
        start_validation,
        topic,
        EVENTS_SUBJECT,
        table,
        work.checkpoint,
        quarantine=quarantine,
    )
    assert ids(table) == "abc"
    assert_same_rows(
        quarantine.read().select("value", "reason"), [(b"cut", "too_short")]
    )


def test_progress_report_tracks_remaining_backlog(work, table):
    topic = work.topic("events", maxFilesPerTrigger="1")
    progress_table = work.table("progress")
    for batches in (["abc", "de"], ["f"]):
        for event_ids in batches:
            send(topic, event_ids)
        monitored = MonitoredTopic(topic, progress_table)
        monitor_query(
            start_click_ingest(
                monitored, EVENTS_SUBJECT, table, work.checkpoint, trigger=AVAILABLE_NOW
            ),
            monitored.record,
        )
    assert_same_rows(
        progress_table.read().select("batch_id", "records", "backlog_records"),
        [(0, 3, 2), (1, 2, 0), (2, 1, 0)],
    )
    valid_metrics_filter = (
        "duration_ms >= write_ms AND records_per_second > 0 AND commit_delay_ms > 0"
    )
    assert progress_table.read().where(valid_metrics_filter).count() == 3


def test_progress_report_is_accurate_after_unmonitored_batches_and_until_failure(
    work, table
):
    topic = work.topic("events", maxFilesPerTrigger="1")
    progress_table = work.table("progress")
    send(topic, "abc")
    catch_up(start_click_ingest, topic, EVENTS_SUBJECT, table, work.checkpoint)
    send(topic, "de")
    append_to_topic(topic, record(300, b"cut"))
    monitored = MonitoredTopic(topic, progress_table)
    with pytest.raises(StreamingQueryException, match="offset 300"):
        monitor_query(
            start_click_ingest(
                monitored, EVENTS_SUBJECT, table, work.checkpoint, trigger=AVAILABLE_NOW
            ),
            monitored.record,
        )
    assert_same_rows(
        progress_table.read().select("batch_id", "records", "backlog_records"),
        [(1, 2, 1)],
    )
