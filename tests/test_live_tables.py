"""Each live table must end up the same however its topic is cut into batches, and whatever interrupts it."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, MINUTE
from footfall.operators import ordered
from footfall.plans import ingestion, live
from footfall.session import configured
from footfall.sources.commits import SINK_LOG_DIR
from footfall.sources.paths import SharedPath
from footfall.sources.tables import ColumnTypeChanged
from footfall.sources.topics import StoredTopic
from footfall.streaming.aggregates import start_sessions, start_user_totals
from footfall.streaming.alerts import start_silence_alerts
from footfall.streaming.checkpoints import CheckpointMismatch, get_last_batch_id
from footfall.streaming.dedupe import start_deduplication
from footfall.streaming.in_order import RANGE_RECORDS_KEY, for_each_offset_range
from footfall.streaming.monitoring import MonitoredTopic, catch_up, monitor_query
from footfall.streaming.profiles import start_click_enrichment, start_profile_mirror
from footfall.streaming.sinks import AVAILABLE_NOW, Batch
from footfall.streaming.upserts import COMPACTION_INTERVAL_KEY
from footfall.streaming.watermarks import start_late_routing
from tests.compare import assert_matches_sql, assert_same_rows
from tests.records import (
    EVENTS_SUBJECT,
    NOON_MS,
    PROFILES_SUBJECT,
    append_to_topic,
    encode_event,
    encode_profile,
    record,
)
from tests.statements import SQL_STATEMENTS

OFFSET_ORDERED_QUERIES = [live.stream_closed_windows, live.stream_route_late_events]
SINK_QUERIES = [
    *OFFSET_ORDERED_QUERIES,
    live.stream_dedupe_events,
    live.stream_enrich_clicks,
    live.stream_view_click_join,
]
INGESTION_QUERIES = [ingestion.ingest_clicks, ingestion.quarantine_damaged_records]
INGESTION_QUERIES += [
    plan for plan in SQL_STATEMENTS if plan.__module__ == live.__name__
]


def inject_failure_after(function):
    """The function, followed by a made-up crash."""

    def crash(*arguments):
        function(*arguments)
        raise RuntimeError("made-up crash")

    return crash


@pytest.mark.parametrize("plan", INGESTION_QUERIES, ids=lambda plan: plan.__name__)
def test_batches_stops_and_crashes_change_nothing(
    spark, work, awkward, monkeypatch, plan
):
    move_to = SharedPath.move_to
    stream = StoredTopic.stream
    sink = Batch.sink

    def failing_tasks(topic: StoredTopic):
        return stream(topic).where(
            F.assert_true(F.hash("offset") % 20 != 0, "made-up crash").isNull()
        )

    def move_one_file(path: SharedPath, target: SharedPath) -> None:
        (inject_failure_after(move_to) if path.name.startswith("part-") else move_to)(
            path, target
        )

    def sink_uncommitted(batch: Batch, table, *arguments) -> None:
        sink(batch, table, *arguments)
        log = table.folder() / SINK_LOG_DIR
        (log / get_last_batch_id(log)).discard()

    def catch_up_roughly(job, topic, *arguments, **options):
        records = topic.read()
        growing = work.topic(topic.name)
        low, high = records.approxQuantile("offset", [0.3, 0.6], 0)
        in_order = (F.col("offset") > low).cast("int") + (F.col("offset") > high).cast(
            "int"
        )
        part = (
            in_order
            if plan in OFFSET_ORDERED_QUERIES
            else F.pmod(F.hash("offset", "partition"), F.lit(3))
        )
        faults = [
            None,
            (SharedPath, "move_to", move_one_file),
            (Batch, "append", inject_failure_after(Batch.append)),
        ]
        if plan is ingestion.ingest_clicks:
            faults = [
                None,
                (StoredTopic, "stream", failing_tasks),
                (StoredTopic, "stream", failing_tasks),
            ]
        if plan in SINK_QUERIES:
            faults = [
                None,
                (Batch, "sink", inject_failure_after(sink_uncommitted)),
                (Batch, "sink", inject_failure_after(sink)),
            ]
        for number, fault in enumerate(faults):
            growing.store(records.where(part == number))
            if fault:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(*fault)
                    catch_up(job, growing, *arguments, **options)
            catch_up(job, growing, *arguments, **options)

    monkeypatch.setattr(f"{plan.__module__}.catch_up", catch_up_roughly)
    with configured(spark, {COMPACTION_INTERVAL_KEY: "2"}):
        assert_matches_sql(plan(spark, awkward), SQL_STATEMENTS[plan], awkward)


@pytest.mark.parametrize(
    "plan",
    [*OFFSET_ORDERED_QUERIES, live.stream_dedupe_events],
    ids=lambda plan: plan.__name__,
)
def test_a_file_for_each_partition_and_small_ranges_change_nothing(
    spark, work, awkward, monkeypatch, plan
):
    def catch_up_by_files(job, topic, *arguments, **options):
        by_partition = work.topic(topic.name, maxFilesPerTrigger="1")
        for partition in range(3):
            by_partition.store(topic.read().where(F.col("partition") == partition))
        catch_up(job, by_partition, *arguments, **options)

    monkeypatch.setattr(live, "catch_up", catch_up_by_files)
    with configured(spark, {RANGE_RECORDS_KEY: "250"}):
        assert_matches_sql(plan(spark, awkward), SQL_STATEMENTS[plan], awkward)


@pytest.mark.parametrize("plan", SINK_QUERIES, ids=lambda plan: plan.__name__)
def test_a_job_that_only_appends_moves_no_data_file(spark, awkward, monkeypatch, plan):
    move_to = SharedPath.move_to

    def move_notes_only(path: SharedPath, target: SharedPath) -> None:
        assert not path.name.startswith("part-"), "a data file was moved"
        move_to(path, target)

    monkeypatch.setattr(SharedPath, "move_to", move_notes_only)
    assert_matches_sql(plan(spark, awkward), SQL_STATEMENTS[plan], awkward)


def test_the_sink_lands_each_batch_once_across_gaps_log_compaction_and_a_rewrite(
    spark, work
):
    table = work.table("numbers").declare("id BIGINT")

    def land(*numbers: int) -> None:
        for number in numbers:
            rows = spark.range(number, number + 2, numPartitions=1)
            Batch(rows, number, work.folder / "batches" / number).sink(table, rows)

    land(0, *range(0, 20, 2), 18, 20, 20)
    assert_same_rows(table.read(), spark.range(22))
    table.replace(table.read())
    with pytest.raises(CheckpointMismatch, match="batch 20 was unfinished"):
        land(20)
    land(22, 22)
    assert_same_rows(table.read(), spark.range(24))


def test_records_wait_for_the_slowest_partition_and_one_from_the_past_stops_the_job(
    work,
):
    topic = work.topic("events", partitions=2)
    offsets = []

    def note(batch: Batch, _: None) -> None:
        offsets.extend(sorted(row.offset for row in batch.rows.collect()))

    def processed_after(partition: int, *arriving: int) -> list[int]:
        append_to_topic(
            topic,
            *[
                record(offset, encode_event(), partition=partition)
                for offset in arriving
            ],
        )
        progress = work.folder / "progress"
        monitor_query(
            for_each_offset_range(
                topic,
                EVENTS_SUBJECT,
                note,
                progress,
                AVAILABLE_NOW,
                across_partitions=True,
                hold_back=True,
            )
        )
        return offsets

    assert processed_after(0, 9, 20) == []
    assert processed_after(1, 5, 12) == [5, 9, 12]
    assert processed_after(1, 30) == [5, 9, 12, 20]
    with pytest.raises(StreamingQueryException, match="1 records arrived below"):
        processed_after(0, 3)


def run_late_event_routing(work, topic):
    main = work.table("on_time")
    side = work.table("set_aside")
    catch_up(
        start_late_routing,
        topic,
        EVENTS_SUBJECT,
        main,
        work.checkpoint,
        side_table=side,
    )
    return (
        main.read()
        .unionByName(side.read())
        .select("partition", "offset", "route", "behind_ms")
    )


@pytest.mark.parametrize("monitored", [False, True])
def test_routing_makes_no_pass_only_to_count(spark, work, monkeypatch, monitored):
    topic = work.topic("web events")
    rows_read = spark.sparkContext.accumulator(0)
    sizes = []
    append_to_topic(
        topic,
        *[record(offset, encode_event(), partition=offset % 2) for offset in range(6)],
    )
    read = StoredTopic.read
    cut_points = ordered.cut_points
    tally = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        StoredTopic, "read", lambda stored: read(stored).where(tally("offset"))
    )
    monkeypatch.setattr(
        ordered,
        "cut_points",
        lambda *given: sizes.append(given[-1]) or cut_points(*given),
    )
    assert (
        run_late_event_routing(
            work, MonitoredTopic(topic, work.table("report")) if monitored else topic
        ).count()
        == 6
    )
    assert (rows_read.value, sizes) == (6, [6])


def test_ranges_stay_small_when_later_files_hold_pending_records_and_one_from_the_past_stops_the_job(
    spark, work
):
    topic = work.topic("events", partitions=1, maxFilesPerTrigger="1")
    ranges = []

    def note(batch: Batch, _: None) -> None:
        ranges.append(sorted(row.offset for row in batch.rows.collect()))

    def process(*files: list[int]) -> None:
        for offsets in files:
            append_to_topic(
                topic, *[record(offset, encode_event()) for offset in offsets]
            )
        with configured(spark, {RANGE_RECORDS_KEY: "3"}):
            monitor_query(
                for_each_offset_range(
                    topic, EVENTS_SUBJECT, note, work.folder / "progress", AVAILABLE_NOW
                )
            )

    process([10, 60], [20, 30, 40, 50, 70])
    assert ranges == [[10, 20, 30], [40, 50, 60], [70]]
    with pytest.raises(StreamingQueryException, match="1 records arrived below"):
        process([15, 80])


def test_a_watermark_outlasts_batches_without_a_usable_time(work):
    topic = work.topic("events")
    late = encode_event(timestamp=NOON_MS - MINUTE)
    wrongly_dated = encode_event(timestamp=-1)
    # The short value is made-up damage.
    for records in (
        [
            record(1, encode_event(timestamp=NOON_MS)),
            record(1, wrongly_dated, partition=1),
        ],
        [record(2, None), record(3, b"\x00")],
        [],
        [record(4, wrongly_dated)],
        [record(5, late), record(5, late), record(2, late, partition=1)],
    ):
        append_to_topic(topic, *records)
        routed = run_late_event_routing(work, topic)
    first = [
        (0, 1, "on_time", None),
        (0, 4, "bad_time", None),
        *[(0, 5, "late", 55_000)] * 2,
    ]
    assert_same_rows(
        routed, [*first, (1, 1, "bad_time", None), (1, 2, "on_time", None)]
    )


def test_an_earlier_record_takes_the_place_of_a_landed_one_and_no_field_is_kept_in_state(
    spark, work
):
    topic = work.topic("events")
    firsts = work.table("firsts")
    for partition, offset in [(0, 9), (1, 5), (2, 7)]:
        append_to_topic(
            topic,
            record(
                offset, encode_event(company=f"sent at {offset}"), partition=partition
            ),
        )
        catch_up(start_deduplication, topic, EVENTS_SUBJECT, firsts, work.checkpoint)
    assert_same_rows(firsts.read().select("offset", "company"), [(5, "sent at 5")])
    [state] = (
        spark.read.format("statestore")
        .load(firsts.companion("arrivals").writer_mark())
        .collect()
    )
    assert "sent at" not in str(state)


def test_a_late_event_joins_two_sessions(work):
    topic = work.topic("events")
    sessions = work.table("sessions")
    append_to_topic(
        topic,
        record(0, encode_event(timestamp=NOON_MS)),
        record(1, encode_event(timestamp=NOON_MS + HOUR)),
    )
    catch_up(start_sessions, topic, EVENTS_SUBJECT, sessions, work.checkpoint)
    assert sessions.read().count() == 2
    append_to_topic(
        topic, record(2, encode_event(action="view", timestamp=NOON_MS + 30 * MINUTE))
    )
    catch_up(start_sessions, topic, EVENTS_SUBJECT, sessions, work.checkpoint)
    assert_same_rows(sessions.read(), [("ann", NOON_MS, NOON_MS + HOUR, 3, 2)])


def test_an_alert_is_raised_closed_and_withdrawn(work):
    topic = work.topic("events")
    alerts = work.table("alerts")

    def alerts_after(offset: int, company: str, ms: int):
        append_to_topic(topic, record(offset, encode_event(company=company), ms=ms))
        catch_up(start_silence_alerts, topic, EVENTS_SUBJECT, alerts, work.checkpoint)
        return alerts.read()

    append_to_topic(topic, record(0, encode_event(company="quiet"), ms=NOON_MS))
    assert_same_rows(
        alerts_after(1, "busy", NOON_MS + 2 * HOUR), [("quiet", NOON_MS, None)]
    )
    assert_same_rows(
        alerts_after(2, "quiet", NOON_MS + 2 * HOUR),
        [("quiet", NOON_MS, NOON_MS + 2 * HOUR)],
    )
    assert_same_rows(alerts_after(3, "quiet", NOON_MS + HOUR), [])


def test_a_long_run_clears_out_its_own_superseded_files(spark, work):
    topic = work.topic("events", maxFilesPerTrigger="1")
    totals = work.table("totals")
    for offset in range(6):
        append_to_topic(topic, record(offset, encode_event(timestamp=offset)))
    with configured(spark, {COMPACTION_INTERVAL_KEY: "1"}):
        catch_up(start_user_totals, topic, EVENTS_SUBJECT, totals, work.checkpoint)
    assert_same_rows(totals.read(), [("ann", 6, 6, 0, 5, "click")])
    changes = totals.companion("changes")
    assert changes.read().count() == 2 and len(changes.superseded_folders()) == 2
    assert len(SharedPath(spark, work.checkpoint).glob("/*/batches/*")) == 2


def test_a_few_changes_do_not_rewrite_a_large_table(spark, work):
    topic = work.topic("events", maxFilesPerTrigger="1")
    totals = work.table("totals")
    append_to_topic(
        topic, *[record(offset, encode_event(user=str(offset))) for offset in range(50)]
    )
    for offset in range(50, 53):
        append_to_topic(topic, record(offset, encode_event(user="0")))
    with configured(spark, {COMPACTION_INTERVAL_KEY: "1"}):
        catch_up(start_user_totals, topic, EVENTS_SUBJECT, totals, work.checkpoint)
    assert (
        totals.read().count() == 50
        and totals.companion("changes").superseded_folders() == []
    )


def test_clicks_are_enriched_from_the_live_mirror_of_the_profiles(work):
    events = work.topic("events")
    changes = work.topic("profiles")
    clicks, profiles, quarantine = map(work.table, ("clicks", "profiles", "quarantine"))
    for offset, profile in enumerate([encode_profile(tier="PRO"), None]):
        append_to_topic(changes, record(offset, profile, b"ann"))
        catch_up(
            start_profile_mirror,
            changes,
            PROFILES_SUBJECT,
            profiles,
            f"{work.checkpoint}-mirror",
            quarantine=quarantine,
        )
        append_to_topic(events, record(offset, encode_event()))
        catch_up(
            start_click_enrichment,
            events,
            EVENTS_SUBJECT,
            clicks,
            work.checkpoint,
            profiles=profiles,
        )
    assert_same_rows(clicks.read().select("offset", "tier"), [(0, "PRO"), (1, None)])


def test_the_mirror_takes_wider_types_only_once_its_table_is_declared_anew(spark, work):
    topic = work.topic("profiles")
    profiles = work.table("profiles")
    quarantine = work.table("quarantine")
    append_to_topic(topic, record(0, encode_profile(version=1, logins=7), b"ann"))
    catch_up(
        start_profile_mirror,
        topic,
        PROFILES_SUBJECT.without(2),
        profiles,
        work.checkpoint,
        quarantine=quarantine,
    )
    append_to_topic(
        topic, record(1, encode_profile("bob", logins=2**40, badge=b"gold"), b"bob")
    )
    with pytest.raises(ColumnTypeChanged, match="logins"):
        catch_up(
            start_profile_mirror,
            topic,
            PROFILES_SUBJECT,
            profiles,
            work.checkpoint,
            quarantine=quarantine,
        )
    assert_same_rows(profiles.read().select("user", "logins"), [("ann", 7)])
    spark.sql(f"DROP TABLE {profiles.companion('changes').name}")
    catch_up(
        start_profile_mirror,
        topic,
        PROFILES_SUBJECT,
        profiles,
        work.checkpoint,
        quarantine=quarantine,
    )
    assert_same_rows(
        profiles.read().select("user", "logins", "badge"),
        [("ann", 7, None), ("bob", 2**40, b"gold")],
    )
