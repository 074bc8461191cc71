"""Test how table maintenance affects readers and the underlying data files."""

import io
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import functions as F

from footfall.functions.avro_types import SchemaError
from footfall.functions.times import DAY
from footfall.operators import click_table, landed, topic_rewrites
from footfall.operators.clicks import CLICK_COLUMNS, CLICK_SCHEMA
from footfall.operators.sql import run_sql
from footfall.session import configured
from footfall.sources.dataset import Dataset
from footfall.sources.registry import Subject, register
from footfall.sources.scratch import get_checkpoint_root
from footfall.sources.tables import Table
from footfall.sources.topics import RECORD_COLUMNS, KafkaTopic
from tests.compare import assert_same_rows, collect_rows
from tests.records import (
    EVENT_VERSIONS,
    EVENTS_SUBJECT,
    NOON_MS,
    at,
    to_schema_entries,
    encode_event,
    field,
    record_schema,
    create_records_df,
)


@pytest.fixture
def clicks(spark):
    events = zip(
        "abcde",
        ["ann", "ann", "bob", "bob", "bob"],
        [NOON_MS - DAY, NOON_MS, NOON_MS, NOON_MS + DAY, None],
    )
    rows = [(event_id, user, "click", at(ms), "acme") for event_id, user, ms in events]
    return spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(2)


@pytest.fixture(params=["flat", "by day"])
def table(request, work, clicks) -> Table:
    table = work.table("clicks")
    if request.param == "flat":
        return table.create_from(clicks)
    click_table.write_partitioned_by_day(table, clicks)
    return table


def ids(df) -> str:
    return "".join(sorted(row.event_id for row in df.collect()))


def get_file_paths_by_id(table: Table) -> dict[str, str]:
    return dict(collect_rows(table.read().select("event_id", "_metadata.file_path")))


def test_merge_preserves_reader_snapshot_and_is_idempotent(spark, table):
    records = create_records_df(
        spark, [encode_event("b", company="other"), encode_event("f")]
    )
    snapshot_df = spark.read.parquet(*table.read().inputFiles())
    click_table.merge(table, records, EVENTS_SUBJECT)
    merged_rows = collect_rows(table.read().select(*CLICK_COLUMNS))
    assert ids(snapshot_df) == "abcde" and ids(table.read()) == "abcdef"
    assert ids(table.read().where("origin = 'updated' AND company = 'other'")) == "b"
    click_table.merge(table, records, EVENTS_SUBJECT)
    assert_same_rows(table.read().select(*CLICK_COLUMNS), merged_rows)


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    for rewrite in (table.replace, table.overwrite):
        with pytest.raises(PySparkException, match="made-up crash"):
            rewrite(
                table.read().where(
                    F.assert_true(F.col("event_id") != "e", "made-up crash").isNull()
                )
            )
    spark.sql(f"DROP TABLE {table.name}")
    assert ids(table.attach().read()) == "abcde"


def test_multi_file_append_is_idempotent_per_commit_marker(spark, work):
    df = spark.range(40, numPartitions=40)
    table = work.table("numbers").declare(df.schema)
    for _ in range(2):
        table.append(df, work.folder / "receipt")
    assert_same_rows(table.read(), df)


def test_compaction_rejects_table_with_catalog_managed_partitions(spark, work, clicks):
    table = work.table("listed")
    clicks.write.partitionBy("company").saveAsTable(table.name)
    with pytest.raises(ValueError, match="lists its partitions"):
        click_table.compact(table)


def test_backfill_overwrites_selected_days_even_without_source_rows(spark, table):
    records = create_records_df(
        spark,
        [
            encode_event("x", timestamp=NOON_MS),
            encode_event("y", timestamp=NOON_MS - DAY),
        ],
    )
    original_paths = get_file_paths_by_id(table)
    partition_column = table.partition_column()
    for _ in range(2):
        click_table.backfill(
            table,
            records,
            EVENTS_SUBJECT,
            [date(2025, 3, 21), date(2025, 3, 22), date(2025, 3, 23)],
        )
        assert ids(table.read()) == "aex"
    if partition_column:
        assert get_file_paths_by_id(table).items() > {
            (event_id, original_paths[event_id]) for event_id in "ae"
        }


def test_erase_removes_rows_from_all_data_files(spark, work, table):
    original_paths = get_file_paths_by_id(table)
    partition_column = table.partition_column()
    for _ in range(2):
        click_table.erase(table, spark.sql("SELECT 'bob' AS user"))
        assert ids(table.read()) == "ab"
    files = Path(urlparse(str(work.folder)).path).rglob("*.parquet")
    assert {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user"].to_pylist()
    } == {"ann"}
    if partition_column:
        assert get_file_paths_by_id(table)["a"] == original_paths["a"]
    click_table.erase(table, spark.sql("SELECT 'ann' AS user"))
    assert table.read().isEmpty()


def test_compaction_writes_one_file_per_small_partition_and_splits_large_ones(
    spark, work, clicks
):
    large_day_df = spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id))",
        "'ann'",
        "'click'",
        f"timestamp_millis({NOON_MS} + id)",
        "'acme'",
    )
    table = work.table("clicks").create_from(clicks.union(clicks).union(large_day_df))
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k"}):
        click_table.compact(table, rows_per_file=10_000)
    file_counts = dict(
        collect_rows(
            click_table.daily_partition_stats(table).selectExpr("string(day)", "files")
        )
    )
    assert file_counts.pop("2025-03-21") > 1 and file_counts == {
        "2025-03-20": 1,
        "2025-03-22": 1,
        None: 1,
    }
    assert_same_rows(table.read().drop("day"), clicks.union(clicks).union(large_day_df))


def test_every_landed_row_is_typed_or_rejected_with_a_reason(spark, work, awkward):
    landed_df = Dataset(spark, awkward).read("landed_events")
    typed = work.table("typed")
    rejected = work.table("rejected")
    landed.retype(landed_df, typed, rejected)
    assert typed.read().count() + rejected.read().count() == landed_df.count()
    reasons = {reason for (reason,) in collect_rows(rejected.read().select("reason"))}
    assert reasons == {"no_event_id", "timestamp_not_integer", "timestamp_out_of_range"}


@pytest.mark.parametrize("job", ["compact", "migrate", "expire"])
def test_topic_rewrite_is_idempotent(spark, work, site, job):
    dataset = Dataset(spark, site)
    subject = dataset.event_subject()
    rewrite = {
        "compact": lambda records, target: target.store(
            topic_rewrites.latest_per_key(records)
        ),
        "migrate": lambda records, target: topic_rewrites.migrate(
            records, subject, target, work.table("quarantine")
        ),
        "expire": topic_rewrites.expire,
    }[job]
    first_pass = work.topic("once")
    second_pass = work.topic("twice")
    rewrite(dataset.event_topic().read(), first_pass)
    rewrite(first_pass.read(), second_pass)
    assert 0 < first_pass.read().count() < dataset.event_topic().read().count()
    assert tuple(spark.read.parquet(first_pass.location).columns) == RECORD_COLUMNS
    assert_same_rows(second_pass.read().drop("topic"), first_pass.read().drop("topic"))


def test_run_sql_reads_new_rows_preserves_order_and_rejects_writes(spark, work, clicks):
    tables = {"clicks": work.table("clicks").create_from(clicks)}
    query = "WITH own AS (SELECT * FROM clicks c WHERE c.user = :who) SELECT event_id, '{}' FROM own ORDER BY 1 DESC; "
    assert [
        row.event_id for row in run_sql(spark, query, tables, {"who": "ann"}).collect()
    ] == ["b", "a"]
    tables["clicks"].append(clicks)
    assert collect_rows(
        run_sql(spark, "SELECT count(*) FROM clicks -- all of them", tables)
    ) == [(10,)]
    for statement in (
        f"DROP TABLE {tables['clicks'].name}",
        f"INSERT INTO {tables['clicks'].name} TABLE clicks",
    ):
        with pytest.raises(ParseException):
            run_sql(spark, statement, tables)


def test_run_sql_supports_double_quoted_identifiers_and_preserves_session_config(
    spark, work, clicks
):
    table = work.table("clicks").create_from(clicks)
    for name in ('"clicks"', table.name):
        query = f'SELECT "user", count(*) AS "n" FROM {name} WHERE `action` = \'click\' GROUP BY "user"'
        assert_same_rows(
            run_sql(spark, query, {"clicks": table}), [("ann", 2), ("bob", 3)]
        )
    assert collect_rows(spark.sql('SELECT "user"')) == [("user",)]


def test_cluster_requires_shared_checkpoint_dir(spark):
    assert str(get_checkpoint_root(spark)) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_kafka_topic_builds_offset_options_and_reports_backlog(spark):
    # The broker address is a placeholder; no connection is made.
    topic = KafkaTopic(
        spark,
        "events",
        "broker.example:9092",
        partitions=2,
        options={"maxOffsetsPerTrigger": "9"},
    )
    options = topic.source_options({1: 40})
    assert json.loads(options["startingOffsets"]) == {"events": {"0": -2, "1": 40}}
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("events", "9")
    assert topic.source_options("latest")["startingOffsets"] == "latest"
    assert json.loads(topic.range_options({1: 40}, {1: 45})["endingOffsets"]) == {
        "events": {"0": 0, "1": 45}
    }
    progress = SimpleNamespace(
        latestOffset='{"events": {"0": 9, "1": 50}}',
        endOffset='{"events": {"0": 7, "1": 45}}',
    )
    assert topic.backlog(progress) == 7


def test_schema_registration_is_idempotent_and_requires_backward_compatibility(work):
    registry = work.table("registry")
    schema_v1, schema_v2 = (EVENT_VERSIONS[version][1] for version in (1, 2))
    entries = [
        ("events", schema_v1),
        ("other", schema_v1),
        ("events", schema_v2),
        ("events", schema_v1),
    ]
    assert [
        register(registry, name, json.dumps(schema, indent=n))
        for n, (name, schema) in enumerate(entries)
    ] == [1, 2, 3, 1]
    with pytest.raises(SchemaError, match="needs a default"):
        register(
            registry,
            "events",
            json.dumps(record_schema(*schema_v2["fields"], field("page", "string"))),
        )
    assert [
        (schema.id, schema.version)
        for schema in Subject.fetch(registry.read(), "events").schemas
    ] == [(1, 1), (3, 2)]


def test_subject_download_fetches_each_version(monkeypatch):
    # The registry URL is a placeholder and its responses are mocked; no connection is made.
    base_url = "https://registry.example/subjects/web-events-value/versions"
    responses = {
        f"{base_url}/{v}": {"id": schema_id, "version": v, "schema": text}
        for schema_id, v, text in to_schema_entries(EVENT_VERSIONS)
    }
    responses[base_url] = list(EVENT_VERSIONS)
    monkeypatch.setattr(
        "footfall.sources.registry.urlopen",
        lambda url, timeout: io.StringIO(json.dumps(responses[url])),
    )
    assert (
        Subject.download("https://registry.example/", "web-events-value")
        == EVENTS_SUBJECT
    )


def test_register_posts_schema_and_raises_on_conflict(monkeypatch):
    # The registry URL is a placeholder and its responses are mocked; no connection is made.
    accepted_schema, rejected_schema = (
        json.dumps(EVENT_VERSIONS[version][1]) for version in (1, 2)
    )

    def mock_urlopen(request, timeout):
        assert (request.get_method(), request.full_url) == (
            "POST",
            "https://registry.example/subjects/events/versions",
        )
        if json.loads(request.data) != {"schema": accepted_schema}:
            raise HTTPError(request.full_url, 409, "Conflict", {}, None)
        return io.StringIO('{"id": 41}')

    monkeypatch.setattr("footfall.sources.registry.urlopen", mock_urlopen)
    assert register("https://registry.example", "events", accepted_schema) == 41
    with pytest.raises(SchemaError, match="refuses"):
        register("https://registry.example", "events", rejected_schema)
