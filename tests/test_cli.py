import json

import pytest
from pyspark.sql import functions as F

from footfall.cli import JOBS, PLANS, main
from footfall.plans.ingestion import CLICKS_BY_COMPANY_SQL, DAMAGED_RECORDS_SQL
from footfall.plans.live import USER_TOTALS_SQL
from footfall.plans.sql_parts import WITH_EVENTS
from tests.compare import assert_matches_sql, collect_rows
from tests.records import EVENT_VERSIONS
from tests.statements import SQL_STATEMENTS


def test_every_command_prints_help(capsys):
    assert set(SQL_STATEMENTS) < set(PLANS.values())
    for command in [[], ["run"], *[[name] for name in JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
        assert "usage: footfall" in capsys.readouterr().out


def test_pipeline_runs_end_to_end_without_persistent_catalog(spark, site, tmp_path):
    source_args = [
        "--topic",
        f"web-events={tmp_path}/topic",
        "--registry",
        f"{site}/schema_registry.parquet",
    ]
    table_args = ["--table", f"shop.clicks={tmp_path}/click table"]
    query = "SELECT company, count(*) AS views FROM clicks GROUP BY company"
    for command in (
        [
            "publish",
            *source_args,
            "--events",
            f"{site}/site_events.parquet",
            "--version",
            "2",
        ],
        [
            "ingest",
            *source_args,
            *table_args,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
            "--on-damage",
            "skip",
            "--once",
        ],
        ["compact", *table_args],
        ["backfill", *source_args, *table_args, "--days", "2025-03-21", "2025-03-22"],
        ["sql", *table_args, "--text", query, "--output", f"{tmp_path}/answer"],
    ):
        main(command)
        spark.sql("DROP TABLE IF EXISTS shop.clicks")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"), CLICKS_BY_COMPANY_SQL, site
    )


def test_plan_accepts_parameters_as_cli_options(spark, site, capsys):
    main(
        [
            "run",
            "views_by_page",
            "--folder",
            site,
            "--dimension",
            "action",
            "--action",
            "scroll",
        ]
    )
    assert "|scroll|" in capsys.readouterr().out


def test_missing_dataset_folder_is_rejected_and_not_created(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no .*landed_events.parquet"):
        main(["run", "views_by_page", "--folder", f"{tmp_path}/typo"])
    assert not (tmp_path / "typo").exists()


def test_streaming_table_survives_catalog_drop_and_rejects_different_checkpoint(
    spark, awkward, tmp_path
):
    source_args = ["--topic", f"web-events={awkward}/event_topic.parquet"]
    source_args += ["--registry", f"{awkward}/schema_registry.parquet"]
    table_args = ["--table", f"live.totals={tmp_path}/totals"]
    main(
        [
            "user-totals",
            *source_args,
            *table_args,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
            "--once",
        ]
    )
    spark.sql("DROP DATABASE live CASCADE")
    main(
        [
            "sql",
            *table_args,
            "--text",
            "SELECT * FROM totals",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"), USER_TOTALS_SQL, awkward
    )
    with pytest.raises(SystemExit, match="written with a checkpoint other than"):
        main(
            [
                "user-totals",
                *source_args,
                *table_args,
                "--checkpoint",
                f"{tmp_path}/other",
                "--once",
            ]
        )


def test_topic_maintenance_commands_chain_and_reject_non_empty_target(
    spark, site, tmp_path
):
    registry_args = ["--registry", f"{site}/schema_registry.parquet"]
    steps = {
        "migrate-topic": [
            *registry_args,
            "--quarantine",
            f"upkeep.damaged={tmp_path}/damaged",
        ],
        "expire-topic": ["--retention-ms", str(10**12)],
        "rekey-topic": [*registry_args, "--field", "user", "--target-partitions", "5"],
        "compact-topic": [],
    }
    source_path = f"{site}/event_topic.parquet"
    for name, options in steps.items():
        command = [
            name,
            "--topic",
            f"web-events={source_path}",
            "--target",
            f"web-events={tmp_path}/{name}",
            *options,
        ]
        main(command)
        with pytest.raises(SystemExit, match="already holds records"):
            main(command)
        source_path = f"{tmp_path}/{name}"
    users_df = spark.read.parquet(source_path).selectExpr("string(key) AS user")
    assert_matches_sql(
        users_df, f'{WITH_EVENTS} SELECT DISTINCT "user" FROM sound', site
    )
    corrupt_df = spark.table("upkeep.damaged").withColumn("value_hex", F.hex("value"))
    assert_matches_sql(
        corrupt_df["partition", "offset", "reason", "schema_id", "value_hex"],
        DAMAGED_RECORDS_SQL,
        site,
    )


def test_land_raw_reports_progress_and_output_can_be_retyped(spark, site, tmp_path):
    source_args = [
        "--topic",
        f"web-events={site}/event_topic.parquet",
        "--registry",
        f"{site}/schema_registry.parquet",
    ]
    table_args = [
        "--table",
        f"raw.events={tmp_path}/events",
        "--report",
        f"raw.progress={tmp_path}/progress",
    ]
    stream_args = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--start",
        "earliest",
        "--once",
    ]
    main(
        ["land-raw", *source_args, *table_args, *stream_args, "--property", "team=web"]
    )
    output_args = [
        "--typed",
        f"raw.typed={tmp_path}/typed",
        "--rejected",
        f"raw.rejected={tmp_path}/rejected",
    ]
    main(["retype", "--landed", f"{tmp_path}/events", *output_args])
    record_count = spark.read.parquet(f"{site}/event_topic.parquet").count()
    assert collect_rows(
        spark.table("raw.progress").select("records", "backlog_records")
    ) == [(record_count, 0)]
    assert (
        spark.table("raw.typed").count() + spark.table("raw.rejected").count()
        == record_count
    )
    assert ("team", "web") in collect_rows(spark.sql("SHOW TBLPROPERTIES raw.events"))


def test_register_and_publish_output_is_counted_using_same_registry(
    spark, site, tmp_path
):
    source_args = [
        "--topic",
        f"web-events={tmp_path}/topic",
        "--registry",
        f"rollout.schemas={tmp_path}/schemas",
    ]
    schema_json = json.dumps(EVENT_VERSIONS[2][1])
    main(
        [
            "register-and-publish",
            *source_args,
            "--events",
            f"{site}/site_events.parquet",
            "--text",
            schema_json,
        ]
    )
    table_args = ["--table", f"rollout.counts={tmp_path}/counts"]
    main(
        [
            "outcome-counts",
            *source_args,
            *table_args,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
            "--once",
        ]
    )
    totals_df = (
        spark.table("rollout.counts").groupBy("outcome", "version").sum("records")
    )
    assert collect_rows(totals_df) == [
        ("decoded", 1, spark.read.parquet(f"{tmp_path}/topic").count())
    ]
