"""Run Footfall's jobs and reports.

Each command maps to a library function, and its options map to that function's parameters. Specify a topic
as NAME=FOLDER or NAME=kafka://SERVERS, and a table as NAME, or NAME=LOCATION to set its storage location.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.avro_types import SchemaError
from footfall.operators import (
    batch_consumer,
    click_table,
    landed,
    profiles,
    publishing,
    recovery,
    topic_rewrites,
)
from footfall.operators.sql import run_sql
from footfall.plans import (
    behaviour,
    decoding,
    ingestion,
    live,
    models,
    tables,
    topics,
    traffic,
)
from footfall.session import build_session
from footfall.sources.registry import Subject, register
from footfall.sources.tables import ColumnTypeChanged, Table
from footfall.sources.topics import KafkaTopic, StoredTopic, Topic, TopicNotEmpty
from footfall.streaming import (
    aggregates,
    alerts,
    dedupe,
    ingest,
    landing,
    matching,
    quarantine,
    watermarks,
)
from footfall.streaming.checkpoints import CheckpointMismatch
from footfall.streaming.evolution import follow_registry, start_outcome_counts
from footfall.streaming.monitoring import MonitoredTopic, monitor_query
from footfall.streaming.profiles import start_click_enrichment, start_profile_mirror
from footfall.streaming.publishing import start_publishing
from footfall.streaming.sinks import AVAILABLE_NOW
from footfall.streaming.sql import start_sql_insert

JOBS = {
    "register": register,
    "publish": publishing.publish,
    "register-and-publish": publishing.register_and_publish,
    "publish-stream": start_publishing,
    "ingest": ingest.start_click_ingest,
    "ingest-typed": quarantine.start_typed_ingest,
    "rebuild": ingest.rebuild_clicks,
    "land-raw": landing.start_raw_landing,
    "land-typed": landing.start_typed_landing,
    "preview": landing.start_preview,
    "insert": start_sql_insert,
    "sql": run_sql,
    "consume": batch_consumer.consume,
    "validate": quarantine.start_validation,
    "redrive": recovery.redrive,
    "merge": click_table.merge,
    "backfill": click_table.backfill,
    "compact": click_table.compact,
    "erase": click_table.erase,
    "retype": landed.retype,
    "compact-topic": topic_rewrites.compact,
    "expire-topic": topic_rewrites.expire,
    "migrate-topic": topic_rewrites.migrate,
    "rekey-topic": topic_rewrites.rekey,
    "dedupe": dedupe.start_deduplication,
    "route-late": watermarks.start_late_routing,
    "closed-windows": watermarks.start_closed_windows,
    "window-counts": aggregates.start_window_counts,
    "user-totals": aggregates.start_user_totals,
    "daily-audiences": aggregates.start_daily_audiences,
    "top-pages": aggregates.start_top_pages,
    "sessions": aggregates.start_sessions,
    "mirror-profiles": start_profile_mirror,
    "enrich": start_click_enrichment,
    "match-views": matching.start_view_click_matching,
    "silence-alerts": alerts.start_silence_alerts,
    "outcome-counts": start_outcome_counts,
}


def discover_plans(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = discover_plans(
    ingestion, decoding, topics, tables, traffic, behaviour, live, models
)

# Errors the user can fix, reported without a traceback.
_EXPECTED_ERRORS = (
    CheckpointMismatch,
    ColumnTypeChanged,
    click_table.ErasureIncomplete,
    FileNotFoundError,
    SchemaError,
    TopicNotEmpty,
)

_SERVICE_SCHEMES = ("http://", "https://")
_PARSERS = {int: int, float: float, date: date.fromisoformat}

# CLI options for parameters that need more than a single number, string or table.
_TOPIC_OPTIONS = {
    "--topic": {"required": True, "metavar": "NAME=PLACE"},
    "--partitions": {
        "type": int,
        "default": 3,
        "help": "how many partitions the topic has",
    },
    "--topic-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for Spark's connector",
    },
}
_SUBJECT_OPTIONS = {
    "--registry": {
        "required": True,
        "help": "the URL of a schema registry, or a Parquet table of its schemas",
    },
    "--subject": {"help": "by default the topic's name followed by -value"},
}
_OPTIONS = {
    "spark": {},
    "registry": {
        "--registry": {
            "required": True,
            "metavar": "URL|NAME[=LOCATION]",
            "help": "a service or a table",
        }
    },
    "topic": _TOPIC_OPTIONS,
    "records": _TOPIC_OPTIONS,
    "users": {
        **_TOPIC_OPTIONS,
        "--topic": {**_TOPIC_OPTIONS["--topic"], "help": "profiles, deleted or not"},
    },
    "target": {
        "--target": {
            "required": True,
            "metavar": "NAME=FOLDER",
            "help": "the new topic",
        },
        "--target-partitions": {
            "type": int,
            "default": 3,
            "help": "how many partitions the new topic has",
        },
    },
    "subject": _SUBJECT_OPTIONS,
    "schema": {
        **_SUBJECT_OPTIONS,
        "--version": {"type": int, "help": "by default the latest"},
    },
    "trigger": {
        "--interval": {"default": "10 seconds", "help": "the time between commits"},
        "--once": {"action": "store_true", "help": "stop after catching up"},
    },
    "tables": {
        "--table": {
            "action": "append",
            "default": [],
            "dest": "tables",
            "metavar": "NAME[=LOCATION]",
        }
    },
    "parameters": {
        "--parameter": {
            "action": "append",
            "default": [],
            "dest": "parameters",
            "metavar": "KEY=VALUE",
        }
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, wait for any streaming query to terminate, and write or print the result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"footfall {args.command}")
    parameters = inspect.signature(args.function).parameters.values()
    try:
        kwargs = {
            parameter.name: _resolve_argument(spark, args, parameter)
            for parameter in parameters
        }
        result = _run_command(
            args, {name: value for name, value in kwargs.items() if value is not None}
        )
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"footfall: {error}") from error
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    job_subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, job in JOBS.items():
        _add_command(job_subparsers, name, job)
    run_parser = job_subparsers.add_parser(
        "run", help="Run a ready-made job or report over a dataset folder."
    )
    plan_subparsers = run_parser.add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in PLANS.items():
        _add_command(plan_subparsers, name, plan)
    return parser


def _run_command(args: argparse.Namespace, kwargs: dict[str, Any]) -> Any:
    """Call the command's function. If it starts a streaming query, wait for the query to terminate."""
    if "trigger" not in kwargs:
        return args.function(**kwargs)
    on_progress = (
        kwargs["topic"].record if isinstance(kwargs["topic"], MonitoredTopic) else None
    )
    if not getattr(args, "follow_registry", False):
        return monitor_query(args.function(**kwargs), on_progress)

    def start_query(subject: Subject) -> StreamingQuery:
        return args.function(**{**kwargs, "subject": subject})

    return follow_registry(
        start_query, lambda: _load_subject(kwargs["topic"].spark, args), on_progress
    )


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    signature = inspect.signature(function)
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in signature.parameters.values():
        for flag, settings in _OPTIONS.get(
            parameter.name, _build_parameter_option(parameter)
        ).items():
            command.add_argument(flag, **settings)
    if "Table" in str(signature):
        command.add_argument(
            "--provider", default="parquet", help="the format of the tables"
        )
        command.add_argument(
            "--property",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for new tables",
        )
    if signature.return_annotation is StreamingQuery and {"topic", "table"} <= set(
        signature.parameters
    ):
        command.add_argument(
            "--report",
            metavar="NAME[=LOCATION]",
            help="a table for each batch's speed and backlog",
        )
    if signature.return_annotation is StreamingQuery and {"subject", "table"} <= set(
        signature.parameters
    ):
        command.add_argument(
            "--follow-registry",
            action="store_true",
            help="restart when a new version is registered",
        )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--output", help="write the whole result to this new folder as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="without --output, show this many rows"
        )


def _build_parameter_option(parameter: inspect.Parameter) -> dict[str, dict]:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        return {flag: {"action": "store_true"}}
    type_parts = list(_flatten_annotation(parameter.annotation))
    required = parameter.default is parameter.empty
    choices = [part for part in type_parts if isinstance(part, str)]
    settings = {
        "required": required,
        "type": (
            str
            if choices
            else next((_PARSERS[part] for part in type_parts if part in _PARSERS), str)
        ),
        "nargs": "+" if Sequence in type_parts or Collection in type_parts else None,
        "choices": choices if choices and Table not in type_parts else None,
        "metavar": (
            "|".join([*choices, "NAME[=LOCATION]"]) if Table in type_parts else None
        ),
        "help": (
            None
            if required or parameter.default is None
            else f"by default {parameter.default}"
        ),
    }
    return {flag: settings}


def _flatten_annotation(annotation: Any) -> Iterator[Any]:
    """Recursively yield every type and literal value in a type annotation."""
    yield get_origin(annotation) or annotation
    for type_arg in get_args(annotation):
        yield from _flatten_annotation(type_arg)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    match parameter.name:
        case "spark":
            return spark
        case "topic" if getattr(args, "report", None):
            return MonitoredTopic(
                _topic(spark, args), _attach_table(spark, args, args.report)
            )
        case "topic":
            return _topic(spark, args)
        case "target":
            return _build_target_topic(spark, args)
        case "records":
            return _topic(spark, args).read()
        case "users":
            return profiles.get_deleted_users(_topic(spark, args).read())
        case "registry" if args.registry.startswith(_SERVICE_SCHEMES):
            return args.registry
        case "subject":
            return _load_subject(spark, args)
        case "schema":
            return _load_subject(spark, args).version(args.version)
        case "trigger":
            return AVAILABLE_NOW if args.once else {"processingTime": args.interval}
        case "tables":
            attached_tables = [
                _attach_table(spark, args, table_spec) for table_spec in args.tables
            ]
            return {table.name.rpartition(".")[2]: table for table in attached_tables}
        case "parameters":
            return _parse_key_value_pairs(args.parameters)
    value = getattr(args, parameter.name, None)
    type_parts = list(_flatten_annotation(parameter.annotation))
    if value and Table in type_parts and value not in type_parts:
        return _attach_table(spark, args, value)
    if DataFrame in type_parts:
        df = spark.read.parquet(value)
        return (
            spark.readStream.schema(df.schema).parquet(value) if "once" in args else df
        )
    return value


def _topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    name, _, location = args.topic.partition("=")
    if not location:
        raise SystemExit("--topic must be NAME=FOLDER or NAME=kafka://SERVERS")
    topic_cls = KafkaTopic if location.startswith("kafka://") else StoredTopic
    return topic_cls(
        spark,
        name,
        location.removeprefix("kafka://"),
        args.partitions,
        _parse_key_value_pairs(args.topic_option),
    )


def _build_target_topic(spark: SparkSession, args: argparse.Namespace) -> StoredTopic:
    name, _, location = args.target.partition("=")
    if not location or location.startswith("kafka://"):
        raise SystemExit(
            "--target must be NAME=FOLDER, since Kafka would assign offsets of its own"
        )
    return StoredTopic(spark, name, location, args.target_partitions)


def _load_subject(spark: SparkSession, args: argparse.Namespace) -> Subject:
    if not args.subject and "topic" not in args:
        raise SystemExit("--subject is needed where there is no --topic")
    name = args.subject or f"{args.topic.partition('=')[0]}-value"
    if args.registry.startswith(_SERVICE_SCHEMES):
        return Subject.download(args.registry, name)
    return Subject.fetch(spark.read.parquet(args.registry), name)


def _attach_table(
    spark: SparkSession, args: argparse.Namespace, table_spec: str
) -> Table:
    name, _, location = table_spec.partition("=")
    return Table(
        spark,
        name,
        location or None,
        args.provider,
        _parse_key_value_pairs(args.property),
    ).attach()


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
