"""Read and register schema versions in a registry table or a schema registry service."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.avro_read import can_read
from footfall.functions.avro_types import AvroType, SchemaError, parse_record
from footfall.session import create_literal_df
from footfall.sources.tables import Table

REGISTRY_SCHEMA = "schema_id BIGINT, subject STRING, version INT, schema_text STRING"
MAX_VERSIONS = 1_000

# A registry table, or the URL of a schema registry service.
Registry = Table | str

_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class Schema:
    """One version of a subject. ``id`` is the schema ID in a value's wire-format header."""

    id: int
    version: int
    text: str = field(repr=False)

    @cached_property
    def record(self) -> AvroType:
        """The Avro record type, parsed lazily so a version with no table mapping only fails the jobs that use it."""
        return parse_record(self.text)


@dataclass(frozen=True)
class Subject:
    """The schema versions registered under one subject, oldest first.

    ``checked_ms`` is when the registry was read. If set, a later record with an unknown schema ID fails decoding
    instead of being treated as corrupt, so the job can reload the registry. ``absent_ids`` holds the IDs that
    were looked up but not found.
    """

    name: str
    schemas: tuple[Schema, ...]
    checked_ms: int | None = field(default=None, compare=False)
    absent_ids: frozenset[int] = field(default=frozenset(), compare=False)

    @classmethod
    def of(cls, name: str, entries: Iterable[tuple[int, int, str]]) -> "Subject":
        """Build a subject from ``(schema ID, version, Avro JSON)`` entries."""
        schemas = [Schema(*entry) for entry in entries]
        if not 0 < len(schemas) <= MAX_VERSIONS:
            raise SchemaError(
                f"subject {name!r} must have 1 to {MAX_VERSIONS} registered versions"
            )
        return cls(name, tuple(sorted(schemas, key=lambda schema: schema.version)))

    @classmethod
    def fetch(cls, registry: DataFrame, name: str) -> "Subject":
        """Read a subject from a table of schema_id, subject, version and schema_text."""
        return cls.of(name, _fetch_subject_versions(registry, name))

    @classmethod
    def download(
        cls, url: str, name: str, timeout: float = _TIMEOUT_SECONDS
    ) -> "Subject":
        """Read a subject from a schema registry's REST API."""

        def get_json(suffix: str):
            with urlopen(
                _versions_url(url, name) + suffix, timeout=timeout
            ) as response:
                return json.load(response)

        entries = [get_json(f"/{version}") for version in get_json("")]
        return cls.of(
            name,
            [(entry["id"], entry["version"], entry["schema"]) for entry in entries],
        )

    @classmethod
    def load(cls, registry: Registry, name: str) -> "Subject":
        """Load a subject's current versions from a registry table or service."""
        return (
            cls.download(registry, name)
            if isinstance(registry, str)
            else cls.fetch(registry.read(), name)
        )

    def with_id(self, schema_id: int) -> Schema:
        for schema in self.schemas:
            if schema.id == schema_id:
                return schema
        raise SchemaError(f"subject {self.name!r} has no schema with id {schema_id}")

    def version(self, number: int | None = None) -> Schema:
        """Return the given schema version, defaulting to the latest."""
        for schema in reversed(self.schemas):
            if number in (None, schema.version):
                return schema
        raise SchemaError(f"subject {self.name!r} has no version {number}")

    def without(self, *versions: int) -> "Subject":
        """Return a new subject that excludes the given versions."""
        return Subject(
            self.name,
            tuple(schema for schema in self.schemas if schema.version not in versions),
        )

    def version_of(self, schema_id: Column) -> Column:
        """Map a schema ID to its version, or to null if the ID is not registered under this subject."""
        return F.coalesce(
            *[F.when(schema_id == schema.id, schema.version) for schema in self.schemas]
        )


def register(registry: Registry, name: str, text: str) -> int:
    """Register a producer's Avro schema as the next version of subject ``name`` and return its ID.

    An already registered schema keeps its ID, so producers can call this on every startup. A registry table
    requires backward compatibility with every earlier version, since consumers read with the latest schema.
    A registry service applies its own compatibility rules.
    """
    record = parse_record(text)
    return (
        _register_via_http(registry, name, text)
        if isinstance(registry, str)
        else _register_in_table(registry, name, text, record)
    )


def _register_via_http(url: str, name: str, text: str) -> int:
    headers = {"Content-Type": "application/vnd.schemaregistry.v1+json"}
    request = Request(
        _versions_url(url, name), json.dumps({"schema": text}).encode(), headers
    )
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return json.load(response)["id"]
    except HTTPError as error:
        if error.code in (HTTPStatus.CONFLICT, HTTPStatus.UNPROCESSABLE_ENTITY):
            raise SchemaError(
                f"the registry refuses the schema for {name!r}: {error.reason}"
            ) from error
        raise


def _register_in_table(table: Table, name: str, text: str, record: AvroType) -> int:
    registry = table.declare(REGISTRY_SCHEMA).read()
    existing = _fetch_subject_versions(registry, name)
    if matching_ids := [
        schema_id
        for schema_id, _, avro_json in existing
        if json.loads(avro_json) == json.loads(text)
    ]:
        return matching_ids[0]
    if existing and not can_read(
        record,
        {schema.id: schema.record for schema in Subject.of(name, existing).schemas},
    ):
        raise SchemaError(
            f"the schema cannot read every earlier version of {name!r}; a new field needs a default"
        )
    entry = {
        "schema_id": (registry.agg(F.max("schema_id")).first()[0] or 0) + 1,
        "subject": name,
        "version": max((version for _, version, _ in existing), default=0) + 1,
        "schema_text": text,
    }
    table.append(create_literal_df(table.spark, [entry], REGISTRY_SCHEMA))
    return entry["schema_id"]


def _versions_url(url: str, name: str) -> str:
    return f"{url.rstrip('/')}/subjects/{quote(name, safe='')}/versions"


def _fetch_subject_versions(
    registry: DataFrame, name: str
) -> list[tuple[int, int, str]]:
    subject_df = registry.where(F.col("subject") == name)
    return subject_df.select("schema_id", "version", "schema_text").take(
        MAX_VERSIONS + 1
    )
