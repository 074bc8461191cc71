"""Schema evolution reports: writer version adoption, and data loss by reader version and decoding mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import framing
from footfall.functions.aggregates import sum_if
from footfall.functions.avro_read import can_read
from footfall.functions.times import utc_day
from footfall.operators.records import classify_records, get_populated_fields
from footfall.session import collection_literal
from footfall.sources.registry import Schema, Subject

_READERS_SCHEMA = "ARRAY<STRUCT<reader_version INT, known ARRAY<STRING>, refuses ARRAY<BIGINT>, fills ARRAY<BIGINT>>>"


def version_adoption(records: DataFrame, subject: Subject) -> DataFrame:
    """Return each schema id's daily record count and share, by record timestamp. Only headers are parsed."""
    value = F.col("value")
    day = utc_day(F.unix_millis("timestamp"))
    counts = (
        records.where(framing.is_framed(value))
        .groupBy(day.alias("day"), framing.schema_id(value).alias("schema_id"))
        .agg(F.count("*").alias("records"))
    )
    totals = counts.groupBy("day").agg(F.sum("records").alias("total"))
    version = subject.version_of(F.col("schema_id"))
    share = F.col("records") / F.col("total")
    joined = counts.join(totals, "day")
    return joined.select(
        "day", "schema_id", version.alias("version"), "records", share.alias("share")
    )


def reader_impact(records: DataFrame, subject: Subject) -> DataFrame:
    """Report how each candidate reader version would handle the topic's valid values.

    A value is ``unreadable`` if its schema cannot be resolved to the reader's. Otherwise it is ``defaulted``
    if it lacks a reader field, and ``losing`` if it has a non-null field that the reader lacks.
    The topic is decoded once and aggregated by schema id and populated fields. The few resulting groups
    are then checked against every version.
    """
    field_set_counts = (
        get_populated_fields(records, subject).groupBy("schema_id", "filled").count()
    )
    readers = collection_literal(
        [_get_reader_compatibility(schema, subject) for schema in subject.schemas],
        _READERS_SCHEMA,
    )
    is_incompatible = F.array_contains("refuses", F.col("schema_id"))
    count = F.col("count")
    drops_fields = F.size(F.array_except("filled", "known")) > 0
    return (
        field_set_counts.select("*", F.inline(readers))
        .groupBy("reader_version")
        .agg(
            F.sum(count).alias("records"),
            sum_if(is_incompatible, count).alias("unreadable"),
            sum_if(
                ~is_incompatible & F.array_contains("fills", F.col("schema_id")), count
            ).alias("defaulted"),
            sum_if(~is_incompatible & drops_fields, count).alias("losing"),
        )
    )


def audit_lenient_decoding(records: DataFrame, subject: Subject) -> DataFrame:
    """Compare lenient decoding (as the latest version) with strict decoding (by writer schema), per schema id."""
    value, latest = F.col("value"), subject.version()
    strict = classify_records(
        records.where(framing.has_header(value)).select("value"), subject
    )
    # Lenient decoding is equivalent to strict decoding with the header replaced by the latest version's.
    reframed = strict.select(
        framing.schema_id(value).alias("written_id"),
        F.col("sound").alias("proper"),
        F.col("record").alias("expected"),
        framing.frame(latest.id, framing.body(value)).alias("value"),
    )
    comparison = classify_records(reframed, Subject(subject.name, (latest,)))
    strict, lenient = F.col("proper"), F.col("sound")
    is_match = _to_comparable_column(comparison, "expected") == _to_comparable_column(
        comparison, "record"
    )
    return comparison.groupBy(F.col("written_id").alias("schema_id")).agg(
        F.count_if(strict & lenient & is_match).alias("agree"),
        F.count_if(strict & lenient & ~is_match).alias("misread"),
        F.count_if(strict & ~lenient).alias("lost"),
        F.count_if(~strict & lenient).alias("let_through"),
        F.count_if(~strict & ~lenient).alias("unreadable"),
    )


def _get_reader_compatibility(reader: Schema, subject: Subject) -> dict:
    """Return a reader's field names and aliases, the schema ids it cannot read, and those that need its defaults."""
    name_sets = [{field.name, *field.aliases} for field in reader.record.fields]
    writers = {schema.id: schema.record for schema in subject.schemas}
    writers_to_check = {} if can_read(reader.record, writers) else writers
    return {
        "reader_version": reader.version,
        "known": sorted(set().union(*name_sets)),
        "refuses": [
            id_
            for id_, writer in writers_to_check.items()
            if not can_read(reader.record, {id_: writer})
        ],
        "fills": [
            id_
            for id_, writer in writers.items()
            if any(names.isdisjoint(writer.names) for names in name_sets)
        ],
    }


def _to_comparable_column(df: DataFrame, name: str) -> Column:
    """Serialize the column to JSON if it contains a map, because Spark cannot compare maps."""
    return (
        F.to_json(name)
        if "map<" in df.schema[name].dataType.simpleString()
        else F.col(name)
    )
