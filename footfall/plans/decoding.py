"""Batch decoding of topics, and audits of their schema usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import schema_audits
from footfall.operators.records import (
    classify_records,
    decode,
    decode_as_text,
    parse_wire_format,
)
from footfall.plans.sql_parts import (
    AND_LENIENT,
    HEADER_SCHEMA_ID,
    WITH_EVENTS,
    WITH_PROFILES,
    epoch_ms_to_date,
    field_values,
)
from footfall.sources.dataset import Dataset


def unframe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split each value of the event topic into its magic byte, schema id and body.

    No validation is applied, which helps when debugging a topic that fails to decode. All three are null for a
    tombstone and for a value too short to have a header.
    """
    parsed_df = parse_wire_format(Dataset(spark, folder).event_topic().read())
    return parsed_df.select(
        "partition", "offset", "magic", "schema_id", F.hex("body").alias("body_hex")
    )


UNFRAMED_RECORDS_SQL = f"""
SELECT "partition", "offset", ('0x' || left(hex(value), 2))::INT AS magic, {HEADER_SCHEMA_ID} AS schema_id,
       substr(hex(value), 11) AS body_hex
FROM (SELECT "partition", "offset", if(octet_length(value) >= 5, value, NULL) AS value FROM event_topic)"""


def decode_mixed_versions(
    spark: SparkSession, folder: str, version: int = 5, name: str = "web_events"
) -> DataFrame:
    """Decode the event topic's valid records to one reader schema, and register them as the temp view ``name``.

    Each record is decoded with its writer schema and resolved to the reader schema by field name, so field order
    does not matter. A field missing from the writer schema takes the reader's default.
    """
    dataset = Dataset(spark, folder)
    subject = dataset.event_subject()
    valid_df = classify_records(
        dataset.event_topic().read(), subject, version=version
    ).where("sound")
    writer_version = subject.version_of(F.col("schema_id")).alias("writer_version")
    valid_df.select(
        "partition", "offset", writer_version, "record.*"
    ).createOrReplaceTempView(name)
    return spark.table(name)


MIXED_VERSIONS_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset", version AS writer_version, event_id, action, "user", "timestamp", company, page, referrer
FROM sound"""


def decode_nested_records(
    spark: SparkSession, folder: str, version: int = 2
) -> DataFrame:
    """Decode the profile topic's valid records and flatten their map, record and bytes fields.

    Older versions are promoted to the reader's numeric types, and missing fields take its defaults. Settings are
    listed as key=value in key order, and devices keep their order and duplicates.
    """
    dataset = Dataset(spark, folder)
    profiles = decode(
        dataset.profile_topic().read(),
        dataset.profile_subject(),
        version=version,
        on_damage="skip",
    )
    entries = F.sort_array(F.map_entries("settings"))
    flattened_columns = {
        "settings": F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
        "home_zone": F.col("home.zone"),
        "home_town": F.col("home.town"),
        "badge_hex": F.hex("badge"),
    }
    return profiles.withColumns(flattened_columns).drop("record_ms", "home", "badge")


NESTED_PROFILES_SQL = f"""{WITH_PROFILES}
SELECT "partition", "offset", {field_values("user")}[1] AS "user", {field_values("tier")}[1] AS tier,
       {field_values("opted_in")}[1] <> '00' AS opted_in, {field_values("logins")}[1]::BIGINT AS logins,
       if(bits >> (4 * len(digits) - 1) = 1, -1, 1) * CASE
           WHEN exponent = 2 * bias + 1 THEN if(fraction = 0, 'inf', 'nan')::DOUBLE
           ELSE (fraction / 2 ** width + least(exponent, 1)) * 2 ** (greatest(exponent, 1) - bias) END AS score,
       {field_values("devices")} AS devices,
       [array_to_string(one, '=') FOR one IN list_sort([pairs[i:i + 1] FOR i IN range(1, len(pairs), 2)])] AS settings,
       {field_values("zone")}[1] AS home_zone, {field_values("town")}[1] AS home_town, {field_values("badge")}[1] AS badge_hex
FROM (
    SELECT *, (bits % (1::UBIGINT << width))::BIGINT AS fraction, ((bits >> width) & (2 * bias + 1))::INT AS exponent
    FROM (
        SELECT *, ('0x' || array_to_string(list_reverse(regexp_extract_all(digits, '..')), ''))::UBIGINT AS bits,
               if(len(digits) = 8, 23, 52) AS width, if(len(digits) = 8, 127, 1023) AS bias
        FROM (SELECT *, {field_values("score")}[1] AS digits, {field_values("settings")} AS pairs FROM profiles)))"""


def decode_any_schema_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the profile topic leniently, returning every field of the latest schema version as a string.

    Values use their Python string representation, nested ones included, so a new subject can be landed before
    its table is designed. A record that cannot be decoded is kept with null fields.
    """
    dataset = Dataset(spark, folder)
    return decode_as_text(
        dataset.profile_topic().read(),
        dataset.profile_subject().version(),
        keep=["partition", "offset"],
    )


def lenient_decode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the event topic records that lenient decoding loses or misreads, per schema id.

    Every value with a header is decoded both strictly and leniently, and counted under one of five outcomes.
    High ``misread`` or ``lost`` counts mean that the topic should be migrated or read with typed decoding.
    """
    dataset = Dataset(spark, folder)
    return schema_audits.audit_lenient_decoding(
        dataset.event_topic().read(), dataset.event_subject()
    )


LENIENT_AUDIT_SQL = f"""{WITH_EVENTS} {AND_LENIENT}
SELECT schema_id, count(*) FILTER (is_sound AND is_read AND same) AS agree,
       count(*) FILTER (is_sound AND is_read AND NOT same) AS misread,
       count(*) FILTER (is_sound AND NOT is_read) AS lost, count(*) FILTER (NOT is_sound AND is_read) AS let_through,
       count(*) FILTER (NOT is_sound AND NOT is_read) AS unreadable
FROM (
    SELECT {HEADER_SCHEMA_ID} AS schema_id, is_sound, is_read,
           [r.event_id, r."user", r.action, r."timestamp"::TEXT, r.company, r.page]
               IS NOT DISTINCT FROM [l.event_id, l."user", l.action, l."timestamp", l.company, l.page] AS same
    FROM records r JOIN lenient l USING ("partition", "offset") WHERE octet_length(value) >= 5)
GROUP BY schema_id"""


def schema_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily share of each schema id in the event topic, to show when an old version can be retired.

    Days are based on the record timestamp. Only headers are read; an id that is not registered under the subject
    has a null ``version``.
    """
    dataset = Dataset(spark, folder)
    return schema_audits.version_adoption(
        dataset.event_topic().read(), dataset.event_subject()
    )


VERSION_ADOPTION_SQL = f"""
SELECT day, schema_id, version, records, records / sum(records) OVER (PARTITION BY day) AS share
FROM (
    SELECT {epoch_ms_to_date('epoch_ms("timestamp")')} AS day, {HEADER_SCHEMA_ID} AS schema_id, count(*) AS records
    FROM event_topic WHERE octet_length(value) >= 5 AND starts_with(hex(value), '00') GROUP BY ALL)
LEFT JOIN (SELECT * FROM schema_registry WHERE subject = 'web-events-value') USING (schema_id)"""


def reader_version_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report each event schema version's compatibility with the topic, to help choose a reader schema.

    Returns one row per version, counting the valid records that it could not read, those that would take
    a default value, and those that would lose a non-null field.
    """
    dataset = Dataset(spark, folder)
    return schema_audits.reader_impact(
        dataset.event_topic().read(), dataset.event_subject()
    )


READER_IMPACT_SQL = f"""{WITH_EVENTS},
versions AS (
    SELECT version, [f->>'name' FOR f IN fields] AS names,
           [f->>'name' FOR f IN fields IF NOT json_exists(f, 'default')] AS required
    FROM (SELECT version, (schema_text::JSON->'fields')::JSON[] AS fields FROM schema_registry
          WHERE subject = 'web-events-value')),
readings AS (
    SELECT reader.version, list_has_all(writer.names, reader.required) AS readable,
           NOT list_has_all(writer.names, reader.names) AS takes_default,
           NOT list_has_all(reader.names, [name FOR name IN writer.names IF
               CASE name WHEN 'page' THEN page WHEN 'referrer' THEN referrer ELSE '' END IS NOT NULL]) AS loses
    FROM sound JOIN versions writer USING (version), versions reader)
SELECT version AS reader_version, count(*) AS records, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND takes_default) AS defaulted, count(*) FILTER (readable AND loses) AS losing
FROM readings GROUP BY version"""
