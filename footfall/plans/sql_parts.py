"""Shared fragments of the DuckDB reference queries, which define the plans' expected results independently of Spark."""

TIMESTAMP_IN_RANGE = '"timestamp" BETWEEN -62135596800000 AND 253402300799999'
TIMESTAMP_IS_PLAUSIBLE = '"timestamp" BETWEEN 0 AND record_ms + 60000'


def floor_to_window(ms_expr: str, window_ms: int) -> str:
    return f"({ms_expr} - ({ms_expr} % {window_ms} + {window_ms}) % {window_ms})"


def epoch_ms_to_date(ms_expr: str) -> str:
    return f"epoch_ms({ms_expr})::DATE"


def crc32(hex_expr: str) -> str:
    """Build SQL that computes the CRC-32 of hex-encoded bytes, bit by bit."""
    byte = f"('0x' || substr({hex_expr}, 2 * (i // 8) + 1, 2))::BIGINT"
    bits = f"[({byte} >> (i % 8)) & 1 FOR i IN range(4 * len({hex_expr}))]"
    return f"xor(list_reduce({bits}, lambda c, b: xor(c >> 1, (xor(c, b) & 1) * 3988292384), 4294967295), 4294967295)"


def avro_long_hex(expr: str) -> str:
    """Build SQL that encodes a value as an Avro long (zigzag varint), in hex."""
    zigzag = f"if({expr} < 0, -2 * {expr}::HUGEINT - 1, 2 * {expr}::HUGEINT)"
    byte = f"printf('%02X', ((({zigzag} >> (7 * i)) & 127) + if({zigzag} >> (7 * i) > 127, 128, 0))::INT)"
    return f"array_to_string([{byte} FOR i IN range(10) IF i = 0 OR {zigzag} >> (7 * i) > 0], '')"


def avro_string_hex(expr: str) -> str:
    """Build SQL that encodes a value as an Avro string, in hex."""
    return f"{avro_long_hex(f'strlen({expr})')} || hex({expr})"


def field_values(name: str) -> str:
    """Build SQL that lists all decoded values of the named field."""
    return f"[f.text FOR f IN found IF f.name = '{name}']"


def _avro_decode_cte(
    cte_name: str, topic: str, subject: str, schema_condition: str
) -> str:
    """Build a recursive Avro decoder. ``cte_name`` holds the fully decoded records, with their fields in ``found``."""
    return f"""
{cte_name}_walk AS (
    SELECT "partition", "offset", version, substr(hex(value), 11) AS rest,
           [{{'name': '', 'type': schema_text::JSON}}] AS steps, []::STRUCT(name TEXT, text TEXT)[] AS found
    FROM {topic} JOIN schema_registry ON subject = '{subject}' AND {schema_condition}
    UNION ALL
    SELECT "partition", "offset", version, substr(rest, len(digits) + 2 * size + 1),
           CASE WHEN kind = 'record' THEN [{{'name': f->>'name', 'type': f->'type'}} FOR f IN (t->'fields')::JSON[]]
                WHEN kind = 'union' THEN [{{'name': field, 'type': t->(n::INT)}}]
                WHEN kind IN ('array', 'map') AND n <> 0 THEN
                    if(n < 0, [{{'name': '', 'type': '"long"'::JSON}}], [])
                    || repeat(if(kind = 'map', [{{'name': field, 'type': '"string"'::JSON}}], [])
                              || [{{'name': field, 'type': coalesce(t->'items', t->'values')}}], abs(n)::INT)
                    || steps[:1]
                ELSE [] END || steps[2:],
           if(text IS NULL, found, list_append(found, {{'name': field, 'text': text}}))
    FROM (
        SELECT *, CASE WHEN kind = 'string' THEN try(decode(unhex(substr(rest, len(digits) + 1, 2 * size))))
                       WHEN kind = 'enum' THEN ((t->'symbols')::TEXT[])[try_cast(n + 1 AS UINTEGER)]
                       WHEN kind IN ('int', 'long') THEN n::TEXT
                       WHEN size > 0 THEN left(rest, 2 * size) END AS text
        FROM (
            SELECT *, if(bits % 2 = 0, bits // 2, -(bits + 1) // 2) AS n,
                   CASE kind WHEN 'string' THEN if(n BETWEEN 0 AND len(rest), n, NULL)::INT
                             WHEN 'fixed' THEN (t->>'size')::INT
                             WHEN 'boolean' THEN 1 WHEN 'float' THEN 4 WHEN 'double' THEN 8 ELSE 0 END AS size
            FROM (
                SELECT *, list_sum([(('0x' || substr(digits, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)
                                    FOR i IN range(len(digits) // 2)]) AS bits
                FROM (
                    SELECT *, steps[1].name AS field, steps[1].type AS t,
                           if(json_type(t) = 'ARRAY', 'union', coalesce(t->>'type', t->>'$')) AS kind,
                           if(kind IN ('record', 'null', 'boolean', 'float', 'double', 'fixed'), '',
                              nullif(regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].'), '')) AS digits
                    FROM {cte_name}_walk WHERE len(steps) > 0))))
    WHERE len(digits) + 2 * size <= len(rest)
      AND CASE WHEN kind IN ('string', 'enum') THEN text IS NOT NULL
               WHEN kind = 'union' THEN n >= 0 AND n < json_array_length(t)
               WHEN kind IN ('array', 'map') THEN abs(n) <= len(rest) ELSE true END
),
{cte_name} AS (SELECT "partition", "offset", version, found FROM {cte_name}_walk WHERE len(steps) = 0)"""


_MATCHES_HEADER_ID = "left(hex(value), 10) = printf('%010X', schema_id)"
_IS_LATEST_VERSION = "version = (SELECT max(version) FROM schema_registry WHERE subject = 'web-events-value')"

HEADER_SCHEMA_ID = "try_cast('0x' || substr(hex(value), 3, 8) AS BIGINT)"

# ``records`` holds every event topic record with its decoded fields; ``sound`` holds only those with a valid value.
WITH_EVENTS = f"""WITH RECURSIVE {_avro_decode_cte("whole", "event_topic", "web-events-value", _MATCHES_HEADER_ID)},
records AS (
    SELECT "partition", "offset", key, value, epoch_ms(event_topic."timestamp") AS record_ms, version,
           version IS NOT NULL AS is_sound, {field_values("event_id")}[1] AS event_id, {field_values("user")}[1] AS "user",
           {field_values("action")}[1] AS action, {field_values("timestamp")}[1]::BIGINT AS "timestamp",
           if(is_sound, coalesce({field_values("company")}[1], ''), NULL) AS company,
           {field_values("page")}[1] AS page, {field_values("referrer")}[1] AS referrer
    FROM event_topic LEFT JOIN whole USING ("partition", "offset")
),
sound AS (SELECT *, if({TIMESTAMP_IN_RANGE}, "timestamp", NULL) AS event_ms FROM records WHERE is_sound)"""

# ``lenient`` holds every event topic record, decoded with the latest schema regardless of its header's schema ID.
AND_LENIENT = f""", {_avro_decode_cte("as_latest", "event_topic", "web-events-value", _IS_LATEST_VERSION)},
lenient AS (
    SELECT "partition", "offset", found IS NOT NULL AS is_read, {field_values("event_id")}[1] AS event_id,
           {field_values("user")}[1] AS "user", {field_values("action")}[1] AS action, {field_values("timestamp")}[1] AS "timestamp",
           {field_values("company")}[1] AS company, {field_values("page")}[1] AS page
    FROM event_topic LEFT JOIN as_latest USING ("partition", "offset")
)"""

# ``profiles`` holds the profile topic's valid values; ``changes`` adds the tombstones to form a changelog per user.
_PROFILE_CTES = f"""{_avro_decode_cte("profiles", "profile_topic", "user-profiles-value", _MATCHES_HEADER_ID)},
changes AS (
    SELECT try(decode(key)) AS "user", epoch_ms("timestamp") AS record_ms, {field_values("tier")}[1] AS tier,
           {field_values("opted_in")}[1] <> '00' AS opted_in, {field_values("logins")}[1]::BIGINT AS logins,
           row_number() OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS place,
           place = count(*) OVER (PARTITION BY key) AS is_last
    FROM profile_topic LEFT JOIN profiles USING ("partition", "offset")
    WHERE try(decode(key)) IS NOT NULL AND (found IS NOT NULL OR value IS NULL)
)"""
WITH_PROFILES = f"WITH RECURSIVE {_PROFILE_CTES}"
AND_PROFILES = f", {_PROFILE_CTES}"

# Deduplicated events with a non-null user and an in-range timestamp.
TIMELINE = f'(SELECT DISTINCT * FROM site_events WHERE "user" IS NOT NULL AND {TIMESTAMP_IN_RANGE})'

# ``views`` holds sessionised page views with their previous and next page; ``moves`` holds the page transitions.
WITH_VIEWS = f"""WITH RECURSIVE
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY "user" ORDER BY "timestamp", event_id) AS visit
    FROM (
        SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > 1800000, true) AS opens
        FROM {TIMELINE} WHERE action = 'view' AND page IS NOT NULL
        WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", event_id))
),
views AS (
    SELECT *, lag(page) OVER w AS page_before, lead(page) OVER w AS page_after,
           lead("timestamp") OVER w - "timestamp" AS dwell
    FROM numbered WINDOW w AS (PARTITION BY "user", visit ORDER BY "timestamp", event_id)
),
moves AS (SELECT "user", page AS from_page, page_after AS to_page FROM views WHERE page <> page_after)"""


def unread_by_group(consumer_group: str, table: str) -> str:
    """Build a predicate for rows of ``table`` at or past a consumer group's committed offset in the event topic."""
    return f"""NOT EXISTS (
    SELECT 1 FROM consumer_offsets saved
    WHERE consumer_group = '{consumer_group}' AND topic = 'web-events'
      AND saved."partition" = {table}."partition" AND {table}."offset" < next_offset)"""
