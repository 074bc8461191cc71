"""Builders for small test datasets. All rows and all corruption are synthetic."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.functions.times import DAY, FIRST_MS, HOUR, LAST_MS, MINUTE, SECOND
from tests.records import (
    EVENT_VERSIONS,
    NOON_MS,
    PROFILE_VERSIONS,
    at,
    to_schema_entries,
    encode_event,
    encode_profile,
    record,
)

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_INSTANT = pa.timestamp("us", "UTC")
_EVENT_COLUMNS = {"event_id": _TEXT, "user": _TEXT, "action": _TEXT}
_RECORD_COLUMNS = {
    "key": pa.binary(),
    "value": pa.binary(),
    "topic": _TEXT,
    "partition": _INT,
    "offset": _LONG,
}
_TABLE_COLUMNS = {
    "site_events": {
        **_EVENT_COLUMNS,
        "timestamp": _LONG,
        "company": _TEXT,
        "page": _TEXT,
    },
    "landed_events": {
        **_EVENT_COLUMNS,
        "timestamp": _TEXT,
        "company": _TEXT,
        "page": _TEXT,
    },
    "stored_clicks": {**_EVENT_COLUMNS, "event_time": _INSTANT, "company": _TEXT},
    "event_topic": {**_RECORD_COLUMNS, "timestamp": _INSTANT, "timestamptype": _INT},
    "profile_topic": {**_RECORD_COLUMNS, "timestamp": _INSTANT, "timestamptype": _INT},
    "schema_registry": {
        "schema_id": _LONG,
        "version": _INT,
        "schema_text": _TEXT,
        "subject": _TEXT,
    },
    "consumer_offsets": {
        "consumer_group": _TEXT,
        "topic": _TEXT,
        "partition": _INT,
        "next_offset": _LONG,
    },
}

# Near-identical names, plus a pair that sorts differently in UTF-16 than by code point.
_USERS = ["anonymous"] * 4 + ["ann", "Ann", "ann ", "", "bö", "bö", "～", "\U0001f600"]
_COMPANIES = ["acme"] * 4 + ["", "Acme", "zürich"]
_PAGES = ["/"] * 4 + [
    "/cart",
    "",
    "None",
    "/item/a/1",
    "/item/a/2",
    "/item/b/～",
    "/item/b/\U0001f600",
    "/x" * 9_000,
]
_ACTIONS = (
    ["view"] * 6
    + ["click"] * 6
    + ["purchase", "purchase", "scroll", "Click", "click ", ""]
)
_EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -HOUR,
    2**63 - 1,
    -(2**63),
    FIRST_MS,
    FIRST_MS - 1,
    LAST_MS,
    LAST_MS + 1,
    NOON_MS // 1_000,
]
_GAP_THRESHOLDS = [SECOND, 5 * SECOND, MINUTE, 30 * MINUTE, HOUR]


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables and the schema registry; all other tables are written empty."""
    subjects = {
        "web-events-value": EVENT_VERSIONS,
        "user-profiles-value": PROFILE_VERSIONS,
    }
    tables["schema_registry"] = [
        (*entry, name)
        for name, versions in subjects.items()
        for entry in to_schema_entries(versions)
    ]
    for name, columns in _TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write tables with ties, gaps exactly at thresholds, clock skew, duplicates, nulls, corruption and a hot user key."""
    rng = random.Random(seed)
    sent_events = _generate_events(rng, 600)
    corrections = [
        _make_corrected_event(rng, event) for event in rng.sample(sent_events, 30)
    ]
    event_topic = _topic(
        rng,
        "web-events",
        [_event_message(rng, event) for event in sent_events + corrections],
    )
    profile_topic = _topic(
        rng,
        "user-profiles",
        [_profile_message(rng, event) for event in sent_events[::2]],
    )
    offsets = sorted(row[4] for row in event_topic)
    groups = ["raw-lander", "notebook", "click-loader", "batch-export", "console"]
    consumer_offsets = [
        (group, "web-events", partition, rng.choice(offsets))
        for group in groups
        for partition in (0, 1)
    ]
    consumer_offsets += [
        ("monitor", "web-events", 7, 5),
        ("monitor", "user-profiles", 0, 10**15),
        ("monitor", "gone", 0, 1),
    ]
    return write_dataset(
        folder,
        site_events=_with_duplicates(
            rng, [_site_row(rng, event) for event in _generate_events(rng, 900)]
        ),
        landed_events=_with_duplicates(
            rng, [_landed_row(rng, event) for event in _generate_events(rng, 200)]
        ),
        stored_clicks=_with_duplicates(
            rng, [_click_row(rng, event) for event in rng.choices(sent_events, k=300)]
        ),
        event_topic=event_topic,
        profile_topic=profile_topic,
        consumer_offsets=consumer_offsets,
    )


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    events, now = [], NOON_MS
    while len(events) < count:
        user = rng.choice(_USERS)
        company = rng.choice(_COMPANIES)
        page = rng.choice(_PAGES)
        is_bot = len(events) == 0 or rng.random() < 0.02
        gaps = (
            [0, SECOND, SECOND + 1]
            if is_bot
            else [
                0,
                0,
                1,
                *_GAP_THRESHOLDS,
                *_GAP_THRESHOLDS,
                *[ms + 1 for ms in _GAP_THRESHOLDS],
            ]
        )
        now += rng.choice([0, 0, 0, HOUR, DAY, DAY + 1]) - now % MINUTE
        for _ in range(90 if is_bot else rng.randint(1, 14)):
            now += rng.choice(gaps)
            page = rng.choice(_PAGES) if rng.random() < 0.4 else page
            timestamp = (
                rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.06 else now
            )
            event = {
                "event_id": f"{rng.getrandbits(48):x}",
                "user": user,
                "action": rng.choice(_ACTIONS),
            }
            events.append(
                {
                    **event,
                    "timestamp": timestamp,
                    "company": company,
                    "page": page,
                    "now": now,
                }
            )
    return events


def _make_corrected_event(rng: random.Random, event: dict) -> dict:
    """Return a copy of the event with the same ID and one field changed."""
    return event | rng.choice(
        [{"company": "other"}, {"timestamp": event["now"] - 1}, {"page": None}]
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    """Duplicate a tenth of the rows, and repeat one hot row until it makes up about a third of the table."""
    hot_row = next(
        row
        for row in rows[len(rows) // 2 :]
        if row[2] in ("view", "click") and None not in row
    )
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _site_row(rng: random.Random, event: dict) -> tuple:
    user, action, company, page = (
        None if rng.random() < 0.04 else event[name]
        for name in ("user", "action", "company", "page")
    )
    return event["event_id"], user, action, event["timestamp"], company, page


def _landed_row(rng: random.Random, event: dict) -> tuple:
    if rng.random() < 0.1:
        return (None,) * 6
    edge_case_timestamps = [
        "None",
        None,
        " 5",
        "5\n",
        "+5",
        "5.0",
        "-0",
        "0" * 19,
        "0" * 20,
        "9" * 19,
        "٥",
        "",
    ]
    event_id, user, action, timestamp, company, page = _site_row(rng, event)
    return (
        event_id,
        user,
        action,
        rng.choice(edge_case_timestamps) if rng.random() < 0.3 else str(timestamp),
        company,
        page,
    )


def _click_row(rng: random.Random, event: dict) -> tuple:
    timestamp_ms = (
        event["timestamp"]
        if FIRST_MS <= event["timestamp"] <= LAST_MS and rng.random() < 0.95
        else None
    )
    company = rng.choice(_COMPANIES) if rng.random() < 0.2 else event["company"]
    return event["event_id"], event["user"], "click", at(timestamp_ms), company


def _event_message(rng: random.Random, event: dict) -> tuple:
    sent_at = event["now"] + rng.choice(
        [0, 0, 0, 900, 5 * SECOND, 5 * SECOND + 1, -MINUTE, -MINUTE - 1]
    )
    return (
        event["event_id"].encode(),
        encode_event(version=rng.choice([1, 2, 3, 4, 5, 6, 6, 6]), **event),
        sent_at,
    )


def _profile_message(rng: random.Random, event: dict) -> tuple:
    device_id = rng.randrange(60)
    user, devices = (
        (event["user"], [])
        if rng.random() < 0.6
        else (f"u{device_id * 37 % 60}", [device_id, device_id + 1, device_id])
    )
    value = encode_profile(
        user,
        rng.choice([1, 2]),
        tier=rng.choice(["FREE", "FREE", "PLUS", "PRO"]),
        opted_in=rng.random() < 0.5,
        logins=rng.choice([0, -1, 2**31 - 1]),
        score=rng.choice([0.1, -0.0, 1e-40, 1e16, float("inf")]),
        devices=[f"d{device}" for device in devices],
        settings=rng.choice([{}, {"a-b": "1", "a": "it's", "": "="}]),
        home=rng.choice(
            [None, {"zone": "", "town": None}, {"zone": "east", "town": "Köln"}]
        ),
        badge=rng.choice([None, b"\x00A\xff7"]),
    )
    return user.encode(), value, event["now"]


def _topic(rng: random.Random, name: str, messages: list[tuple]) -> list[tuple]:
    """Build topic records, injecting late and duplicate deliveries, tombstones, invalid keys and all corruption types."""
    arrivals = [
        (index + rng.choice([0] * 9 + [3, 200]), message)
        for index, message in enumerate(messages)
    ]
    arrivals += [
        (index + rng.choice([1, 300]), message)
        for index, message in rng.sample(arrivals, 60)
    ]
    rows, used_offsets = [], set()
    for position, (key, value, timestamp_ms) in sorted(arrivals):
        mutated_values = [
            None,
            None,
            None,
            b"",
            value[:4],
            value[:5],
            value[:-1],
            b"\x01" + value[1:],
            value + b"\xff",
        ]
        mutated_values += [
            value[:4] + b"\x09" + value[5:],
            value[:5] + b"\x01" + value[6:],
            value[:6] + b"\xff" + value[7:],
        ]
        value = rng.choice(mutated_values) if rng.random() < 0.2 else value
        key = rng.choice([None, b"\xff", b""]) if rng.random() < 0.03 else key
        partition = (
            rng.randrange(3)
            if key is None or rng.random() < 0.1
            else zlib.crc32(key) % 3
        )
        offset = position // 2 * 10**8
        while (partition, offset) in used_offsets:
            offset += 1
        used_offsets.add((partition, offset))
        rows.append(record(offset, value, key, partition, timestamp_ms, name))
    return rng.sample(rows, len(rows))
