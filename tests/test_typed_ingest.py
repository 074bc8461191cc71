"""Test typed ingestion of the order topic against a record-by-record reference decoder."""

import io
import json
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq

from footfall.functions.times import DAY, FIRST_MS, LAST_MS
from footfall.plans.ingestion import ingest_typed_subject
from footfall.sources.dataset import Dataset
from footfall.sources.tables import Table
from footfall.streaming.monitoring import catch_up
from footfall.streaming.quarantine import start_typed_ingest
from tests.compare import assert_same_rows, collect_rows
from tests.records import to_wire_format, decode_avro


def read_order_records(data_dir: str):
    """Yield (record, decoded order) pairs, with None as the order if the value cannot be decoded."""
    entries = pq.read_table(f"{data_dir}/order_schemas.parquet").to_pylist()
    schemas_by_header = {
        to_wire_format(entry["schema_id"], b""): json.loads(entry["schema_text"])
        for entry in entries
    }
    for record in pq.read_table(f"{data_dir}/order_topic.parquet").to_pylist():
        value = record["value"] or b""
        try:
            yield record, decode_avro(
                io.BytesIO(value[5:]), schemas_by_header[value[:5]]
            )
        except (KeyError, ValueError):
            yield record, None


def decode_cents(raw: bytes, precision: int) -> int | None:
    return (
        cents
        if abs(cents := int.from_bytes(raw, signed=True)) < 10**precision
        else None
    )


def build_expected_row(record: dict, order: dict) -> tuple:
    placed_ms = order["placed_at"]
    paid_us = order.get("paid_at")
    epoch_day = order["deliver_on"]
    discount = order.get("discount", order.get("voucher"))
    return (
        *(
            record["partition"],
            record["offset"],
            order["order_id"],
            order["user"],
            order["status"],
        ),
        placed_ms if FIRST_MS <= placed_ms <= LAST_MS else None,
        (
            paid_us
            if paid_us is not None and FIRST_MS <= paid_us // 1000 <= LAST_MS
            else None
        ),
        (
            date(1970, 1, 1) + timedelta(epoch_day)
            if epoch_day is not None and FIRST_MS <= epoch_day * DAY <= LAST_MS
            else None
        ),
        decode_cents(order["total"], 18),
        [decode_cents(line["price"], 9) for line in order["lines"]],
        discount if isinstance(discount, int) else None,
        discount if isinstance(discount, str) else None,
        decode_cents(discount["balance"], 18) if isinstance(discount, dict) else None,
    )


def test_ingested_orders_match_reference_decoder(spark, site):
    valid = [
        (record, order)
        for record, order in read_order_records(site)
        if order and isinstance(order["total"], bytes)
    ]
    assert_same_rows(
        ingest_typed_subject(spark, site), [build_expected_row(*pair) for pair in valid]
    )


def test_records_are_ingested_or_quarantined_exactly_once_across_restart(
    spark, work, site
):
    dataset = Dataset(spark, site)
    topic = work.topic("orders")
    orders, quarantine = (
        Table(spark, f"{work.database}.{name}", provider="orc")
        for name in ("orders", "quarantine")
    )
    for partition_filter in ("partition = 0", "partition != 0"):
        topic.store(dataset.order_topic().read().where(partition_filter))
        catch_up(
            start_typed_ingest,
            topic,
            dataset.order_subject(),
            orders,
            work.checkpoint,
            quarantine=quarantine,
        )

    non_tombstones = [
        (record, order)
        for record, order in read_order_records(site)
        if record["value"] is not None
    ]
    invalid = [
        (record, order)
        for record, order in non_tombstones
        if not order or isinstance(order["total"], float)
    ]
    quarantined = [
        (record["key"], record["value"], bool(order)) for record, order in invalid
    ]
    assert Counter(
        collect_rows(
            quarantine.read().selectExpr("key", "value", "reason = 'incompatible'")
        )
    ) == Counter(quarantined)
    assert orders.read().count() == len(non_tombstones) - len(quarantined)
    dtypes = dict(
        orders.read()
        .selectExpr("placed_at", "deliver_on", "total", "lines[0].price AS price")
        .dtypes
    )
    assert dtypes == {
        "placed_at": "timestamp",
        "deliver_on": "date",
        "total": "decimal(18,2)",
        "price": "decimal(9,2)",
    }
