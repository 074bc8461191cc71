"""Vectorized decoding of Avro record bodies into fields, one column at a time.

This is the only decoding step that runs outside the JVM. It loops over the fields of a schema, and each
read advances every record in an Arrow batch at once. It handles only positions and encodings; field
names, defaults and type promotion are handled by Spark expressions in ``avro_read``.
"""

import copy
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from footfall.functions import avro_types
from footfall.functions.avro_text import format_with_python
from footfall.functions.avro_types import AvroType, spark_type

# Pickle both modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(avro_types)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The well-formed UTF-8 byte sequences of RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)

# One vectorized read costs about as much as skipping this many items individually.
_MIN_VECTORIZED_ROWS = 128


class Slot(NamedTuple):
    """The next field to decode from every body written with one of ``schema_ids``.

    An unnamed slot is validated and skipped, but not returned. If ``spelled`` is set, the value is
    returned as its Python string representation.
    """

    name: str | None
    type: AvroType
    schema_ids: list[int]
    spelled: bool = False


def split_fields(schema_id: Column, body: Column, slots: Sequence[Slot]) -> Column:
    """Decode each body into a struct of the named slots and a ``whole`` flag.

    ``whole`` is true if the body starts with a complete, valid record. Otherwise the slot values are undefined.
    """
    named_slots = [slot for slot in slots if slot.name]
    output_fields = [
        StructField(
            s.name, StringType() if s.spelled else spark_type(s.type, wire=True)
        )
        for s in named_slots
    ]
    known_ids = sorted({writer_id for slot in slots for writer_id in slot.schema_ids})

    def split_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        cursor = _Cursor(bodies)
        columns = {}
        for name, avro_type, writer_ids, _ in slots:
            has_slot = np.isin(ids, writer_ids)
            values = cursor.read(avro_type, np.flatnonzero(has_slot))
            if name:
                columns[name] = _scatter_with_nulls(values, has_slot)
        is_valid = cursor.whole & np.isin(ids, known_ids)
        for name, avro_type, _, needs_formatting in named_slots:
            if needs_formatting:
                columns[name] = _scatter_with_nulls(
                    format_with_python(columns[name].filter(is_valid), avro_type),
                    is_valid,
                )
        columns["whole"] = pa.array(is_valid)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return F.arrow_udf(
        split_avro, StructType(output_fields).add("whole", BooleanType())
    )(schema_id, body)


class _Cursor:
    """Tracks one read offset per body. Read methods take the row indices to advance, in ascending order."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1, 8 * bodies.offset)
        self.buffer = data or pa.py_buffer(b"\x00")
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.whole = np.ones(len(bodies), bool)

    def read(self, avro_type: AvroType, rows: np.ndarray) -> pa.Array:
        match avro_type.kind:
            case "null":
                return pa.nulls(len(rows), pa.string())
            case "int" | "long":
                return pa.array(self._numbers(rows))
            case "boolean":
                return pa.array(self._fixed_width(rows, np.dtype("u1")) != 0)
            case "float":
                return pa.array(self._fixed_width(rows, np.dtype("<f4")))
            case "double":
                return pa.array(self._fixed_width(rows, np.dtype("<f8")))
            case "fixed":
                return self._slices(rows, np.full(len(rows), avro_type.size))
            case "bytes":
                return self._slices(rows, self._numbers(rows))
            case "string":
                return self._text(rows)
            case "enum":
                return pa.array(avro_type.symbols).take(
                    self._choice(rows, len(avro_type.symbols))
                )
            case "record":
                return pa.StructArray.from_arrays(
                    [self.read(f.type, rows) for f in avro_type.fields], avro_type.names
                )
            case "union":
                return self._union(avro_type, rows)
            case _:
                return self._blocks(avro_type.items, rows)

    def _reject(self, rows: np.ndarray) -> None:
        self.whole[rows] = False
        self.at[rows] = self.end[rows]

    def _numbers(self, rows: np.ndarray) -> np.ndarray:
        """Read one zigzag varint of up to ten bytes per row, returning 0 where it is missing or malformed."""
        offsets = self.at[rows]
        byte = self.bytes.take(offsets, mode="clip")
        bits = (byte & 0x7F).astype(np.uint64)
        unfinished = np.flatnonzero(byte & 0x80)
        for shift in range(7, 70, 7):
            if not len(unfinished):
                break
            offsets[unfinished] += 1
            byte = self.bytes.take(offsets[unfinished], mode="clip")
            bits[unfinished] |= (byte & 0x7F).astype(np.uint64) << shift
            unfinished = unfinished[byte >= 0x80]
        invalid = offsets >= self.end[rows]
        invalid[unfinished] = True
        bits[invalid] = 0
        self.at[rows] = offsets + 1
        self._reject(rows[invalid])
        return (bits >> 1).astype(np.int64) ^ -(bits & 1).astype(np.int64)

    def _choice(self, rows: np.ndarray, num_choices: int) -> np.ndarray:
        index = self._numbers(rows)
        invalid = (index < 0) | (index >= num_choices)
        self._reject(rows[invalid])
        return np.where(invalid, 0, index)

    def _advance(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by ``lengths`` bytes and return the byte ranges, which are empty where a length is out of bounds."""
        start = self.at[rows]
        invalid = (lengths < 0) | (lengths > self.end[rows] - start)
        self.at[rows] = stop = start + np.where(invalid, 0, lengths)
        self._reject(rows[invalid])
        return start, stop

    def _fixed_width(self, rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
        start, _ = self._advance(rows, np.full(len(rows), dtype.itemsize))
        return (
            self.bytes.take(start[:, None] + np.arange(dtype.itemsize), mode="clip")
            .ravel()
            .view(dtype)
        )

    def _slices(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        # View the buffer as alternating gaps and values, then let Arrow copy out the values.
        bounds = np.zeros(2 * len(rows) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self._advance(rows, lengths)
        segments = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(rows), [None, pa.py_buffer(bounds), self.buffer]
        )
        return segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())

    def _text(self, rows: np.ndarray) -> pa.Array:
        raw = self._slices(rows, self._numbers(rows))
        text = raw.view(pa.string())
        non_ascii = pc.indices_nonzero(pc.invert(pc.string_is_ascii(text)))
        invalid = (
            non_ascii.filter(
                pc.invert(pc.match_substring_regex(raw.take(non_ascii), _UTF8))
            )
            if len(non_ascii)
            else non_ascii
        )
        self._reject(rows[invalid.to_numpy()])
        return text

    def _union(self, avro_type: AvroType, rows: np.ndarray) -> pa.Array:
        branch_indices = self._choice(rows, len(avro_type.fields) + avro_type.nullable)
        members = [
            _scatter_with_nulls(
                self.read(branch.type, rows[branch_indices == index]),
                branch_indices == index,
            )
            for index, branch in avro_type.branches.items()
        ]
        if len(members) == 1:
            return members[0]
        return pa.StructArray.from_arrays(
            members,
            avro_type.names,
            mask=pa.array(branch_indices == avro_type.null_index),
        )

    def _blocks(self, item_type: AvroType, rows: np.ndarray) -> pa.Array:
        """Read block-encoded arrays and maps: the first item of every row in one pass, then the second, and so on.

        Once only a few rows are still active, all their remaining items are read together, so the cost scales
        with the total number of items rather than the length of the longest array.
        """
        remaining = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        parent_chunks, item_chunks = [], []
        while len(active) > _MIN_VECTORIZED_ROWS or not item_chunks:
            at_block_start = active[remaining[active] == 0]
            if len(at_block_start):
                counts = self._numbers(rows[at_block_start])
                # A negative count is followed by the block's size in bytes.
                self._numbers(rows[at_block_start[counts < 0]])
                remaining[at_block_start] = np.abs(counts)
            active = active[(remaining[active] != 0) & self.whole[rows[active]]]
            parent_chunks.append(active)
            item_chunks.append(self.read(item_type, rows[active]))
            remaining[active] -= 1
        if len(active):
            counts, tail_items = self._remaining_items(
                item_type, rows[active], remaining[active]
            )
            parent_chunks.append(np.repeat(active, counts))
            item_chunks.append(tail_items)
        parent_indices = np.concatenate(parent_chunks)
        bounds = np.append(
            0, np.bincount(parent_indices, minlength=len(rows)).cumsum()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            bounds,
            pa.concat_arrays(item_chunks).take(
                np.argsort(parent_indices, kind="stable")
            ),
        )

    def _remaining_items(
        self, item_type: AvroType, rows: np.ndarray, remaining: np.ndarray
    ) -> tuple[list[int], pa.Array]:
        """Find the offset of each remaining item, then read them in one pass, treating each as a separate body.

        ``remaining`` is the number of unread items in each row's current block.
        """
        starts, counts = [], []
        for row, remaining_in_block in zip(rows.tolist(), remaining.tolist()):
            skipper = _ValueSkipper(self.bytes[: self.end[row]].data, int(self.at[row]))
            try:
                row_starts, self.at[row] = (
                    list(skipper.item_starts(item_type, remaining_in_block)),
                    skipper.at,
                )
            except LookupError:
                row_starts = []
                self._reject(row)
            starts += row_starts
            counts.append(len(row_starts))
        parent_rows = np.repeat(rows, counts)
        cursor = copy.copy(self)
        cursor.at, cursor.end, cursor.whole = (
            np.array(starts, np.int64),
            self.end[parent_rows],
            np.ones(len(starts), bool),
        )
        values = cursor.read(item_type, np.arange(len(starts)))
        self._reject(parent_rows[~cursor.whole])
        return counts, values


class _ValueSkipper:
    """Skips values in a single body without materializing them. Raises LookupError on truncated or malformed data."""

    def __init__(self, body: memoryview, offset: int):
        self.body, self.at = body, offset

    def item_starts(self, item_type: AvroType, remaining: int = 0) -> Iterator[int]:
        while remaining or (remaining := self._block_count()):
            yield self.at
            self._skip(item_type)
            remaining -= 1

    def _block_count(self) -> int:
        if (count := self._number()) < 0:
            self._number()
        return abs(count)

    def _skip(self, avro_type: AvroType) -> None:
        match avro_type.kind:
            case "string" | "bytes":
                self._advance(self._number())
            case "int" | "long" | "enum":
                self._number()
            case "record":
                for field in avro_type.fields:
                    self._skip(field.type)
            case "union":
                if (index := self._number()) != avro_type.null_index:
                    self._skip(avro_type.branches[index].type)
            case "array" | "map":
                for _ in self.item_starts(avro_type.items):
                    pass
            case _:
                self._advance(
                    {"boolean": 1, "float": 4, "double": 8}.get(
                        avro_type.kind, avro_type.size
                    )
                )

    def _advance(self, length: int) -> None:
        if not 0 <= length <= len(self.body) - self.at:
            raise IndexError("a value reaches beyond its body")
        self.at += length

    def _number(self) -> int:
        bits = 0
        for shift in range(0, 70, 7):
            byte = self.body[self.at]
            self.at += 1
            bits |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (bits % 2**64 >> 1) ^ -(bits & 1)
        raise IndexError("a number has more than ten bytes")


def _scatter_with_nulls(values: pa.Array, mask: np.ndarray) -> pa.Array:
    """Place ``values`` at the positions where ``mask`` is true and fill the rest with nulls."""
    return (
        values
        if len(values) == len(mask)
        else values.take(pa.array(mask.cumsum() - 1, mask=~mask))
    )
