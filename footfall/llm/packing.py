"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a block-diagonal mask
is the sum of its pieces' squared lengths. Pieces are placed longest first, each into the tightest-fitting
sequence that stays within all three limits.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import restore_doc_columns
from footfall.operators import skew
from footfall.sources.scratch import materialize, materialize_counted


@dataclass(frozen=True)
class BestFit:
    """Per-sequence capacity limits and the heuristic for choosing among feasible sequences.

    ``max_attention`` defaults to the cost of a single full-length piece. With each quantity normalized
    by its limit, ``norm`` minimizes the weighted squared residual, and ``dot`` minimizes the weighted
    dot product of residual and demand. The default ``weights`` prioritize tokens.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    measure: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.measure not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "the measure must be 'norm' or 'dot', and every limit at least 1"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each length a sequence index and token offset, in input order. Ties go to the earliest sequence."""
        capacity = self.capacity
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        residual = np.repeat(capacity[:, None], lengths.size, axis=1)
        sequences = np.empty(lengths.size, np.int64)
        offsets = np.empty(lengths.size, np.int64)
        num_open = 0
        for index, demand in enumerate(
            np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
        ):
            candidates = np.flatnonzero(residual[0, :num_open] >= demand[0])
            remaining = residual[:, candidates] - demand[:, None]
            fits = (remaining >= 0).all(axis=0)
            if fits.any():
                slack = (
                    scale[:, None]
                    * remaining
                    * (remaining if self.measure == "norm" else demand[:, None])
                ).sum(axis=0)
                chosen = candidates[np.where(fits, slack, np.inf).argmin()]
            elif (demand > capacity).any():
                raise ValueError(
                    f"a piece of {demand[0]} tokens exceeds the limits of an empty sequence"
                )
            else:
                chosen, num_open = num_open, num_open + 1
            sequences[index], offsets[index] = (
                chosen,
                self.max_tokens - residual[0, chosen],
            )
            residual[:, chosen] -= demand
        return sequences, offsets


def pack(
    pieces: DataFrame, strategy: BestFit = BestFit(), pool_size: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, preserving its other columns.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Pieces are hash-partitioned on these into pools of
    about ``pool_size`` rows, so each pool reflects the corpus's length distribution. Each pool is packed by
    one task. Sequence ids are not consecutive. Duplicate rows and rows with null ids are packed as separate
    pieces, and a null length is treated as zero. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input returns no rows, and a piece that exceeds the sequence limits raises an error.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    piece_hash = F.xxhash64("doc_id", "piece", "length").alias("lot")
    row_id = F.monotonically_increasing_id().alias("row")
    hashed, count = materialize_counted(
        pieces.select(F.struct("*").alias("doc"), length, piece_hash, row_id)
    )
    # Salt duplicate hashes with the row id so that repeated pieces cannot skew a pool.
    duplicate_hashes = materialize(
        hashed.groupBy("lot").count().where(F.col("count") > 1)
    )
    salted_hash = F.when(F.col("count").isNull(), F.col("lot")).otherwise(
        F.xxhash64("lot", "row")
    )
    salted = skew.join_dimension(hashed, duplicate_hashes, "lot", size=count).select(
        "doc", "length", salted_hash.alias("lot")
    )
    pooled = salted.withColumn(
        "pool", F.pmod("lot", F.lit(max(1, math.ceil(count / pool_size))))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("lot", "ascending")])
        sequences, offsets = strategy.place(pool["length"].to_numpy())
        sequence_ids = pool["pool"][0].as_py() << 32 | sequences
        return pa.table(
            {"doc": pool["doc"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = hashed.select(
        "doc", F.col("lot").alias("sequence_id"), F.col("lot").alias("offset")
    ).schema
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return restore_doc_columns(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids``, ``doc_ids`` and ``lengths``, in offset order."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
