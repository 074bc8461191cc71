"""Detect near-duplicate documents using SimHash and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, one of their halves differs in at most ``d // 2``
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"). Each distinct
fingerprint is therefore indexed by both halves. Lookups probe the Hamming ball of that radius around
each half, then verify candidates using the full Hamming distance.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from footfall.llm.documents import (
    IDENTITY,
    with_doc_identity,
    indices,
    lower_ascii,
    restore_doc_columns,
    window_text,
    words,
)
from footfall.operators import graphs, skew
from footfall.session import collection_literal
from footfall.sources.scratch import materialize, materialize_counted

# Maximum number of fingerprints compared per probe. Larger hash buckets are split and re-indexed.
CELL_SIZE = 256


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``IDENTITY``, ``doc_id`` and ``fingerprint``, the bitwise majority of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased n-grams of ``shingle_words`` words, including duplicates. A shorter
    text forms a single shingle, and text that is null or has no words gets a fingerprint of zero.
    """

    def hash_shingles(all_words: Column) -> Column:
        count = F.least(
            F.size(all_words),
            F.greatest(F.size(all_words) - shingle_words + 1, F.lit(1)),
        )
        return F.transform(
            indices(count),
            lambda start: F.xxhash64(window_text(all_words, start, shingle_words)),
        )

    hashes = F.explode(
        F.transform(F.array(words(lower_ascii("doc.text"))), hash_shingles)
    ).alias("hashes")
    hashed = with_doc_identity(docs).select(*IDENTITY, "doc.doc_id", hashes)
    return hashed.select(
        *IDENTITY,
        "doc_id",
        F.arrow_udf(_majority_bits, LongType())("hashes").alias("fingerprint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so null and empty
    texts form one component. Rows with null ids are grouped normally, and a component with only null ids
    has a null ``component_id``. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    component_ids = representatives.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return skew.join_dimension(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group in ``near_duplicate_groups``: its first document, with all columns."""
    _, representatives = _fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    retained_keys = representatives.where(F.col("leader") == F.col("first")).select(
        "leader.*"
    )
    return restore_doc_columns(
        with_doc_identity(docs)
        .dropDuplicates(IDENTITY)
        .join(retained_keys, IDENTITY, "left_semi")
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = CELL_SIZE
) -> DataFrame:
    """Build edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``max_distance``.

    A bucket holds fingerprints that match outside one range of free bits. A bucket larger than
    ``max_bucket_size`` is searched recursively by splitting its free bits in half.
    """
    free_from = F.lit(0).alias("free_from")
    entries = probes = fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("target"), free_from
    )
    bucket_key = ["free_from", "fixed_bits"]
    matches = []
    for width in (32, 16, 8, 4, 2, 1):
        entries, probes = _expand_probes_by_half(
            entries, width, 0
        ), _expand_probes_by_half(probes, width, max_distance)
        if width == 32:
            # Matches are symmetric, so probing in one direction is enough.
            probes = probes.where(F.col("target") <= F.col("fingerprint"))
        sizes = entries.groupBy(bucket_key).count()
        oversized, num_oversized = materialize_counted(
            sizes.where(F.col("count") > max(max_bucket_size, 2)).select(bucket_key)
        )
        within_limit = (
            skew.join_dimension(entries, oversized, bucket_key, "left_anti")
            if num_oversized
            else entries
        )
        buckets = within_limit.groupBy(bucket_key).agg(
            F.collect_list("fingerprint").alias("members")
        )
        matches.append(
            _find_verified_neighbours(probes, buckets, bucket_key, max_distance)
        )
        if not num_oversized:
            break
        entries, probes = (
            materialize(skew.join_dimension(df, oversized, bucket_key, "left_semi"))
            for df in (entries, probes)
        )
    return reduce(DataFrame.union, matches).mapInArrow(
        _reduce_to_star_edges, "source BIGINT, target BIGINT"
    )


def _fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` document and component representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < 8:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 7 bits"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*IDENTITY, "doc_id")).alias("first")
        )
    )
    components = graphs.connected_components(
        hamming_links(first_docs, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked, num_linked = materialize_counted(components.join(first_docs, "fingerprint"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("head"))
    lookup = skew.join_dimension(
        linked, representatives, "component", size=num_linked
    ).select("fingerprint", "head")
    representative = F.coalesce("head", "first").alias("leader")
    return fingerprints, materialize(
        first_docs.join(lookup, "fingerprint", "left").select(
            "fingerprint", "first", representative
        )
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    values = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_pylist()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (start, end) in enumerate(itertools.pairwise(offsets)):
        for i in range(start, end, 2**15):
            bit_counts[row] += np.unpackbits(
                values[i : min(i + 2**15, end)], axis=1
            ).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _expand_probes_by_half(df: DataFrame, width: int, max_distance: int) -> DataFrame:
    """For each half of a row's free bits, emit a probe for every value within half the remaining Hamming distance."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in itertools.combinations(range(width), radius)
    ]
    sizes = list(
        itertools.accumulate(
            math.comb(width, radius) for radius in range(max_distance // 2 + 1)
        )
    )
    radius = F.expr(f"int(({max_distance} - bit_count(target ^ fingerprint)) div 2)")
    flips = F.slice(
        collection_literal(flip_masks, "ARRAY<BIGINT>"),
        1,
        F.get(collection_literal(sizes, "ARRAY<INT>"), radius),
    )
    expanded = df.withColumn("half", F.explode(F.lit([0, width]))).withColumn(
        "flip", F.explode(flips)
    )
    probes = expanded.selectExpr(
        "fingerprint",
        "target ^ shiftleft(flip, free_from + half) AS target",
        f"free_from + {width} - half AS free_from",
    )
    return probes.withColumn(
        "fixed_bits", F.expr(f"target & ~shiftleft({2**width - 1}L, free_from)")
    )


def _find_verified_neighbours(
    probes: DataFrame, buckets: DataFrame, bucket_key: list[str], max_distance: int
) -> DataFrame:
    """Return probes with ``neighbours`` within ``max_distance``. Each bucket is only probed from a few nearby buckets."""

    def is_within_distance(member: Column) -> Column:
        return F.bit_count(member.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    candidates = skew.join_dimension(
        probes.drop("target"), buckets.hint("shuffle_hash"), bucket_key, "inner"
    )
    neighbours = F.filter("members", is_within_distance).alias("neighbours")
    return candidates.where(F.exists("members", is_within_distance)).select(
        "fingerprint", neighbours
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per fingerprint to avoid shuffling all pairs in dense components."""
    for batch in batches:
        neighbours = batch["neighbours"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.concatenate([sources, neighbours.flatten().to_numpy()]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(nodes.size)
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"source": nodes, "target": nodes[roots]})
