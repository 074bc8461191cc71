import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import plans, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    read_docs,
    with_conflicting_columns,
)


def reference_shard_loads(weights, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + weight, heap[0][1]))
    return +Counter({shard: load for load, shard in heap})


def assert_scheduled(rows, docs, num_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    loads = Counter()
    weights = Counter()
    slots = defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        weights[row.text_crc32] += row.size
        slots[row.shard].append(row.slot)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(weights)
    assert loads == reference_shard_loads(weights.values(), num_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@given(
    st.dictionaries(st.integers(1, 40) | st.just(5000), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_histogram_schedule_matches_per_group_schedule(histogram, num_shards):
    schedule = list(
        sharding.build_shard_schedule(
            sorted(histogram.items(), reverse=True), num_shards
        )
    )
    loads = Counter()
    for (weight, start, shard), end in zip(
        schedule, [*(entry[1] for entry in schedule[1:]), sum(histogram.values())]
    ):
        loads[shard] += weight * (end - start)
    assert loads == reference_shard_loads(Counter(histogram).elements(), num_shards)


def test_corpus_shard_loads_match_greedy_reference(spark, site):
    assert_scheduled(plans.balanced_shards(spark, site).collect(), read_docs(site), 8)


def test_handles_edge_cases_and_skewed_keys_and_sizes(spark, tiny_slices):
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 100_000),
                *["hot"] * 40,
                *map(str, range(100, 160)),
            ]
        )
    ]
    docs += [(None, "no id"), *[(7, "again")] * 10]
    assert_scheduled(
        sharding.assign_shards(
            with_conflicting_columns(frame(spark, docs)), 3
        ).collect(),
        docs,
        3,
    )


def test_write_shards_colocates_rows_by_group_key(spark, tmp_path):
    docs_df = frame(
        spark, [(doc_id, random_text(doc_id, 9)) for doc_id in range(40)]
    ).selectExpr("*", "doc_id % 6 AS host")
    sharding.write_shards(
        with_conflicting_columns(docs_df), str(tmp_path / "shards"), 3, together="host"
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select(docs_df.columns).collect()) == sorted(
        docs_df.collect()
    )
    assert Counter(
        shard for _, shard in set(written_df.select("host", "shard").collect())
    ) == {0: 2, 1: 2, 2: 2}


def test_empty_input_produces_no_shard_assignments(spark):
    assert sharding.assign_shards(frame(spark, []), 8).collect() == []
