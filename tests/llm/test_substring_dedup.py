import hashlib
import os
import random
import re
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import plans
from footfall.llm.induced_sort import iter_suffix_array_blocks
from footfall.llm.spill import SpillQueue, SpillConfig
from footfall.llm.substring_dedup import TuningConfig, dedupe_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    dedupe_and_sort,
    random_text,
    read_docs,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.sampled_from(b"aab\0\xff"), max_size=50)


def storage(max_tuples):
    return SpillConfig(tempfile.gettempdir(), max_tuples)


def brute_force(docs, min_length):
    """Return the expected (doc_id, retained bytes, removed spans) for each document."""
    seen, results = set(), {}
    for doc in dedupe_and_sort(docs):
        text = (doc[1] or "").encode()
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(text[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[doc] = retained_bytes, tuple(
            run.span() for run in re.finditer(b"\1+", removed_mask)
        )
    return [(doc[0], *results[doc]) for doc in docs]


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 3), st.integers(1, 300), st.integers(1, 400))
def test_induced_sort_produces_suffix_and_lcp_arrays(
    symbols, num_copies, max_lcp, max_tuples
):
    text = bytes(symbols) * num_copies
    blocks = list(
        iter_suffix_array_blocks(
            np.frombuffer(text + bytes(max_lcp), np.uint8), max_lcp, storage(max_tuples)
        )
    )
    suffixes = [text[position:] for positions, _ in blocks for position in positions]
    assert suffixes == sorted(
        (text[start:] for start in range(len(text))), reverse=True
    )
    expected = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [lcp for _, lcps in blocks for lcp in lcps] == expected


@given(
    st.lists(
        st.lists(st.integers(-(10**6), 10**6) | st.just(0), max_size=30), max_size=12
    ),
    st.integers(1, 200),
)
def test_spill_queue_sort_is_stable_for_any_memory_limit(batches, max_tuples):
    queue, pushed = SpillQueue(storage(max_tuples)), []
    for keys in batches:
        tuples = [(key, len(pushed) + i) for i, key in enumerate(keys)]
        queue.push(np.array(tuples, np.int32).T)
        pushed += tuples
    assert [tuple(column) for block in queue.drain() for column in block.T] == sorted(
        pushed
    )


def test_spill_queue_limits_open_files_and_stays_stable_after_many_spills():
    queue = SpillQueue(SpillConfig(tempfile.gettempdir(), 640, runs=6))
    initial_fd_count = len(os.listdir("/dev/fd"))
    tuples = np.stack(
        [np.random.default_rng(0).integers(0, 50, 70_000), np.arange(70_000)]
    )
    for batch in np.split(tuples, 100, axis=1):
        queue.push(batch)
    assert len(os.listdir("/dev/fd")) <= initial_fd_count + 6
    assert np.array_equal(
        np.hstack(list(queue.drain())), tuples[:, tuples[0].argsort(kind="stable")]
    )


def test_peak_memory_does_not_scale_with_shard_size():
    def measure_peak_bytes(size):
        text = storage(0).spooled(
            [np.random.default_rng(0).integers(97, 105, size)], np.uint8
        )
        tracemalloc.start()
        assert (
            sum(
                positions.size
                for positions, _ in iter_suffix_array_blocks(text, 100, storage(2**16))
            )
            == size - 100
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(800_000) < 1.5 * measure_peak_bytes(200_000)


def test_substring_dedup_matches_brute_force_on_corpus(spark, site):
    docs = read_docs(site)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, retained_bytes, spans) in zip(
            docs, brute_force(docs, 100)
        )
    ]
    assert sorted(plans.repeated_substrings(spark, site).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "length, tuning",
    [
        (100, TuningConfig()),
        (100, TuningConfig(3, 6, 25, 2**16, shard_bytes=2**17)),
        (12, TuningConfig(2, 4, 20)),
    ],
)
def test_handles_edge_cases_on_every_code_path(spark, tiny_slices, length, tuning):
    rng = random.Random(length)
    passage = random_text(1, 80)
    long_text = random_text(2, 15_000)
    substrings = [
        passage[rng.randrange(200) : -rng.randrange(1, 200)] for _ in range(40)
    ]
    excerpts = [
        f"{random_text(seed, 9)}{substring}{seed}"
        for seed, substring in enumerate(substrings, 10)
    ]
    boundary_cases = [
        long_text[:99],
        long_text[500:560],
        long_text[560:620],
        "z" * 5000,
        "period " * 300,
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *excerpts,
                long_text,
                long_text[20_000:].replace("abc", "x"),
                *boundary_cases,
            ],
            start=-4,
        )
    ]
    docs += [(None, passage), (90, random_text(3, 40)), (90, random_text(3, 40))]
    rows = dedupe_substrings(
        with_conflicting_columns(frame(spark, docs)), length, tuning
    ).collect()
    assert Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed_spans)))
        for row in rows
    ) == Counter(brute_force(docs, length))


def test_empty_input_produces_empty_output(spark):
    assert dedupe_substrings(frame(spark, [])).collect() == []
