import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from footfall.llm import plans, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    lower_ascii,
    random_text,
    split_words,
    read_docs,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = partition(fingerprints, pairs_within_distance(fingerprints, 3))
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def test_near_duplicate_groups_match_brute_force_on_corpus(spark, site):
    rows = plans.near_duplicate_groups(spark, site).collect()
    assert {len(row.fingerprint) for row in rows} == {16}
    assert Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    ) == brute_force(read_docs(site))


def test_handles_edge_cases_and_skewed_group(spark, tiny_slices):
    long_text = random_text(1, 80_000)
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} tail",
                *["Hot copy"] * 20,
                "HOT COPY",
            ],
            start=-3,
        )
    ]
    docs += [
        (None, "hot copy"),
        (None, random_text(2, 30)),
        (77, random_text(3, 30)),
        (77, random_text(3, 30)),
        (77, random_text(4, 30)),
    ]
    docs_df = with_conflicting_columns(frame(spark, docs))
    rows = simhash.near_duplicate_groups(docs_df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == brute_force(docs)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [-3, 1, 2, 3, 4, 5, 6, 8, None, 77, 77]
    )


@pytest.mark.parametrize("distance, cell_size", [(3, 256), (3, 3), (1, 3), (4, 8)])
def test_oversized_buckets_preserve_connected_components(spark, distance, cell_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(6):
        centre, noise_bits = rng.getrandbits(64), rng.sample(range(64), 4) + rng.sample(
            range(48, 64), 14
        )
        fingerprints |= {
            (centre ^ sum({1 << bit for bit in rng.sample(noise_bits, 6)})) - 2**63
            for _ in range(90)
        }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    expected = partition(fingerprints, pairs_within_distance(fingerprints, distance))
    assert 6 <= len(set(expected.values())) < len(fingerprints)
    assert (
        partition(
            fingerprints,
            simhash.hamming_links(fingerprints_df, distance, cell_size).collect(),
        )
        == expected
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(frame(spark, [])).collect() == []
