import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import plans
from footfall.llm.packing import BestFit, assemble_sequences, pack
from footfall.llm.tokens import Vocabulary, token_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    read_docs,
    with_conflicting_columns,
)

TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)
VOCABULARY = Vocabulary.load()
ENCODER = VOCABULARY.encoder()
EDGE_CASE_FRAGMENTS = ["  ", "'ll", "\n", "日本😀", "<|endoftext|>"]


def reference_chunks(docs, max_length=2048):
    for doc_id, text in docs:
        token_ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(
                len(token_ids) % max_length or max_length,
                len(token_ids) + 1,
                max_length,
            ),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def lengths_by_sequence(rows):
    """Return the chunk lengths in each sequence, asserting that offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return list(sequences.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F))
        | st.sampled_from(EDGE_CASE_FRAGMENTS)
    )
)
def test_token_ids_match_tokenizers_library(fragments):
    text = "".join(fragments)
    assert (
        ENCODER.encode(text, allowed_special="all")
        == TOKENIZER.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("length", [255, 256, 257, 258, 512, 513])
def test_whitespace_run_splitting_matches_tokenizers_library(length):
    text = "a" + "\n" * length + "b" + " " * length + "c" + "\n" * length
    assert ENCODER.encode(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("character", [" ", "\n", "a"])
def test_encodes_run_of_over_a_million_characters(character):
    text = character * 1_100_000 + "x"
    assert np.array_equal(
        ENCODER.encode(text), TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_corpus_packing_is_lossless_and_near_optimal(spark, site):
    rows = plans.packed_pieces(spark, site).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_docs(site))
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = list(map(sum, lengths_by_sequence(rows)))
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_edge_cases_round_trip_through_assembled_sequences(spark):
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(1, 40_000), " a" * 2047, " a" * 2048]
        ),
        (None, "no id"),
        *[(5, "again")] * 30,
    ]
    chunks_df = token_pieces(
        with_conflicting_columns(frame(spark, docs)), VOCABULARY
    ).withColumn("Offset", F.lit("extra"))
    unpacked = Counter()
    for sequence in assemble_sequences(
        pack(with_conflicting_columns(chunks_df), pool_size=40)
    ).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 2048
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked.update(
            (doc_id, token_ids.tobytes())
            for doc_id, token_ids in zip(sequence.doc_ids, chunks)
        )
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in reference_chunks(docs))


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_packing_respects_token_chunk_and_attention_limits(spark, measure):
    chunks_df = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id = 0, NULL, 1 + id * id % 59) AS length"
    )
    sequences = lengths_by_sequence(
        pack(
            chunks_df, BestFit(100, 4, 3700, (1, 0.5, 0.5), measure), pool_size=250
        ).collect()
    )
    assert sum(map(len, sequences)) == 600
    assert all(
        sum(lengths) <= 100 and len(lengths) <= 4 and np.dot(lengths, lengths) <= 3700
        for lengths in sequences
    )


def test_weights_determine_best_fit_placement():
    lengths = np.array([7, 4, 4, 2])
    assert BestFit(10, weights=(1, 0, 0)).place(lengths)[0].tolist() == [0, 1, 1, 1]
    assert BestFit(10, weights=(0, 0, 1)).place(lengths)[0].tolist() == [0, 1, 1, 0]
    with pytest.raises(ValueError, match="7 tokens"):
        BestFit(10, max_attention=40).place(lengths)


def test_empty_input_produces_empty_manifest(spark):
    assert plans.packing_manifest(frame(spark, [])).collect() == []
