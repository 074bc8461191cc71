import re

import duckdb
import pytest

from footfall.llm import decontamination, plans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)

QUESTION = "Which of the seven rivers runs north past the old mill at Élan?"


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items):
    words = normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalised_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def test_benchmark_overlap_matches_reference_sql(spark, site):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{site}/{table}.parquet").create_view(table)
    expected = conn.sql(plans.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(plans.benchmark_overlap(spark, site).collect()) == sorted(expected)


@pytest.mark.parametrize("max_broadcast_grams", [0, 1000])
def test_handles_edge_cases_with_and_without_broadcast(
    spark, tiny_slices, max_broadcast_grams
):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (2, "Two words"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper(),
        QUESTION.replace("mill", "inn"),
        f"{random_text(1, 100_000)} {QUESTION}",
    ]
    docs = [
        *enumerate([*texts, *["two-words, TWO_words two"] * 12]),
        (None, "a nameless one"),
        *[(5, QUESTION)] * 2,
    ]
    docs_df = with_conflicting_columns(frame(spark, docs))
    benchmark_df = with_conflicting_columns(frame(spark, items, "item_id"))
    rows = decontamination.find_contamination(
        docs_df, benchmark_df, 10, max_broadcast_grams
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.n_words, row.hit_words, row.item_ids) == brute_force(
            row.text, items
        )


def test_word_regex_has_no_character_ranges(spark):
    result_df = decontamination.find_contamination(
        frame(spark, [(1, QUESTION)]), frame(spark, [(1, QUESTION)], "item_id")
    )
    char_classes = re.findall(
        r"\[\^(.*?)\]\+", result_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    # Synthetic texts that test each character as a word delimiter.
    texts = [
        f"Two{chr(codepoint)}words"
        for codepoint in [*range(0x180), 0x2028, 0x3000, 0x1F600]
    ]
    docs = [
        *enumerate(texts),
        (0, "two words, two"),
        (None, "two words"),
        (None, None),
        (1, ""),
        (1, ""),
    ]
    items = [(1, "two words")]
    result_df = decontamination.find_contamination(
        frame(spark, docs), frame(spark, items, "item_id")
    )
    assert_same_rows(
        result_df, [(doc_id, text, *brute_force(text, items)) for doc_id, text in docs]
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = frame(
        spark,
        [
            (1, f"> Quiz: {QUESTION} Answer below.\n"),
            (2, "Clean, and untouched. "),
            (3, None),
        ],
    )
    benchmark_df = frame(spark, [(1, QUESTION)], "item_id")
    cleaned_df = decontamination.cut_contaminated_spans(docs_df, benchmark_df)
    assert dict(cleaned_df.collect()) == {
        1: "> Quiz: Answer below.\n",
        2: "Clean, and untouched. ",
        3: None,
    }
    assert dict(decontamination.drop_contaminated(docs_df, benchmark_df).collect()) == {
        2: "Clean, and untouched. ",
        3: None,
    }


def test_empty_inputs_produce_no_matches(spark):
    docs_df = frame(spark, [(1, QUESTION)])
    benchmark_df = frame(spark, [(1, QUESTION)], "item_id")
    assert decontamination.find_contamination(
        docs_df, benchmark_df.limit(0)
    ).collect() == [(1, QUESTION, 13, [], [])]
    assert (
        decontamination.find_contamination(docs_df.limit(0), benchmark_df).collect()
        == []
    )
