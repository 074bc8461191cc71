import os
import random
from collections import Counter, defaultdict

from footfall.llm import line_dedup, line_suffixes, plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    dedupe_and_sort,
    random_text,
    split_words,
    read_docs,
    with_conflicting_columns,
)


def shared(one, other):
    return len(os.path.commonprefix([one, other]))


def brute_force(docs, min_lines=1, min_chars=1):
    """Return a Counter of the expected (doc_id, retained lines, removed line count) tuples."""
    seen_suffixes, results = defaultdict(list), {}
    for doc in dedupe_and_sort(docs):
        lines, removed = [
            line for line in (doc[1] or "").split("\n") if split_words(line)
        ], set()
        for i, line in enumerate(lines):
            match_length = max(
                (shared(lines[i:], suffix) for suffix in seen_suffixes[line]), default=0
            )
            if (
                match_length >= min_lines
                and sum(map(len, lines[i : i + match_length])) >= min_chars
            ):
                removed |= set(range(i, i + match_length))
            seen_suffixes[line].append(lines[i:])
        results[doc] = tuple(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return Counter((doc[0], *results[doc]) for doc in docs)


def summarize_results(rows):
    return Counter(
        (
            row.doc_id,
            tuple(filter(split_words, (row.text or "").split("\n"))),
            row.n_removed_lines,
        )
        for row in rows
    )


def test_line_dedup_matches_brute_force_on_corpus(spark, site):
    assert summarize_results(
        plans.without_repeated_lines(spark, site).collect()
    ) == brute_force(read_docs(site))


def test_suffix_array_lcp_and_matches_across_small_blocks(spark, tiny_slices):
    rng = random.Random(3)
    sequences = [
        rng.choices([1, 1, 1, 2, 3], k=rng.randint(1, 14)) for _ in range(25)
    ] + [[1] * 15, [1, 2] * 7] * 2
    lines = [
        (doc, 0, i, symbol)
        for doc, symbols in enumerate(sequences)
        for i, symbol in enumerate(symbols)
    ]
    schema = "doc_order BIGINT, doc_digest BIGINT, line INT, name BIGINT"
    lcp_df = line_suffixes.compute_lcp_array(
        line_suffixes.suffix_array(spark.createDataFrame(lines, schema))
    )

    suffixes = {(doc, i): sequences[doc][i:] for doc, _, i, _ in lines}
    rows = lcp_df.orderBy("rank").collect()
    ranked_suffixes = [suffixes[row.doc_order, row.line] for row in rows]
    assert ranked_suffixes == sorted(suffixes.values())
    assert [row.shared for row in rows] == [
        0,
        *map(shared, ranked_suffixes, ranked_suffixes[1:]),
    ]

    expected_lengths = {
        position: max(
            (shared(suffix, suffixes[other]) for other in suffixes if other < position),
            default=0,
        )
        for position, suffix in suffixes.items()
    }
    matches = line_suffixes.find_earlier_matches(lcp_df, block_size=5).collect()
    assert {(row.doc_order, row.line): row.n_lines for row in matches} == +Counter(
        expected_lengths
    )


def test_segments_are_deduplicated_before_building_suffix_array(spark, monkeypatch):
    input_counts = []
    original_suffix_array = line_suffixes.suffix_array

    def suffix_array_spy(lines_df):
        input_counts.append(lines_df.count())
        return original_suffix_array(lines_df)

    monkeypatch.setattr(line_suffixes, "suffix_array", suffix_array_spy)
    docs = [(doc_id, f"a\nb\nc\nown {doc_id}\nd") for doc_id in range(1, 200)]
    docs += [(0, "b\nc\nfirst\nb\nc"), (None, "a\nb\nd"), docs[0], docs[1]]
    rows = line_dedup.dedupe_lines(frame(spark, docs)).collect()
    assert summarize_results(rows) == brute_force(docs)
    expected_runs = {0: [(3, 2)], 1: [(1, 2)], None: [(0, 2), (2, 1)]} | dict.fromkeys(
        range(2, 200), [(0, 3), (4, 1)]
    )
    assert {row.doc_id: row.removed_runs for row in rows} == expected_runs
    # A duplicate row also repeats its otherwise unique line, so all five lines form one segment.
    assert input_counts == [sum(map(len, ["bc", "abc", "d", "abd", "abc1d", "abc2d"]))]


def test_long_common_prefix_does_not_rejoin_short_segments(spark, monkeypatch):
    sequences = [[*range(1, 16), last] for last in (16, 17)] + [
        [symbol] for symbol in range(100, 1100)
    ]
    lines = [
        (doc, 0, i, symbol)
        for doc, symbols in enumerate(sequences)
        for i, symbol in enumerate(symbols)
    ]
    schema = "doc_order BIGINT, doc_digest BIGINT, line INT, name BIGINT"
    suffixes_df = line_suffixes.suffix_array(spark.createDataFrame(lines, schema))
    right_row_counts = []
    original_join = type(suffixes_df).join

    def join_spy(left_df, right_df, *args):
        right_row_counts.append(right_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(type(suffixes_df), "join", join_spy)
    lcp_rows = (
        line_suffixes.compute_lcp_array(suffixes_df).where("shared > 0").collect()
    )
    assert {(row.doc_order, row.line): row.shared for row in lcp_rows} == {
        (1, i): 15 - i for i in range(15)
    }
    assert sum(right_row_counts) < 2 * len(lines)


def test_edge_cases_produce_exact_output_text(spark):
    first = random_text(1, 5)
    second = random_text(2, 5)
    long_line = random_text(3, 100_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{first}\n{second}\n}}\n{long_line}"),
        (10, f"{first}\n{second}\n}}\n{long_line}"),
        (11, f"own\n\n{first}\n \n{second}\n}}\n\nend\n}}\n"),
        (12, f"{second}\nalone, so too short a run"),
        (None, f"\n{second}\n}}\n{long_line}\n"),
    ]
    docs_df = with_conflicting_columns(frame(spark, docs))
    rows = line_dedup.dedupe_lines(docs_df, min_lines=2).collect()
    assert summarize_results(rows) == brute_force(docs, min_lines=2)
    assert {row.doc_id: row.text for row in rows} == dict(docs) | {
        11: "own\n\nend\n}\n",
        None: "",
    }
    assert [row.removed_runs for row in rows if row.doc_id == 11] == [[(1, 3)]]
    assert {row[column] for row in rows for column in docs_df.columns[2:]} == {"extra"}


def test_removes_short_duplicates_between_unique_lines_unless_below_min_chars(spark):
    # The boilerplate is synthetic.
    docs = [
        (1, "one\nShare this\ntwo"),
        (2, "three\nShare this\nfour"),
        (3, "x\nfive\nx"),
        (4, "Share this"),
    ]
    docs += [(5, f"{'a' * 39}\nsix\n{'b' * 40}"), (6, f"{'a' * 39}\nseven\n{'b' * 40}")]
    rows = line_dedup.dedupe_lines(frame(spark, docs)).collect()
    assert {row.doc_id: row.text for row in rows} == dict(docs) | {
        2: "three\nfour",
        3: "x\nfive",
        4: "",
        6: "seven",
    }
    removed_runs = {row.doc_id: row.removed_runs for row in rows if row.removed_runs}
    assert removed_runs == {2: [(1, 1)], 3: [(2, 1)], 4: [(0, 1)], 6: [(0, 1), (2, 1)]}
    rows_with_threshold = line_dedup.dedupe_lines(
        frame(spark, docs), min_chars=40
    ).collect()
    assert summarize_results(rows_with_threshold) == brute_force(docs, min_chars=40)


def test_input_without_duplicates_is_unchanged(spark):
    assert line_dedup.dedupe_lines(frame(spark, [])).collect() == []
    assert line_dedup.drop_repeated_lines(frame(spark, [(1, "a\nb")])).collect() == [
        (1, "a\nb")
    ]
