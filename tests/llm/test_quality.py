from collections import Counter

import duckdb

from footfall.llm import plans, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    split_words,
    stored,
    read_docs,
    with_conflicting_columns,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_corpus_metrics_match_reference_and_verdicts_match_labels(spark, site):
    rows = {row.doc_id: row for row in plans.quality_verdicts(spark, site).collect()}
    for doc_id, text in read_docs(site):
        expected = reference_metrics(text)
        assert rows[doc_id][1:7] == (
            *expected,
            expected[0] < 50 or 2 * expected[4] > expected[0],
        )
    assert not any(row.kept and row.base_failed for row in rows.values())
    eval_labels = [
        label
        for label in stored(site, "labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert sum(
        rows[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.98 * len(eval_labels)
    for ablation in plans.quality_rule_ablations(spark, site).collect():
        assert ablation.failing_documents == sum(
            bool(row.failures & ablation.bit) for row in rows.values()
        )


def test_verdicts_match_reference_sql(spark, site, tmp_path):
    frame(spark, [*read_docs(site), *enumerate(EDGE_CASE_TEXTS, -99)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = conn.sql(plans.QUALITY_VERDICTS_SQL).fetchall()
    assert sorted(plans.quality_verdicts(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_edge_case_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b cd a b c\x01 a b c",
        "x\r\nx\nx\n \n ",
        f"{random_text(1, 100_000)}\n" * 2,
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(frame(spark, docs))
    )
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()
    assert Counter(metrics_df.select("doc_id", *BASE_METRICS).collect()) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in docs
    )


def test_rules_set_failure_bits_and_ablations_match_modified_policies(spark, tmp_path):
    lines = [random_text(seed, 10) for seed in range(10)]
    examples = {
        (): random_text(0, 60),
        ("too_few_words",): None,
        ("repeated_phrases",): "round and round " * 30,
        ("too_many_symbols",): random_text(1, 60).replace(" ", "# "),
        ("odd_word_length",): " ".join(
            random_text(seed, 6).replace(" ", "") for seed in range(60)
        ),
        ("shouting",): random_text(2, 60).upper(),
        ("too_few_letters",): " ".join(map(str, range(1000, 1060))),
        ("too_few_words", "shouting"): "STOP",
        ("repeated_lines",): random_text(3, 60) + "\nagain" * 4,
        ("only_bullets",): "\n".join(f"- {line}" for line in lines),
        ("only_bullets", "teaser_lines"): "\n".join(f"• {line}..." for line in lines),
    }
    metrics_df = quality.materialize_quality_metrics(
        frame(spark, [*enumerate(examples.values())]), str(tmp_path / "ledger")
    )
    assert [row.failures for row in metrics_df.orderBy("doc_id").collect()] == list(
        map(quality.mask_of, examples)
    )

    def count_kept_without_rule(rule):
        fatal, minor = (
            tuple(set(rules) - {rule})
            for rules in (quality.WEB_POLICY.fatal, quality.WEB_POLICY.minor)
        )
        return (
            quality.apply_policy(metrics_df, quality.Policy(3, fatal, minor, 1))
            .where("kept")
            .count()
        )

    assert count_kept_without_rule(None) == 3
    report = {row.rule: row for row in quality.ablations(metrics_df).collect()}
    for rule in quality.RULES:
        assert report[rule].regained_documents == count_kept_without_rule(rule) - 3
        assert report[rule].failing_documents == sum(
            rule in failed_rules for failed_rules in examples
        )
    assert report["teaser_lines"].implied_rules == quality.mask_of(["only_bullets"])


def test_empty_input_produces_empty_metrics(spark):
    metrics_df = quality.materialize_quality_metrics(frame(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.ablations(metrics_df).collect()
        == []
    )
