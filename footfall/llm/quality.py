"""Rule-based quality filtering: compute metrics once, then evaluate policies against the stored failure bitmask.

``compute_quality_metrics`` is the only pass over the text. A policy is a versioned mask over the failure
bits, so evaluating another policy or ablating a rule only scans a few narrow columns.
Only built-in Spark expressions are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import (
    non_blank_lines,
    indices,
    let,
    or_empty,
    window_text,
    words,
)
from footfall.session import collection_literal
from footfall.sources.scratch import materialize

REPEAT_WINDOW = 3

# Maps each rule name to its failure condition. A rule's position determines its bit, so to stay compatible
# with stored metrics, append new rules at the end and never change or remove existing ones.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "too_few_letters": "100 * n_letters < 60 * word_chars",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "teaser_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. An unknown name raises ``ValueError``."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = F.bit_count(failures.bitwiseAND(mask_of(self.minor)))
        return (failures.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
WEB_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "too_many_symbols",
        "odd_word_length",
        "shouting",
        "too_few_letters",
    ),
    minor=("repeated_lines", "only_bullets", "teaser_lines"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, and ``failures``, a bitmask of the ``RULES`` it fails.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines``
    non-blank lines, ``n_dup_lines`` duplicates of an earlier line, and ``n_repeat_words`` words covered
    by a repeated trigram. Null or empty text has all-zero metrics and fails only ``too_few_words``.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows. Runs in O(n log n) for a text of n words.
    """
    text = or_empty("text")
    parts = F.struct(words(text).alias("words"), non_blank_lines(text).alias("lines"))
    metrics = F.transform(
        F.array(parts), lambda part: _measurements(text, part["words"], part["lines"])
    )
    bits = (
        F.when(F.expr(condition), mask_of([name])).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return docs.select("doc_id", F.inline(metrics)).withColumn(
        "failures", reduce(Column.bitwiseOR, bits)
    )


def materialize_quality_metrics(
    docs: DataFrame, folder: str | None = None
) -> DataFrame:
    """Compute quality metrics and write them as Parquet to a new ``folder``, or to application-scoped scratch storage."""
    if folder is None:
        return materialize(compute_quality_metrics(docs))
    compute_quality_metrics(docs).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def apply_policy(metrics: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Evaluate the policy, adding or replacing the ``kept`` and ``policy_version`` columns."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def ablations(metrics: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """For each ``rule``, count the failing documents and the documents and words recovered by disabling it.

    ``implied_rules`` is the bitmask of other rules that every failing document also fails, or null if
    no document fails the rule. Empty input returns no rows.
    """
    patterns = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_masks = collection_literal(
        {name: mask_of([name]) for name in RULES}, "MAP<STRING, BIGINT>"
    )
    failures, bit = F.col("failures"), F.col("bit")
    other_failures = failures.bitwiseAND(F.bitwise_not(bit))
    fails_rule = failures != other_failures
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failures)
    by_rule = patterns.select("*", F.explode(rule_masks).alias("rule", "bit")).groupBy(
        "rule", "bit"
    )
    return by_rule.agg(
        F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
            "failing_documents"
        ),
        F.sum(F.when(is_recovered, F.col("documents")).otherwise(0)).alias(
            "regained_documents"
        ),
        F.sum(F.when(is_recovered, F.col("words")).otherwise(0)).alias(
            "regained_words"
        ),
        F.bit_and(F.when(fails_rule, other_failures)).alias("implied_rules"),
    )


def _measurements(text: Column, all_words: Column, lines: Column) -> Column:
    def count_unmatched_chars(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_symbols": F.length(text) - count_unmatched_chars("[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_lines": F.size(lines),
        "n_letters": count_unmatched_chars(r"[^\p{L}\p{M}]+"),
        "n_capitals": F.length(text) - count_unmatched_chars(r"\p{Lu}+"),
        "n_bullet_lines": F.size(
            F.filter(
                lines,
                lambda line: F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• "),
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                lines,
                lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.{3}|…)$"),
            )
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated n-grams. Each n-gram is suffixed with its position, then sorting makes duplicates adjacent."""
    starts = indices(F.size(all_words) - REPEAT_WINDOW + 1)
    indexed_ngrams = F.transform(
        starts, lambda i: F.concat_ws(" ", window_text(all_words, i, REPEAT_WINDOW), i)
    )

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def matches_next(i: Column) -> Column:
            ngram = F.substring_index(F.get(sorted_ngrams, i), " ", REPEAT_WINDOW)
            return F.startswith(
                F.get(sorted_ngrams, i + 1), F.concat(ngram, F.lit(" "))
            )

        def get_positions(i: Column) -> Column:
            start = F.substring_index(F.get(sorted_ngrams, i), " ", -1).cast("int")
            return F.sequence(start, start + REPEAT_WINDOW - 1)

        matches = F.filter(indices(F.size(sorted_ngrams) - 1), matches_next)
        return F.array_distinct(
            F.flatten(
                F.transform(
                    matches, lambda i: F.concat(get_positions(i), get_positions(i + 1))
                )
            )
        )

    return F.size(let(F.sort_array(indexed_ngrams), find_repeated_positions))
