"""Deduplicate runs of lines across a corpus with a suffix array over line ids, keeping the first occurrence."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm import line_suffixes
from footfall.llm.documents import (
    IDENTITY,
    SPACE_CHARACTERS,
    non_blank_lines,
    with_doc_identity,
    restore_doc_columns,
)
from footfall.llm.line_suffixes import LINE_KEY
from footfall.operators import skew
from footfall.sources.scratch import materialize, materialize_counted

_RUNS = pa.list_(pa.struct({"line": pa.int32(), "n_lines": pa.int32()}))
_CUT = pa.struct({"text": pa.string(), "runs": _RUNS, "n_lines": pa.int64()})


def dedupe_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove from ``text`` every maximal run of lines that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number. Runs never span documents and are matched
    against the original input. By default only the first occurrence of each line is kept, however short. Raise
    ``min_lines`` or ``min_chars`` to keep runs below either threshold, such as a lone closing brace in source code.
    Lines must match exactly. Blank lines are not counted or compared, and are kept or removed with the preceding line.

    ``removed_runs`` lists each removed run's first ``line`` (zero-based) and ``n_lines``; runs may overlap.
    ``n_removed_lines`` counts each line once. Input columns with these names are replaced. Null text stays
    null, and fully duplicated text becomes empty. Rows with the same id and text are treated as one document
    and get the same result, null ids sort last, and empty input returns no rows.
    """
    deduped = _with_line_removals(docs, min_lines, min_chars)
    text = F.coalesce("cut.text", "doc.text")
    return restore_doc_columns(
        deduped,
        text=text,
        removed_runs=F.col("cut.runs"),
        n_removed_lines=F.col("cut.n_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Deduplicate ``text`` like ``dedupe_lines``, but add no columns and drop rows whose text becomes empty."""
    deduped = _with_line_removals(docs, min_lines, min_chars)
    return restore_doc_columns(
        deduped.where(~F.col("cut.text").eqNullSafe("")),
        text=F.coalesce("cut.text", "doc.text"),
    )


def _with_line_removals(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    keyed_docs = with_doc_identity(docs)
    matches = line_suffixes.find_repeated_runs(_repeated_lines(keyed_docs)).where(
        F.col("n_lines") >= min_lines
    )
    sorted_matches = F.sort_array(F.collect_list(F.array("line", "n_lines"))).alias(
        "matches"
    )
    # Use a shuffle hash join with the matches as the build side, so the texts are never sorted.
    joined = keyed_docs.join(
        matches.groupBy(IDENTITY).agg(sorted_matches).hint("shuffle_hash"),
        IDENTITY,
        "left",
    )

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_runs(texts: pa.Array, match_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, match_lists.to_pylist())
        return pa.array(
            (
                _remove_matched_runs(text.as_py(), matches or [], min_chars)
                for text, matches in pairs
            ),
            _CUT,
        )

    # Wrap the UDF in explode so that a filter on the result does not evaluate it a second time.
    removals = F.explode(
        F.array(
            remove_runs(
                F.when(F.col("matches").isNotNull(), F.col("doc.text")), "matches"
            )
        )
    )
    return joined.select("doc", removals.alias("cut"))


def _repeated_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return the ``LINE_KEY`` and id of each repeated line. Unique lines end any run, so they need no suffix."""
    exploded = keyed_docs.select(
        *IDENTITY, F.posexplode(non_blank_lines("doc.text")).alias("line", "content")
    )
    # Use two hashes, because 64 bits would collide among the hundreds of billions of lines of a large corpus.
    hash_cols = {"low": F.xxhash64("content"), "high": F.xxhash64(F.lit(1), "content")}
    lines, n_lines = materialize_counted(
        exploded.withColumns(hash_cols).drop("content")
    )
    duplicates = lines.groupBy(*hash_cols).count().where(F.col("count") > 1)
    line_ids = materialize(
        duplicates.select(
            *hash_cols, (F.monotonically_increasing_id() + 1).alias("name")
        )
    )
    return skew.join_dimension(
        lines, line_ids, list(hash_cols), "inner", size=n_lines
    ).select(*LINE_KEY, "name")


def _remove_matched_runs(
    text: str | None, matches: list[list[int]], min_chars: int
) -> tuple[str | None, list, int]:
    """Remove matched runs and return the new text (None if unchanged), the removed runs and the removed line count."""
    lines = (text or "").split("\n")
    non_blank_indices = [
        index for index, line in enumerate(lines) if line.strip(SPACE_CHARACTERS)
    ]
    char_offsets = list(
        accumulate((len(lines[index]) for index in non_blank_indices), initial=0)
    )
    bounds = [0, *non_blank_indices[1:], len(lines)]
    runs = []
    kept_lines = []
    prev_end = 0
    n_removed = 0
    for start, count in matches:
        end = start + count
        if end > prev_end and char_offsets[end] - char_offsets[start] >= min_chars:
            runs.append((start, count))
            kept_lines += lines[bounds[prev_end] : bounds[start]]
            n_removed = n_removed + end - max(start, prev_end)
            prev_end = end
    return (
        "\n".join(kept_lines + lines[bounds[prev_end] :]) if runs else None,
        runs,
        n_removed,
    )
