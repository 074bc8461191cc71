"""Find repeated runs of line ids with a distributed suffix array and longest common prefix (LCP) array.

A suffix starts at a document's ``line`` and extends to the end of its *segment*: a maximal sequence of
consecutive lines present in the input. ``rest`` is the suffix length. No step requires a task to hold more
than one document or one block of the array.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.documents import IDENTITY, indices, let
from footfall.llm.ranking import with_ascending_ids, with_global_rank
from footfall.operators import skew
from footfall.sources.scratch import materialize, materialize_observed

LINE_KEY = [*IDENTITY, "line"]
BLOCK_SIZE = 2048


def find_repeated_runs(lines: DataFrame) -> DataFrame:
    """Return the ``LINE_KEY`` and ``n_lines`` of runs that also start earlier in the corpus.

    The result includes all maximal runs and some of their suffixes, and may list a line twice. Identical
    segments are deduplicated so that only the first occurrence enters the suffix array. Each duplicate is
    reported as a single run, and any match against part of it also matches that part of the first occurrence.
    """
    segments = materialize(_group_consecutive_lines(lines))
    first_occurrences = segments.groupBy("names").agg(
        F.min(F.struct(*LINE_KEY)).alias("place")
    )
    deduped = materialize(first_occurrences.select("place.*", "names"))
    exploded = deduped.select(*LINE_KEY, F.posexplode("names").alias("step", "name"))
    suffixes = suffix_array(
        exploded.selectExpr(*IDENTITY, "line + step AS line", "name")
    )
    duplicates = segments.select(*LINE_KEY, F.size("names").alias("n_lines")).join(
        deduped, LINE_KEY, "left_anti"
    )
    return find_earlier_matches(compute_lcp_array(suffixes)).union(duplicates)


def suffix_array(lines: DataFrame) -> DataFrame:
    """Build the suffix array, returning each suffix's ``LINE_KEY``, ``rank``, ``rest`` and ``names``.

    Each input line needs a ``LINE_KEY`` and a positive ``name``.

    Uses prefix doubling: ``names[k]`` is an order-preserving id for the suffix's first ``2**k`` lines. The
    next name comes from sorting pairs of the current name and the one ``2**k`` lines ahead. A segment exits the
    loop once its names cover it, so one long document does not force extra iterations on the others.
    """
    doc_window = Window.partitionBy(*IDENTITY).orderBy("line")
    segment_window = Window.partitionBy(*IDENTITY, "stretch")
    suffixes = lines.withColumn(
        "stretch", F.col("line") - F.row_number().over(doc_window)
    ).select(
        *LINE_KEY,
        "name",
        F.array("name").alias("names"),
        (F.max("line").over(segment_window) - F.col("line") + 1).alias("rest"),
        F.count("*").over(segment_window).alias("stretch_lines"),
    )
    prefix_len, finished = 1, []
    while True:
        next_name = F.when(
            F.col("rest") > prefix_len, F.lead("name", prefix_len).over(doc_window)
        ).otherwise(0)
        is_active = F.col("stretch_lines") > prefix_len
        suffixes, n_active = materialize_observed(
            suffixes.withColumn("following", next_name), F.count_if(is_active)
        )
        finished.append(suffixes.where(~is_active).select(*LINE_KEY, "rest", "names"))
        if not n_active:
            return with_global_rank(
                reduce(DataFrame.union, finished), "names", *LINE_KEY
            )
        pair_cols = ["name", "following"]
        pair_ids = with_ascending_ids(
            suffixes.where(is_active).select(pair_cols).distinct(),
            "doubled",
            *pair_cols,
        )
        suffixes = skew.join_dimension(
            suffixes.where(is_active), pair_ids, pair_cols, "inner", size=n_active
        )
        suffixes = suffixes.withColumns(
            {
                "name": F.col("doubled"),
                "names": F.array_append("names", F.col("doubled")),
            }
        )
        suffixes = suffixes.drop("doubled")
        prefix_len = 2 * prefix_len


def compute_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's ``LINE_KEY``, ``rank`` and ``shared``, its LCP in lines with the previous suffix by rank.

    Two suffixes that match on exactly their first ``k + 1`` names share at least ``2**k`` lines but fewer than
    twice that. Each iteration skips those lines and compares the names at the new offset, resolving the
    highest remaining bit of the LCP. A segment exits the loop once it is too short to reach that offset, so one
    long document does not force extra iterations on the others.
    """
    previous = suffixes.select(
        (F.col("rank") + 1).alias("rank"), *_alias_as_other(*LINE_KEY, "rest", "names")
    )
    pairs = suffixes.join(previous, "rank", "left").withColumn("shared", F.lit(0))
    resolved = []
    other_key = [f"other_{name}" for name in LINE_KEY]
    all_names = suffixes.select(*IDENTITY, F.col("line").alias("at"), "rest", "names")
    # The last name covers a whole segment, which bounds the suffix's offset within it.
    max_offset = F.expr("shiftleft(1L, size(names) - 1) - rest")

    names_equal = F.zip_with(
        "names",
        F.coalesce("other_names", F.array()),
        lambda left, right: left.eqNullSafe(right),
    )
    levels = F.array_position(F.array_append(names_equal, False), False).cast("int") - 1
    step = F.expr(
        "if(levels = 0, 0, least(shiftleft(1, levels - 1), rest, other_rest))"
    )
    is_pending = (F.col("levels") > 1) & (step < F.least("rest", "other_rest"))
    while True:
        advanced = pairs.withColumn("levels", levels).select(
            *LINE_KEY,
            "rank",
            *other_key,
            (F.col("shared") + step).alias("shared"),
            is_pending.alias("is_open"),
        )
        pairs, min_skip = materialize_observed(
            advanced, F.min(F.when(F.col("is_open"), F.col("shared")))
        )
        resolved.append(
            pairs.where(~F.col("is_open")).select(*LINE_KEY, "rank", "shared")
        )
        if min_skip is None:
            return reduce(DataFrame.union, resolved)
        own_names = all_names.where(max_offset >= min_skip)
        other_names = own_names.select(_alias_as_other(*own_names.columns))
        pending = pairs.where("is_open").selectExpr(
            "*", "line + shared AS at", "other_line + shared AS other_at"
        )
        pairs = pending.join(own_names, own_names.columns[:3]).join(
            other_names, other_names.columns[:3]
        )


def find_earlier_matches(
    lcp_array: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``LINE_KEY`` and longest match, ``n_lines``, of each suffix sharing a prefix with an earlier one.

    The match length is the depth of the deepest LCP interval in which the suffix is not the earliest. Each block
    of the array resolves the suffixes whose interval lies inside it. The few that depend on an interval crossing
    a block boundary are grouped with those of the neighbouring blocks in the next iteration.
    """
    n_suffixes = lcp_array.count()
    span = block_size
    matches = []
    schema = "doc_order BIGINT, doc_digest BIGINT, line INT, rank BIGINT, shared INT, n_lines INT, is_open BOOLEAN"
    suffixes = lcp_array.withColumn("n_lines", F.lit(0))
    while True:
        blocks = suffixes.withColumn("block", F.expr(f"rank div {span}")).groupBy(
            "block"
        )
        suffixes, n_pending = materialize_observed(
            blocks.applyInArrow(_make_match_resolver(span >= n_suffixes), schema),
            F.count_if("is_open"),
        )
        matches.append(
            suffixes.where("NOT is_open AND n_lines > 0").select(*LINE_KEY, "n_lines")
        )
        if not n_pending:
            return reduce(DataFrame.union, matches)
        suffixes = suffixes.where("is_open")
        span = span * block_size


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into segments, each with its starting ``LINE_KEY`` and its line ``names`` in order."""
    doc_lines = lines.groupBy(IDENTITY).agg(
        F.sort_array(F.collect_set(F.struct("line", "name"))).alias("lines")
    )
    n_lines = F.size("lines")

    def line_at(index: Column) -> Column:
        return F.get("lines", index)["line"]

    def build_segment(start: Column, end: Column) -> Column:
        return F.struct(
            line_at(start).alias("line"),
            F.slice("lines", start + 1, end - start)["name"].alias("names"),
        )

    def split_at(starts: Column) -> Column:
        return F.zip_with(
            starts, F.array_append(F.slice(starts, 2, n_lines), n_lines), build_segment
        )

    starts = F.filter(
        indices(n_lines),
        lambda index: ~line_at(index - 1).eqNullSafe(line_at(index) - 1),
    )
    return doc_lines.select(*IDENTITY, F.inline(let(starts, split_at)))


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _make_match_resolver(is_single_block: bool) -> Callable[[pa.Table], pa.Table]:
    def resolve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        corpus_positions = (
            np.lexsort([block[name].to_numpy() for name in reversed(LINE_KEY)])
            .argsort()
            .tolist()
        )
        lcp = block["shared"].to_pylist()
        left_lcp, left_bound = _lcp_with_nearest_earlier(corpus_positions, lcp)
        right_lcp, right_bound = _lcp_with_nearest_earlier(
            corpus_positions[::-1], [math.inf, *lcp[:0:-1]]
        )
        local_lcp = np.maximum(left_lcp, right_lcp[::-1])
        is_pending = (np.maximum(left_bound, right_bound[::-1]) > local_lcp) & (
            not is_single_block
        )
        match_lengths = np.maximum(block["n_lines"].to_numpy(), local_lcp).astype(
            np.int32
        )
        # Store each pending suffix's LCP with the previous pending suffix for the next iteration.
        pending_indices = np.flatnonzero(is_pending)
        lcp = np.array(lcp, np.int32)
        if pending_indices.size:
            lcp[pending_indices] = np.minimum.reduceat(
                lcp, np.append(0, pending_indices[:-1] + 1)
            )
        columns = {name: block[name] for name in [*LINE_KEY, "rank"]}
        return pa.table(
            columns | {"shared": lcp, "n_lines": match_lengths, "is_open": is_pending}
        )

    return resolve_block


def _lcp_with_nearest_earlier(
    corpus_positions: list[int], shared: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding entry that occurs earlier in the corpus.

    Where the block has no such entry, the second array holds an upper bound on the LCP past the block boundary.
    """
    match_lengths = np.zeros(len(corpus_positions))
    upper_bounds = np.zeros(len(corpus_positions))
    stack = []
    for index, (position, depth) in enumerate(zip(corpus_positions, shared)):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        (match_lengths if stack else upper_bounds)[index] = depth
        stack.append((position, depth))
    return match_lengths, upper_bounds
