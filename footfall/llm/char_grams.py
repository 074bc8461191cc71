"""Hashed character n-gram features, and bounded stratified sampling for training classifiers on them."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import collection_literal
from footfall.sources.scratch import materialize

# Classifiers keep per-label state. Exceeding this many labels indicates invalid input.
MAX_LABELS = 256

_SPACE = ord(" ")
# Fibonacci hashing multiplier: an odd number near 2**64 / golden ratio that spreads small inputs over the high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def letter_code_points(text: str | None) -> np.ndarray:
    """Return the code points of the lowercased letters, with one space around each run. Empty if there are none."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.append(is_letter.any(), is_letter[:-1])
    return np.where(is_letter, code_points, _SPACE)[keep_mask]


def gram_counts(
    code_points: np.ndarray, lengths: range, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices (below ``2**hash_bits``) and counts for n-grams of the given lengths."""
    return np.unique(gram_features(code_points, lengths, hash_bits), return_counts=True)


def gram_features(
    code_points: np.ndarray, lengths: range, hash_bits: int
) -> np.ndarray:
    """Hash every n-gram of the given lengths to a feature index below ``2**hash_bits``."""
    code_points = code_points.astype(np.uint64)
    hashes = np.zeros(code_points.size + 1, np.uint64)
    features = []
    for length in range(1, lengths.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _MULTIPLIER
        if length in lengths:
            features.append((hashes >> np.uint64(64 - hash_bits)).astype(np.int32))
    return np.concatenate(features)


def word_prefix_features(
    code_points: np.ndarray, lengths: range, hash_bits: int
) -> np.ndarray:
    """Hash word-prefix n-grams of the given lengths. Each runs from the leading space up to the trailing one at most."""
    word_starts = np.flatnonzero(code_points == _SPACE)[:-1]
    hashes = np.full(word_starts.size, _SPACE, np.uint64) * _MULTIPLIER
    features = []
    for length in range(2, lengths.stop):
        next_chars = code_points.take(word_starts + (length - 1))
        hashes = (hashes + next_chars) * _MULTIPLIER
        if length in lengths:
            features.append(hashes)
        active_indices = np.flatnonzero(next_chars != _SPACE)
        word_starts = word_starts.take(active_indices)
        hashes = hashes.take(active_indices)
    return (np.concatenate(features) >> np.uint64(64 - hash_bits)).astype(np.int32)


def sample_per_label(df: DataFrame, sample_size: int, sample_hash: Column) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null ``label``, taking the lowest unsigned 64-bit ``sample_hash``.

    Rows are deduplicated by hash within each label. Each label is downsampled to slightly more than the sample
    size before any row is shuffled, and only the sampling keys of those candidates are collected.
    """
    if sample_size < 1:
        raise ValueError("a sample needs at least one row for each label")
    label = F.col("label").cast("string")
    sample_key = F.shiftrightunsigned(sample_hash, 11) / 2**53
    label_counts = (
        df.where(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    rates = {
        name: (sample_size + 5 * math.sqrt(sample_size) + 20) / count
        for name, count in label_counts
    }
    sampled = (
        df.withColumn("draw", sample_key)
        .where(_is_within_sample_limit(rates))
        .dropDuplicates(["label", "draw"])
    )
    sampled = materialize(sampled)
    keys = (
        sampled.select(label.alias("label"), "draw")
        .toArrow()
        .group_by("label")
        .aggregate([("draw", "list")])
    )
    thresholds = {
        row["label"]: sorted(row["draw_list"])[:sample_size][-1]
        for row in keys.to_pylist()
    }
    return sampled.where(_is_within_sample_limit(thresholds)).drop("draw")


def _is_within_sample_limit(thresholds: dict[str, float]) -> Column:
    return F.col("draw") <= F.try_element_at(
        collection_literal(thresholds, "MAP<STRING, DOUBLE>"),
        F.col("label").cast("string"),
    )
