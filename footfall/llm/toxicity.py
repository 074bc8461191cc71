"""Score toxicity with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams", with a logistic loss. N-gram weights are constrained
to be non-negative, so that harmless words around an insult cannot outweigh it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DoubleType

from footfall.llm.char_grams import (
    gram_features,
    letter_code_points,
    word_prefix_features,
    sample_per_label,
)
from footfall.sources.scratch import materialize, materialize_observed

# Short n-grams are extracted at every position, and longer ones only as word prefixes.
GRAM_LENGTHS = range(4, 6)
PREFIX_LENGTHS = range(6, 14)
FEATURE_BITS = 23
THRESHOLD = 0.7

# Caps the size of the label broadcast, which takes about 50 bytes per example.
MAX_EXAMPLES_PER_LABEL = 1_000_000

# An n-gram is selected only if its log-count ratio and its log-likelihood ratio (significance) exceed these thresholds.
_MIN_RATIO = 1.5
_MIN_EVIDENCE = 8.0
_SMOOTHING = 0.5
_STEPS = 300
_EXAMPLE = pa.struct(
    {
        "columns": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "log_length": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Vectoriser:
    """Converts text to log counts of the selected ``features`` (sorted), each scaled by its log-count ratio."""

    features: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _is_chosen(self) -> np.ndarray:
        mask = np.zeros(2**FEATURE_BITS, bool)
        mask[self.features] = True
        return mask

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, float]:
        ngrams = _extract_gram_features(text)
        features, counts = np.unique(
            ngrams.compress(self._is_chosen.take(ngrams)), return_counts=True
        )
        columns = self.features.searchsorted(features).astype(np.int32)
        return (
            columns,
            ((1 + np.log(counts)) * self.ratios[columns]).astype(np.float32),
            np.log1p(ngrams.size),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a weight per selected n-gram, a weight for log text length, and a bias."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``toxicity`` column that scores each row's full ``text`` from 0 to 1.

        Text with none of the model's n-grams, including null or empty text, never scores above 0.5.
        Rows are scored independently, so other columns, nulls and duplicate rows pass through.
        """
        return docs.withColumn(
            "toxicity", F.arrow_udf(self._scores, DoubleType())("text")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that ``score`` below the threshold, unchanged."""
        return docs.where(F.arrow_udf(self._scores, DoubleType())("text") < threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        vectoriser = _Vectoriser(self.features, self.ratios)
        logits = np.empty(len(texts))
        for row, text in enumerate(texts):
            columns, values, log_length = vectoriser(text.as_py())
            logits[row] = values @ self.weights[columns] + min(
                0.0, self.bias + self.length_weight * log_length
            )
        return pa.array(_sigmoid(logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    max_features: int = 2**15,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1, joined on ``doc_id``.

    At most ``examples_per_label`` rows per label are sampled by a hash of the id. Rows with a null id or label
    are dropped, and an id with several texts uses the one that sorts first. Duplicate texts form one example,
    which is toxic if any copy is. N-grams are counted on the executors, and only the values of the top
    ``max_features`` n-grams are collected to the driver, where the model is fit with an L2 ``penalty``. Unless
    both labels have examples, no text scores above 0.5.
    """
    if examples_per_label > MAX_EXAMPLES_PER_LABEL:
        raise ValueError(
            f"at most {MAX_EXAMPLES_PER_LABEL} examples of a label can be used"
        )
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    sampled_labels = F.broadcast(
        sample_per_label(valid_labels, examples_per_label, F.xxhash64("doc_id"))
    )
    docs_by_id = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    examples = materialize(
        docs_by_id.agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    features, ratios = _select_features(examples, max_features)

    @F.arrow_udf(from_arrow_type(_EXAMPLE))
    def vectorise_texts(texts: pa.Array) -> pa.Array:
        vectoriser = _Vectoriser(features, ratios)
        return pa.array((vectoriser(text.as_py()) for text in texts), _EXAMPLE)

    training_table = examples.select(
        F.xxhash64("text").alias("lot"),
        "label",
        F.inline(F.array(vectorise_texts("text"))),
    ).toArrow()
    return ToxicityModel(
        features, ratios, *_fit(training_table.sort_by("lot"), features.size, penalty)
    )


def _extract_gram_features(text: str | None) -> np.ndarray:
    code_points = letter_code_points(text)
    short_ngrams = gram_features(code_points, GRAM_LENGTHS, FEATURE_BITS)
    return np.concatenate(
        [short_ngrams, word_prefix_features(code_points, PREFIX_LENGTHS, FEATURE_BITS)]
    )


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition by feature: log-count sums for ``clean`` and ``toxic``, and a count of ``toxic_texts``."""
    log_count_sums = np.zeros((2, 2**FEATURE_BITS), np.float32)
    toxic_doc_freq = np.zeros(2**FEATURE_BITS, np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            features, counts = np.unique(
                _extract_gram_features(text.as_py()), return_counts=True
            )
            log_count_sums[label, features] += 1 + np.log(counts, dtype=np.float32)
            if label:
                toxic_doc_freq[features] += 1
    seen_features = np.flatnonzero((log_count_sums[0] > 0) | (log_count_sums[1] > 0))
    yield pa.record_batch(
        [
            seen_features,
            *log_count_sums[:, seen_features],
            toxic_doc_freq[seen_features],
        ],
        ["feature", "clean", "toxic", "toxic_texts"],
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of the n-grams most significantly associated with toxicity, and their log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_by_label, "feature BIGINT, clean FLOAT, toxic FLOAT, toxic_texts INT"
    )
    merged_counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    counts, (total_clean, total_toxic) = materialize_observed(
        merged_counts, F.array(F.sum("clean"), F.sum("toxic"))
    )
    if not total_clean or not total_toxic:
        return np.empty(0, np.int32), np.empty(0)
    clean, toxic = F.col("clean"), F.col("toxic")
    ratio = F.log((toxic + _SMOOTHING) / total_toxic) - F.log(
        (clean + _SMOOTHING) / total_clean
    )
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (pooled_rate * total))).otherwise(0)
        for count, total in ((clean, total_clean), (toxic, total_toxic))
    )
    candidates = counts.where(
        (F.col("toxic_texts") > 1)
        & (ratio > _MIN_RATIO)
        & (log_likelihood_ratio > _MIN_EVIDENCE)
    )
    top_features = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
        .select("feature", ratio.alias("ratio"))
    )
    selected = top_features.toArrow().sort_by("feature")
    return selected["feature"].to_numpy().astype(np.int32), selected["ratio"].to_numpy()


def _fit(
    examples: pa.Table, num_features: int, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit logistic regression by accelerated projected gradient descent. Return (weights, length weight, bias)."""
    if not num_features:
        return np.empty(0), 0.0, 0.0
    labels = examples["label"].to_numpy()
    log_lengths = examples["log_length"].to_numpy()
    column_lists = examples["columns"].combine_chunks()
    rows = column_lists.value_parent_indices().to_numpy()
    columns = column_lists.flatten().to_numpy().astype(np.intp)
    values = examples["values"].combine_chunks().flatten().to_numpy()
    dense = np.stack([log_lengths - log_lengths.mean(), np.ones(labels.size)], axis=1)

    def compute_logits(weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, weights.take(columns) * values, labels.size)
            + dense @ weights[num_features:]
        )

    def compute_gradient(errors: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, errors.take(rows) * values, num_features),
            errors @ dense,
        )

    # Row sums of an upper bound on the Hessian give each weight a step size that cannot overshoot.
    step_sizes = 1 / (
        compute_gradient(
            compute_logits(np.ones(num_features + 2), abs(dense)), abs(dense)
        )
        / 4
        + penalty
    )
    weights = lookahead = np.zeros(num_features + 2)
    for step in range(_STEPS):
        gradient = compute_gradient(
            _sigmoid(compute_logits(lookahead, dense)) - labels, dense
        )
        gradient[:-1] += penalty * lookahead[:-1]
        new_weights = lookahead - step_sizes * gradient
        new_weights[:num_features] = np.maximum(new_weights[:num_features], 0)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return (
        weights[:num_features],
        float(weights[num_features]),
        float(weights[-1] - weights[num_features] * log_lengths.mean()),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
