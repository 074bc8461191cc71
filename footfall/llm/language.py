"""Identify languages with a nearest-centroid classifier that uses several TF-IDF centroids per language."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footfall.llm.char_grams import gram_counts, letter_code_points, sample_per_label
from footfall.llm.documents import restore_doc_columns
from footfall.session import collection_literal
from footfall.sources.scratch import materialize

UNDETERMINED = "und"
GRAM_LENGTHS = range(1, 4)
FEATURE_BITS = 16

_CENTROIDS = pa.schema(
    {
        "label": pa.string(),
        "cluster": pa.int32(),
        "floor": pa.float64(),
        "vector": pa.binary(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"nearest": pa.string(), "score": pa.float64(), "is_accepted": pa.bool_()}
)
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    Each entry of ``languages`` has a unit-length column in ``centroids`` and a minimum accepted cosine
    similarity in ``floors``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: list[float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_nearest``, its cosine similarity ``lang_score``, and ``lang_accepted``, using only ``text``.

        ``lang_accepted`` is the nearest language, or ``und`` if the score is below that language's threshold,
        as expected for an unknown language. If the text is null or has no letters, or the model has no
        languages, the result is ``und`` with a score of 0. Ties go to the first language by name. Each row is
        classified independently, and existing columns with the three output names are replaced.
        """
        # Small enough to broadcast: 256 kB per centroid, with a few for each of at most MAX_LABELS languages.
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.centroids, self.languages, self.floors)
        )

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict(texts: pa.Array) -> pa.Array:
            model = LanguageModel(*model_bc.value)
            return pa.array(
                (model._verdict(text.as_py()) for text in texts), _PREDICTION_TYPE
            )

        predictions = docs.select(
            F.struct("*").alias("doc"), F.inline(F.array(predict("text")))
        )
        accepted = F.when(F.col("is_accepted"), F.col("nearest")).otherwise(
            UNDETERMINED
        )
        return restore_doc_columns(
            predictions,
            lang_nearest=F.col("nearest"),
            lang_score=F.col("score"),
            lang_accepted=accepted,
        )

    def _verdict(self, text: str | None) -> tuple[str, float, bool]:
        features, values = _tfidf_vector(text, self.idf)
        if not features.size or not self.languages:
            return UNDETERMINED, 0.0, False
        similarities = values @ self.centroids.take(features, axis=0)
        nearest = int(similarities.argmax())
        similarity = min(1.0, float(similarities[nearest]))
        return self.languages[nearest], similarity, similarity >= self.floors[nearest]


def train_language_model(
    docs: DataFrame,
    clusters: int = 4,
    examples_per_language: int = 2000,
    rejection_rate: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The model is empty if no rows qualify. Document frequencies are computed over all qualifying rows, with
    languages weighted equally so that a common language's n-grams are not down-weighted. Centroids are fitted
    by spherical k-means on at most ``examples_per_language`` rows per language, sampled by a hash of
    ``doc_id`` and ``text`` and deduplicated. A language's acceptance threshold is 90% of the
    ``rejection_rate`` quantile of its examples' cosine similarities.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("doc_id", "text", F.col("lang").alias("label"))
    sample = sample_per_label(
        labelled, examples_per_language, F.xxhash64("doc_id", "text")
    )
    idf = _compute_idf(labelled.select("label", "text"))

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_vector(text.as_py(), idf)
            for text in examples["text"].unique().sort()
        ]
        centroids, similarities = _spherical_k_means(
            [vector for vector in vectors if vector[0].size], clusters
        )
        label = examples["label"][0].as_py()
        threshold = 0.9 * np.quantile(similarities, rejection_rate)
        rows = [
            (label, index, threshold, centroid.tobytes())
            for index, centroid in enumerate(centroids)
        ]
        return pa.table(list(zip(*rows)), schema=_CENTROIDS)

    fitted = sorted(
        sample.groupBy("label")
        .applyInArrow(fit_centroids, from_arrow_schema(_CENTROIDS))
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.vector for row in fitted), np.float32
    ).reshape(-1, 2**FEATURE_BITS)
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.label for row in fitted],
        [row.floor for row in fitted],
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights.

    Counts are pre-aggregated per partition. A sentinel feature added to every document gives the document count.
    """
    sentinel = 2**FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(sentinel + 1, np.int32))
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                features, _ = gram_counts(
                    letter_code_points(text.as_py()), GRAM_LENGTHS, FEATURE_BITS
                )
                counts_by_language[label][np.append(features, sentinel)] += 1
        for label, counts in counts_by_language.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, seen.size),
                    "feature": seen,
                    "texts": counts[seen],
                }
            )

    partial_counts = docs.mapInArrow(
        count_doc_freqs, "label STRING, feature BIGINT, texts INT"
    )
    totals = materialize(
        partial_counts.groupBy("label", "feature").agg(F.sum("texts").alias("texts"))
    )
    doc_counts = dict(
        totals.where(F.col("feature") == sentinel).select("label", "texts").collect()
    )
    freq = (
        F.col("texts")
        / collection_literal(doc_counts, "MAP<STRING, BIGINT>")[F.col("label")]
        / max(1, len(doc_counts))
    )
    freq_table = totals.groupBy("feature").agg(F.sum(freq).alias("share")).toArrow()
    freqs = np.zeros(sentinel + 1)
    freqs[freq_table["feature"].to_numpy()] = freq_table["share"].to_numpy()
    n_docs = sum(doc_counts.values())
    return (1 + np.log((1 + n_docs) / (1 + n_docs * freqs[:sentinel]))).astype(
        np.float32
    )


def _tfidf_vector(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and their L2-normalized sublinear TF-IDF values."""
    features, counts = gram_counts(letter_code_points(text), GRAM_LENGTHS, FEATURE_BITS)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / (np.sqrt(values @ values) or 1)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length centroids and each vector's leave-one-out cosine similarity to its nearest centroid.

    Clusters are initialized by binning the vectors by their number of nonzero features.
    """
    size_ranks = np.argsort(
        [features.size for features, _ in vectors], kind="stable"
    ).argsort()
    nearest = size_ranks * clusters // len(vectors)
    for _ in range(_MAX_ITERATIONS):
        assignments, sums = nearest, np.zeros((clusters, 2**FEATURE_BITS), np.float32)
        for index, (features, values) in zip(assignments, vectors):
            sums[index, features] += values
        norms = np.linalg.norm(sums, axis=1)
        dot_products = np.array(
            [sums.take(features, axis=1) @ values for features, values in vectors],
            float,
        )
        nearest = (dot_products / np.maximum(norms, 1)).argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
    is_member = assignments[:, None] == np.arange(clusters)
    similarities = (dot_products - is_member) / np.sqrt(
        np.maximum(norms**2 - is_member * (2 * dot_products - 1), 1)
    )
    return sums[norms > 0] / norms[norms > 0, None], similarities.max(axis=1)
