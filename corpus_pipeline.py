"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, line_dedup, plans, simhash
from footfall.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and keep documents that score below the threshold.

    Scores depend only on each row's full text. Null and empty texts are kept, and duplicate rows get the same result.
    """
    return plans.toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of consecutive lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose every line are dropped, while those with null or blank text pass through unchanged.
    Rows with the same id and text get the same result, and null ids sort last.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster of near-duplicates. Texts with no words form a single cluster.

    The document with the lowest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``. Null texts are kept.

    Duplicate rows get the same result, null ids have no effect, and an empty benchmark keeps every document.
    """
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark"), gram_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per chunk. A null text yields only its end token.

    Long texts are split into chunks. Duplicate rows and null ids are packed as usual, and extra columns are ignored.
    """
    return plans.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    Each stage handles empty tables, nulls, duplicate rows and extra columns the same way as its underlying operator.
    """
    docs = plans.read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
