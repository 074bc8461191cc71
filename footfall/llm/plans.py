"""Run the corpus operators on full tables with their production settings.

The input folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    html_text,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
)
from footfall.llm import substring_dedup, tokens, toxicity
from footfall.llm.documents import or_empty
from footfall.sources.paths import SharedPath

SEQUENCE_TOKENS = 2048
SHARDS = 8

# A single file up to this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), grams AS (
    SELECT item_id, least(len(words), 10) AS n,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS gram
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM split JOIN (SELECT DISTINCT n FROM grams) ON n <= len(words) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM windows JOIN grams USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS places
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS inside FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.{3}|…)\r? *$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT + 16 * (2 * n_dup_lines > n_lines)::INT
        + 32 * (2 * n_capitals > n_letters)::INT + 64 * (5 * n_letters < 3 * word_chars)::INT
        + 128 * (10 * n_bullet_lines > 9 * n_lines)::INT + 256 * (10 * n_ellipsis_lines > 3 * n_lines)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, (failures & 3) > 0 AS base_failed,
    failures IN (0, 16, 128, 256) AS kept, failures, 2 AS policy_version
FROM ledger
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning across all cores if it is one small file."""
    df = read_table(spark, folder, name)
    path = SharedPath(spark, str(folder)) / f"{name}.parquet"
    is_single_small_file = path.is_file() and path.size() <= _ROW_GROUP_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else df
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the folder's labels, excluding held-out documents."""
    return toxicity.train_toxicity_model(
        docs, read_table(docs.sparkSession, folder, "labels").where(~is_held_out())
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = tokens.token_pieces(docs, tokens.Vocabulary.load(), SEQUENCE_TOKENS)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        packing.BestFit(SEQUENCE_TOKENS),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's minimum id (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(
        read_texts(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_texts(spark, folder))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines, returning each document's remaining text and the removed runs."""
    return line_dedup.dedupe_lines(read_texts(spark, folder).select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining content."""
    deduped = substring_dedup.dedupe_substrings(
        read_texts(spark, folder).select("doc_id", "text"), min_bytes=100
    )
    size = F.octet_length(or_empty("text")).cast("long")
    return deduped.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy, and whether it passes the web policy."""
    evaluated = quality.apply_policy(
        quality.materialize_quality_metrics(read_texts(spark, folder)),
        quality.WEB_POLICY,
    )
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy_version"
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those recovered by removing it from the web policy."""
    return quality.ablations(
        quality.materialize_quality_metrics(read_texts(spark, folder)),
        quality.WEB_POLICY,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's nearest language, cosine similarity, and prediction after rejection (``lang_accepted``)."""
    docs = read_texts(spark, folder)
    identified = language.train_language_model(docs.where(~is_held_out())).identify(
        docs.select("doc_id", "text")
    )
    prediction_cols = [
        F.col("lang_nearest").alias("lang_pred"),
        F.col("lang_score").alias("score"),
        "lang_accepted",
    ]
    return identified.select(
        "doc_id", is_held_out().alias("held_out"), *prediction_cols
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    docs = read_texts(spark, folder)
    score = F.col("toxicity")
    predicted = (score >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity_model(docs, folder).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from every page."""
    extracted = html_text.extract_main_text(read_texts(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark")
    items = F.array_join(F.sort_array(F.col("item_ids").cast("ARRAY<STRING>")), ",")
    return decontamination.find_contamination(docs, benchmark, gram_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
