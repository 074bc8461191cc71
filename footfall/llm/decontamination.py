"""Detect and remove benchmark contamination in a training corpus using only built-in Spark expressions.

Benchmark n-gram hashes are broadcast, so corpus windows are filtered map-side. Only candidate
matches are shuffled, and each is verified against the n-gram text to rule out hash collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import (
    IDENTITY,
    with_doc_identity,
    indices,
    let,
    lower_ascii,
    or_empty,
    restore_doc_columns,
    window_text,
    words,
)
from footfall.operators import skew
from footfall.session import collection_literal
from footfall.sources.scratch import materialize, materialize_counted

# Words are separated by non-alphanumeric ASCII characters. These are listed individually because Java's regex engine
# uses a lookup table for listed characters, but tests ranges through a chain of calls for every input character.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# Broadcasting this many hashes takes about 400 MB per executor. Larger sets fall back to a shuffle join.
MAX_BROADCAST_GRAMS = 8_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    gram_words: int = 10,
    max_broadcast_grams: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (0-based indices of contaminated words) and the matching ``item_ids``.

    A word is contaminated if it is part of a match with ``gram_words`` consecutive words of a benchmark ``text``,
    or with an entire shorter item. Matching ignores ASCII case and ASCII punctuation. Both arrays are sorted.
    Null and empty texts have no words in either input, and an item with a null ``item_id`` still matches but is
    omitted from ``item_ids``. Null document ids and duplicate rows are preserved, and an empty benchmark
    matches nothing. Existing columns with the same names as the three output columns are replaced.
    """
    keyed_docs = with_doc_identity(docs)
    joined = keyed_docs.withColumn(
        "n_words", F.size(words("doc.text", WORD)).cast("long")
    ).join(
        _hits_by_document(keyed_docs, benchmark, gram_words, max_broadcast_grams),
        IDENTITY,
        "left",
    )
    hit_columns = {
        name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    }
    return restore_doc_columns(joined, n_words=F.col("n_words"), **hit_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, gram_words: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` flags any word, leaving the rest unchanged."""
    keyed_docs = with_doc_identity(docs)
    hit_keys = materialize(
        _hits_by_document(
            keyed_docs, benchmark, gram_words, MAX_BROADCAST_GRAMS
        ).select(IDENTITY)
    )
    return restore_doc_columns(keyed_docs.join(hit_keys, IDENTITY, "left_anti"))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, gram_words: int = 10
) -> DataFrame:
    """Remove words flagged by ``find_contamination`` and their trailing separators from ``text``, keeping all rows."""
    keyed_docs = with_doc_identity(docs)
    text = F.col("doc.text")
    joined = keyed_docs.join(
        _hits_by_document(keyed_docs, benchmark, gram_words, MAX_BROADCAST_GRAMS),
        IDENTITY,
        "left",
    )

    def remove_hit_words(tokens: Column) -> Column:
        clean_indices = F.array_except(indices(F.size(tokens)), "hit_words")
        return F.array_join(
            F.transform(clean_indices, lambda index: F.get(tokens, index)), ""
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    cleaned_text = F.concat(
        leading_separators,
        let(words(text, f"{WORD}[{_SEPARATORS}]*"), remove_hit_words),
    )
    return restore_doc_columns(
        joined, text=F.when(F.col("hit_words").isNull(), text).otherwise(cleaned_text)
    )


def _normalised_words(text: str) -> Column:
    """Lowercase and tokenise the text. A single-row explode ensures this is evaluated once, however often it is used."""
    return F.explode(F.array(words(lower_ascii(or_empty(text)), WORD))).alias("words")


def _benchmark_grams(benchmark: DataFrame, gram_words: int) -> DataFrame:
    """Return each distinct benchmark ``gram`` with its ``length`` in words and its ``item_ids``."""
    items = benchmark.select("item_id", _normalised_words("text")).where(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(gram_words))
    starts = indices(F.size("words") - length + 1)
    gram = F.explode(
        F.transform(
            starts, lambda start: window_text(F.col("words"), start, gram_words)
        )
    ).alias("gram")
    grams = items.select("item_id", length.alias("length"), gram)
    return grams.groupBy("gram", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _hits_by_document(
    keyed_docs: DataFrame,
    benchmark: DataFrame,
    gram_words: int,
    max_broadcast_grams: int,
) -> DataFrame:
    if gram_words < 1:
        raise ValueError("an n-gram needs at least one word")
    grams, gram_count = materialize_counted(_benchmark_grams(benchmark, gram_words))
    lengths = [length for (length,) in grams.select("length").distinct().collect()]
    gram_hashes = grams.select(F.xxhash64(F.split("gram", " ")).alias("hash"))

    docs_by_length = keyed_docs.select(
        *IDENTITY, _normalised_words("doc.text")
    ).withColumn("length", F.explode(collection_literal(lengths, "ARRAY<INT>")))
    windows = docs_by_length.withColumn(
        "start", F.explode(indices(F.size("words") - F.col("length") + 1))
    )
    window = F.slice("words", F.col("start") + 1, F.col("length"))
    window_hash = F.xxhash64(window).alias("hash")
    gram = F.array_join(window, " ").alias("gram")
    windows = windows.select(*IDENTITY, "start", window_hash, gram)
    if gram_count <= max_broadcast_grams:
        candidates = windows.join(F.broadcast(gram_hashes), "hash", "left_semi")
    else:
        candidates = skew.join_dimension(
            windows, gram_hashes.distinct(), "hash", "left_semi"
        )
    candidates, candidate_count = materialize_counted(candidates.drop("hash"))

    verified = skew.join_dimension(
        candidates, grams, "gram", "inner", size=candidate_count
    )
    word_indices = F.sequence("start", F.col("start") + F.col("length") - 1)
    return verified.groupBy(IDENTITY).agg(
        _union(word_indices).alias("hit_words"), _union("item_ids").alias("item_ids")
    )


def _union(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
