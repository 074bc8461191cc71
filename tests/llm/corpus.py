"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc doc_order doc_digest fingerprint leader line name rank matches cut bytes shared anchor route kept
    start words hash gram hit_words n_words failures group size shard slot row label score nearest toxicity lot pool
    with.dot""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "x",
    "1 2 3",
    "ÉCOLE École école",
    "日本語のテキスト 😀",
    "a\x00b\xa0c d",
]


def frame(spark: SparkSession, docs: Docs, id_column: str = "doc_id") -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.table(list(zip(*docs)) or [[], []], schema=schema)
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ),
    )


def stored(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_docs(folder: str) -> Docs:
    return [(row["doc_id"], row["text"]) for row in stored(folder)]


def random_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 8)))
        for _ in range(word_count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def dedupe_and_sort(docs: Docs) -> Docs:
    """Deduplicate documents and sort them by ID, nulls last.

    Tests only reuse an ID for different texts if those texts have no content in common.
    """
    return sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0))
