"""Helpers shared by the operators for document identity, ordering, and splitting text into words and lines."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns that identify a document. Sorting by them puts earlier documents first.
IDENTITY = ["doc_order", "doc_digest"]

SPACE_CHARACTERS = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_LAST_ORDER = 2**63 - 1


def with_doc_identity(docs: DataFrame) -> DataFrame:
    """Add the ``IDENTITY`` key columns and nest the original columns in a ``doc`` struct to avoid name collisions.

    A document is identified by its ``doc_id`` and ``text``; rows that match on both are duplicates of one document.
    Different texts with the same id are distinct documents, ordered by hash. Null ids sort last.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ORDER)).alias("doc_order"),
        F.xxhash64("doc_id", "text").alias("doc_digest"),
        F.struct("*").alias("doc"),
    )


def restore_doc_columns(rows: DataFrame, **changes: Column) -> DataFrame:
    """Restore the columns nested by ``with_doc_identity``, adding or replacing columns by name from ``changes``."""
    names = rows.schema["doc"].dataType.names
    columns = {name.lower(): F.col("doc")[name].alias(name) for name in names}
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in changes.items()}
        ).values()
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def non_blank_lines(text: Column | str) -> Column:
    """Return the lines that contain at least one word, in order."""
    return F.filter(F.split(or_empty(text), "\n"), lambda line: line.rlike(WORD))


def indices(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("ARRAY<INT>")
    )


def window_text(tokens: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(
        " ", *(F.get(tokens, start + offset) for offset in range(length))
    )
