"""Aggregate expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, including null. Avoids a distinct count's extra shuffle."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )
