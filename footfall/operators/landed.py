"""Batch jobs for the all-string landing table written by the lenient consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_if
from footfall.functions.times import in_calendar, ms_to_timestamp
from footfall.session import create_literal_df
from footfall.sources.tables import Table


def retype(landed: DataFrame, typed: Table, rejected: Table) -> None:
    """Write rows with an event ID and a valid timestamp to ``typed``, and the rest to ``rejected`` with a reason."""
    is_integer = F.coalesce(
        F.col("timestamp").rlike(r"\A-?[0-9]{1,19}\z"), F.lit(False)
    )
    event_ms = F.col("timestamp").try_cast("bigint")
    reason = (
        F.when(F.col("event_id").isNull(), "no_event_id")
        .when(~is_integer, "timestamp_not_integer")
        .when(event_ms.isNull() | ~in_calendar(event_ms), "timestamp_out_of_range")
    )
    page = F.nullif("page", F.lit("None"))
    accepted = landed.where(reason.isNull())
    typed.create_from(
        accepted.select(
            "event_id",
            "user",
            "action",
            ms_to_timestamp(event_ms).alias("event_time"),
            "company",
            page.alias("page"),
        )
    )
    rejected.create_from(
        landed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    )


def profile_column_quality(df: DataFrame) -> DataFrame:
    """Return each string column's null, empty, "None", padded and distinct value counts and its maximum length."""
    value, frequency = F.col("value"), F.col("copies")
    # A zero-weight row of nulls ensures that every column is reported, even for an empty table.
    placeholder = create_literal_df(df.sparkSession, [{"_weight": 0}], "_weight INT")
    weighted = df.withColumn("_weight", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    unpivoted = weighted.unpivot("_weight", df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.sum("_weight").alias("copies")
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("copies").alias("total_rows"),
        sum_if(value.isNull(), frequency).alias("nulls"),
        sum_if(value == "", frequency).alias("empties"),
        sum_if(value == "None", frequency).alias("none_texts"),
        sum_if(value.startswith(" ") | value.endswith(" "), frequency).alias("padded"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )
