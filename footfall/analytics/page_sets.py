"""Frequent itemset mining for pairs and triples of pages viewed in the same visit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.journeys import page_views
from footfall.functions.actions import SESSION_GAP
from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize, materialize_counted


def frequent_page_sets(
    events: DataFrame,
    support_divisor: int = 200,
    min_visits: int = 2,
    gap_ms: int = SESSION_GAP,
) -> DataFrame:
    """Find page pairs and triples in at least ``min_visits`` visits, with minimum support ``1 / support_divisor``.

    Uses Apriori pruning: an itemset is counted only if its subsets are frequent. The number of frequent pages is at
    most ``support_divisor`` times the average pages per visit, which bounds the work for even the longest visit.
    """
    is_entry_page = F.bool_or(F.col("pause_ms").isNull()).alias("opens_visit")
    visit_pages, row_count = materialize_counted(
        page_views(events)
        .runs(gap_ms)
        .groupBy("user", "start_ms", "page")
        .agg(is_entry_page)
    )
    visit_count = visit_pages.where("opens_visit").count()
    is_frequent = F.col("visits") >= max(
        min_visits, math.ceil(visit_count / support_divisor)
    )

    def find_frequent_itemsets(candidates: DataFrame, *page_cols: str) -> DataFrame:
        return (
            candidates.groupBy(*page_cols)
            .agg(F.sum("count").alias("visits"))
            .where(is_frequent)
        )

    frequent_pages = find_frequent_itemsets(
        visit_pages.withColumn("count", F.lit(1)), "page"
    )
    frequent_visit_pages = join_dimension(
        visit_pages, frequent_pages, "page", "left_semi", row_count
    )
    baskets = frequent_visit_pages.groupBy("user", "start_ms").agg(
        F.sort_array(F.collect_list("page")).alias("pages")
    )
    baskets = materialize(baskets.where(F.size("pages") > 1).groupBy("pages").count())

    prefixes = baskets.select(
        "count", "pages", F.posexplode("pages").alias("index", "page_1")
    )
    remaining_pages = F.slice("pages", F.col("index") + 2, F.size("pages"))
    pairs = materialize(
        find_frequent_itemsets(
            prefixes.withColumn("page_2", F.explode(remaining_pages)),
            "page_1",
            "page_2",
        )
    )

    def extend_itemsets(
        candidates: DataFrame, last_col: str, next_col: str
    ) -> DataFrame:
        """Prune each basket to pages that form a frequent pair with ``last_col`` and explode them into ``next_col``."""
        extensions = pairs.groupBy(F.col("page_1").alias(last_col)).agg(
            F.collect_list("page_2").alias("partners")
        )
        joined = join_dimension(candidates, extensions, last_col, "inner")
        pruned = joined.withColumn(
            "pages", F.array_intersect("pages", "partners")
        ).drop("partners")
        return pruned.withColumn(next_col, F.explode("pages"))

    triples = find_frequent_itemsets(
        extend_itemsets(
            extend_itemsets(prefixes, "page_1", "page_2"), "page_2", "page_3"
        ),
        "page_1",
        "page_2",
        "page_3",
    )
    itemsets = triples.unionByName(pairs, allowMissingColumns=True)
    return itemsets.withColumn("support", F.col("visits") / F.lit(max(visit_count, 1)))
