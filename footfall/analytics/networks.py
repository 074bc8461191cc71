"""Graph analytics over page transitions and users linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.journeys import views_with_next_page
from footfall.functions.actions import HOME_PAGE
from footfall.operators import graphs
from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize, materialize_counted


def page_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return viewed pages as nodes and page transitions as edges weighted by count."""
    transitions = views_with_next_page(events).groupBy(
        F.col("page").alias("source"), F.col("to_page").alias("target")
    )
    counts = materialize(transitions.agg(F.count("*").alias("weight")))
    return counts.select(F.col("source").alias("node")).distinct(), counts.where(
        F.col("target").isNotNull()
    )


def page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each viewed page in the transition graph."""
    return graphs.page_rank(*page_graph(events), damping).withColumnRenamed(
        "node", "page"
    )


def click_depth(events: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Compute the shortest path length from the home page to each viewed page over observed transitions."""
    return graphs.shortest_path_lengths(
        *page_graph(events), home_page
    ).withColumnRenamed("node", "page")


def identities(profiles: DataFrame) -> DataFrame:
    """Resolve identities as connected components of users who share ``devices``.

    Each user gets their component's minimum user as ``identity``, along with the component size.
    A device links its users only to its minimum user, so a public terminal adds one edge per user
    rather than one per pair.
    """
    user_devices, row_count = materialize_counted(
        profiles.select("user", F.explode_outer("devices").alias("device")).distinct()
    )
    known_devices = user_devices.where(F.col("device").isNotNull())
    min_user_by_device = known_devices.groupBy("device").agg(
        F.min("user").alias("target")
    )
    edges = join_dimension(
        known_devices, min_user_by_device, "device", size=row_count
    ).select(F.col("user").alias("source"), "target")
    user_components = graphs.connected_components(edges).withColumnRenamed(
        "node", "user"
    )
    components = user_components.groupBy("component").agg(
        F.min("user").alias("identity"), F.count("*").alias("members")
    )
    users = (
        user_devices.select("user")
        .distinct()
        .join(
            join_dimension(user_components, components, "component", size=row_count),
            "user",
            "left",
        )
    )
    return users.select(
        "user", F.coalesce("identity", "user").alias("identity"), "members"
    ).fillna(1, "members")
