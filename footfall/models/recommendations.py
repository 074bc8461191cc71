"""Recommend item pages based on what similar users have viewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import is_action, is_item_page
from footfall.operators.ordered import OrderedGroups, row_number
from footfall.operators.records import require_columns
from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize, materialize_counted

# Pages viewed by a larger share of users carry no preference signal and would merge all users into one cluster.
_MAX_INFORMATIVE_SHARE = 1 / 3


def recommend_pages(
    events: DataFrame, cutoff_ms: int, count: int = 10, passes: int = 2
) -> DataFrame:
    """Recommend the top ``count`` unseen items, ranked best first, to each user who viewed an item before the cutoff.

    Users are clustered by the pages they have in common (see ``cluster_users_by_taste``). Each user gets the
    unseen pages with the most viewers in their cluster, falling back to those with the most viewers overall.
    Users are never cross joined with other users or with all pages, so the cost is linear.
    """
    require_columns(events, "user")
    is_training = F.col("user").isNotNull() & (F.col("timestamp") < cutoff_ms)
    item_views = events.where(is_action("view") & is_item_page() & is_training)
    views, num_rows = materialize_counted(
        item_views.groupBy("user", "page").agg(F.count("*").alias("views"))
    )
    seen_pages = views.drop("views")

    clustered_views = materialize(
        join_dimension(
            seen_pages,
            cluster_users_by_taste(views, passes, num_rows),
            "user",
            size=num_rows,
        )
    )
    candidates = materialize(
        _top_unseen_pages(
            clustered_views,
            _rank_pages_by_cluster(clustered_views, num_rows),
            count,
            num_rows,
        )
    )
    cluster_recs = candidates.where(F.col("page").isNotNull())
    empty_slots = candidates.where(F.col("page").isNull())
    if empty_slots.isEmpty():
        return cluster_recs

    global_cluster = F.lit("").alias("taste")
    fallback_users = empty_slots.groupBy("user").agg(
        (F.min("position") - 1).alias("has")
    )
    excluded_pages = join_dimension(
        seen_pages.unionByName(cluster_recs.drop("position")),
        fallback_users,
        "user",
        "left_semi",
        num_rows * (count + 1),
    )
    excluded_pages, num_excluded = materialize_counted(
        excluded_pages.select("*", global_cluster)
    )
    fallback_recs = _top_unseen_pages(
        excluded_pages,
        _rank_pages_by_cluster(seen_pages.select("*", global_cluster), num_rows),
        count,
        num_excluded,
    ).join(fallback_users, "user")
    fallback_recs = fallback_recs.withColumn(
        "position", F.col("position") + F.col("has")
    ).drop("has")
    return cluster_recs.unionByName(
        fallback_recs.where(F.col("page").isNotNull() & (F.col("position") <= count))
    )


def cluster_users_by_taste(
    views: DataFrame, passes: int, num_rows: int | None = None
) -> DataFrame:
    """Assign each user a cluster (``taste``) by label propagation over the ``views`` per ``user`` and ``page``.

    Cluster labels are page names. Each user starts with the page that maximises their interest times its
    popularity. In each pass, a page takes the most common label among its viewers, and each user then takes
    the label with the most of their views. Page names are opaque ids; only the user-page graph matters.
    """
    num_users = views.select("user").distinct().count()
    viewer_counts = views.groupBy("page").agg(F.count("*").alias("viewers"))
    is_informative = F.col("viewers") <= _MAX_INFORMATIVE_SHARE * num_users
    interest = F.when(is_informative, F.col("views")).otherwise(0).alias("interest")
    edges = materialize(
        join_dimension(views, viewer_counts, "page", size=num_rows).select(
            "user", "page", "viewers", interest
        )
    )

    initial_votes = edges.select(
        "user",
        F.col("page").alias("taste"),
        (F.col("interest") * F.col("viewers")).alias("votes"),
    )
    user_labels = _plurality_label(initial_votes, "user")
    for _ in range(passes):
        page_votes = (
            join_dimension(edges, user_labels, "user", size=num_rows)
            .groupBy("page", "taste")
            .agg(F.count("*").alias("votes"))
        )
        labelled_edges = join_dimension(
            edges,
            materialize(_plurality_label(page_votes, "page")),
            "page",
            size=num_rows,
        )
        user_labels = _plurality_label(
            labelled_edges.groupBy("user", "taste").agg(
                F.sum("interest").alias("votes")
            ),
            "user",
        )
    return user_labels


def _plurality_label(votes: DataFrame, group_key: str) -> DataFrame:
    return votes.groupBy(group_key).agg(
        F.max(F.struct("votes", "taste"))["taste"].alias("taste")
    )


def _rank_pages_by_cluster(seen_pages: DataFrame, num_rows: int) -> DataFrame:
    """Return the pages viewed in each cluster, with their ``rank`` by descending viewer count."""
    viewer_counts = seen_pages.groupBy("taste", "page").agg(
        (-F.count("*")).alias("fewest")
    )
    ranked = OrderedGroups.of(
        viewer_counts, ["taste"], ["fewest", "page"], size=num_rows
    ).scan(rank=row_number())
    return materialize(ranked.rows.drop("fewest"))


def _top_unseen_pages(
    seen_pages: DataFrame, rankings: DataFrame, count: int, num_rows: int
) -> DataFrame:
    """Return each user's top ``count`` unseen pages from their cluster's ranking, padded with nulls if it runs out.

    The number of unseen pages above a seen page is its rank minus its row number among the user's seen pages.
    So the n-th unseen page has rank n plus the number of seen pages with fewer than n unseen pages above them.
    """
    ranked = join_dimension(seen_pages, rankings, ["taste", "page"], size=num_rows)
    numbered = (
        OrderedGroups.of(ranked, ["user", "taste"], ["rank"], size=num_rows)
        .scan(place=row_number())
        .rows
    )
    unseen_above = F.col("rank") - F.col("place")
    ranks = F.array(*[F.count_if(unseen_above < n) + n for n in range(1, count + 1)])
    target_ranks = numbered.groupBy("user", "taste").agg(ranks.alias("ranks"))
    target_ranks, num_rows = materialize_counted(
        target_ranks.select(
            "user", "taste", F.posexplode("ranks").alias("index", "rank")
        )
    )
    unseen_pages = join_dimension(
        target_ranks, rankings, ["taste", "rank"], size=num_rows
    )
    return unseen_pages.select("user", (F.col("index") + 1).alias("position"), "page")
