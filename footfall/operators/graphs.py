"""Iterative graph algorithms over DataFrames of ``source`` and ``target`` node names.

Each iteration is a join and an aggregation, both resistant to skew from high-degree nodes. Lineage is
truncated by writing to shared storage, so losing an executor recomputes only a few iterations.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.operators import skew
from footfall.session import rebind_to_session, clone_session
from footfall.sources.scratch import materialize, materialize_counted, new_scratch_path

# All iterations have the same plan shape, so they keep one partitioning and reuse generated code.
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
_ITERATIONS_PER_CHECK = 16

# ID of the virtual node that redistributes the rank of dangling nodes. Real node IDs start at 1.
_RELAY_NODE_ID = 0


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with a ``weight``. Scores sum to 1.

    Dangling nodes distribute their score across all nodes. Iteration stops once no score's
    relative change exceeds ``tolerance``.
    """
    # Shuffle numeric IDs instead of names. Materializing the IDs keeps them stable across task retries.
    node_ids, node_count = materialize_counted(
        nodes.select("node", (F.monotonically_increasing_id() + 1).alias("number"))
    )
    indexed_edges = materialize(
        _index_edge_endpoint(
            _index_edge_endpoint(edges, "source", node_ids), "target", node_ids
        )
    )
    transitions, transition_count = materialize_counted(
        _transition_probabilities(
            node_ids.select(F.col("number").alias("source")), indexed_edges, node_count
        )
    )

    is_real_node = F.col("source") != _RELAY_NODE_ID
    updated_rank = F.expr(
        f"if(target = {_RELAY_NODE_ID}, 0, {1 - damping}D) + {damping}D * sum(rank * share) AS rank"
    )
    max_relative_change = F.max(
        F.when(is_real_node, F.abs(1 - F.col("before") / F.col("rank")))
    )
    with _cached_edge_join(transitions, transition_count) as (session, join_edges):
        ranks = (
            rebind_to_session(transitions, session)
            .select("source", is_real_node.cast("double").alias("rank"))
            .distinct()
        )

        def update_ranks(current_ranks: DataFrame) -> DataFrame:
            return (
                join_edges(current_ranks)
                .groupBy("target")
                .agg(updated_rank)
                .withColumnRenamed("target", "source")
            )

        delta = math.inf if node_count else 0.0
        while delta > tolerance:
            for _ in range(_ITERATIONS_PER_CHECK):
                ranks = update_ranks(ranks)
            ranks = ranks.checkpoint()
            [(delta,)] = (
                update_ranks(ranks)
                .join(ranks.withColumnRenamed("rank", "before"), "source")
                .agg(max_relative_change)
                .collect()
            )

    score = F.col("rank") / ranks.where(is_real_node).agg(F.sum("rank")).scalar()
    return node_ids.join(ranks, F.col("number") == F.col("source")).select(
        "node", score.alias("score")
    )


def shortest_path_lengths(nodes: DataFrame, edges: DataFrame, origin: str) -> DataFrame:
    """Return the minimum hop count from ``origin`` to each ``node`` as ``depth``, or null if unreachable.

    Uses breadth-first search: each iteration expands only the frontier and rewrites only the unvisited nodes.
    """
    scratch_dir = new_scratch_path(nodes.sparkSession)
    schema = "node STRING, depth INT"
    level = nodes.select("node", F.when(F.col("node") == origin, 0).alias("depth"))
    with _cached_edge_join(edges.select("source", "target"), edges.count()) as (
        session,
        join_edges,
    ):
        for depth in itertools.count():
            observation, path = Observation(), str(scratch_dir / f"step={depth}")
            level.observe(observation, F.count("depth").alias("reached")).write.parquet(
                path
            )
            if not observation.get["reached"]:
                break
            level = session.read.schema(schema).parquet(path)
            frontier = level.where(F.col("depth").isNotNull()).select(
                F.col("node").alias("source")
            )
            neighbors = (
                join_edges(frontier)
                .selectExpr("target AS node", f"{depth + 1} AS depth")
                .distinct()
            )
            level = (
                level.where(F.col("depth").isNull())
                .drop("depth")
                .join(neighbors, "node", "left")
            )
    levels = nodes.sparkSession.read.schema(f"{schema}, step INT").parquet(
        str(scratch_dir)
    )
    return levels.where(F.col("depth").isNotNull() | (F.col("step") == depth)).drop(
        "step"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the representative node of its ``component``.

    Uses randomized contraction: each node merges into its lowest-hash neighbor. Each round shrinks the
    graph by a constant factor on average, so even long chains take a logarithmic number of rounds.
    """
    source, target = F.col("source"), F.col("target")
    edges, row_count = materialize_counted(
        edges.select(source, target).where(source != target)
    )
    mappings = []
    while not mappings or row_count:
        endpoints = edges.select(
            F.explode(F.array(source, target)).alias("node"), source, target
        )
        priorities = [
            F.struct(F.xxhash64(F.lit(len(mappings)), endpoint), endpoint.alias("node"))
            for endpoint in (source, target)
        ]
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min(F.least(*priorities))["node"].alias("component")
            )
        )
        mappings.append((mapping, 2 * row_count))
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "source", mapping, row_count),
            "target",
            mapping,
            row_count,
        ).where(source != target)
        canonical_edges = contracted.select(
            F.least(source, target).alias("source"),
            F.greatest(source, target).alias("target"),
        )
        edges, row_count = materialize_counted(canonical_edges.distinct())

    labels, _ = mappings.pop()
    for mapping, row_count in reversed(mappings):
        labels = materialize(
            _relabel_merged_nodes(mapping, "component", labels, row_count)
        )
    return labels


def _index_edge_endpoint(
    edges: DataFrame, endpoint: str, node_ids: DataFrame
) -> DataFrame:
    """Replace the node name in the ``endpoint`` column with its numeric ID."""
    joined = skew.join_dimension(
        edges, node_ids.withColumnRenamed("node", endpoint), endpoint, "inner"
    )
    return joined.drop(endpoint).withColumnRenamed("number", endpoint)


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition probability from each ``source`` to each ``target`` as ``share``.

    Dangling nodes send all their rank to a virtual relay node, which distributes it evenly to every node.
    This avoids a global sum per iteration and only scales the fixed point by a constant factor.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    direct = skew.join_dimension(edges, out_weights, "source").selectExpr(
        "source", "target", "weight / total AS share"
    )
    # Non-dangling nodes get a zero-probability edge to the relay so that its row survives every iteration.
    to_relay = nodes.join(out_weights, "source", "left").select(
        "source", F.lit(_RELAY_NODE_ID), F.isnull("total").cast("double")
    )
    from_relay = nodes.select(
        F.lit(_RELAY_NODE_ID), "source", F.lit(1 / max(node_count, 1))
    )
    return direct.union(to_relay).union(from_relay)


def _relabel_merged_nodes(
    df: DataFrame, column: str, mapping: DataFrame, size: int
) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    return (
        skew.join_dimension(df, lookup, column, size=size)
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )


@contextmanager
def _cached_edge_join(
    edges: DataFrame, size: int
) -> Iterator[tuple[SparkSession, Callable[[DataFrame], DataFrame]]]:
    """Repartition and cache the edges once, then yield a session and a function that joins to them on ``source``.

    DataFrames passed to the function must belong to that session, which is configured for iteration.
    A high-degree node's edges are salted across shards, and its input row is replicated to each shard.
    """
    spark = edges.sparkSession
    points = skew.cut_points(edges, ["source"], size=size)
    join_keys = ["source", "shard"] if points else ["source"]
    if points:
        num_shards = skew.salt_bucket_count(["source"], points)
        edges = edges.withColumn("shard", skew.hash_salt(num_shards, "target"))

    def join_edges(df: DataFrame) -> DataFrame:
        if points:
            df = df.withColumn("shard", skew.explode_salts(num_shards))
        return df.hint("shuffle_hash").join(edges, join_keys)

    num_partitions = max(
        1,
        min(
            skew.shuffle_partitions(spark), math.ceil(size / skew.min_slice_rows(spark))
        ),
    )
    session = clone_session(
        spark,
        {**_ITERATION_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    )
    edges = (
        rebind_to_session(edges, session)
        .repartition(num_partitions, *join_keys)
        .persist()
    )
    try:
        yield session, join_edges
    finally:
        edges.unpersist()
