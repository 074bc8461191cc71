import random

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.plans import behaviour
from footfall.plans.sql_parts import WITH_VIEWS
from tests.compare import duck, collect_rows


def solve_exact_pagerank(
    nodes: list[str], edges: list[tuple[str, str, int]]
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def create_graph_dfs(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node STRING")
        .coalesce(1)
        .cache(),
        spark.createDataFrame(edges, "source STRING, target STRING, weight BIGINT")
        .coalesce(1)
        .cache(),
    )


def test_site_page_rank_matches_exact_solution(spark, site):
    nodes = [
        page
        for (page,) in duck(site)
        .sql(f"{WITH_VIEWS} SELECT DISTINCT page FROM views")
        .fetchall()
    ]
    edges = (
        duck(site)
        .sql(
            f"{WITH_VIEWS} SELECT from_page, to_page, count(*) FROM moves GROUP BY ALL"
        )
        .fetchall()
    )
    assert dict(collect_rows(behaviour.page_rank(spark, site))) == pytest.approx(
        solve_exact_pagerank(nodes, edges), rel=1e-8
    )


def test_page_rank_handles_hub_spider_trap_dangling_nodes_and_empty_node_name(
    spark, tiny_slices
):
    leaves = [f"leaf{n}" for n in range(60)]
    edges = [("", leaf, n + 1) for n, leaf in enumerate(leaves)] + [
        (leaf, "", 1) for leaf in leaves[:20]
    ]
    edges += [("leaf0", "+", 5), ("+", "trap", 1), ("trap", "+", 1)]
    nodes = ["", "+", "trap", "alone", *leaves]
    ranks_df = graphs.page_rank(*create_graph_dfs(spark, nodes, edges))
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        solve_exact_pagerank(nodes, edges), rel=1e-8
    )


def test_page_rank_handles_edgeless_and_empty_graphs(spark, empty):
    assert dict(
        collect_rows(graphs.page_rank(*create_graph_dfs(spark, ["a", "b"], [])))
    ) == pytest.approx({"a": 0.5, "b": 0.5})
    assert behaviour.page_rank(spark, empty).isEmpty()


def test_shortest_path_lengths_respect_edge_direction_in_long_chain(spark):
    chain = [f"n{n}" for n in range(25)]
    edges = [(source, target, 1) for source, target in zip(chain, chain[1:])] + [
        ("n9", "n3", 1),
        ("n2", "n5", 1),
    ]
    nodes, edges = create_graph_dfs(spark, chain, edges)
    expected = {"n0": None, "n1": 0, "n2": 1, "n3": 2, "n4": 3} | {
        f"n{n}": n - 3 for n in range(5, 25)
    }
    assert sorted(
        collect_rows(graphs.shortest_path_lengths(nodes, edges, "n1"))
    ) == sorted(expected.items())
    assert dict(
        collect_rows(graphs.shortest_path_lengths(nodes, edges, "absent"))
    ) == dict.fromkeys(chain)


def test_connected_components_of_chain_star_and_pair(spark, tiny_slices):
    chain = [f"c{n}" for n in range(60)]
    star = [f"s{n}" for n in range(60)]
    random.Random(2).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(node, "") for node in star],
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source STRING, target STRING")
    )
    nodes_by_component = {}
    for node, component in collect_rows(components_df.select("node", "component")):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, ["", *star], ["x", "y"]])
    )
