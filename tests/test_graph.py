"""Tests for graph algorithms against reference implementations, including worst-case topologies."""

import heapq
import math
import random
from collections import Counter, defaultdict

import pytest

from corate.operators import graph
from corate.operators.taxonomy import ROOT_NODE_ID, build_taxonomy, build_cluster_levels
from corate.plans import graphs, inputs_sql
from tests.support import INTERACTIONS_SCHEMA, assert_rows, collect_tuples


def dijkstra(edges, source):
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    distances, queue = {}, [(0.0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbor, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, neighbor))
    return distances


def reference_affinity_clusters(edges):
    """Return the clusters at all levels, merging each with its neighbor of highest mean similarity."""
    members, clusters = {node: {node} for edge in edges for node in edge[:2]}, set()
    while True:
        cluster_by_item = {
            item: cluster for cluster, items in members.items() for item in items
        }
        similarity_sums = defaultdict(Counter)
        for a, b, similarity in edges:
            if cluster_by_item.get(a) != cluster_by_item.get(b):
                similarity_sums[cluster_by_item[a]][cluster_by_item[b]] += similarity
                similarity_sums[cluster_by_item[b]][cluster_by_item[a]] += similarity
        if not similarity_sums:
            return clusters
        nearest = {}
        for cluster, sums in similarity_sums.items():
            means = {
                other: sums[other] / len(members[cluster]) / len(members[other])
                for other in sums
            }
            nearest[cluster] = min(
                (-round(math.log(mean), 9), other) for other, mean in means.items()
            )[1]
        merged = defaultdict(set)
        for cluster in nearest:
            root = cluster
            while nearest[nearest[root]] != root:
                root = nearest[root]
            merged[min(root, nearest[root])] |= members[cluster]
        members = merged
        clusters |= set(map(frozenset, merged.values()))


def assert_nearest_hubs(paths, edges, hubs):
    distances_by_hub = {hub: dijkstra(edges, hub) for hub in hubs}
    assert sorted(row[0] for row in paths) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    for item, distance, hub in paths:
        hub_distances = [
            distances[item]
            for distances in distances_by_hub.values()
            if item in distances
        ]
        if hub_distances:
            assert (
                distance
                == pytest.approx(min(hub_distances))
                == distances_by_hub[hub][item]
            )
        else:
            assert distance is None and hub is None


def test_connected_components_of_long_chain_star_and_cycle(table):
    nodes = random.Random(0).sample(range(-500, 500), 330)
    chain = nodes[:300]
    star = nodes[300:327]
    cycle = nodes[327:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    edges += [(max(star), node) for node in star if node != max(star)]
    labels = graph.connected_components(
        table("item bigint, item2 bigint", map(sorted, edges))
    )
    assert_rows(
        labels,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def test_shortest_paths_handle_multi_hop_paths_and_zero_length_edges(table):
    edges = [(0, 5, 0.9), *((n, n + 1, 0.1) for n in range(5))]
    edges += [
        (5, 6, 0.0),
        (5, 7, 0.0),
        (6, 7, 0.0),
        (7, 8, 0.7),
        (8, 9, 0.0),
        (20, 21, 0.5),
    ]
    edges_df = table("item bigint, item2 bigint, length double", edges)
    paths = graph.nearest_hubs(edges_df, table("item bigint", [(0,), (8,), (9,)]))
    assert_nearest_hubs(collect_tuples(paths), edges, [0, 8, 9])


def test_shortest_paths_use_top_one_percent_of_stories_as_hubs(
    spark, larger_warehouse, larger_duck
):
    rows = larger_duck.sql(inputs_sql.STORY_EDGES).fetchall()
    ranking = sorted({(-num_readers, item) for item, _, _, _, num_readers, _ in rows})
    hubs = [item for _, item in ranking[: math.ceil(len(ranking) / 100)]]
    paths = collect_tuples(graphs.min_plus_shortest_paths(spark, larger_warehouse))
    assert_nearest_hubs(
        paths, [(a, b, 1 - similarity) for a, b, similarity, *_ in rows], hubs
    )


def test_pagerank_keeps_items_without_incoming_edges(table):
    rows = [(1, 2, 1, 0.5), (2, 1, 1, 0.5), (3, 1, 1, 0.1)]
    scores = graph.pagerank(
        table("item int, item2 int, rank int, similarity double", rows), 1
    )
    assert_rows(scores, [(1, 0.05 + 0.85 * 2 / 3), (2, 1 / 3), (3, 0.05)])


def test_random_walk_starts_at_seed_and_stays_in_its_component(table):
    interactions = table(INTERACTIONS_SCHEMA, [(1, 10), (1, 11), (2, 11), (3, 12)])
    scores = graph.random_walk_with_restart(interactions, seed=10, iterations=1)
    assert_rows(scores, [(10, 0.575), (11, 0.425), (12, 0.0)])


def test_taxonomy_merges_most_similar_items_first(table):
    edges = [(1, 2, 0.9), (3, 4, 0.8), (2, 3, 0.1), (7, 8, 0.5)]
    edges_df = table("item bigint, item2 bigint, similarity double", edges)
    counts = table(
        "item bigint, num_raters bigint", [(item, item) for item in (1, 2, 3, 4, 7, 8)]
    )
    titles = [(1, "One", ["noir"]), (2, "Two", ["noir", "war"]), (3, "Three", ["war"])]
    titles += [(4, None, ["war"]), (5, "Five", None)]
    catalog = table("item bigint, title string, genres array<string>", titles)
    tree = build_taxonomy(edges_df, counts, catalog)
    assert_rows(
        tree.filter("item IS NULL").drop("item"),
        [
            (ROOT_NODE_ID, None, 0, 7, "war", "Three"),
            ("group2:1", ROOT_NODE_ID, 1, 4, "war", "Three"),
            ("group1:1", "group2:1", 2, 2, "noir", "Two"),
            ("group1:3", "group2:1", 2, 2, "war", "Three"),
            ("group1:7", ROOT_NODE_ID, 1, 2, None, None),
            ("genre:", ROOT_NODE_ID, 1, 1, None, "Five"),
        ],
    )


def test_long_nearest_neighbor_chain_forms_one_cluster(table):
    chain = [(item, item + 1, (item + 1) / 100) for item in range(70)]
    [level] = build_cluster_levels(
        table("item bigint, item2 bigint, similarity double", chain)
    )
    assert_rows(level.select("item", "label"), [(item, 69) for item in range(71)])


def test_node_exceeding_max_children_is_paginated_by_rater_count(table):
    edges_df = table("item bigint, item2 bigint, similarity double", [])
    counts = table(
        "item bigint, num_raters bigint", [(item, 100 - item) for item in range(11)]
    )
    catalog = table("item bigint, title string, genres array<string>", [])
    tree = build_taxonomy(edges_df, counts, catalog, max_children=3)
    parents = {row.node_id: row.parent_id for row in tree.collect()}
    assert max(Counter(parents.values()).values()) == 3
    assert parents["item:0"] == parents["item:2"] == "page:1-3 of genre:"
    assert parents["page:1-3 of genre:"] == "page:1-9 of genre:"
    assert parents["page:1-9 of genre:"] == "genre:"


def test_shop_taxonomy_is_single_tree_covering_all_items(spark, warehouse, duck):
    nodes = {
        row.node_id: row for row in graphs.item_taxonomy(spark, warehouse).collect()
    }
    rated_items_sql = f"SELECT item FROM ({inputs_sql.SHOP_RATINGS})"
    items = duck.sql(f"SELECT item_id FROM item_titles UNION {rated_items_sql}")
    leaves = [(node.item_id,) for node in nodes.values() if node.item_id is not None]
    assert sorted(leaves) == sorted(items.fetchall())
    leaf_counts = Counter()
    for node in nodes.values():
        if node.node_id != ROOT_NODE_ID:
            assert node.depth == nodes[node.parent_id].depth + 1
            leaf_counts[node.parent_id] += node["items"]
    assert leaf_counts == {
        node_id: node["items"]
        for node_id, node in nodes.items()
        if node.item_id is None
    }


def test_shop_taxonomy_matches_reference_clustering(
    spark, larger_warehouse, larger_duck
):
    edge_columns = "least(item, item2), greatest(item, item2), max(similarity)"
    edges = larger_duck.sql(
        f"SELECT {edge_columns} FROM ({inputs_sql.SHOP_NEIGHBORS}) GROUP BY ALL"
    )
    nodes = {
        row.node_id: row
        for row in graphs.item_taxonomy(spark, larger_warehouse).collect()
    }
    descendant_items = defaultdict(set)
    for node in nodes.values():
        ancestor_id = node.parent_id if node.item_id is not None else None
        while ancestor_id is not None:
            descendant_items[ancestor_id].add(node.item_id)
            ancestor_id = nodes[ancestor_id].parent_id
    clusters = {
        frozenset(items)
        for node_id, items in descendant_items.items()
        if node_id.startswith("group")
    }
    assert len(clusters) > 20 and clusters == reference_affinity_clusters(
        edges.fetchall()
    )
