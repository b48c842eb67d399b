"""Hierarchical clustering of items into a tree for browsing a catalog by similarity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    get,
    lit,
    ln,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from corate.operators.catalog import genre_set
from corate.operators.ordering import score_desc, top_k, with_group_position
from corate.operators.pairing import attach_to_both
from corate.operators.ranking import symmetrize_pairs
from corate.operators.skew import lookup_join
from corate.storage.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_count,
)

ROOT_NODE_ID = "all"


def _node_id(kind: str, key: Column | str) -> Column:
    return concat(lit(f"{kind}:"), key)


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each ``label`` by three hops and set ``has_moved`` if the last hop changed it."""
    next_labels_df = pointers.selectExpr("item AS label", "label AS next_label")
    for _ in range(3):
        pointers = lookup_join(pointers, next_labels_df, "label").selectExpr(
            "item", "items", "next_label AS label", "next_label != label AS has_moved"
        )
    return pointers


def _merge_nearest_clusters(edges: DataFrame) -> DataFrame:
    """Map each cluster (``item``) to its merged cluster (``label``) and its size (``items``).

    ``edges`` are pairs of clusters with their item counts and ``total`` similarity. Each cluster
    points to its nearest neighbor. Since similarity is symmetric, every pointer chain ends at two
    mutual nearest neighbors, and the smaller of their ids becomes the chain's label.
    """
    directed_df = symmetrize_pairs(
        edges.withColumn("similarity", expr("total / items / items2"))
    )
    nearest_df = materialize(
        top_k(directed_df, "item", [score_desc(ln("similarity")), "item2"], 1)
    )
    next_hop_df = nearest_df.selectExpr("item AS item2", "item2 AS answer")
    label_expr = "IF(answer = item, least(item, item2), item2) AS label"
    two_hop_df = lookup_join(nearest_df, next_hop_df, "item2")
    pointers = two_hop_df.selectExpr("item", "items", label_expr, "true AS has_moved")
    members_df = iterate_until_converged(
        pointers, _jump_pointers, lambda df: df.filter("has_moved").isEmpty()
    )
    sizes_df = members_df.groupBy("label").agg(F.sum("items").alias("items"))
    return lookup_join(members_df.select("item", "label"), sizes_df, "label")


def _aggregate_cluster_edges(edges: DataFrame, level: DataFrame) -> DataFrame:
    relabeled_df = attach_to_both(edges.drop("items", "items2"), level).selectExpr(
        "label AS item", "label2 AS item2", "total", "items", "items2"
    )
    pairs = symmetrize_pairs(relabeled_df).filter("item < item2")
    return pairs.groupBy("item", "item2", "items", "items2").agg(
        F.sum("total").alias("total")
    )


def build_cluster_levels(links: DataFrame) -> list[DataFrame]:
    """Merge each cluster with its nearest neighbor until no linked clusters remain.

    This is affinity clustering (Bateni et al., 2017) with average linkage. The number of linked
    clusters at least halves from one level to the next.

    Args:
        links: Pairs of items with a positive ``similarity``.

    Returns:
        For each level from the bottom up, the parent (``label``) of each cluster (``item``).
        A parent is labeled with the smaller id of its two mutual nearest neighbors.
    """
    singleton_exprs = "similarity AS total", "1L AS items", "1L AS items2"
    edges, num_edges = materialize_with_count(
        links.selectExpr("item", "item2", *singleton_exprs)
    )
    levels = []
    while num_edges:
        level = materialize(_merge_nearest_clusters(edges))
        levels.append(level.drop("items"))
        edges, num_edges = materialize_with_count(
            _aggregate_cluster_edges(edges, level)
        )
    return levels


def _with_paths(items: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add a ``path`` column with the node ids from the root down to each item."""
    ancestry_df = items.withColumns(
        {"group": col("item"), "groups": array().cast("array<string>")}
    )
    for height, level in enumerate(levels, start=1):
        parent_node = array(_node_id(f"group{height}", "label"))
        ancestry_df = lookup_join(
            ancestry_df, level.withColumnRenamed("item", "group"), "group", "left"
        )
        parent_cols = {"group": col("label"), "groups": concat(parent_node, "groups")}
        ancestry_df = ancestry_df.withColumns(parent_cols).drop("label")
    cluster_nodes = array_compact("groups")
    genre_node = array(_node_id("genre", coalesce(get(genre_set(), 0), lit(""))))
    internal_nodes = when(size(cluster_nodes) > 0, cluster_nodes).otherwise(genre_node)
    path = concat(
        array(lit(ROOT_NODE_ID)), internal_nodes, array(_node_id("item", "item"))
    )
    return ancestry_df.select(*items.columns, path.alias("path"))


def _explode_paths(paths: DataFrame) -> DataFrame:
    """Return one row per item and ``node_id`` on its path, with ``depth`` and ``parent_id``."""
    nodes_df = paths.select("*", posexplode("path").alias("depth", "node_id"))
    return nodes_df.withColumn("parent_id", get("path", col("depth") - 1))


def _paginate(paths: DataFrame, max_children: int) -> DataFrame:
    """Insert page nodes, nested as needed, under any node with more than ``max_children`` children.

    The children with the most raters come first.
    """
    path_nodes_df = _explode_paths(paths)
    grouped_children = path_nodes_df.groupBy(
        coalesce("parent_id", lit("")).alias("parent_id"), "node_id"
    )
    child_counts_df = grouped_children.agg(F.sum("num_raters").alias("num_raters"))
    ranked_df = with_group_position(
        child_counts_df, "parent_id", [desc("num_raters"), "node_id"]
    )

    heights = range(int(math.log(2**60, max_children)), 0, -1)
    page_sizes = lit([max_children**height for height in heights])
    required_sizes = F.filter(
        page_sizes, lambda page_size: page_size < col("group_rows")
    )

    def build_page_id(page_size: Column) -> Column:
        start = col("position") - col("position") % page_size + 1
        return format_string(
            "page:%d-%d of %s", start, start + page_size - 1, "parent_id"
        )

    subpath = array_append(transform(required_sizes, build_page_id), col("node_id"))
    subpaths_df = ranked_df.select("node_id", subpath.alias("route"))
    sorted_subpaths = sort_array(collect_list(struct("depth", "route")))["route"]
    paginated_df = (
        lookup_join(path_nodes_df, subpaths_df, "node_id")
        .groupBy("item")
        .agg(flatten(sorted_subpaths).alias("path"))
    )
    return paths.drop("path").join(paginated_df, "item")


def _describe_nodes(paths: DataFrame) -> DataFrame:
    path_nodes_df = _explode_paths(paths)
    is_leaf = col("depth") == size("path") - 1
    popularity_key = when(col("title").isNotNull(), struct(-col("num_raters"), "item"))
    nodes_df = path_nodes_df.groupBy("node_id", "parent_id", "depth").agg(
        F.max(when(is_leaf, col("item"))).alias("item"),
        count("*").alias("items"),
        min_by("title", popularity_key).alias("label"),
    )
    grouped_genres = path_nodes_df.withColumn("genre", explode(genre_set())).groupBy(
        "node_id", "genre"
    )
    top_genre_df = top_k(grouped_genres.count(), "node_id", [desc("count"), "genre"], 1)
    joined_df = nodes_df.join(top_genre_df, "node_id", "left")
    return joined_df.select(
        "node_id", "parent_id", "depth", "item", "items", "genre", "label"
    )


def build_taxonomy(
    links: DataFrame, counts: DataFrame, catalog: DataFrame, max_children: int = 25
) -> DataFrame:
    """Build a tree, one row per node, with every rated item and catalog item as a leaf.

    Items without any link are grouped under the root by their first genre. No node has more than
    ``max_children`` children, so that each fits on a screen.

    Returns:
        ``node_id``, ``parent_id``, ``depth`` from the root, the ``item`` of a leaf, and the
        subtree's number of ``items``, most common ``genre`` and most rated title as ``label``.
    """
    if max_children < 2:
        raise ValueError("max_children must be at least 2")
    items = catalog.join(counts, "item", "full").fillna({"num_raters": 0})
    paths = materialize(_with_paths(items, build_cluster_levels(links)))
    return _describe_nodes(materialize(_paginate(paths, max_children)))
