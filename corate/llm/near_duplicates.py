"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

1. Exact duplicates are collapsed into one node before any shuffle.
2. Nodes that match in a band share a bucket. Each is compared only with the bucket's leader (its
   smallest node), which resolves a group of near duplicates of any size in linear time.
3. If a bucket's followers still span multiple clusters, those outside the largest cluster are
   compared with the rest in bounded-size tiles. A tile emits only edges that merge clusters.

Every edge is verified on the full texts, bucket sizes are not capped, and no step enumerates all
pairs in a group. The clusters are the same as those from comparing all pairs in every bucket.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from corate.llm.blocks import TextBlock, map_texts, releasing_memory
from corate.llm.resemblance import NearDuplicateMatcher
from corate.operators.graph import connected_components
from corate.operators.ordering import top_k
from corate.operators.skew import broadcast_if_small, lookup_join
from corate.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
)

# Approximate amount of text on each side of a comparison tile.
TILE_BYTES = 1 << 19


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def _add_text_digest(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return each ``row`` as a struct, with its ``id``, ``text`` and text ``digest``."""
    columns = struct("*"), col(doc_id), col(text), _digest(col(text))
    return docs.select(*columns).toDF("row", "id", "text", "digest")


def _build_text_nodes(
    hashed_docs: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Build one numbered ``node`` per distinct text, with its minimum ``id`` and LSH ``buckets``."""
    buckets = map_texts(col("text"), matcher.buckets, "array<bigint>")
    with_buckets = hashed_docs.withColumns(
        {"buckets": buckets, "bytes": octet_length("text")}
    )
    deduplicated = with_buckets.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
        first("buckets").alias("buckets"),
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def _get_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return all members of each ``bucket`` except its ``leader``, the smallest node."""
    members = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    shared_buckets = broadcast_if_small(materialize(buckets.filter("members > 1")))
    return materialize(
        lookup_join(members, shared_buckets, "bucket").filter("node != leader")
    )


def _get_candidate_texts(
    hashed_docs: DataFrame, nodes: DataFrame, followers: DataFrame
) -> DataFrame:
    """Return the ``text`` of every ``node`` that shares a bucket with another node."""
    candidate_ids = followers.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    candidate_nodes = materialize(
        nodes.select("node", "digest", "id").join(candidate_ids, "node", "semi")
    )
    candidate_docs = lookup_join(
        hashed_docs.drop("row"), broadcast_if_small(candidate_nodes), ["digest", "id"]
    )
    return materialize(candidate_docs.select("node", "text").dropDuplicates(["node"]))


def _match_bucket_leaders(
    followers: DataFrame, texts: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    @arrow_udf("boolean")
    @releasing_memory
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(matcher.are_alike(TextBlock.of(left), TextBlock.of(right)))

    pairs = lookup_join(followers.select("leader", "node").distinct(), texts, "node")
    text_pairs = lookup_join(pairs, texts.toDF("leader", "leader_text"), "leader")
    return text_pairs.filter(is_near_duplicate("text", "leader_text")).selectExpr(
        "leader item", "node item2"
    )


def _add_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``label`` of each row's ``node``. Isolated nodes use their own id."""
    labelled = lookup_join(df, components.toDF("node", "label"), "node", "left")
    return labelled.withColumn("label", coalesce("label", "node"))


def _assign_comparison_tiles(followers: DataFrame) -> DataFrame:
    """Assign the labelled followers of each multi-cluster bucket to a grid of tiles.

    Every follower is replicated across one column of its bucket's grid. Followers outside the
    largest cluster are also replicated across one row as probes, so each probe is compared with
    every other follower once.
    """
    cluster_sizes = followers.groupBy("bucket", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    grids = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("bytes", "label"))["label"].alias("largest"),
        ceil((F.sum("bytes") - F.max("bytes")) / TILE_BYTES).alias("height"),
        ceil(F.sum("bytes") / TILE_BYTES).alias("width"),
    )
    node_row, node_column = (
        pmod(xxhash64("node"), col(dim)) for dim in ("height", "width")
    )

    def map_range(size_col: str, func) -> Column:
        return transform(sequence(lit(0), col(size_col) - 1), func)

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("tile_row"), column.alias("tile_column"))

    column_tiles = map_range("height", lambda row: make_tile(row, node_column))
    row_tiles = map_range("width", lambda column: make_tile(node_row, column))
    needs_probe = col("label") != col("largest")
    node_tiles = when(needs_probe, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    assignments = lookup_join(followers, grids.filter("height > 0"), "bucket").select(
        "*", inline(node_tiles)
    )
    return assignments.select(
        "node",
        "label",
        xxhash64("bucket", "tile_row", "tile_column").alias("tile"),
        (needs_probe & (col("tile_row") == node_row)).alias("is_probe"),
    )


def _match_within_tiles(
    tiles: DataFrame, texts: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        edges = matcher.joining_links(
            TextBlock.of(tile["text"]),
            tile["label"].to_numpy(),
            tile["is_probe"].to_numpy(),
        )
        endpoints = {"item": map(min, edges), "item2": map(max, edges)}
        return pa.table(
            {name: pa.array(nodes, pa.int64()) for name, nodes in endpoints.items()}
        )

    texts_by_tile = lookup_join(tiles, texts, "node").groupBy("tile")
    return texts_by_tile.applyInArrow(
        find_edges, "item bigint, item2 bigint"
    ).distinct()


def _find_duplicate_digests(
    hashed_docs: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return each ``digest`` in a multi-row cluster, with the cluster's ``first`` row and size."""
    nodes = _build_text_nodes(hashed_docs, matcher)
    followers = _get_bucket_followers(nodes)
    texts = _get_candidate_texts(hashed_docs, nodes, followers)
    components = materialize(
        connected_components(_match_bucket_leaders(followers, texts, matcher))
    )

    tiles = _assign_comparison_tiles(
        materialize(_add_component_label(followers.filter("members > 2"), components))
    )
    tile_edges, num_tile_edges = materialize_with_count(
        _match_within_tiles(tiles, texts, matcher)
    )
    labelled = lookup_join(
        nodes.drop("buckets"), components.toDF("node", "label"), "node", "left"
    )
    if num_tile_edges:
        label_mapping = connected_components(tile_edges).toDF("old_label", "new_label")
        labelled = labelled.withColumn("old_label", nvl("label", "node"))
        labelled = lookup_join(labelled, label_mapping, "old_label", "left")
        labelled = labelled.withColumn("label", nvl("new_label", "label"))

    members = materialize(
        labelled.filter("label IS NOT NULL OR copies > 1").withColumn(
            "label", nvl("label", "node")
        )
    )
    representative = F.min(
        struct(isnull("id").alias("lacks_id"), "id", "digest")
    ).alias("first")
    clusters = members.groupBy("label").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return lookup_join(members.select("digest", "label"), clusters, "label").drop(
        "label"
    )


def _build_duplicate_lookup(
    hashed_docs: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    duplicates = materialize_with_cleanup(
        hashed_docs.sparkSession, lambda: _find_duplicate_digests(hashed_docs, matcher)
    )
    return broadcast_if_small(duplicates)


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` for each row.

    A cluster is a connected component of the near-duplicate graph. Null text is treated as empty,
    and texts without words match only exact duplicates. Repeated rows count as duplicates, rows
    that share an id are clustered by their own texts, and ``class_id`` is null only if every id
    in the cluster is null. ``docs`` is scanned three times, and its other columns are ignored.
    """
    hashed_docs = _add_text_digest(docs, doc_id, text)
    clustered = lookup_join(
        hashed_docs.select("id", "digest"),
        _build_duplicate_lookup(hashed_docs, matcher),
        "digest",
        "left",
    )
    return clustered.selectExpr(
        "id AS doc_id",
        "nvl(first.id, id) AS class_id",
        "nvl(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
) -> DataFrame:
    """Keep exactly one row with the minimum id, unchanged, per ``near_duplicate_classes`` cluster."""
    hashed_docs = _add_text_digest(docs, doc_id, text)
    duplicates = _build_duplicate_lookup(hashed_docs, matcher)
    rows = hashed_docs.select("row", "digest")
    unique_rows = lookup_join(rows, duplicates.select("digest"), "digest", "anti")
    representative_keys = duplicates.filter("digest = first.digest").select(
        "digest", "first.id"
    )
    # An equality predicate would become a join key and stop the two joins from sharing a shuffle.
    has_min_id = size(array_distinct(array(col("row")[doc_id], "id"))) == 1
    candidates = lookup_join(rows, representative_keys, "digest").filter(has_min_id)
    representatives = top_k(
        candidates, "digest", [xxhash64(col("row").cast("string"))], 1
    )
    return unique_rows.select("row.*").union(representatives.select("row.*"))
