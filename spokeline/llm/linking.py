"""Near-duplicate clustering from candidate buckets, without comparing all pairs in a bucket.

The first pass verifies each bucket member against a single pivot, which takes linear work and merges most of a group
of near-duplicates. The second pass verifies the candidate pairs that are still in different clusters. Skipped pairs
are already connected, so the clusters are exactly the connected components that verifying all candidates would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import stored, storing
from spokeline.operators.graphs import connected_components
from spokeline.operators.joins import lookup_join

_MEMBERS_PER_BLOCK = 1024


def assign_clusters(
    nodes: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a `class` column with each node's cluster id, which is the id of one node in its connected component.

    `nodes` must have a unique long `node`, a `size`, and `entries`: an array of (bucket, reach). Two nodes are
    candidates if they share a bucket and neither's size exceeds the other's `reach` in that bucket. `verify` filters
    the candidate (source, target) pairs down to true matches.
    """
    nodes = nodes.withColumn("class", F.col("node"))
    for generate_pairs in (_generate_pivot_pairs, _generate_cross_cluster_pairs):
        nodes = _merge_clusters(nodes, verify(generate_pairs(_members(nodes))))
    return nodes


def generate_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Return all candidate (source, target) pairs, as defined in `assign_clusters`, for callers that need the edges."""
    return _generate_cross_cluster_pairs(
        _members(nodes.withColumn("class", F.col("node")))
    )


def join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair to its nodes, adding the source's columns as struct `a` and the target's as struct `b`."""
    for join_key, alias in (("source", "a"), ("target", "b")):
        node_struct = F.struct(*nodes.drop("node").columns).alias(alias)
        pairs = pairs.join(
            nodes.select(F.col("node").alias(join_key), node_struct), join_key
        )
    return pairs


def _members(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "size", "class", F.inline("entries"))


def _build_member_struct() -> Column:
    return F.struct("node", "size", "class", "reach")


def _get_distinct_pairs(member_pairs: DataFrame) -> DataFrame:
    """Return the distinct cross-cluster pairs of `a` and `b` that pass the size filter, with both cluster ids."""
    a, b = F.col("a"), F.col("b")
    candidates = member_pairs.filter(
        (a["class"] != b["class"])
        & (a["size"] <= b["reach"])
        & (b["size"] <= a["reach"])
    )
    return candidates.select(
        F.least(a["node"], b["node"]).alias("source"),
        F.greatest(a["node"], b["node"]).alias("target"),
        F.least(a["class"], b["class"]).alias("one_class"),
        F.greatest(a["class"], b["class"]).alias("other_class"),
    ).distinct()


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's pivot, which has the highest reach-to-size ratio and so is likeliest to match."""
    pivot = F.max(
        F.struct(
            F.try_divide("reach", "size").alias("slack"),
            _build_member_struct().alias("member"),
        )
    )["member"]
    pivots = (
        members.groupBy("bucket")
        .agg(pivot.alias("a"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return _get_distinct_pairs(
        lookup_join(
            members.select("bucket", _build_member_struct().alias("b")),
            pivots,
            ["bucket"],
        )
    )


def _generate_cross_cluster_pairs(members: DataFrame) -> DataFrame:
    """Pair members outside a bucket's largest cluster with the rest of the bucket, salting large buckets into blocks."""
    cluster_stats = members.groupBy("bucket", "class").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("members", "class"))["class"].alias("largest_class"),
        F.ceil(F.sum("members") / _MEMBERS_PER_BLOCK).alias("blocks"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    candidates = lookup_join(members, bucket_stats.filter("classes > 1"), ["bucket"])
    candidates = candidates.filter("reach >= smallest AND size <= furthest")
    is_outside_largest = (F.col("class") != F.col("largest_class")).alias("outside")
    candidates = stored(
        candidates.select(
            "bucket",
            "blocks",
            is_outside_largest,
            _build_member_struct().alias("member"),
        ),
        "members",
    )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    salt = F.pmod(F.xxhash64("member.node"), "blocks").alias("block")
    replicated = candidates.filter("outside").select(
        "bucket", all_salts, F.col("member").alias("a")
    )
    salted = candidates.select("bucket", salt, "outside", F.col("member").alias("b"))
    return _get_distinct_pairs(
        replicated.join(salted, ["bucket", "block"]).filter(
            "NOT outside OR a.node < b.node"
        )
    )


def _merge_clusters(nodes: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    edges = stored(
        verified_pairs.selectExpr(
            "one_class AS source", "other_class AS target"
        ).distinct(),
        "links",
    )
    with storing(nodes.sparkSession):
        cluster_mapping = connected_components(edges).select(
            F.col("node").alias("class"), "component"
        )
    with_components = lookup_join(
        nodes, stored(cluster_mapping, "classes"), ["class"], "left"
    )
    return with_components.withColumn("class", F.coalesce("component", "class")).drop(
        "component"
    )
