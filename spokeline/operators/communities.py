"""Modularity-based community detection on a weighted graph. Communities are called zones.

Two phases alternate until convergence: merging zones into a neighbouring zone, and moving individual nodes
to their best zone. Neither phase decreases modularity, and both only follow edges, so a zone never spans
two connected components.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.operators.graphs import (
    symmetrize_edges,
    relabel_by_min_node,
    remap_values,
)
from spokeline.operators.joins import lookup_join
from spokeline.session import materialize, materialize_and_measure

# Nodes move with probability 1/odds so that neighbours don't swap zones. It halves after each pass with no gain.
_FIRST_ODDS, _LONGEST_ODDS = 2, 16


class _ZoneEvaluation(NamedTuple):
    """Each node's best move (`better` zone and `gain`), the current modularity, and the total potential gain."""

    options: DataFrame
    modularity: float
    promise: float


def detect_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return each `node` with its `degree` and its `zone`, labelled by the smallest node in that zone.

    Edge direction and self-loops are ignored. The search stops when the modularity gain from moving nodes
    falls below `min_gain`.
    """
    undirected = (
        symmetrize_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    links, metrics = materialize_and_measure(
        undirected, "links", volume=F.sum("weight")
    )
    volume = float(metrics["volume"] or 1)
    degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    membership = degrees.withColumn("zone", F.col("node"))
    while True:
        membership, gain = _move_nodes(
            links, _merge_zones(links, membership, volume), volume, min_gain
        )
        if gain < min_gain:
            return relabel_by_min_node(membership, "zone").drop("size")


def _aggregate_zone_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        remap_values(links, mapping, "source", "target")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _merge_zones(links: DataFrame, membership: DataFrame, volume: float) -> DataFrame:
    """Merge zones until no merge increases modularity."""
    mapping = membership.select(F.col("node").alias("old"), F.col("zone").alias("new"))
    while True:
        links = materialize(_aggregate_zone_edges(links, mapping), "zone-links")
        proposals, metrics = materialize_and_measure(
            _propose_merges(links, volume), "wishes"
        )
        if not metrics["rows"]:
            return materialize(membership, "members")
        mapping = _select_compatible_merges(proposals, volume)
        membership = remap_values(membership, mapping, "zone")


def _propose_merges(links: DataFrame, volume: float) -> DataFrame:
    """Return each zone's best merge target, if the target is the larger zone and merging increases modularity."""
    sizes = links.groupBy("source").agg(F.sum("weight").cast("double").alias("size"))
    targets = sizes.toDF("target", "target_size")
    pairs = lookup_join(
        lookup_join(
            links.filter(F.col("source") != F.col("target")), sizes, ["source"]
        ),
        targets,
        ["target"],
    )
    size_product = F.col("size") * F.col("target_size")
    # The score is symmetric, so the zones in the top-scoring pair select each other and every pass makes progress.
    merge_score = F.struct(
        ((F.col("weight") - size_product / volume) / F.sqrt(size_product)).alias(
            "gain"
        ),
        F.xxhash64(F.least("source", "target"), F.greatest("source", "target")).alias(
            "lot"
        ),
    )
    best = F.max(
        F.struct(merge_score.alias("appeal"), "target", "target_size", "weight")
    )
    proposals = (
        pairs.groupBy("source", "size")
        .agg(best.alias("best"))
        .select("source", "size", "best.*")
    )

    def sort_key(zone_col: str, size_col: str) -> Column:
        return F.struct(
            F.col(size_col).alias("size"),
            F.xxhash64(zone_col).alias("lot"),
            F.col(zone_col).alias("zone"),
        )

    return proposals.filter(
        (F.col("appeal.gain") > 0)
        & (sort_key("source", "size") < sort_key("target", "target_size"))
    )


def _select_compatible_merges(proposals: DataFrame, volume: float) -> DataFrame:
    """Return the merge proposals that can be applied together, as an (old, new) mapping.

    A target must not itself be merging into another zone. Each target accepts its top-scoring proposal, plus
    any other that increases modularity even if all proposals for that target are applied.
    """
    feasible = lookup_join(
        proposals,
        proposals.select(F.col("source").alias("target")),
        ["target"],
        "left_anti",
    )
    per_target = feasible.groupBy("target").agg(
        F.sum("size").alias("incoming"), F.max("appeal").alias("top_appeal")
    )
    worst_case_size = F.col("target_size") + F.col("incoming") - F.col("size")
    accepted = (F.col("appeal") == F.col("top_appeal")) | (
        F.col("weight") > F.col("size") * worst_case_size / volume
    )
    return (
        lookup_join(feasible, per_target, ["target"])
        .filter(accepted)
        .select("source", "target")
        .toDF("old", "new")
    )


def _move_nodes(
    links: DataFrame, membership: DataFrame, volume: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Move individual nodes while modularity improves, and return the new membership and the modularity gain."""
    initial = best = _evaluate_zones(links, membership, volume)
    odds, seeds = _FIRST_ODDS, count()
    while best.promise >= min_gain and odds <= _LONGEST_ODDS:
        should_move = (F.col("gain") > 0) & (
            F.pmod(F.xxhash64(F.lit(next(seeds)), "node"), F.lit(odds)) == 0
        )
        zone = F.when(should_move, F.col("better")).otherwise(F.col("zone"))
        candidate = _evaluate_zones(
            links, best.options.select("node", "degree", zone.alias("zone")), volume
        )
        if candidate.modularity > best.modularity:
            best = candidate
        else:
            odds *= 2
    return (
        best.options.select("node", "degree", "zone"),
        best.modularity - initial.modularity,
    )


def _evaluate_zones(
    links: DataFrame, membership: DataFrame, volume: float
) -> _ZoneEvaluation:
    sizes = membership.groupBy(F.col("zone").alias("option")).agg(
        F.sum("degree").cast("double").alias("size")
    )
    neighbours = lookup_join(
        links,
        membership.select(F.col("node").alias("target"), F.col("zone").alias("option")),
        ["target"],
    )
    node_zone_weights = (
        neighbours.select(F.col("source").alias("node"), "option", "weight")
        .union(membership.select("node", "zone", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current_zone = F.col("option") == F.col("zone")
    degree = F.col("degree") / volume
    score = (F.col("weight") - degree * F.col("size")) / volume
    current_score = F.max(F.when(is_current_zone, score))
    best = F.max(F.when(~is_current_zone, F.struct(score.alias("fit"), "option")))
    moves = (
        lookup_join(
            lookup_join(node_zone_weights, sizes, ["option"]), membership, ["node"]
        )
        .groupBy("node", "degree", "zone")
        .agg(
            current_score.alias("fit"),
            best["option"].alias("better"),
            F.greatest(
                2 * (best["fit"] - current_score - degree * degree), F.lit(0.0)
            ).alias("gain"),
        )
    )
    moves, metrics = materialize_and_measure(
        moves, "options", modularity=F.sum("fit"), promise=F.sum("gain")
    )
    return _ZoneEvaluation(
        moves, metrics["modularity"] or 0.0, metrics["promise"] or 0.0
    )
