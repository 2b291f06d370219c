"""Graph algorithms implemented as joins and aggregations over an edge table (source, target, weight).

Each algorithm runs to convergence with no iteration limit. State is materialized to storage after each
pass, so losing an executor only requires recomputing the current pass.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, as_column, all_not_null
from spokeline.operators.joins import lookup_join
from spokeline.session import materialize, materialize_and_measure

_STEPS_PER_PASS = 8


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null edge endpoints as `node`."""
    return (
        edges.select(F.explode(F.array("source", "target")).alias("node"))
        .filter(all_not_null("node"))
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops."""

    def make_edge(source: str, target: str) -> Column:
        return F.struct(F.col(source).alias("source"), F.col(target).alias("target"))

    directions = F.inline(
        F.array(make_edge("source", "target"), make_edge("target", "source"))
    )
    return edges.filter(F.col("source") != F.col("target")).select(
        directions, *edges.drop("source", "target").columns
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop, flagged `own`, to every node.

    The self-loop carries a node's state into the next step. Each step therefore reads the state only once,
    so many steps can be chained in one query plan.
    """
    loops = get_nodes(edges).select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0),
        F.lit(True),
    )
    return materialize(
        edges.select("source", "target", "weight", F.lit(False).alias("own")).union(
            loops
        ),
        "links",
    )


def _self_loop_value(value: ColumnOrName) -> Column:
    return F.max(F.when(F.col("own"), as_column(value)))


def _propagate(
    links: DataFrame, state: DataFrame, aggregates: list[Column], only: str = "true"
) -> DataFrame:
    """Compute each node's next state by aggregating the incoming messages that match the predicate `only`."""
    messages = links.join(state, "source").filter(only)
    return (
        messages.groupBy("target")
        .agg(*aggregates)
        .withColumnRenamed("target", "source")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank as (node, score), with uniform teleportation from dangling nodes.

    Dangling nodes only rescale the scores, so the iteration ignores their mass and the result is normalised
    once. After each pass of power iteration, the iterates are combined to minimise the residual (reduced
    rank extrapolation), which takes well under half as many steps as plain power iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    links = _with_self_loops(
        lookup_join(edges, out_weights, ["source"]).withColumn(
            "weight", F.col("weight") / F.col("leaving")
        )
    )
    scores = links.filter("own").select("source", F.lit(1.0).alias("x0"))

    iterates = [F.col(f"x{step}") for step in range(_STEPS_PER_PASS + 1)]
    carried = [
        _self_loop_value(iterate).alias(f"x{step}")
        for step, iterate in enumerate(iterates)
    ]
    step_aggregates = [
        [
            *carried[:step],
            ((1 - damping) + damping * F.sum(F.col("weight") * previous)).alias(
                f"x{step}"
            ),
        ]
        for step, previous in enumerate(iterates[:-1], 1)
    ]
    metric_exprs = _residual_metrics(iterates)

    error, extrapolating = math.inf, True
    while True:
        for aggregates in step_aggregates:
            scores = _propagate(links, scores, aggregates)
        scores, metrics = materialize_and_measure(
            scores, "scores", mass=F.sum(iterates[-1]), **metric_exprs
        )
        if (metrics["worst"] or 0.0) <= tolerance:
            return scores.select(
                F.col("source").alias("node"),
                (iterates[-1] / metrics["mass"]).alias("score"),
            )
        # Power iteration guarantees this convergence rate, so fall back to it if extrapolation ever does worse.
        extrapolating = (
            extrapolating and metrics["error"] <= error * damping**_STEPS_PER_PASS
        )
        error = metrics["error"]
        extrapolated = sum(
            weight * iterate
            for weight, iterate in zip(_solve_mixing_weights(metrics), iterates[1:])
        )
        restart = (
            F.greatest(extrapolated, F.lit(1 - damping))
            if extrapolating
            else iterates[-1]
        )
        scores = scores.select("source", restart.alias("x0"))


def _residual_metrics(iterates: list[Column]) -> dict[str, Column]:
    """Build aggregates for the last step's L1 `error` and `worst` relative change, and all residual inner products."""
    residuals = [after - before for before, after in pairwise(iterates)]
    products = {
        f"product_{row}_{column}": F.sum(residuals[row] * residuals[column])
        for row, column in combinations_with_replacement(range(len(residuals)), 2)
    }
    return {
        "error": F.sum(F.abs(residuals[-1])),
        "worst": F.max(F.abs(residuals[-1]) / iterates[-1]),
        **products,
    }


def _solve_mixing_weights(metrics: dict[str, float]) -> list[float]:
    """Solve for the weights, summing to 1, that minimise the combined residual's norm given the inner products."""
    steps = range(_STEPS_PER_PASS)
    gram_matrix = np.array(
        [[metrics[f"product_{min(a, b)}_{max(a, b)}"] for b in steps] for a in steps]
    )
    weights = np.linalg.solve(
        gram_matrix / gram_matrix.trace() + 1e-14 * np.eye(len(steps)),
        np.ones(len(steps)),
    )
    return (weights / weights.sum()).tolist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its weakly connected `component`, labelled by the component's smallest node.

    An edge with a null endpoint only declares a node. Uses randomised contraction: each pass relabels every
    node with the lowest-hashing node in its neighbourhood and merges nodes with the same label. Each component
    shrinks by a constant fraction per pass, regardless of its diameter.
    """
    labels = get_nodes(edges).withColumn("label", F.col("node"))
    links = symmetrize_edges(edges.select("source", "target")).distinct()
    for seed in count():
        links, metrics = materialize_and_measure(links, "links")
        if not metrics["rows"]:
            break
        endpoints = (
            F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("node"))
            for end in ("source", "target")
        )
        min_endpoint = F.least(*endpoints)
        mapping = links.groupBy(F.col("source").alias("old")).agg(
            F.min(min_endpoint)["node"].alias("new")
        )
        labels = remap_values(labels, mapping, "label")
        links = (
            remap_values(links, mapping, "source", "target")
            .filter(F.col("source") != F.col("target"))
            .distinct()
        )
    return relabel_by_min_node(
        materialize(labels, "labels"), "label"
    ).withColumnRenamed("label", "component")


def remap_values(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in `columns` using an (old, new) mapping table. Unmapped values are unchanged."""
    for column in columns:
        joined = lookup_join(
            df, mapping.withColumnRenamed("old", column), [column], "left"
        )
        df = joined.withColumn(column, F.coalesce("new", column)).drop("new")
    return df


def relabel_by_min_node(membership: DataFrame, group_col: str) -> DataFrame:
    """Relabel each group with its smallest `node` and add the group's `size`."""
    groups = membership.groupBy(group_col).agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return (
        lookup_join(membership, groups, [group_col])
        .withColumn(group_col, F.col("smallest"))
        .drop("smallest")
    )


def shortest_paths(edges: DataFrame, origin: str | None) -> DataFrame:
    """Return the minimum `distance` and, independently, the minimum `hops` from `origin` to each `node`.

    Both are null for unreachable nodes. Weights must be non-negative. In each step, only the nodes updated
    in the previous step send messages to their neighbours.
    """
    links = _with_self_loops(edges)
    is_origin = F.col("source") == origin
    paths = links.filter("own").select(
        "source",
        F.when(is_origin, 0.0).alias("distance"),
        F.when(is_origin, 0).alias("hops"),
        is_origin.alias("news"),
    )
    distance = F.min(F.col("distance") + F.col("weight"))
    hops = F.min(F.col("hops") + F.when(F.col("own"), 0).otherwise(1))
    has_changed = ~(
        distance.eqNullSafe(_self_loop_value("distance"))
        & hops.eqNullSafe(_self_loop_value("hops"))
    )
    aggregates = [
        distance.alias("distance"),
        hops.alias("hops"),
        has_changed.alias("news"),
    ]
    while True:
        for _ in range(_STEPS_PER_PASS):
            paths = _propagate(links, paths, aggregates, only="own OR news")
        paths, metrics = materialize_and_measure(
            paths, "paths", improving=F.count_if("news")
        )
        if not metrics["improving"]:
            return paths.select(F.col("source").alias("node"), "distance", "hops")
