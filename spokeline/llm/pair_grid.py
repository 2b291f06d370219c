"""Evaluate a predicate on many node pairs without shuffling a node's payload once per pair.

Nodes are hashed into buckets that form the rows and columns of a grid, and each pair is assigned to the cell given by
its endpoints' buckets. A cell receives its pairs as ids only, plus one copy of each endpoint's payload. A payload is
therefore replicated at most once per bucket of a grid, and the pairs of a dense cluster are spread across all cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokeline.llm.tasks import ship_library

PairPredicate = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

_BYTES_PER_CELL = 16 << 20
_BYTES_PER_ENDPOINT = 32
_CELLS_PER_CORE = 4
_GRID_SIZES = sorted({round(1.5**power) for power in range(24)})


def filter_pairs(
    pairs: DataFrame,
    kind: Column,
    nodes: DataFrame,
    weight: Column,
    predicate: PairPredicate,
) -> DataFrame:
    """Return the `pairs` (source, target) that satisfy `predicate`, preserving all columns.

    Each `kind` of pair, a small zero-based integer, gets its own grid. `nodes` must have a unique `node` for every
    endpoint, with a payload of about `weight` bytes. `predicate` receives a subset of `nodes` and the row indices of
    the sources and targets within it. Both DataFrames are read more than once.
    """

    def filter_cell(cell_pairs: pa.Table, cell_nodes: pa.Table) -> pa.Table:
        node_ids = cell_nodes["node"].to_numpy()
        order = np.argsort(node_ids)
        endpoint_indices = (
            order[np.searchsorted(node_ids[order], cell_pairs[endpoint].to_numpy())]
            for endpoint in ("source", "target")
        )
        return cell_pairs.drop_columns("_cell").filter(
            predicate(cell_nodes, *endpoint_indices)
        )

    ship_library(pairs.sparkSession)
    node = F.explode(F.array("source", "target")).alias("node")
    node_sizes = nodes.select("node", weight.cast("double").alias("bytes"))
    grid_sizes = _choose_grid_sizes(pairs.select(kind.alias("kind"), node), node_sizes)
    grid_size = F.get(F.lit(grid_sizes), kind.cast("int"))
    buckets = [
        F.pmod(F.xxhash64(endpoint), grid_size) for endpoint in ("source", "target")
    ]
    cell_id = (F.least(*buckets) * grid_size + F.greatest(*buckets)) * len(
        grid_sizes
    ) + kind
    replicated_nodes = (
        pairs.select(cell_id.alias("_cell"), node)
        .distinct()
        .join(nodes.hint("merge"), "node")
    )
    cells = (
        pairs.withColumn("_cell", cell_id)
        .groupBy("_cell")
        .cogroup(replicated_nodes.groupBy("_cell"))
    )
    return cells.applyInArrow(filter_cell, pairs.schema)


def _choose_grid_sizes(endpoints: DataFrame, node_sizes: DataFrame) -> list[int]:
    """Return the smallest grid size per kind that gives enough parallelism for its share of the work.

    Each cell must also fit in memory, even when a high-degree node skews the load.
    """
    cell_counts = {size: size * (size + 1) // 2 for size in _GRID_SIZES}
    loads_sql = ", ".join(
        f"sum(least(pairs, {size}) * bytes + pairs * {_BYTES_PER_ENDPOINT}) / {num_cells} + max(pairs * bytes) / {size}"
        for size, num_cells in cell_counts.items()
    )
    endpoints = (
        endpoints.groupBy("kind", "node")
        .agg(F.count("*").alias("pairs"))
        .join(node_sizes.hint("merge"), "node")
    )
    kind_stats = (
        endpoints.groupBy("kind")
        .agg(
            F.expr("sum(pairs * bytes) AS work"), F.expr(f"array({loads_sql}) AS loads")
        )
        .collect()
    )
    target_cell_work = sum(row.work for row in kind_stats) / (
        _CELLS_PER_CORE * endpoints.sparkSession.sparkContext.defaultParallelism
    )

    def find_min_grid_size(row: Row) -> int:
        feasible_sizes = (
            size
            for size, load in zip(cell_counts, row.loads)
            if load <= _BYTES_PER_CELL
        )
        return next(
            (
                size
                for size in feasible_sizes
                if row.work <= target_cell_work * cell_counts[size]
            ),
            _GRID_SIZES[-1],
        )

    size_by_kind = {row.kind: find_min_grid_size(row) for row in kind_stats}
    return [
        size_by_kind.get(kind, 1) for kind in range(max(size_by_kind, default=0) + 1)
    ]
