"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import mix64
from moodwire.llm.frames import Batches, map_batches
from moodwire.workspace import truncate_lineage

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``root``) with its ``component``, a member's id.

    Each task contracts the edges in its partition, and every node is relabelled with the first of
    its local roots in a new random order. At most a constant fraction of the nodes remains after
    each iteration, so even long chains converge in a logarithmic number of iterations.
    """
    mappings = []
    edges = truncate_lineage(edges.select("node", "root").distinct())
    while n_edges := edges.count():
        star_edges = map_batches(
            edges.repartition(ceil(n_edges / edges_per_task)),
            partial(_contract_local_edges, seed=len(mappings)),
            "node BIGINT, root BIGINT, priority BIGINT",
        )
        star_edges = truncate_lineage(star_edges)
        mapping = star_edges.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        mappings.append(truncate_lineage(mapping))
        edges = star_edges.filter("node != root").drop("priority")
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "root", mappings[-1]
        )
        edges = truncate_lineage(edges.filter("node != root").distinct())

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = truncate_lineage(_relabel_nodes(mapping, "component", components))
    return components


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find; ``roots`` maps each element to the smallest member of its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_local_edges(batches: Batches, seed: int) -> Iterator[dict]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    hashes = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
    priorities, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = merge_roots(np.arange(len(first_idx)), *np.split(inverse, 2))
    yield {
        "node": nodes[first_idx],
        "root": nodes[first_idx][roots],
        "priority": priorities[roots],
    }


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("target", column)
    )
    return relabelled.select(*df.columns)
