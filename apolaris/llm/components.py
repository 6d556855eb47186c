"""Compute connected components over the edges produced by duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apolaris.llm.tables import materialise_and_release_shuffles
from apolaris.operators.evaluation import get_materialised_size
from apolaris.operators.graph import label_components, build_shared_value_edges
from apolaris.operators.joins import salted_join
from apolaris.operators.skew import HotKeys

EDGES_PER_BATCH = 1_000_000


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in edge columns ``a`` and ``b`` with a ``label``, its component's representative node.

    Tasks first reduce bounded chunks of edges to spanning forests, so the iterations of ``label_components`` only
    have to merge trees from different chunks.
    """
    edges = materialise_and_release_shuffles(edges.select("a", "b"))
    coalesced = edges.coalesce(
        max(1, math.ceil(get_materialised_size(edges).rows / EDGES_PER_BATCH))
    )
    trees = materialise_and_release_shuffles(
        coalesced.mapInArrow(_build_spanning_forests, "node long, root long")
    )
    root_labels = label_components(
        build_shared_value_edges(trees, "root", ["node"])
    ).toDF("root", "label")
    labelled = salted_join(
        trees, root_labels, ["root"], "left", hot=HotKeys.of(trees, "root")
    )
    return materialise_and_release_shuffles(
        labelled.select("node", F.coalesce("label", "root").alias("label")).distinct()
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        chunk, num_edges = [first_batch], len(first_batch)
        while (
            num_edges < EDGES_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
            num_edges += len(batch)
        nodes, endpoints = np.unique(
            np.concatenate([batch[column] for column in "ab" for batch in chunk]),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_roots(endpoints[:num_edges], endpoints[num_edges:], len(nodes))
                ],
            }
        )


def find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, using union-find over the ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
