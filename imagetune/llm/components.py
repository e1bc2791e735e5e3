"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from imagetune.sources import storage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID in its connected component.

    Takes ``node, other`` edges and returns ``node, component`` rows. Nodes without a neighbour are omitted.

    Each iteration contracts every node into the lowest-ranked node in its neighbourhood. The first iteration ranks
    nodes by value, which resolves all stars; later ones rank them by a reseeded hash, which shrinks any graph by a
    constant fraction (Bögeholz, Brand and Todor, 2020). High-degree nodes are only ever aggregated or joined.
    """
    node, other = col("node"), col("other")

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = greatest(node, other).alias("node"), least(node, other).alias(
            "other"
        )
        return storage.truncate_lineage(
            df.filter(node != other).select(*endpoints).distinct()
        )

    remaining_df = normalize_edges(edges_df)
    mappings = []
    while not mappings or not remaining_df.isEmpty():
        sort_keys = [
            struct(xxhash64(lit(len(mappings)), endpoint) * len(mappings[:1]), endpoint)
            for endpoint in (node, other)
        ]
        min_key = least(
            *(
                key.cast(f"struct<key: long, end: {dict(edges_df.dtypes)['node']}>")
                for key in sort_keys
            )
        )
        endpoints_df = remaining_df.select(
            explode(array(node, other)).alias("old"), min_key.alias("first")
        )
        mappings.append(
            storage.truncate_lineage(
                endpoints_df.groupBy("old").agg(F.min("first")["end"].alias("new"))
            )
        )
        for endpoint in ("node", "other"):
            remaining_df = (
                remaining_df.join(mappings[-1].toDF(endpoint, "new"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("new", endpoint)
            )
        remaining_df = normalize_edges(remaining_df)

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(labels_df.toDF("new", "last"), "new", "left")
        labels_df = joined_df.select("old", coalesce("last", "new").alias("new"))
    labels_df = storage.truncate_lineage(labels_df)
    components_df = storage.truncate_lineage(
        labels_df.groupBy("new").agg(F.min("old").alias("component"))
    )
    return labels_df.join(components_df, "new").select(
        col("old").alias("node"), "component"
    )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for a graph small enough to fit in one task."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
