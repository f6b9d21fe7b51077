"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    struct,
    xxhash64,
)

from ridelog.operators.joins import lookup_join
from ridelog.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges as two long columns.

    Each iteration relabels every node with the minimum hash in its neighbourhood and drops the
    resulting self-loops. The graph shrinks by a constant fraction regardless of its shape, so even
    a long chain takes O(log n) iterations. Hashing a single long is a bijection, so labels cannot
    collide. The first iteration compares raw node IDs, which contracts a star centred on its
    smallest node in one step.
    """
    edges = materialize(_remove_self_loops(edges.toDF("node", "other")))
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = lit(len(mappings))
        ranks = [
            xxhash64(seed, endpoint) if mappings else col(endpoint)
            for endpoint in edges.columns
        ]
        min_rank = least(*ranks).alias("component")
        candidate_labels = edges.select(
            explode(array("node", "other")).alias("node"), min_rank
        )
        mapping = materialize(
            candidate_labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        mappings.append(mapping)
        contracted_edges = edges
        for endpoint in edges.columns:
            joined_df = lookup_join(
                contracted_edges,
                mapping.toDF(endpoint, "name"),
                endpoint,
                "inner",
                skewed_like=edges,
            )
            contracted_edges = joined_df.drop(endpoint).withColumnRenamed(
                "name", endpoint
            )
        edges = materialize(_remove_self_loops(contracted_edges))

    labels = mappings.pop().withColumn("component", _label(len(mappings), "component"))
    while mappings:
        mapping = mappings.pop().toDF("node", "name")
        fallback_label = _label(len(mappings), "name")
        labels = lookup_join(mapping, labels.toDF("name", "component"), "name").select(
            "node", coalesce("component", fallback_label).alias("component")
        )
    return labels


def with_component(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize `df` with a `component` ID shared by rows connected through `src` or `dst`.

    `src` must not be null, and a null `dst` creates no edge. IDs of different components may
    collide, so use them for partitioning and not as unique identifiers.
    """
    node_ids = [xxhash64(lit(side), value) for side, value in enumerate([src, dst])]
    labels = connected_components(df.filter(dst.isNotNull()).select(node_ids))
    labelled_df = lookup_join(
        df.drop("component").withColumn("node", node_ids[0]), labels, "node"
    )
    component_id = nvl2("component", xxhash64("component"), "node")
    return materialize(labelled_df.withColumn("component", component_id).drop("node"))


def _label(iteration: int, id_col: str) -> Column:
    """Build a label from an ID and its final iteration, as IDs are only unique per iteration."""
    return struct(lit(iteration).alias("step"), col(id_col).alias("name"))


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return edges.filter(col("node") != col("other")).select(endpoints).distinct()
