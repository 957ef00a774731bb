"""Connected components over undirected edge tables ``(a, b)``, and PageRank over overlapping groups."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from dealsift.scaling.sizing import fits_broadcast, shuffle_partitions
from dealsift.scaling.skew import KeySalter, skew_join
from dealsift.scaling.union_find import find_component_roots
from dealsift.schemas import columns
from dealsift.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000
STEPS_PER_WRITE = 5

_PRIORITY_COLUMNS = ("high.ticket", "low.ticket")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``(node, partner)``, keeping its other columns."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("partner"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)), *edges.drop("a", "b").columns)


def with_group_representative(
    members: DataFrame, key: str, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``id_col`` among rows with the same ``key``, or null for a null key.

    Linking a group's members through its representative needs only one node, whereas linking them pairwise
    would need a number of edges quadratic in the group size.
    """
    groups = (
        members.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min(id_col).alias(output_col), count("*").alias("_size"))
    )
    joined = skew_join(
        members,
        groups.filter(col("_size") > 1).drop("_size"),
        [key],
        "left",
        row_key=[id_col],
    )
    return joined.withColumn(
        output_col, when(isnotnull(key), coalesce(output_col, id_col))
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another. Each component is labeled by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node gets a random priority and merges into the neighbor with the lowest value. Here each task also
    contracts everything connected by its local edges. When a node appears in several tasks, its local components
    are linked, and those links form the next, geometrically smaller graph, until the rest fits in one chunk. Even
    a long chain takes a logarithmic number of iterations, and a high-degree node's edges can span many tasks.
    """
    remaining = edges.filter(col("a") != col("b"))
    mappings = []
    while (
        prioritized := materialize(_with_random_priorities(remaining, len(mappings)))
    ).count() > edges_per_chunk:
        contracted = _contract_chunks(
            prioritized.repartitionByRange(*_PRIORITY_COLUMNS), edges_per_chunk
        )
        # A node has at most one root per chunk.
        node_roots = materialize(
            contracted.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        mappings.append(
            node_roots.select("node", array_min("roots").alias("component"))
        )
        root_edges = node_roots.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        remaining = root_edges.filter(col("a") != col("b"))

    last_chunk = _contract_chunks(prioritized.coalesce(1), edges_per_chunk)
    components = materialize(last_chunk.toDF("node", "component"))
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        resolved = skew_join(
            mapping, final_labels, ["component"], "left", row_key=["node"]
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def label_clusters(
    members: DataFrame, node_col: str, edges: DataFrame, id_col: str
) -> DataFrame:
    """Add ``cluster_id`` (the minimum ``id_col`` in the node's connected component) and ``cluster_size``.

    Several members may share a node. ``members`` is read more than once.
    """
    components = connected_components(edges).toDF(node_col, "_component")
    labeled = skew_join(members, components, [node_col], "left", row_key=[id_col])
    labeled = materialize(
        labeled.withColumn("_component", coalesce("_component", node_col))
    )
    clusters = labeled.groupBy("_component").agg(
        F.min(id_col).alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(labeled, clusters, ["_component"], row_key=[id_col]).drop(
        "_component"
    )


def page_rank(groups: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, rank)`` after a fixed number of ``iterations``, starting from uniform ranks. Ranks sum to 1.

    Each group ``(members, weight)`` is a weighted clique of at least two members. Its edges are never materialized:
    a member receives the group's total contribution minus its own, so an iteration is linear in the memberships.
    """
    groups_with_id = materialize(
        groups.withColumn("group", monotonically_increasing_id())
    )
    out_weight = (col("weight") * (size("members") - 1)).alias("spread")
    memberships = groups_with_id.select(
        "group", "weight", out_weight, explode("members").alias("node")
    )
    strength = F.sum("spread").alias("strength")
    nodes = materialize(memberships.groupBy("node").agg(strength))
    uniform_rank = 1 / max(nodes.count(), 1)
    ranks = nodes.withColumn("rank", lit(uniform_rank))

    contribution = (col("rank") / col("strength")).alias("offer")
    received = col("weight") * (
        F.sum("offer").over(Window.partitionBy("group")) - col("offer")
    )
    new_rank = ((1 - damping) * uniform_rank + damping * F.sum("received")).alias(
        "rank"
    )
    with _prepare_membership_join(memberships, nodes) as join_memberships:
        for iteration in range(1, iterations + 1):
            incoming = join_memberships(ranks.select("node", contribution)).withColumn(
                "received", received
            )
            ranks = incoming.groupBy("node").agg(strength, new_rank)
            if iteration % STEPS_PER_WRITE == 0 or iteration == iterations:
                ranks = materialize(ranks)
    return ranks.drop("strength")


@contextmanager
def _prepare_membership_join(
    memberships: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``memberships`` to a DataFrame the size of ``nodes``.

    If that DataFrame is too large to broadcast, the memberships are cached sorted by node, with hot keys salted.
    A lost cache is recomputed from files.
    """
    if fits_broadcast(nodes):
        yield lambda node_values: memberships.join(broadcast(node_values), "node")
        return
    salter = KeySalter(memberships, ["node"])
    num_partitions = shuffle_partitions(nodes.sparkSession)
    salted = salter.scatter(memberships, ["group"]).repartition(
        num_partitions, *salter.join_keys
    )
    salted = salted.sortWithinPartitions(*salter.join_keys).persist()
    try:
        yield lambda node_values: salter.join(salted, node_values.hint("merge"))
    finally:
        salted.unpersist()


def _with_random_priorities(edges: DataFrame, seed: int) -> DataFrame:
    """Deduplicate edges and order their endpoints as ``high`` and ``low`` by a seeded random priority (``ticket``)."""
    ends = [
        struct(xxhash64(lit(seed), end).alias("ticket"), col(end).alias("node"))
        for end in "ab"
    ]
    return (
        edges.select("a", "b")
        .distinct()
        .select(greatest(*ends).alias("high"), least(*ends).alias("low"))
    )


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return ``(node, root)`` per edge chunk. The root has the lowest priority value reachable within the chunk."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        endpoints = pa.Table.from_struct_array(
            pa.chunked_array(table["high"].chunks + table["low"].chunks)
        )
        nodes = endpoints.sort_by("ticket")["node"].unique()
        roots = find_component_roots(
            *np.split(pc.index_in(endpoints["node"], nodes).to_numpy(), 2), len(nodes)
        )
        return pa.table({"node": nodes, "root": nodes.take(roots)}).to_batches(
            max_chunksize=50_000
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield from contract_chunk(chunk)
                chunk = []
        yield from contract_chunk(chunk) if chunk else ()

    # Sorting groups a node's edges to neighbors with lower priority values, and makes task retries deterministic.
    sorted_edges = edges.sortWithinPartitions(*_PRIORITY_COLUMNS)
    node_type = edges.schema["low"].dataType["node"].dataType
    return sorted_edges.mapInArrow(
        contract_partition, columns(node=node_type, root=node_type)
    )
