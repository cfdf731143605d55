"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to shared storage, so losing an executor recomputes at most part of
one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage import Scratch, materialize, work_folder


def resolve_chain_origins(links: DataFrame) -> DataFrame:
    """Assign each node the ``origin`` of its chain's root and its 1-based ``depth``.

    ``links`` has one row per ``node`` with its ``parent`` (null for a root) and its own ``origin``.
    Other columns are preserved. Uses pointer jumping, which doubles the hop distance per iteration.
    """
    scratch = Scratch(links.sparkSession, "chains")
    is_resolved = F.col("parent").isNull()
    state = scratch.store(links.withColumn("depth", F.lit(1).cast("long")))
    unresolved_count = state.filter(~is_resolved).count()
    while unresolved_count:
        ancestors = state.select(
            F.col("node").alias("parent"),
            F.struct("parent", "origin", "depth").alias("_ancestor"),
        )
        jump_columns = {
            "parent": F.col("_ancestor.parent"),
            "origin": F.col("_ancestor.origin"),
            "depth": F.col("depth") + F.col("_ancestor.depth"),
        }
        updated = (
            state.join(ancestors, "parent").withColumns(jump_columns).drop("_ancestor")
        )
        next_state = scratch.store(state.filter(is_resolved).unionByName(updated))
        remaining_count = next_state.filter(~is_resolved).count()
        if remaining_count == unresolved_count:
            raise ValueError("The links contain a cycle")
        scratch.discard(state)
        state = next_state
        unresolved_count = remaining_count
    return state.drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with its ``component`` and component ``size``.

    A component is identified by its smallest node. Each iteration maps every node to the node with
    the lowest hash among itself and its neighbours, and merges nodes with the same representative.
    Reseeding the hash per iteration contracts the graph by a constant fraction regardless of
    topology (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Neighbours are only aggregated, never collected into adjacency lists.
    """
    spark = edges.sparkSession
    with Scratch(spark, "contraction") as scratch:
        graph, mappings = scratch.store(_symmetrize_edges(edges)), []
        while not mappings or not graph.isEmpty():
            seed = F.lit(len(mappings))
            endpoints = [
                F.struct(F.xxhash64(name, seed), F.col(name).alias("to"))
                for name in "ab"
            ]
            representative = F.min(F.least(*endpoints))["to"].alias("to")
            mapping = scratch.store(
                graph.groupBy(F.col("a").alias("node")).agg(representative)
            )
            contracted = _relabel_nodes(
                _relabel_nodes(graph.filter(F.col("a") < F.col("b")), "a", mapping),
                "b",
                mapping,
            )
            graph = scratch.store(_symmetrize_edges(contracted))
            mappings.append(mapping)

        labels = mappings.pop()
        for previous_mapping in reversed(mappings):
            labels = _relabel_nodes(previous_mapping, "to", labels)
        labels = materialize(labels, work_folder(spark, "components"))

    components = labels.groupBy("to").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["to"], "inner").drop("to")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("a", "b")
    reverse = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, if it has one."""
    targets = mapping.select(F.col("node").alias(column), F.col("to").alias("_target"))
    joined = lookup_join(df, targets, [column])
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
