"""Iterative graph algorithms that traverse long chains in far fewer iterations than edges.

Each iteration is an aggregation and a join, materialized to shared scratch storage. This keeps
query plans short and limits recomputation after an executor failure to the current iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_add,
    when,
    xxhash64,
)

from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize, release_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    ``input_edges`` has two columns of the same type. Each iteration relabels every node with the
    lowest-hash node among itself and its neighbours, which shrinks even a long chain by a constant
    factor (randomised contraction; Bögeholz, Brand and Todor, 2020). Adjacency lists are never
    collected.
    """
    input_edges = input_edges.toDF("node", "other")
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    edges = _materialize_edges(
        input_edges.select(inline(array(struct("node", "other"), reverse_edge)))
    )
    label_maps = []
    while not edges.isEmpty():
        node_key, neighbour_key = (
            _hashed_sort_key(name, seed=len(label_maps)) for name in ("node", "other")
        )
        representative = F.min(least(node_key, neighbour_key))["name"]
        label_map = materialize(
            edges.groupBy("node").agg(representative.alias("component")), "renaming"
        )
        label_maps.append(label_map)
        contracted = _materialize_edges(
            _renamed(_renamed(edges, "node", label_map), "other", label_map)
        )
        release_materialized(edges)
        edges = contracted

    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for prev_label_map in reversed(label_maps):
        components = _renamed(prev_label_map, "component", components)
    return components


def shortest_paths(edges: DataFrame, destination: str) -> DataFrame:
    """Find the shortest path to ``destination`` from each ``node`` that can reach it.

    ``edges`` has source, target and factor columns, with distinct (source, target) pairs. The
    result has the path length ``hops``, the next hop ``via``, and ``gain``, the product of the
    factors along the path. Ties are broken by the smallest ``via``.

    Each iteration relaxes every edge using the best known route from its endpoint. An edge whose
    endpoint has a single outgoing edge is also extended over that edge (pointer jumping), so chains
    halve in each iteration. Only the branching nodes on a route cost one iteration each.
    """
    source, target, factor = map(col, edges.columns)
    # A segment (`leg`) starts with an edge and reaches `end` after `length` edges with no branching.
    segments = edges.filter((source != destination) & (source != target)).select(
        source.alias("node"),
        target.alias("via"),
        _path_segment(target, lit(1).cast("long"), factor).alias("leg"),
        when(
            target == destination, _route_struct(lit(1).cast("long"), target, factor)
        ).alias("route"),
        (target == destination).alias("changed"),
    )
    segment = col("leg")
    next_segment = col("way_on")
    best_route = col("best")
    while not segments.filter("changed").isEmpty():
        node_states = segments.groupBy(col("node").alias("end")).agg(
            when(count("*") == 1, F.min("leg")).alias("way_on"),
            F.min("route").alias("best"),
        )
        # In a cycle with no exit the length keeps doubling. Overflow is safe, as it is never used.
        extended_segment = _path_segment(
            next_segment["end"],
            try_add(segment["length"], next_segment["length"]),
            segment["factor"] * next_segment["factor"],
        )
        candidate_route = _route_struct(
            segment["length"] + best_route["hops"],
            col("via"),
            segment["factor"] * best_route["gain"],
        )
        route = when(best_route.isNotNull(), candidate_route).otherwise(col("route"))
        updated_segments = join_lookup(
            segments.withColumn("end", segment["end"]), node_states, ["end"], "left"
        ).select(
            "node",
            "via",
            when(next_segment.isNotNull(), extended_segment)
            .otherwise(segment)
            .alias("leg"),
            route.alias("route"),
            (~route.eqNullSafe(col("route"))).alias("changed"),
        )
        updated_segments = materialize(updated_segments, "legs")
        release_materialized(segments)
        segments = updated_segments
    routes = (
        segments.filter(isnotnull("route"))
        .groupBy("node")
        .agg(F.min("route").alias("best"))
    )
    return routes.select("node", "best.*")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("other")).distinct(), "edges")


def _hashed_sort_key(name: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), name).alias("place"), col(name).alias("name"))


def _renamed(rows: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = join_lookup(rows, label_map.toDF(column, "_renamed"), [column], "left")
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")


def _path_segment(end: Column, length: Column, factor: Column) -> Column:
    return struct(end.alias("end"), length.alias("length"), factor.alias("factor"))


def _route_struct(hops: Column, via: Column, gain: Column) -> Column:
    return struct(hops.alias("hops"), via.alias("via"), gain.alias("gain"))
