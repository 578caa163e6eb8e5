"""Graph analyses of the station network: PageRank of trip flows, connected components.

Both iterate joins between a small per-node table and the edge table, the pattern of
Spark graph libraries. Every round's node table is checkpointed into the shared
checkpoint folder, which keeps plans short and lets a lost executor recover from the
last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.trips import distinct_trips
from velolake.session import cut_lineage, fits_broadcast

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ROUNDS = 1000


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every station id that appears as a start or an end."""
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    return ends.where(F.col("station_id").isNotNull()).distinct()


def flow_edges(trips: DataFrame) -> DataFrame:
    """Directed weighted edges start -> end over rows with both ids set and different."""
    both = trips.where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
        & (F.col("start_station_id") != F.col("end_station_id"))
    )
    return both.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes spread their rank evenly.

    Iterates until the total absolute change is below ``tol`` and raises if ``max_rounds`` do not suffice. Returns ``station_id,
    pagerank`` summing to 1.
    """
    nodes = cut_lineage(nodes.select("station_id"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    small = fits_broadcast(nodes)
    has_out = cut_lineage(out_w.select(F.col("src").alias("station_id"), F.lit(True).alias("has_out")))
    ranks = cut_lineage(nodes.join(has_out, "station_id", "left").select(
        "station_id", F.lit(1.0 / n).alias("r"), F.coalesce("has_out", F.lit(False)).alias("has_out")))
    dangling = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("r"))), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        r = ranks.select(F.col("station_id").alias("src"), "r")
        contrib = links.join(F.broadcast(r) if small else r, "src").groupBy(
            F.col("dst").alias("station_id")
        ).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("station_id", "has_out", F.col("r").alias("old")).join(contrib, "station_id", "left").select(
            "station_id", "has_out", "old",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("r"),
        )
        new = cut_lineage(new)
        # One aggregate gives both the convergence test and the next round's dangling mass.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("r") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("r"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank changed by {delta} in round {max_rounds}, still above {tol}")
    return ranks.select("station_id", F.col("r").alias("pagerank"))


def _link_digest(links: DataFrame) -> tuple:
    """Row count and order-free digest of a table of links, to see whether a round changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the undirected ``edges`` (columns ``a, b``, any ordered type).

    Star contraction: in each round every node first hands its larger neighbours, then
    itself and its smaller ones, to the smallest node it knows. Distances shrink
    geometrically, so long chains take a logarithmic number of rounds, and the loop ends
    only when a round leaves the links unchanged: a star around each component's smallest
    node. Returns ``node, component``; links from a node to itself only keep the node.
    Rows with a NULL end are ignored.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = cut_lineage(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _link_digest(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = cut_lineage(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(moved.unionByName(least.withColumnRenamed("m", "b")).distinct())
        before, state = state, _link_digest(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def station_flow_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank over the weighted start-to-end graph of the distinct trips."""
    d = distinct_trips(trips)
    return pagerank(station_nodes(d), flow_edges(d))


def station_components(trips: DataFrame) -> DataFrame:
    """Connected components of the undirected trip network, named by their smallest id."""
    pairs = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).select(
        F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")
    ).distinct()
    alone = station_nodes(trips).select(F.col("station_id").alias("a"), F.col("station_id").alias("b"))
    labels = cut_lineage(connected_components(pairs.unionByName(alone)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size")
