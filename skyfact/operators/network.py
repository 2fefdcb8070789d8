"""Analyses of the route network flown in cleaned flights.

The network has one node per airport id and one edge per directed route,
so it is bounded by the airport domain, not by the number of flights:
flights are reduced to weighted route edges by one aggregation first.
Iterative algorithms then run as a loop of DataFrame joins and
aggregations over those small tables; lineage is cut with reliable
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfact.operators.cleaning import CLEANED_ROWS_SQL
from skyfact.session import checkpoint_dir


def route_edges(clean: DataFrame) -> DataFrame:
    """Directed route edges (src, dst, w = flights) between airport ids."""
    return clean.groupBy(
        F.col("OriginAirportID").cast("long").alias("src"), F.col("DestAirportID").cast("long").alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def airport_reachability(clean: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network: each airport with
    the smallest airport id reachable from it (itself included).

    Minimum-label propagation: every step each airport takes the smallest
    label among itself and its neighbours, until no label changes (at most
    the network diameter in steps).
    """
    e = route_edges(clean).select("src", "dst")
    und = _cut(e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _cut(_nodes(und).select("id", F.col("id").alias("comp")))
    while True:
        offers = und.join(labels, und["src"] == labels["id"]).select(F.col("dst").alias("id"), "comp")
        new = _cut(labels.union(offers).groupBy("id").agg(F.min("comp").alias("comp")))
        changed = new.join(labels.withColumnRenamed("comp", "old"), "id").where(F.col("comp") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.select(F.col("id").cast("int").alias("aeropuerto"), F.col("comp").cast("int").alias("componente"))


def busiest_origin(clean: DataFrame) -> DataFrame:
    """One-row frame with the origin id with the most flights (ties to the
    smallest id)."""
    return (
        clean.groupBy(F.col("OriginAirportID").cast("long").alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("id").asc())
        .limit(1)
        .select("id")
    )


def min_hops_from_hub(clean: DataFrame) -> DataFrame:
    """Fewest directed flights from the busiest origin airport to every
    airport reachable from it (breadth-first search, one join per level)."""
    edges = _cut(route_edges(clean).select("src", "dst"))
    frontier = _cut(busiest_origin(clean).withColumn("saltos", F.lit(0)))
    seen = frontier
    for step in count(1):
        nxt = (
            frontier.join(edges, frontier["id"] == edges["src"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(seen.select("id"), "id", "left_anti")
            .withColumn("saltos", F.lit(step))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        seen = _cut(seen.union(nxt))
        frontier = nxt
    return seen.select(F.col("id").cast("int").alias("aeropuerto"), F.col("saltos").cast("int").alias("saltos"))


def airport_hub_scores(
    clean: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    check_every: int = 5,
) -> DataFrame:
    """Stationary importance (PageRank) of airports in the route network,
    routes weighted by flights; airports with no departures spread their
    score evenly over all airports. Scores sum to 1. Without flights there are
    no scores.

    Power iteration. Airports without departures send their score to a
    virtual collector node, and the collected mass is spread back with a
    window over the per-node table (one row per airport, a bounded set), so
    one step is one join, one aggregation and one window. Scores are
    checkpointed every step, which keeps each step's plan small; every
    ``check_every`` steps iteration stops once a step changed them by less
    than ``tol`` in total.
    """
    collector = F.lit(-1).cast("long")
    w = route_edges(clean)
    nodes = _cut(_nodes(w))
    n = nodes.count()
    if not n:
        return nodes.select(F.col("id").cast("int").alias("aeropuerto"), F.lit(0.0).alias("puntaje"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    sinks = nodes.join(out.select(F.col("src").alias("id")), "id", "left_anti")
    trans = _cut(
        w.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .union(sinks.select(F.col("id").alias("src"), collector.alias("dst"), F.lit(1.0).alias("p")))
    )
    targets = _cut(nodes.union(nodes.sparkSession.range(1).select(collector.alias("id"))))
    base = (1.0 - damping) / n
    everything = Window.partitionBy()
    rank = _cut(nodes.select("id", F.lit(1.0 / n).alias("s")))
    for step in count(1):
        inflow = (
            trans.join(rank, trans["src"] == rank["id"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("s") * F.col("p")).alias("inflow"))
        )
        spread = F.sum(F.when(F.col("id") == collector, F.col("inflow"))).over(everything)
        new = (
            targets.join(inflow, "id", "left")
            .select("id", F.coalesce(F.col("inflow"), F.lit(0.0)).alias("inflow"))
            .withColumn("_spread", F.coalesce(spread, F.lit(0.0)))
            .where(F.col("id") != collector)
            .select(
                "id",
                (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.col("_spread") / F.lit(n))).alias("s"),
            )
        )
        new = _cut(new)
        if step % check_every:
            rank = new
            continue
        delta = (
            new.join(rank.withColumnRenamed("s", "old"), "id").select(F.sum(F.abs(F.col("s") - F.col("old")))).first()[0]
        )
        rank = new
        if delta is not None and delta < tol:
            break
    return rank.select(F.col("id").cast("int").alias("aeropuerto"), F.col("s").alias("puntaje"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EDGES = f"""clean AS ({CLEANED_ROWS_SQL}),
e AS (SELECT DISTINCT OriginAirportID AS src, DestAirportID AS dst FROM clean),
n AS (SELECT src AS id FROM e UNION SELECT dst FROM e)"""

# Smallest airport id reachable from each airport, links taken both ways.
CONNECTED_PARTS_SQL = f"""WITH RECURSIVE {_EDGES},
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(a, c) AS (SELECT id, id FROM n UNION SELECT u.dst, r.c FROM r JOIN u ON u.src = r.a)
SELECT CAST(a AS INTEGER) AS aeropuerto, CAST(min(c) AS INTEGER) AS componente FROM r GROUP BY a"""

# Fewest directed flights from the busiest origin airport (ties to the
# smallest id); path lengths are capped at the node count, which no
# shortest path exceeds.
HOPS_FROM_HUB_SQL = f"""WITH RECURSIVE {_EDGES},
h AS (SELECT OriginAirportID AS id FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
r(a, d) AS (SELECT id, 0 FROM h
            UNION SELECT e.dst, r.d + 1 FROM r JOIN e ON e.src = r.a WHERE r.d < (SELECT count(*) FROM n))
SELECT CAST(a AS INTEGER) AS aeropuerto, CAST(min(d) AS INTEGER) AS saltos FROM r GROUP BY a"""
