"""Route-network analytics as iterative DataFrame jobs.

Each iteration is a join plus an aggregate; its result is written with ``checkpoint()`` to the
shared checkpoint folder, which cuts the lineage (plans stay small, and a lost executor costs
one iteration, not a replay from the flights). Loops stop when an iteration changes nothing.
Edge and node tables are bounded by the number of airports, not by the number of flights.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import is_completed
from contrail.session import checkpointed


def _placed(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` stored by ``keys``, so that later joins on them leave it where it is. Adaptive execution
    would forget the placing, so it is off while this one table is written."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(df.repartition(*keys))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def route_edges(flights: DataFrame, completed_only: bool = True) -> DataFrame:
    """Distinct directed (src, dst) pairs, codes as stored."""
    f = flights.where(is_completed()) if completed_only else flights
    return f.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct()


def shortest_hops(edges: DataFrame) -> DataFrame:
    """(origin, dest, hops): fewest edges on a directed path, for every reachable ordered pair of
    distinct nodes. Breadth-first: each round extends only the pairs first reached last round."""
    e = checkpointed(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    first = checkpointed(e.select(F.col("src").alias("origin"), F.col("dst").alias("dest"), F.lit(1).alias("hops")))
    # The pairs found so far are the union of every round's new pairs; each round stores only
    # its own.
    rounds = [first]
    frontier = first
    hops = 1
    while True:
        hops += 1
        seen = _union(rounds).select("origin", "dest")
        step = (
            frontier.select("origin", F.col("dest").alias("src")).join(e, "src")
            .select("origin", F.col("dst").alias("dest"))
            .where(F.col("origin") != F.col("dest"))
            .distinct()
        )
        new = checkpointed(step.join(seen, ["origin", "dest"], "left_anti").withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            break
        rounds.append(new)
        frontier = new
    return _union(rounds).select("origin", "dest", F.col("hops").cast("int").alias("hops"))


def _union(parts: list[DataFrame]) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def components(edges: DataFrame) -> DataFrame:
    """(airport, component): the smallest code (binary order) of each node's undirected component,
    by minimum-label propagation."""
    edges = checkpointed(edges)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = und.select(F.col("src").alias("node")).distinct()
    links = checkpointed(und.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))).distinct())
    label = checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        nxt = links.select("src", F.col("dst").alias("node")).join(label, "node").groupBy(F.col("src").alias("node")).agg(
            F.min("label").alias("label")
        )
        nxt = checkpointed(nxt)
        changed = nxt.join(label.withColumnRenamed("label", "old"), "node").where(F.col("label") < F.col("old"))
        if changed.isEmpty():
            break
        label = nxt
    return nxt.select(F.col("node").alias("airport"), F.col("label").alias("component"))


def pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             check_every: int = 5) -> DataFrame:
    """(airport, rank): PageRank over completed flights, edges weighted by flight count.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v)/out(u) + dangling mass / N).

    One round is one join and one aggregate: nodes without out-edges send their rank along a
    row with a NULL destination, so the dangling mass comes out of the same aggregate, and a
    zero-weight self row gives every node an output row. The mass is spread by a window over the
    per-node table, whose size is the number of airports. Rounds are checkpointed every
    ``check_every`` rounds, when the L1 change is also tested against ``tol``.
    """
    f = flights.where(is_completed())
    weights = checkpointed(f.groupBy(F.col("Origin").alias("node"), F.col("Dest").alias("dst")).agg(F.count(F.lit(1)).alias("w")))
    out_w = weights.groupBy("node").agg(F.sum("w").alias("out"))
    nodes = checkpointed(weights.select("node").union(weights.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport"), F.lit(0.0).alias("rank"))
    edges = weights.join(out_w, "node").select("node", "dst", (F.col("w") / F.col("out")).alias("p"))
    sinks = nodes.join(out_w, "node", "left_anti").select("node", F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p"))
    selves = nodes.select("node", F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    trans = checkpointed(edges.unionByName(sinks).unionByName(selves))
    everyone = Window.partitionBy()
    rank = checkpointed(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    start = rank
    for i in count(1):
        contrib = rank.join(trans, "node").groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        dangling = F.coalesce(F.sum(F.when(F.col("dst").isNull(), F.col("c"))).over(everyone), F.lit(0.0))
        rank = contrib.select(
            F.col("dst").alias("node"), ((1 - damping) / n + damping * (F.col("c") + dangling / n)).alias("rank")
        ).where(F.col("node").isNotNull())
        if i % check_every == 0:
            rank = checkpointed(rank)
            delta = rank.join(start.withColumnRenamed("rank", "r0"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("r0")))
            ).first()[0]
            if delta is None or delta < tol:
                break
            start = rank
    return rank.select(F.col("node").alias("airport"), "rank")


def reachability(flights: DataFrame, origin: str = "ORD") -> DataFrame:
    """(FlightDate, airport, earliest_arrival, min_legs) for every airport reachable from
    ``origin`` on the same day by a chain of completed flights: the first departs ``origin``,
    each next one departs the previous flight's destination strictly after it arrived (bare
    hhmm integers; a NULL time never satisfies the test, so nothing follows a flight without an
    ArrTime and no flight without a DepTime follows another).

    earliest_arrival is the smallest final ArrTime over the chains ending there (NULL when they
    all end on a flight without one); min_legs the fewest flights over those chains.

    Round k keeps, per (day, airport), the earliest arrival over chains of at most k legs; only
    airports whose earliest arrival improved in round k-1 are extended, and the earliest arrival
    is the only state a chain needs, since a later arrival can never catch a flight an earlier
    one misses. An airport's min_legs is the round it was first reached.
    """
    # Of flights that leave together for one airport only the first to arrive matters.
    f = _placed(
        flights.where(is_completed())
        .groupBy("FlightDate", "Origin", "Dest", "DepTime")
        .agg(F.min("ArrTime").alias("ArrTime")),
        "FlightDate", "Origin",
    )
    state = checkpointed(
        f.where((F.col("Origin") == origin) & (F.col("Dest") != origin))
        .groupBy("FlightDate", F.col("Dest").alias("airport"))
        .agg(F.min("ArrTime").alias("arr"))
        .withColumns({"legs": F.lit(1), "fresh": F.col("arr").isNotNull()})
    )
    # One row per day and airport; ``fresh`` marks those reached earlier than in the round before.
    for legs in count(2):
        if state.where("fresh").isEmpty():
            break
        ready = state.where("fresh").select("FlightDate", F.col("airport").alias("Origin"), F.col("arr").alias("ready"))
        found = (
            ready.join(f, ["FlightDate", "Origin"])
            .where((F.col("DepTime") > F.col("ready")) & (F.col("Dest") != origin))
            .groupBy("FlightDate", F.col("Dest").alias("airport"))
            .agg(F.min("ArrTime").alias("new"))
        )
        earlier = F.col("new").isNotNull() & (F.col("arr").isNull() | (F.col("new") < F.col("arr")))
        state = checkpointed(state.drop("fresh").join(found, ["FlightDate", "airport"], "full_outer").select(
            "FlightDate", "airport", F.least("arr", "new").alias("arr"), F.coalesce("legs", F.lit(legs)).alias("legs"), earlier.alias("fresh")
        ))
    return state.select(
        "FlightDate", "airport", F.col("arr").cast("int").alias("earliest_arrival"), F.col("legs").cast("int").alias("min_legs")
    )
