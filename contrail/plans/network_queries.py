"""Route-network, approximate-aggregate and learned-estimate queries over ``flight_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import graph as gr
from contrail.operators import learn as ln
from contrail.operators import sketches as sk
from contrail.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def multi_leg_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, airports reachable from ORD by same-day connecting chains: earliest arrival, fewest legs."""
    return gr.reachability(_flights(spark, data_dir), "ORD")


def min_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights between every ordered pair of airports over the completed-flight network."""
    return gr.shortest_hops(gr.route_edges(_flights(spark, data_dir)))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the flight-count-weighted route network."""
    return gr.pagerank(_flights(spark, data_dir))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the undirected route network (all flights), named by their smallest code."""
    return gr.components(gr.route_edges(_flights(spark, data_dir), completed_only=False))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.delay_quantiles(_flights(spark, data_dir))


def approx_distinct_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.distinct_tails(_flights(spark, data_dir))


def arrival_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.delay_regressor(_flights(spark, data_dir))


def arrival_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.late_classifier(_flights(spark, data_dir))


def airline_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.delay_clusters(_flights(spark, data_dir))


MIN_CONNECTIONS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS src, Dest AS dst FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0 AND Origin <> Dest
),
walk(origin, dest, hops) USING KEY (origin, dest) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.origin, e.dst, w.hops + 1 FROM walk w JOIN e ON w.dest = e.src
  LEFT JOIN recurring.walk known ON known.origin = w.origin AND known.dest = e.dst
  WHERE w.origin <> e.dst AND known.origin IS NULL
)
SELECT origin, dest, CAST(hops AS INTEGER) AS hops FROM walk
"""

ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT Origin AS a, Dest AS b FROM flight_records
  UNION SELECT DISTINCT Dest, Origin FROM flight_records
),
n AS (SELECT DISTINCT a AS node FROM e),
reach(node, other) AS (
  SELECT node, node FROM n
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a
)
SELECT node AS airport, min(other) AS component FROM reach GROUP BY node
"""
