"""Placing rows on storage shards with a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A row walks down from the root: at every level each
child draws ``-ln(u) / weight``, with ``u`` a hash of the row's key and the child's name, and the
smallest draw wins. A child is thus chosen in proportion to its weight, and when a weight changes
only the draws of that child do: rows move into or out of the subtrees whose weights change, and
nowhere else. A shard that is added gets a region of its own, so it only takes rows, and only into
itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import running_total


@dataclass(frozen=True)
class Shard:
    """One shard: its number, its place in the tree and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def uniform_shards(count: int, per_rack: int = 4, racks: int = 3) -> list[Shard]:
    """``count`` equal shards, four to a rack and three racks to a region."""
    return [Shard(i, f"region{i // (per_rack * racks)}", f"rack{i // per_rack}") for i in range(count)]


def with_new_shard(shards: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The same tree with one more shard, in a new region of its own."""
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The name of the child with the smallest weighted draw."""
    nodes = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight")) for name, w in sorted(children.items())])

    def draw(node: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / node["weight"]).alias("draw"), node["name"].alias("name"))

    return F.array_min(F.transform(nodes, draw))["name"]


def _descend(key: Column, parent: Column, children: dict[str, dict[str, float]]) -> Column:
    """Draws among the children of the node that ``parent`` names."""
    steps = None
    for name, below in sorted(children.items()):
        step = _draw(key, below)
        steps = F.when(parent == name, step) if steps is None else steps.when(parent == name, step)
    return steps


def place(df: DataFrame, key: str, shards: list[Shard], region: str = "region", rack: str = "rack", shard: str = "shard") -> DataFrame:
    """Adds the region, the rack and the number of the shard that each row's ``key`` draws.

    Needs no shuffle. Equal keys share a shard, null keys too. Shards of weight 0 get no rows; columns of
    the same names are replaced.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[str, float]] = {}
    for s in (s for s in shards if s.weight > 0):
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
        racks.setdefault(s.region, {})[s.rack] = racks.get(s.region, {}).get(s.rack, 0.0) + s.weight
        leaves.setdefault(s.rack, {})[str(s.number)] = s.weight
    if not regions:
        raise ValueError("no shard has a weight above 0")
    k = F.col(key)
    return (
        df.withColumn(region, _draw(k, regions))
        .withColumn(rack, _descend(k, F.col(region), racks))
        .withColumn(shard, _descend(k, F.col(rack), leaves).cast("int"))
    )


def assign_shards(df: DataFrame, key: str, shards: list[Shard]) -> DataFrame:
    """All rows of ``df`` with ``region``, ``rack``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in hash order of the whole row's key;
    ``grown_shard`` is where the row would be with one more shard. An empty table stays empty.
    """
    placed = place(df, key, shards)
    grown = place(placed, key, with_new_shard(shards), "__region", "__rack", "grown_shard").drop("__region", "__rack")
    mixed = grown.withColumn("__order", F.xxhash64(*[F.col(c) for c in df.columns]))
    return running_total(mixed, F.lit(1).cast("long"), "slot", ["shard"], "__order", [key]).drop("__order")


def write_shards(df: DataFrame, path: str) -> None:
    """Writes placed rows as one folder per shard, each shard's rows by slot within a file."""
    df.repartition("shard", F.shiftright("slot", 20)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
