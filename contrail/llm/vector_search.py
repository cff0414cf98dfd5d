"""Exact search for the largest inner products with M-trees.

An M-tree holds vectors in pages. Every page has a centre and a covering radius, and remembers how far each of
its entries is from that centre. With the triangle inequality these stored distances rule out most
entries, and whole pages, before any distance to them is computed. Inner products aren't distances, but with one more
coordinate that gives all vectors the same length, the largest product is the smallest distance.

The vectors are dealt into shards of bounded size, each with a tree of its own. Queries go in blocks through every
tree, best page first, and the best answers of all trees are merged.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import stored

#: Vectors in a tree, queries in a block, entries in a page.
SHARD, BLOCK, PAGE = 65_536, 256, 256


@dataclass
class Page:
    """``entries`` are consecutive rows in a leaf, else pages, with their ``centres`` and ``radii``; ``to_centre`` has
    the distances of the entries to this page's own centre."""

    centre: np.ndarray
    radius: float
    entries: np.ndarray | slice | list[Page]
    to_centre: np.ndarray
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


def build_page(points: np.ndarray, rows: np.ndarray) -> Page:
    """The page for ``rows`` of ``points``: a leaf, or pages around centres that lie far apart."""
    centre = points[rows].mean(axis=0)
    away = _distances(points[rows], centre)
    if len(rows) <= PAGE:
        return Page(centre, float(away.max(initial=0.0)), rows, away)
    fanout = min(16, -(-len(rows) // PAGE))
    nearest, owner, pivot = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=int), int(away.argmax())
    for k in range(fanout):
        d = _distances(points[rows], points[rows[pivot]])
        owner[d < nearest] = k
        nearest = np.minimum(nearest, d)
        pivot = int(nearest.argmax())
    if np.bincount(owner).max() == len(rows):  # all the same vector
        owner = np.arange(len(rows)) % fanout
    pages = [build_page(points, rows[owner == k]) for k in range(fanout) if (owner == k).any()]
    centres = np.stack([p.centre for p in pages])
    return Page(centre, float(away.max()), pages, _distances(centres, centre), centres, np.array([p.radius for p in pages]))


class MTree:
    """One shard's vectors: whole numbers ``vectors`` with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.square = float(squares.max(initial=0.0))
        self.root = build_page(np.column_stack([vectors, np.sqrt(self.square - squares)]), np.arange(len(ids)))
        rows: list[np.ndarray] = []
        self._settle(self.root, rows, 0)
        order = np.concatenate(rows)
        # Products of whole numbers are exact as floats, and much faster, as long as they stay below 2**53.
        self.ids, self.vectors = ids[order], vectors[order].astype(float if self.square < 2.0**52 else np.int64)

    def _settle(self, page: Page, rows: list[np.ndarray], start: int) -> int:
        """Lays the rows of each leaf side by side; returns how many rows there are so far."""
        if isinstance(page.entries, list):
            for entry in page.entries:
                start = self._settle(entry, rows, start)
            return start
        rows.append(page.entries)
        page.entries = slice(start, start + len(page.entries))
        return page.entries.stop

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for the query's own row: highest score, then smallest id."""
        point = np.append(query.astype(float), 0.0)
        base = self.square + float(point @ point)
        whole = max(self.square, base - self.square) >= 2.0**52  # by Cauchy-Schwarz a bound on all products
        weights = query if whole else query.astype(float)
        slack = 1e-6 * (1.0 + base) ** 0.5
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        reach = np.inf  # distance beyond which nothing can be among the best

        away = float(np.linalg.norm(point - self.root.centre))
        queue = [(max(0.0, away - self.root.radius), 0, away, self.root)]
        pushed = 0
        while queue and queue[0][0] <= reach:
            _, _, away, page = heapq.heappop(queue)
            bound = np.abs(away - page.to_centre)
            if isinstance(page.entries, list):
                near = np.flatnonzero(bound - page.radii <= reach)
                for n, own in zip(near.tolist(), _distances(page.centres[near], point).tolist(), strict=True):
                    if own - page.radii[n] <= reach:
                        pushed += 1
                        heapq.heappush(queue, (max(0.0, own - float(page.radii[n])), pushed, own, page.entries[n]))
                continue
            near = np.flatnonzero(bound <= reach)
            rows = page.entries if len(near) == len(bound) else near + page.entries.start
            ids, scores = self.ids[rows], (self.vectors[rows].astype(np.int64) if whole else self.vectors[rows]) @ weights
            good = ids != query_id
            if len(best) == k:
                good &= scores >= best[0][0]
            for score, own_id in zip(scores[good].tolist(), ids[good].tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, (score, -own_id))
                elif (score, -own_id) > best[0]:
                    heapq.heapreplace(best, (score, -own_id))
            if len(best) == k:
                reach = max(0.0, base - 2.0 * best[0][0]) ** 0.5 + slack
        return [(int(score), -negative) for score, negative in best]


def _blocks(rows: DataFrame, block: str, size: int, content: str) -> DataFrame:
    """Packs vectors into binary blocks of about ``size`` rows; each holds vectors of one length."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("length", F.size("vector")).withColumn(block, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = group["vec_id"].to_numpy(), np.stack(group["vector"].to_list()).astype(np.int64).reshape(len(group), -1)
        data = MTree(ids, vectors) if content == "tree" else (ids, vectors)
        return pd.DataFrame({"length": [key[0]], block: [key[1]], content: [pickle.dumps(data)]})

    return dealt.groupBy("length", block).applyInPandas(pack, f"length int, {block} int, {content} binary")


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each row of ``queries`` the ``k`` rows of ``vectors`` with the
    largest inner product, ties to the smaller id, its own id left out.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Rows with a null id, a null vector or
    a null component take no part; a repeated id counts once, with the smallest of its vectors. Vectors only meet
    others of their length. Queries get fewer rows if there are fewer others, none if there are no others.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return df.where(F.col("vec_id").isNotNull() & whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    trees = stored(_blocks(clean(vectors), "shard", SHARD, "tree"), "vector-trees")
    asked = stored(_blocks(clean(queries), "block", BLOCK, "asked"), "vector-queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree_bytes, asked_bytes in zip(batch["tree"], batch["asked"], strict=True):
                tree, (ids, points) = pickle.loads(tree_bytes), pickle.loads(asked_bytes)
                found = [(i, own, score) for i, p in zip(ids.tolist(), points, strict=True) for score, own in tree.search(i, p, k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    # Every block of queries visits every tree: as many rows as blocks times trees, one to a task.
    shards = trees.groupBy("length").agg(F.collect_list("shard").alias("shards"))
    visits = asked.join(shards, "length").withColumn("shard", F.explode("shards")).drop("shards")
    met = visits.join(trees, ["length", "shard"]).repartition("length", "shard", "block")
    found = met.select("tree", "asked").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: float = 256.0) -> Column:
    """``floor(scale * x)`` of each component of an array column; null if any is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
