"""Near duplicates by SimHash, with pigeonring filtering of candidates.

Two fingerprints of 64 bits that differ in at most ``d`` bits are cut into a ring of 8 segments. Somewhere on
the ring a chain begins whose first l segments together differ in at most l * d / 8 bits, for every l
from 1 to 8. For d = 3 the first two segments of the chain are equal and the next three hold at
most one difference, so at least four of those five are equal. That gives the keys under which candidates
meet; the remaining conditions on the chain drop most of them before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.llm.components import connected_components

SEGMENTS = 8
#: Fingerprints under one key that a task compares at once; larger groups are dealt out in blocks.
TOGETHER = 4096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a whole text; 0 for null and for texts without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - width].tolist(), ends[width:].tolist(), strict=True)], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def _budgets(distance: int) -> list[int]:
    """Bits that may differ in the first 1, 2, ... segments of a chain."""
    return [n * distance // SEGMENTS for n in range(1, SEGMENTS + 1)]


def chain_keys(value: Column, distance: int) -> Column:
    """All keys of a fingerprint: for each start on the ring, the segments that may differ in one bit
    at most, with each of those that may differ left out in turn. The lowest byte tells which key it is."""
    budgets = _budgets(distance)
    equal, near = budgets.count(0), budgets.count(0) + budgets.count(1)
    if not equal:
        raise ValueError(f"the distance must be below {SEGMENTS}")
    left_out = range(equal, near) if near > equal else [SEGMENTS - 1]
    keys = []
    for start in range(SEGMENTS):
        turned = value if not start else F.shiftleft(value, 8 * start).bitwiseOR(F.shiftrightunsigned(value, 64 - 8 * start))
        for out in left_out:
            kept = sum(0xFF << (56 - 8 * s) for s in range(min(max(near, equal), SEGMENTS - 1)) if s != out)
            keys.append(turned.bitwiseAND(F.lit(kept - (1 << 64) if kept >> 63 else kept)).bitwiseOR(F.lit(start * 16 + out)))
    return F.array(*keys)


def _spanning_links(group: np.ndarray, value: np.ndarray, start: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between rows of the same group within the distance, as few as connect all that are
    connected. Rows are sorted by group."""
    turn = (start * 8).astype(np.uint64)
    turned = np.where(turn == 0, value, value << turn | value >> (np.uint64(64) - turn) % np.uint64(64))
    root = np.arange(len(group))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    links, at, step = [], np.arange(len(group)), 0
    while len(at):
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        near = at[root[at] != root[at + step]]
        for n, budget in enumerate(_budgets(distance), 1):
            if len(near):
                near = near[np.bitwise_count((turned[near] ^ turned[near + step]) >> np.uint64(64 - 8 * n)) <= budget]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (root[root] != root).any():
                root = root[root]
    return links


def near_links(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all different fingerprints ``value`` within ``distance`` bits.

    Groups under one key give a spanning forest, never all pairs. A group above 4096 fingerprints is dealt
    into blocks, and every two blocks meet in a task of their own.
    """
    keyed = values.select("value", F.explode(chain_keys(F.col("value"), distance)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    blocks = F.when(F.col("count") > TOGETHER, F.ceil(F.col("count") * 2 / TOGETHER)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    dealt = keyed.join(shared, "key").withColumn("blocks", blocks).withColumn("cell", F.explode(cells))
    grouped = dealt.select("key", "cell", "value").repartition("key", "cell").sortWithinPartitions("key", "cell")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            rows = batch if rest is None else pd.concat([rest, batch]) if batch is not None else rest
            if rows is None or not len(rows):
                continue
            keys, cells, value = (rows[c].to_numpy() for c in ("key", "cell", "value"))
            change = np.flatnonzero((keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])) + 1
            # The last group may go on in the next batch.
            end = len(rows) if batch is None else int(change[-1]) if len(change) else 0
            rest = rows.iloc[end:]
            group = np.searchsorted(change, np.arange(end), side="right")
            links = _spanning_links(group, value[:end].view(np.uint64), (keys[:end] & 0xFF) >> 4, distance)
            yield pd.DataFrame({"a": value[[i for i, _ in links]], "b": value[[j for _, j in links]]})

    return grouped.mapInPandas(link, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id that links of at most ``distance`` differing bits lead to, its own included.

    Texts without words share fingerprint 0, null ones too. Null ids count only if a group has no other.
    Repeated rows get equal results. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("value")), "fingerprints")
    values = prints.groupBy("value").agg(F.min("doc_id").alias("first"))
    parts = connected_components(near_links(values, distance))
    joined = values.join(parts.withColumnRenamed("node", "value"), "value", "left").withColumn("component", F.coalesce("component", "value"))
    first = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(first, "component").select("value", "component_id")
    return prints.join(groups, "value").select("doc_id", F.col("value").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (with columns doc_id and text) with one document of each group: the one with the smallest id."""
    found = near_duplicates(docs, **options)
    stay = found.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.struct("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", F.struct("doc_id")).join(stay, "__key", "left_semi").drop("__key")
