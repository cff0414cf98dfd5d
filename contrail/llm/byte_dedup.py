"""Removal of every byte inside a repeated string of a fixed length, across a whole corpus.

Each window of ``length`` bytes has an anchor: the smallest hash among the shorter strings inside it. Equal
windows have equal anchors, so a text is cut into pieces, runs of windows with the same anchor, and pieces meet
under their anchor. Most anchors occur once, and their pieces need no further look. Pieces that are equal
as a whole are counted as one. The different pieces under an anchor are put into a suffix array, where equal windows stand
side by side. A piece goes there alone if it holds its anchor more than once, since it may then repeat itself.

Very many different pieces may share an anchor, as around the edges of a passage that a large part of all
texts holds. Such pieces are cut again by longer anchors, in the end as long as a window, so that
no task ever holds them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.llm.suffix_array import suffix_arrays

LENGTH = 200
#: Bytes of an anchor at first, and by how much the rest of a window shrinks when pieces are cut again.
ANCHOR, FINER = 32, 14
#: Most windows in a piece; longer runs are cut.
PIECE = 512
#: Bytes of different pieces under one anchor up to which one suffix array takes them.
TOGETHER = 1 << 17
#: Bytes that a task looks at in one go, and the bits of a place in them.
PLACE_BITS = 20
CHUNK = 1 << PLACE_BITS

_PIECES = "doc {doc}, start bigint, windows int, anchor bigint, again boolean, piece bigint"


class _Hashes:
    """64-bit hashes of all strings of one length in a text, from sums over powers of an odd number."""

    def __init__(self, base: int, most: int):
        self.powers = np.full(most, base, dtype=np.uint64).cumprod(dtype=np.uint64)
        self.inverse = np.full(most, pow(base, -1, 1 << 64), dtype=np.uint64).cumprod(dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        first = self.inverse[: len(sums)][start]
        h = (sums[stop] - sums[start]) * first
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return values if have == width else np.minimum(values[: have - width], values[width - have :])


def _slices(texts: list[bytes | None], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in parts of at most CHUNK bytes: rows, starts within the text, and bytes. The windows of a long text
    are dealt over several parts."""
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text or b"") - length + 1, 0), CHUNK - length + 1):
            part = text[start : start + CHUNK]
            if size + len(part) > CHUNK:
                yield rows, starts, parts
                rows, starts, parts, size = [], [], [], 0
            rows.append(row)
            starts.append(start)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, starts, parts


def _cut(texts: list[bytes | None], length: int, width: int, hashes: tuple[_Hashes, _Hashes]) -> Iterator[tuple[np.ndarray, ...]]:
    """The pieces of texts: row, start, number of windows, anchor, whether the piece holds it more than once, and
    a hash of the piece."""
    by_anchor, by_piece = hashes
    for rows, starts, parts in _slices(texts, length):
        data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        begin = np.cumsum(sizes) - sizes
        sums = by_anchor.sums(data)
        own = by_anchor.of(sums, slice(0, len(data) - width + 1), slice(width, len(data) + 1))
        # The upper bits of the hash decide, then the place.
        place = _smallest(own >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(own), dtype=np.uint64), length - width + 1) & np.uint64(CHUNK - 1)
        moves = np.append(True, place[1:] != place[:-1])
        anchor = own[place.view(np.int64)]
        change = np.append(True, anchor[1:] != anchor[:-1])
        change[begin] = True
        outside = begin[1:] - length + 1  # windows from here on reach into the next text
        change[outside] = True
        at = np.flatnonzero(change)
        count = np.diff(np.append(at, len(anchor)))
        moves[at] = False
        again = np.add.reduceat(moves, at, dtype=np.int64) > 0
        text = np.searchsorted(begin, at, side="right") - 1
        inside = at + length <= begin[text] + sizes[text]
        at, count, text, again = at[inside], count[inside], text[inside], again[inside]
        if (count > PIECE).any():
            times = -(-count // PIECE)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at, text, again, count = np.repeat(at, times) + nth * PIECE, np.repeat(text, times), np.repeat(again, times), np.minimum(np.repeat(count, times) - nth * PIECE, PIECE)
        piece = by_piece.of(by_piece.sums(data), at, at + count + length - 1)
        yield np.array(rows)[text], np.array(starts)[text] + at - begin[text], count, anchor[at].view(np.int64), again, piece.view(np.int64)


def _pieces(docs: DataFrame, length: int, width: int) -> DataFrame:
    """Every piece of every text, without its bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(0x9E3779B97F4A7C15, CHUNK + 1), _Hashes(0xC2B2AE3D27D4EB4F, CHUNK + 1)
        for batch in batches:
            for rows, start, windows, anchor, again, piece in _cut(batch.column("bytes").to_pylist(), length, width, hashes):
                columns = [batch.column("doc").take(pa.array(rows)), pa.array(start), pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(again), pa.array(piece)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "windows", "anchor", "again", "piece"])

    return docs.select("doc", "bytes").mapInArrow(cut, _PIECES.format(doc=docs.schema["doc"].dataType.simpleString()))


def _repeated_windows(pieces: list[bytes], groups: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the pieces, one piece after the other, occur again in the same group of pieces. Rows are sorted
    by group."""
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) + 1
    # A zero after each piece keeps windows from running on into the next one.
    data = np.frombuffer(b"\0".join([*pieces, b""]), dtype=np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes)
    data[ends - 1] = 0
    change = np.append(True, groups[1:] != groups[:-1])
    order = suffix_arrays(data, np.add.reduceat(sizes, np.flatnonzero(change)))
    valid = np.ones(len(data), dtype=bool)
    for back in range(1, length + 1):
        valid[np.maximum(ends - back, 0)] = False
    group = np.repeat(np.cumsum(change), sizes)
    a, b = order[:-1], order[1:]
    pairs = np.flatnonzero(valid[a] & valid[b] & (group[a] == group[b]))
    a, b = a[pairs], b[pairs]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    for at in [*range(0, length - 8, 8), length - 8]:
        same = (words[a + at] == words[b + at]).all(axis=1)
        a, b = a[same], b[same]
    repeated = np.zeros(len(data), dtype=bool)
    repeated[a] = repeated[b] = True
    return repeated[valid]


def _runs(flags: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags within each piece: piece, first, number."""
    piece = np.repeat(np.arange(len(windows)), windows)
    at = np.flatnonzero(flags)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (piece[at[1:]] != piece[at[:-1]])
    first = np.flatnonzero(new)
    start = at[first]
    return piece[start], start - (np.cumsum(windows) - windows)[piece[start]], np.diff(np.append(first, len(at)))


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over the pieces under each anchor; rows come sorted by anchor."""
    rest: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors = table["anchor"].to_numpy()
        change = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        count = np.diff(np.append(change, len(anchors)))
        size = np.add.reduceat(table["windows"].to_numpy().astype(np.int64) + length, change)
        # Groups of like size go together: one step handles a part of each.
        by = np.argsort(size, kind="stable")
        for some in np.split(by, np.flatnonzero(np.diff(np.cumsum(size[by]) // CHUNK)) + 1):
            rows = np.concatenate([np.arange(change[g], change[g] + count[g]) for g in some])
            part = table.take(pa.array(rows))
            windows = part["windows"].to_numpy().astype(np.int64)
            repeated = _repeated_windows(part["content"].to_pylist(), np.repeat(np.arange(len(some)), count[some]), length)
            piece, first, number = _runs(repeated, windows)
            once = part["copies"].to_numpy()[piece] == 1  # the others are repeated as a whole
            piece, first, number = piece[once], first[once], number[once]
            start = part["start"].to_numpy()[piece] + first
            for batch in pa.table({"doc": part["doc"].take(pa.array(piece)), "first": start, "stop": start + number - 1 + length}).to_batches():
                yield batch

    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        # The last anchor may go on in the next batch.
        end = int(np.searchsorted(anchors, anchors[-1]))
        if rest and (end or rest[-1].column("anchor")[0].as_py() != anchors[0]):
            yield from found(pa.Table.from_batches([*rest, batch.slice(0, end)]))
            rest = []
        elif end:
            yield from found(pa.Table.from_batches([batch.slice(0, end)]))
        rest.append(batch.slice(end))
    if rest:
        yield from found(pa.Table.from_batches(rest))


def repeated_strings(docs: DataFrame, length: int = LENGTH, width: int = ANCHOR) -> DataFrame:
    """``doc``, ``first`` and ``stop``: stretches of bytes that consist of repeated strings of ``length`` bytes.

    ``docs`` has the columns doc, any struct, and bytes. A row that occurs twice is two texts. Stretches may overlap.
    ``width`` is the length of an anchor.
    """
    if length < width:
        raise ValueError(f"strings must have {width} bytes or more")
    pieces = _pieces(docs, length, width)
    shared = stored(pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("anchor"), "anchors")
    found = stored(pieces.join(shared, "anchor"), "pieces")
    first = F.min(F.struct("doc", "start")).alias("origin")
    kinds = stored(found.groupBy("anchor", "piece", "windows").agg(F.count("*").alias("copies"), F.max("again").alias("again"), first), "different-pieces")
    size = F.sum(F.col("windows") + length)
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least"), F.max("again").alias("again"), ((size > TOGETHER) & F.lit(width < length)).alias("many"))
    mixed = stored(mixed.where("(n > 1 or again) and least = 1").select("anchor", "many"), "mixed-anchors")
    wanted = kinds.join(mixed, "anchor").select("origin.doc", F.struct("origin.start", "windows", "anchor", "copies", "many").alias("piece"))
    wanted = wanted.groupBy("doc").agg(F.collect_list("piece").alias("pieces"))
    content = F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in ("start", "windows", "anchor", "copies", "many")], F.substring("bytes", p["start"].cast("int") + 1, p["windows"] + length - 1).alias("content")))
    texts = stored(docs.join(wanted, "doc").select("doc", F.explode(content).alias("piece")).select("doc", "piece.*"), "piece-texts")
    spans = f"doc {docs.schema['doc'].dataType.simpleString()}, first bigint, stop bigint"
    found_inside = texts.where("not many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda batches: _search(batches, length), spans)
    copied = found.join(kinds.where("copies > 1").select("anchor", "piece", "windows"), ["anchor", "piece", "windows"])
    result = copied.select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + length).alias("stop")).unionByName(found_inside)
    if mixed.where("many").isEmpty():
        return result
    # What has copies goes on as two texts.
    twice = F.explode(F.array_repeat(F.struct("doc", "start"), F.least("copies", F.lit(2)).cast("int"))).alias("doc")
    again = repeated_strings(texts.where("many").select(twice, F.col("content").alias("bytes")), length, length - (length - width) // FINER)
    return result.unionByName(again.select("doc.doc", (F.col("doc.start") + F.col("first")).alias("first"), (F.col("doc.start") + F.col("stop")).alias("stop")))


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without the given stretches, how many bytes went, and in how many runs."""
    out = []
    for text, own in zip(texts, spans, strict=True):
        if text is None or own is None:
            out.append((text, 0, 0))
            continue
        kept, at, runs = [], 0, 0
        for first, stop in sorted((s["first"], s["stop"]) for s in own):
            if first > at or not runs:
                kept.append(text[at:first])
                runs += 1
            at = max(at, stop)
        left = b"".join([*kept, text[at:]])
        out.append((left, len(text) - len(left), runs))
    return pd.DataFrame(out, columns=["kept", "removed", "runs"])


def drop_repeated_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with three more columns: ``kept_bytes``, the UTF-8 bytes of the text outside all strings of ``length``
    bytes that also start anywhere else in the table, ``removed_bytes`` and ``removed_runs``, their number and
    that of the runs they form. Columns of these names are replaced.

    No copy stays, not even the first. Strings may overlap one another and their own copies, but never run from one text into
    the next. A character may lose some of its bytes. Null stays null; texts shorter than ``length`` stay whole. Texts of any
    length are read in full; repeated rows count as copies of each other.
    """
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    spans = repeated_strings(docs.select(doc.alias("doc"), F.col(text_col).cast("binary").alias("bytes")), length)
    spans = spans.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("first", "stop")).alias("__spans"))
    rows = docs.withColumn("__doc", doc).join(spans, "__doc", "left")
    without = F.pandas_udf(_without, "struct<kept binary, removed bigint, runs bigint>")
    changed, text = F.col("__spans").isNotNull(), F.col(text_col).cast("binary")
    rows = rows.withColumn("__new", without(F.when(changed, text), F.col("__spans")))
    new = {"kept_bytes": F.when(changed, F.col("__new.kept")).otherwise(text), "removed_bytes": F.col("__new.removed"), "removed_runs": F.col("__new.runs")}
    return rows.withColumns(new).drop("__doc", "__spans", "__new")
