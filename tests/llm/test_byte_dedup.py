"""Suffix arrays against sorting, and repeated strings against counting all of them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import byte_dedup
from contrail.llm.suffix_array import suffix_arrays


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for turn in range(300):
        lengths = rng.integers(0, 30, rng.integers(1, 6))
        symbols = rng.integers(0, rng.integers(1, 5), lengths.sum())
        if turn % 3 == 0 and len(symbols):  # periodic strings
            symbols = np.resize(symbols[: rng.integers(1, 5)], len(symbols))
        want = []
        for begin, size in zip(np.cumsum(lengths) - lengths, lengths, strict=True):
            own = symbols[begin : begin + size].tolist()
            want += [begin + i for i in sorted(range(size), key=lambda i: own[i:])]
        assert suffix_arrays(symbols, lengths).tolist() == want


def expected(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            gone[i : i + length] |= counts[t[i : i + length]] > 1
        yield bytes(b for b, g in zip(t, gone, strict=False) if not g), int(gone.sum()), int((gone[1:] < gone[:-1]).sum())


def check(docs, length):
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).collect()
    want = Counter((r.doc_id, *w) for r, w in zip(rows, expected([bytes(r.text) for r in rows], length), strict=True))
    got = byte_dedup.drop_repeated_strings(docs, length=length)
    assert got.columns == [c for c in docs.columns if c != "removed_runs"] + ["kept_bytes", "removed_bytes", "removed_runs"] or "removed_runs" in docs.columns
    assert Counter((r.doc_id, bytes(r.kept_bytes or b""), r.removed_bytes, r.removed_runs) for r in got.collect()) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    check(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"), 200)


@pytest.mark.parametrize("together", [byte_dedup.TOGETHER, 2000])
def test_odd_texts(spark, monkeypatch, together):
    monkeypatch.setattr(byte_dedup, "TOGETHER", together)  # a small one cuts most pieces again
    rng = np.random.default_rng(1)
    parts = ["é", "aa", "b", " c", "dddd", "x" * 30]
    texts = ["".join(parts[i] for i in rng.integers(0, 6, n)) for n in rng.integers(0, 600, 40)]
    texts += ["a" * 5000, "ab" * 700, None, "", texts[3], texts[0][5:], "only once " + "".join(map(str, range(300)))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(1, texts[1], "kept"), (None, texts[2], None)], "doc_id long, text string, removed_runs string")
    check(docs, 200)
    check(docs, 33)
    check(docs.where("doc_id < 0"), 200)


def test_very_long_text(spark):
    # Longer than what a task looks at in one go, so that a copied string runs over the edge.
    rng = np.random.default_rng(2)
    text = rng.integers(97, 123, 2_500_000, dtype=np.uint8).tobytes().decode()
    copy = text[byte_dedup.CHUNK - 300 : byte_dedup.CHUNK + 300]
    docs = spark.createDataFrame([(0, text), (1, f"before {copy} after")], "doc_id long, text string")
    got = {r.doc_id: r for r in byte_dedup.drop_repeated_strings(docs).collect()}
    assert got[1].kept_bytes == b"before  after" and got[0].removed_bytes == 600 and got[0].removed_runs == 1
