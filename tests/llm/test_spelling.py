"""Spelling variants against a version that looks up every edit of every word in a dictionary."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.llm import spelling

LETTERS = [chr(c) for c in spelling.LETTERS]


def expected(found, min_length=6, min_count=5, ratio=5):
    known = {w: n for w, n in Counter(found).items() if len(w) >= min_length and n >= min_count}
    near, form = {}, {}
    for w in known:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + rest for i in range(len(w) + 1) for c in LETTERS for rest in {w[i:], w[i + 1 :]}}
        near[w] = [e for e in edits if e in known and e != w]
        best = min(near[w], key=lambda e: (-known[e], e), default=None)
        form[w] = best if best and known[best] >= ratio * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 1500])
def test_variants_in_documents(spark, data_root, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)  # a small one takes several passes
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text")
    found = spelling.spelling_variants(docs.select(F.explode(spelling.words(F.col("text"))).alias("word"), F.lit("x").alias("root")), ratio=3)
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = expected([w.translate(small) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "")], ratio=3)
    assert {tuple(r) for r in found.collect()} == want and any(form for _, form, *_ in want)


def test_chains_ties_and_odd_words(spark):
    # Made-up words: a chain of forms, two equally frequent neighbours, doubled letters, and very long ones.
    long = "ab" * 3000
    counts = {"letter": 400, "lettre": 40, "letteer": 50, "lettteer": 6, "boook": 5, "book": 30, "bock": 30, "naïve": 9, "naive": 90, long: 30, long + "a": 5, "": 70, "x1": 50, "Book": 50}
    words = [w for w, n in counts.items() for _ in range(n)] + [None] * 9
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), min_length=4).collect()
    want = expected([w for w in words if w and all(c in LETTERS for c in w)], min_length=4)
    assert {tuple(r) for r in found} == want
    roots = {r.word: r.root for r in found}
    assert roots["lettteer"] == "letter" and roots["boook"] == "book" and roots[long + "a"] == long
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
