"""Grouping of spelling variants: words that differ by one letter, gathered under the frequent one.

Every word's neighbourhood, all strings at one edit's distance, is generated and probed against Bloom filters of the
vocabulary, one for each word length, in which a word sets all its bits inside one 64-bit block. Only strings that
a filter knows are shuffled, to an exact join with the vocabulary. Being near is mutual, so each word
only tries to lose a letter or to change one into a later letter; the other side of the pair follows.

The filters lie end to end in one row of blocks. What is sent to the tasks at once is a part of bounded size;
a larger vocabulary takes several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored

#: Letters of words: a to z and the accented Latin ones.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Blocks of a filter for each word, the least for a length, and the most that are sent to the tasks at once (32 MB).
BLOCKS_PER_WORD, LEAST_BLOCKS, MOST_BLOCKS = 0.5, 1024, 1 << 22
#: Bits that a word sets in its block.
BITS = 5
#: Letters whose changes are tried in one go.
TOGETHER = 1 << 14

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words(text: Column) -> Column:
    """The words of a text: its runs of Latin letters, with A to Z in lower case."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(small, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Words:
    """Words laid end to end, with the sums that give the hash of a word or of any edit of it in one step."""

    def __init__(self, own: list[str]):
        self.own = own
        self.sizes = np.fromiter(map(len, own), dtype=np.int64, count=len(own))
        self.letters = np.frombuffer("".join(own).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.at = np.arange(len(self.letters)) - np.repeat(self.begin, self.sizes)
        longest = int(self.sizes.max(initial=0)) + 1
        self.powers = np.append(np.uint64(1), np.full(longest, _BASE, dtype=np.uint64).cumprod(dtype=np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(self.letters * self.powers[self.at], dtype=np.uint64))
        self.whole = self.sums[self.begin + self.sizes] - self.sums[self.begin]

    def losses(self) -> tuple[np.ndarray, np.ndarray]:
        """Places whose letter may go, one for each different result, and the hashes of what is left."""
        first = np.zeros(len(self.letters), dtype=bool)
        first[self.begin[self.sizes > 0]] = True
        place = np.flatnonzero(first | (self.letters != np.roll(self.letters, 1)))
        word = np.searchsorted(self.begin + self.sizes, place, side="right")
        before = self.sums[place] - self.sums[self.begin[word]]
        after = self.sums[self.begin[word] + self.sizes[word]] - self.sums[place + 1]
        return place, before + after * np.uint64(_INVERSE)

    def changes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places, later letters put there, and the hashes of the results."""
        for start in range(0, len(self.letters), TOGETHER):
            place = np.arange(start, min(start + TOGETHER, len(self.letters)))
            row, new = np.nonzero(LETTERS[None, :] > self.letters[place].astype(np.int64)[:, None])
            place, new = place[row], LETTERS[new].astype(np.uint64)
            word = np.searchsorted(self.begin + self.sizes, place, side="right")
            yield place, new, self.whole[word] + (new - self.letters[place]) * self.powers[self.at[place]]


class _Filters:
    """Where the filter of each length lies in the row of blocks, and the blocks from ``first`` on."""

    def __init__(self, counts: dict[int, int]):
        lengths = np.array(sorted(counts), dtype=np.int64)
        blocks = np.maximum(np.ceil(np.array([counts[k] for k in lengths.tolist()]) * BLOCKS_PER_WORD), LEAST_BLOCKS).astype(np.int64)
        self.lengths, self.blocks, self.offsets = lengths, blocks, np.cumsum(blocks) - blocks
        self.first, self.part = 0, np.empty(0, dtype=np.uint64)

    def place(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, -1 if no word has that length, and its bits there."""
        h = _mixed(hashes)
        known = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        block = (h >> np.uint64(32)).astype(np.float64) / 2.0**32 * self.blocks[known]
        bits = np.zeros(len(h), dtype=np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
        return np.where(self.lengths[known] == lengths, self.offsets[known] + block.astype(np.int64), -1), bits

    def maybe(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Rows whose string may be in the vocabulary and belongs to this part."""
        block, bits = self.place(hashes, lengths)
        own = np.flatnonzero((block >= self.first) & (block < self.first + len(self.part)))
        return own[self.part[block[own] - self.first] & bits[own] == bits[own]]


def _near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Each pair of near words once, as a, b with a_n and b_n."""
    spark = vocabulary.sparkSession
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    if not counts:
        return vocabulary.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    filters = _Filters(counts)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _Words(batch["word"].to_list())
            block, value = filters.place(own.whole, own.sizes)
            yield pd.DataFrame({"block": block, "bits": value.view(np.int64)})

    blocks = stored(vocabulary.select("word").mapInPandas(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")), "word-filters")
    found = None
    for first in range(0, int(filters.blocks.sum()), MOST_BLOCKS):
        rows = blocks.where(F.col("block").between(first, first + MOST_BLOCKS - 1)).toPandas()
        filters.first, filters.part = first, np.zeros(min(MOST_BLOCKS, int(filters.blocks.sum()) - first), dtype=np.uint64)
        filters.part[rows["block"].to_numpy() - first] = rows["bits"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own, n = _Words(batch["word"].to_list()), batch["n"].to_numpy()

                def candidates(place: np.ndarray, hashes: np.ndarray, new: np.ndarray | None = None) -> pd.DataFrame:
                    word = np.searchsorted(own.begin + own.sizes, place, side="right")
                    rows = sent.value.maybe(hashes, own.sizes[word] - (new is None))
                    edits = [(own.own[w], own.at[p], "" if new is None else chr(new[r])) for w, p, r in zip(word[rows].tolist(), place[rows].tolist(), rows.tolist(), strict=True)]
                    return pd.DataFrame({"a": [w for w, _, _ in edits], "a_n": n[word[rows]], "b": [w[:i] + c + w[i + 1 :] for w, i, c in edits]}, dtype=object)

                yield candidates(*own.losses())
                for place, new, hashes in own.changes():
                    yield candidates(place, hashes, new)

        pairs = stored(vocabulary.mapInPandas(probe, "a string, a_n long, b string"), "near-candidates")
        sent.unpersist()
        found = pairs if found is None else found.unionByName(pairs)
    return found.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles how far a word has come."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(on, "root", "left")
        if further.where("next is not null").isEmpty():
            return reached
        reached = stored(further.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the form that it is probably a variant of: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time a word occurs, in its column ``word``. Words of at least
    ``min_length`` letters that occur at least ``min_count`` times form the vocabulary; null and words with other
    characters than :data:`LETTERS` don't. Two words are near if one inserted, deleted or replaced letter makes them
    equal. The form is the most frequent near word, the first in code-point order of several, if it occurs at least ``ratio``
    times as often; ``root`` is where the forms of forms end, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    good = F.col("word").rlike(f"^[a-z\\u00C0-\\u00FF]{{{max(min_length, 1)},}}$")
    vocabulary = stored(occurrences.select("word").where(good).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = stored(_near_pairs(vocabulary), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("word")).alias("near"))
    )
    best = both.groupBy("word").agg(F.min("near").alias("best"), F.count("*").alias("n_near"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    rows = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"))
    rows = stored(rows, "word-forms")
    return rows.join(_last_forms(rows.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
