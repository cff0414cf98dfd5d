"""Encoding texts with a word-level BPE vocabulary, and decoding ids.

Reads tokenizer files of the ``tokenizers`` format whose model marks word ends with a suffix. The
distinct words of a batch lie one after the other in a single array of symbols. Each round finds the rank
of every adjacent pair by binary search over the sorted keys of all merges, and applies the
lowest-ranked pair of each word wherever it occurs in it; words without a known pair are done.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NO_PAIR = np.iinfo(np.int64).max
#: Separators that Python's split() knows and the vocabularies' ``\s`` doesn't.
_CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Distinct white-space separated strings whose ids a task remembers.
_REMEMBERED = 200_000
#: Characters of text that are encoded together.
_TOGETHER = 1 << 21


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from
    code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.splitter = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        """Drops the ids remembered so far."""
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at the places ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * len(self.tokens) + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], _NO_PAIR)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words in one flat array, and the number of ids of each."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            over = lowest == _NO_PAIR
            done.append((owner[over], symbols[over]))
            hits = np.flatnonzero((rank == lowest) & ~over)
            if not len(hits):
                break
            # In a run such as "aaa" the pairs overlap: every other one counts, from the left.
            run = np.append(True, np.diff(hits) != 1)
            hits = hits[(hits - hits[run][np.cumsum(run) - 1]) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = ~over
            keep[hits + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only the pairs on either side of a merged symbol are new.
            merged = np.cumsum(keep)[hits] - 1
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            rank[changed] = self._pair_ranks(symbols, owner, changed)
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, dtype=np.int64)
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else np.zeros(0, dtype=np.int64)
        return ids.astype(np.int32), np.bincount(owners, minlength=len(words))

    def _strings(self, text: str) -> list[str]:
        """``text`` in normal form, cut at white space; special tokens stand alone."""
        out: list[str] = []
        at = 0
        for found in [*self.specials.finditer(text), None]:
            part = unicodedata.normalize("NFC", text[at : found.start() if found else len(text)])
            # Lower case goes by single characters, so a final sigma is like any other.
            part = part.replace("Σ", "σ").lower()
            out += (s for s in _SPACE.split(part) if s) if _CONTROL_SEPARATORS.search(part) else part.split()
            if found:
                out.append(" " + found.group())
                at = found.end()
        return out

    def _learn(self, strings: list[str]) -> None:
        """Adds the ids of new strings to the remembered ones."""
        names = {" " + s: i for s, i in self.special.items()}
        words: list[bytes] = []
        counts = []
        for s in strings:
            own = [] if s in names else [w.encode("utf-8", "surrogatepass") for w in self.splitter.findall(s)]
            words += own
            counts.append(len(own))
        ids, sizes = self.encode_words(words)
        word_starts = np.append(0, np.cumsum(sizes))
        starts = word_starts[np.append(0, np.cumsum(counts))]
        special = [k for k, s in enumerate(strings) if s in names]
        ids = np.insert(ids, starts[special], [names[strings[k]] for k in special])
        starts = starts + np.searchsorted(special, np.arange(len(starts)), side="left")
        for k, s in enumerate(strings):
            self.known[s] = len(self.starts) - 1 + k
        self.starts = np.append(self.starts, self.starts[-1] + starts[1:])
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for null. New words of many texts go through the merges together."""
        cut: list[list[str]] = []
        size = 0
        for text in texts:
            cut.append(self._strings(text or ""))
            size += len(text or "")
            if size >= _TOGETHER:
                yield from self._look_up(cut)
                cut, size = [], 0
        yield from self._look_up(cut)

    def _look_up(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        every = dict.fromkeys(chain.from_iterable(texts))
        new = [s for s in every if s not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.forget()
            new = list(every)
        if new:
            self._learn(new)
        for strings in texts:
            at = np.fromiter(map(self.known.__getitem__, strings), dtype=np.int64, count=len(strings))
            sizes = self.starts[at + 1] - self.starts[at]
            shift = np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
            yield self.ids[shift + np.arange(len(shift))]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by spaces; a word's last token ends in the suffix."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


_LOADED: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once in each process."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names, on the executors as on the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of texts that are handled together: about 2 MB, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + _TOGETHER, side="right")))
        yield start, end - start
        start = end


def encode_texts(docs: DataFrame, path: str, text_col: str = "text", ids_out: str = "ids", decoded_out: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text, and if asked for, the text that these ids decode to.

    Null and empty texts get no ids and decode to an empty text. Columns of the same names are replaced. Results
    leave each task in small batches, so its memory doesn't grow with the number of texts.
    """
    kept = docs.drop(*[c for c in (ids_out, decoded_out) if c and c != text_col])
    new = [T.StructField(ids_out, T.ArrayType(T.IntegerType()))]
    new += [T.StructField(decoded_out, T.StringType())] if decoded_out else []
    passed = [c for c in kept.columns if c not in (ids_out, decoded_out)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for start, length in _slices(batch.column(text_col)):
                part = batch.slice(start, length)
                ids = list(bpe.encode(part.column(text_col).to_pylist()))
                ends = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                columns = [part.column(c) for c in passed] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
                if decoded_out:
                    columns.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*passed, *(f.name for f in new)])
        bpe.forget()  # the process goes on to other tasks

    return kept.mapInArrow(encode, T.StructType([*(kept.schema[c] for c in passed), *new]))


def decode_ids(ids: Column, path: str) -> Column:
    """The text that the vocabulary gives for each array of ids; empty for an empty one, null for null."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        bpe = load(path)
        return pd.Series([None if a is None else bpe.decode(a) for a in arrays], dtype=object)

    return decode(ids)
