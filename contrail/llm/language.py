"""Language identification: multinomial naive Bayes over hashed character trigrams.

Learning counts the trigrams of every labelled text per language. Each task adds up its own counts in
one array per language, so Spark only sums small partial tables. The log-probabilities form one matrix,
a row per hash bucket and a column per language, which is broadcast. Scoring looks up the rows
of a text's trigrams and adds them: the product of a sparse count matrix with the dense one, without
ever building the former.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the trigrams. The matrix takes this many rows whatever the input.
BUCKETS = 1 << 15
#: Characters handled at a time, so that a very long text needs no more memory than a short one.
PIECE = 1 << 18
#: The answer for texts without letters.
UNKNOWN = "und"
#: The answer for texts with letters where no language could be learned: ISO 639's code for languages without one.
UNNAMED = "mis"

_MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_BLANKED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all trigrams of ``text``, in pieces: lower case, ASCII that isn't a letter as a
    blank, and a blank at either end."""
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - 2) : start + PIECE].lower()
        piece = piece if start else " " + piece
        piece = piece if start + PIECE < len(text) else piece + " "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(codes < 128, _BLANKED[codes & 127], codes)
        if len(codes) >= 3:
            mixed = codes[:-2] * _MIXERS[0] ^ codes[1:-1] * _MIXERS[1] ^ codes[2:] * _MIXERS[2]
            yield (mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per bucket and language, the log-probability; ``prior`` holds the languages' own."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """The most probable language of each text, and a score: its probability with the evidence scaled down to the
        square root of its size, since neighbouring trigrams are far from independent."""
        known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        if not self.languages or not known.any():
            return pd.DataFrame({"lang": np.where(known, UNNAMED, UNKNOWN).astype(object), "score": 0.0})
        evidence, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        rows: list[int] = []
        parts: list[np.ndarray] = []

        def add() -> None:
            sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
            sums = np.add.reduceat(self.weights[np.concatenate(parts)], np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
            np.add.at(evidence, rows, sums)
            np.add.at(seen, rows, sizes)
            rows.clear()
            parts.clear()

        waiting = 0
        for row in np.flatnonzero(known).tolist():
            for buckets in trigram_buckets(texts[row]):
                rows.append(row)
                parts.append(buckets)
                waiting += len(buckets)
                if waiting >= PIECE:
                    add()
                    waiting = 0
        if parts:
            add()
        best = (evidence + self.prior).argmax(axis=1)
        scaled = evidence / np.sqrt(np.maximum(seen, 1))[:, None] + self.prior
        odds = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        score = odds[np.arange(len(best)), best] / odds.sum(axis=1)
        return pd.DataFrame({"lang": np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN), "score": np.where(known, score, 0.0)})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from all rows whose text and language aren't null, nor the language ``und``. What comes back to the driver is the
    matrix: languages times buckets, however many texts there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                own[BUCKETS] += 1
                for buckets in trigram_buckets(text):
                    own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna().where(F.col("lang") != UNKNOWN)
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    grams, texts = table[:BUCKETS] + 0.5, table[BUCKETS]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(texts / texts.sum()) if languages else texts)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language of every whole text and its score from 0 to 1.

    Null, empty and letterless texts get ``und`` and 0, all others ``mis`` and 0 if the model knows no language. Only the text column travels to Python;
    columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.to_list())

    found = docs.withColumn("__found", predict(F.col(text_col)))
    return found.withColumns({lang_out: F.col("__found.lang"), score_out: F.col("__found.score")}).drop("__found")
