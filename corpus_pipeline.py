"""Prepares a document table for training, in stages that each read what the one before has written.

Every stage takes the session, the documents so far and the data folder, and returns documents with the same
columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, language, line_dedup, mixing, simhash
from contrail.llm.common import stored
from contrail.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: null, empty or without letters. The others carry the language
    found in their text, or ``mis`` if no document has a label to learn from."""
    found = language.identify_language(docs, language.learn_languages(docs), lang_out="__lang", score_out="__score")
    return found.where(F.col("__lang") != language.UNKNOWN).withColumn("lang", F.col("__lang")).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes later copies of long passages, and documents that consisted of nothing else."""
    kept = line_dedup.drop_repeated_passages(docs).where((F.col("removed_lines") == 0) | (F.col("text") != ""))
    n_chars = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Orders the documents as a training run reads them, repeated or left out by their source's target."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with its other columns, in place of its text."""
    return bpe.encode_texts(docs, bpe.vocabulary_path()).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("passages", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
