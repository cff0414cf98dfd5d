"""The text operators over the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, byte_dedup, exact_dedup, html_text, language, line_dedup, mixing, personal_data, sharding, simhash, vector_search, whitening
from contrail.sources.tables import read_table

SHARDS = 24


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage shard of every document, its place there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", sharding.uniform_shards(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when a training run takes every document, by the target of its source."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    first = F.get("copies", F.lit(0))
    return plan.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_time")).orderBy(F.asc_nulls_last("first_time"), "doc_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_numbers("embedding").alias("vector"))
    found = vector_search.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs).select("doc_id", "text", "removed_lines")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), personal_data.train_candidate_model(spark))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMATS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of their ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, bpe.vocabulary_path(), decoded_out="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, equal texts counted as one."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the four main components of all vectors, scaled to equal variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_numbers("embedding").alias("vector"))
    model = whitening.fit_whitening(vectors, components=4)
    rows = vectors.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("long")}) if model is None else whitening.whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur anywhere else."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_dedup.drop_repeated_strings(docs, length=200).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("removed_bytes").alias("n_removed"), F.col("removed_runs").alias("n_spans"),
        F.sha2(F.coalesce("kept_bytes", F.lit(b"")), 256).alias("kept_sha256"),
    )


#: The result of :func:`document_copies`, by a plain grouping of whole texts.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""

#: The result of :func:`similar_vectors`, by comparing every query with every vector.
SIMILAR_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[])::BIGINT AS score FROM v q JOIN v c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
