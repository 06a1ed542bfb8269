"""Each text operator applied to its whole table, with digests of its output.

Functions take the Spark session and the folder with the input tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import (centroids, decontamination, html_text, line_dedup, packing,
                         quality, secrets, sharding, token_files, toxicity, url_filters, whitening)
from paylake.sources.tables import read_table, shared_dir

SITE_RULES = [url_filters.site_rule(site, action) for site, action in (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"))]

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules first and patterns else."""
    judged = url_filters.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"),
                                    [*SITE_RULES, *url_filters.UNWANTED])
    return judged.select("page_id", "host", "path",
                         F.when(F.col("decided_tier") == 1, F.col("decided_by")).alias("rule"),
                         "verdict",
                         F.when(F.col("decided_tier") == 0, F.col("decided_by")).alias("pattern"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each certain kind."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secrets.train_model(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, model)
    count = lambda rank: F.size(F.filter("certain", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.listed(F.col("certain")), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = lambda name: F.crc32(F.col(name).cast("string")) % 5
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id") != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_lexicon(docs, labels))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of documents in ``doc_id`` order, nearly equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_size(rows, "size", ["doc_id", "text_crc32"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies."""
    path = f"{shared_dir(spark)}/paylake/text/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.encoded_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1,
                                    capacity=SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the passage."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on up to 16 principal components of unit variance."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.weight).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"))


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines found in ten or more documents."""
    docs = read_table(spark, data_dir, "documents")
    index = line_dedup.add_documents(line_dedup.empty_index(spark, least=10), docs)
    return line_dedup.drop_frequent_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 16 clusters after three rounds."""
    return centroids.cluster(read_table(spark, data_dir, "embeddings"))
