"""Corpus jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import (
    embedding_dedup,
    fill_middle,
    licenses,
    minhash_dedup,
    mixing,
    packing,
    passages,
    quality,
    secrets,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
)
from panelwise.llm.labels import held_out
from panelwise.operators.joins import small_side


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, its length and a digest of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_files.token_digests(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixing.taken_words(docs)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: a row per piece, with a digest of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicates among those with its label, and the one to keep."""
    return embedding_dedup.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for each hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 100 == 0)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by three-word shingles, and the one to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return minhash_dedup.link_documents(docs, width=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that several documents share, once for each of them."""
    return passages.repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = secrets.scan(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    counts = [secrets.counted("spans", kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secrets.listed("spans", secrets.KINDS[:3]), 256).alias("base_sha256"),
                        secrets.listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fill_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every text rearranged to fill its middle: cuts, form, and digests of the new text and of the one rebuilt from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return fill_middle.restore(fill_middle.fill_in_middle(docs), hashed=True).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("restored").alias("restored_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with its squared error and that of its label."""
    done = vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    rows = done.rows.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"),
                            F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, done.codebooks.ravel().tolist()))
    return rows.join(small_side(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names a public licence, and all licences whose notices it holds."""
    return license_rows(spark.read.parquet(f"{folder}/documents.parquet"))


def license_rows(docs: DataFrame) -> DataFrame:
    """Counts, places and labels of licence phrases, and the labels of all notices found."""
    found = licenses.find_licenses(docs).withColumn(
        "base", F.filter("found", lambda f: f["template"] < len(licenses.PHRASES)))
    places = F.flatten("base.places")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), _labels("base").alias("base_labels"), _labels("found").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))


def _labels(found: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.col(found)["label"])), ",")
