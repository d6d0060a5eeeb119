"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table written
to the shared folder, so a lost executor or a failed stage repeats no earlier
one. Stages before the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm import minhash_dedup, mixing, packing, quality, secrets
from panelwise.operators.joins import small_side
from panelwise.session import materialize

#: Documents whose quality score is below this are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of low quality, texts without words included; the labels in ``folder`` teach which."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.scorer(spark, model)("text") >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles,
    and of several rows with one id the one whose text is first by code point."""
    found = minhash_dedup.link_documents(docs, width=5, percent=80)
    # Most ids have one row that is kept. The others are few, so the texts need no shuffle to find them.
    others = materialize(found.groupBy("doc_id").agg(F.count_if("kept").alias("count")).where("count <> 1"), "dropped-documents")
    once = docs.where("doc_id is not null").join(small_side(others), "doc_id", "left_anti")
    copies = Window.partitionBy("doc_id").orderBy("text")
    again = docs.join(small_side(others.where("count > 1")), "doc_id", "left_semi").select(F.struct("*").alias("row"), "doc_id", "text")
    first = again.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")
    return once.select(docs.columns).unionByName(first)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    scanned = secrets.scanner(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    masked = docs.withColumn("text", scanned("text")["text"])
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source up to its target; a row repeats as often as it is taken."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048 that keep the sources' proportions."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``: the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
