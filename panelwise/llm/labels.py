"""Labelled documents: which ones a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out.
HELD_OUT_PARTS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_PARTS == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with their ``label`` as 0 or 1: all that may be learnt from, or about ``most`` of them.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Rows without a text or a label are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    highest = min(int(share * (1 << 64)), (1 << 64) - 1) - (1 << 63)
    picked = usable.where(F.xxhash64("doc_id") <= highest)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
