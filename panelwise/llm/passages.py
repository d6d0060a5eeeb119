"""Passages that repeat across documents, by content-defined chunks.

A stretch of ``min_words`` words repeats when another document has the same
words in a row. A gear hash of the last bytes decides where a text is cut, so
equal passages are cut alike wherever they stand, and text inserted before them
moves no cut. Chunks are deduplicated by a digest of their bytes: however many
documents hold a chunk, its stretches are compared once, and what is found is
carried back to all its places. Each chunk reaches over the stretches that begin
in it, so none is lost at a cut.

Most stretches repeat nowhere, so a first pass over all documents keeps only a
sample: of the short word groups in a stretch, the one with the smallest hash.
Equal stretches have equal samples, so stretches are compared only where the
sample occurs in several documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.shingles import range_hashes, word_ranges
from panelwise.session import materialize, ship_package

#: Rows that are handed to Spark at once.
BATCH_ROWS = 100_000
#: A text is cut where this many leading bits of the gear hash are 0, after 32 words on average.
CUT_BITS = 5
#: Where no cut comes, as in periodic text, a chunk ends after this many stretches.
LONGEST_CHUNK = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype="u4")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash ``h = 2 h + gear[byte]`` in 32 bits, which the last 32 bytes decide."""
    hashes = _GEAR[data]
    for bits in (1, 2, 4, 8, 16):
        hashes[bits:] = hashes[bits:] + (hashes[:-bits] << np.uint32(bits))
    return hashes


def _group_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    hashes = np.zeros(n, "u8")
    for k in range(width):
        hashes = hashes * _STEP + words[k:k + n]
    return hashes


class Stretches:
    """The stretches of ``min_words`` consecutive words of a text, numbered by their first word."""

    def __init__(self, text: str, min_words: int):
        self.data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        self.starts, self.ends = word_ranges(self.data)
        self.min_words = min_words
        self.n = max(0, len(self.starts) - min_words + 1)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and sample of each stretch."""
        words = range_hashes(self.data, self.starts, self.ends)
        width = (self.min_words + 1) // 2
        groups = _group_hashes(words, width)
        samples = groups[:self.n]
        for k in range(1, self.min_words - width + 1):
            samples = np.minimum(samples, groups[k:k + self.n])
        return _group_hashes(words, self.min_words).view("i8"), samples.view("i8")

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each stretch in characters."""
        characters = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80, dtype="i4")])
        return characters[self.starts[:self.n]], characters[self.ends[len(self.ends) - self.n:]]

    def chunks(self) -> tuple[np.ndarray, np.ndarray]:
        """First stretch and digest of each chunk. The digest covers all bytes of its stretches."""
        if not self.n:
            return np.zeros(0, "i4"), np.zeros(0, "i8")
        cut = gear_hashes(self.data)[self.ends[:self.n - 1] - 1] >> np.uint32(32 - CUT_BITS) == 0
        first = np.concatenate([[0], np.flatnonzero(cut) + 1])
        pieces = -(-np.diff(first, append=self.n) // LONGEST_CHUNK)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(first, pieces) + piece * LONGEST_CHUNK
        last = np.append(first[1:], self.n) - 1
        return first.astype("i4"), self.digests(first, last)

    def digests(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A digest of all bytes from each ``first`` stretch to the end of the ``last`` one."""
        return range_hashes(self.data, self.starts[first], self.ends[last + self.min_words - 1]).view("i8")


def repeated_passages(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Passages of ``docs`` that other documents also have.

    Returns a row per passage and document: ``doc_id``, ``start`` and ``end``
    (characters, end exclusive), ``n_words``, ``first_doc_id`` and ``is_first``
    (whether that is this document, so that its copy stays). Any ``min_words``
    consecutive words of a passage occur in a row in ``first_doc_id``, and in no
    document with a smaller id. Where the first document changes, a new passage
    begins, which can overlap the one before. When all passages that are not
    first are removed, each removed word still stands in some document.

    Words are separated by ASCII white space. Null and empty texts have no
    passages. A row given twice counts once; other rows need ids of their own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("text != ''")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _tables(("doc_id", "at", "size", "start", "chunk"), (
            (doc_id, *_placed_chunks(Stretches(text, min_words)))
            for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _tables(("doc_id", "last_doc_id", "sample"), (
            (row.doc_id, *_samples(Stretches(row.text, min_words), row.chunks, row.sizes, row.last_doc_ids))
            for batch in batches for row in batch.itertuples()))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _tables(("doc_id", "last_doc_id", "chunk", "digest", "at", "start", "end"), (
            (row.doc_id, *_sampled(Stretches(row.text, min_words), row.chunks, row.sizes, row.last_doc_ids, row.samples))
            for batch in batches for row in batch.itertuples()))

    places = materialize(texts.mapInPandas(cut, "doc_id long, at int, size int, start int, chunk long"), "chunk-places")
    # The first document with a chunk has it compared for all others.
    owned = places.groupBy("chunk").agg(F.min(F.struct("doc_id", "at", "size")).alias("own"), F.max("doc_id").alias("last_doc_id"))
    owned = owned.groupBy("own.doc_id").agg(
        F.collect_list("own.at").alias("chunks"), F.collect_list("own.size").alias("sizes"), F.collect_list("last_doc_id").alias("last_doc_ids"))
    # Spark shuffles the texts once for all three uses.
    owners = texts.join(owned, "doc_id")
    samples = owners.mapInPandas(sample, "doc_id long, last_doc_id long, sample long")
    found = samples.drop("last_doc_id").join(_in_several(samples, "sample").select("sample"), "sample").groupBy("doc_id").agg(
        F.collect_list("sample").alias("samples"))
    stretches = materialize(owners.join(found, "doc_id").mapInPandas(
        compare, "doc_id long, last_doc_id long, chunk long, digest long, at int, start int, end int"), "stretches")
    repeated = stretches.drop("doc_id", "last_doc_id").join(_in_several(stretches, "digest"), "digest").withColumn("to", F.col("at"))
    in_chunks = _joined_runs(repeated, "chunk")
    in_texts = places.withColumnsRenamed({"at": "chunk_at", "start": "chunk_start"}).join(in_chunks, "chunk").select(
        "doc_id", "first_doc_id", *[(F.col("chunk_at") + F.col(c)).alias(c) for c in ("at", "to")],
        *[(F.col("chunk_start") + F.col(c)).alias(c) for c in ("start", "end")])
    return _joined_runs(in_texts, "doc_id").select(
        "doc_id", "start", "end", (F.col("to") - F.col("at") + min_words).cast("long").alias("n_words"), "first_doc_id",
        (F.col("doc_id") == F.col("first_doc_id")).alias("is_first"))


def _joined_runs(runs: DataFrame, within: str) -> DataFrame:
    """Runs of stretches (``at`` to ``to``) joined where one follows another with the same first document.

    A run given twice, as by a repeated row, leaves no gap.
    """
    order = Window.partitionBy(within).orderBy("at")
    follows = (F.lag("to").over(order) >= F.col("at") - 1) & (F.lag("first_doc_id").over(order) == F.col("first_doc_id"))
    return (runs.withColumn("breaks", (~F.coalesce(follows, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("breaks").over(order))
            .groupBy(within, "run").agg(
                F.first("first_doc_id").alias("first_doc_id"), F.min("at").alias("at"), F.max("to").alias("to"),
                F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("run"))


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several documents have, each with the smallest id of these."""
    return (rows.groupBy(key).agg(F.min("doc_id").alias("first_doc_id"), F.max("last_doc_id").alias("last"))
            .where("first_doc_id < last").drop("last"))


def _placed_chunks(text: Stretches) -> tuple[np.ndarray, ...]:
    """First stretch, number of stretches, first character and digest of each chunk."""
    first, digests = text.chunks()
    return first, np.diff(first, append=np.int32(text.n)), text.characters()[0][first], digests


def _owned(chunks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches in the chunks that begin at the stretches ``chunks``, and the number of the chunk of each."""
    chunk = np.repeat(np.arange(len(chunks)), sizes)
    return np.arange(len(chunk)) + (chunks - np.cumsum(sizes) + sizes)[chunk], chunk


def _samples(text: Stretches, chunks: np.ndarray, sizes: np.ndarray, last_doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each sample of the owned chunks once, after the last document that has a chunk with it."""
    at, chunk = _owned(chunks, sizes)
    samples, last = text.hashes()[1][at], last_doc_ids[chunk]
    order = np.lexsort((last, samples))
    samples, last = samples[order], last[order]
    keep = np.append(samples[1:] != samples[:-1], [True] * len(samples[:1]))
    return last[keep], samples[keep]


def _sampled(text: Stretches, chunks: np.ndarray, sizes: np.ndarray, last_doc_ids: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of the owned chunks whose sample is ``shared``.

    Returns the last document with their chunk, the chunk's digest, their own
    hash, and number, start and end counted from the chunk's beginning.
    """
    at, chunk = _owned(chunks, sizes)
    hashes, samples = text.hashes()
    starts, ends = text.characters()
    keep = np.isin(samples[at], shared)
    at, chunk = at[keep], chunk[keep]
    begin = chunks[chunk]
    digests = text.digests(chunks, chunks + sizes - 1)
    return last_doc_ids[chunk], digests[chunk], hashes[at], at - begin, starts[at] - starts[begin], ends[at] - starts[begin]


def _tables(names: tuple[str, ...], texts: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Tables of about ``BATCH_ROWS`` rows from a document id and columns for each text."""
    parts, size = [], 0
    for doc_id, *columns in texts:
        parts.append((np.full(len(columns[0]), doc_id), *columns))
        size += len(columns[0])
        if size >= BATCH_ROWS:
            yield _table(names, parts)
            parts, size = [], 0
    if size:
        yield _table(names, parts)


def _table(names: tuple[str, ...], parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True)))
