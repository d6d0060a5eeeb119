"""Documents as flat files of token ids with 64-bit offsets.

Each part of the store has three files: ``.ids`` (unsigned 16- or 32-bit ids,
one document after another), ``.offsets`` (64-bit, one more than documents)
and ``.docs`` (64-bit document ids). The manifest names the parts in order;
a part's place in the whole is the sum of the sizes before it. A task that is
run again writes new files, and the manifest names those of one run only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.encoding import encoder
from panelwise.llm.storage import broadcast_file, map_array, open_output
from panelwise.session import new_work_dir, ship_package

#: Bytes of ids that one batch of rows holds when files are read back.
READ_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenFiles:
    """A written store: its parts in order (one entry per file, not per document)."""

    parts: list[dict]

    @property
    def n_tokens(self) -> int:
        return sum(p["n_tokens"] for p in self.parts)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      label: str | None = None) -> TokenFiles:
    """Encode ``text`` of every row, add ``end_id``, and write one part per partition of ``docs``.

    Rows keep the order they have in ``docs``. A null or empty text is the end
    id alone; an empty table gives no parts. ``label`` names a text column
    whose value is stored with each document as a number (``.labels``, 64-bit), its
    meaning and its tokens being listed in the manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_work_dir(spark, "tokens")
    vocabulary = broadcast_file(spark, tokenizer_file)

    def write(batches):
        code = encoder(vocabulary.value)
        end = np.array([end_id], code.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        offsets, doc_ids, labels = [0], [], []
        with open_output(name + ".ids") as out:
            for rows in batches:
                for ids in code.encode(rows["text"]):
                    out.write(ids + end)
                    offsets.append(offsets[-1] + len(ids) // code.dtype.itemsize + 1)
                doc_ids.append(rows["doc_id"].to_numpy("i8"))
                if label:
                    labels.extend(rows[label])
        if len(offsets) == 1:
            return
        for suffix, data in ((".offsets", np.array(offsets, "<i8")), (".docs", np.concatenate(doc_ids))):
            with open_output(name + suffix) as out:
                out.write(data.astype("<i8").tobytes())
        counts: dict[str | None, int] = {}
        if label:
            values = pd.Series(labels, dtype=object).where(lambda s: s.notna(), None)
            codes, names = pd.factorize(values, use_na_sentinel=False)
            with open_output(name + ".labels") as out:
                out.write(codes.astype("<i8").tobytes())
            sizes = np.bincount(codes, np.diff(offsets), len(names)).astype(int)
            counts = {None if x is None or x != x else x: int(n) for x, n in zip(names, sizes, strict=True)}
        yield pd.DataFrame({"part": [part], "name": [name], "dtype": [code.dtype.str],
                            "n_docs": [len(offsets) - 1], "n_tokens": [offsets[-1]],
                            "labels": [list(counts)], "label_tokens": [list(counts.values())]})

    columns = ["doc_id", "text", *([label] if label else [])]
    rows = docs.select(*columns).mapInPandas(
        write, "part int, name string, dtype string, n_docs long, n_tokens long, "
               "labels array<string>, label_tokens array<long>").collect()
    parts, start = [], 0
    for row in sorted(rows, key=lambda r: r["part"]):
        parts.append(row.asDict() | {"start": start})
        start += row["n_tokens"]
    return TokenFiles(parts)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row per document, a task per part: ``doc_id``, ``start`` (ids before it in the
    whole store), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    parts = spark.sparkContext.broadcast(files.parts)

    def read(batches):
        for batch in batches:
            for k in batch["id"]:
                part = parts.value[k]
                ids = map_array(part["name"] + ".ids", part["dtype"])
                offsets = map_array(part["name"] + ".offsets", "<i8")
                doc_ids = map_array(part["name"] + ".docs", "<i8")
                step = max(1, int(READ_BYTES / 4 / (len(ids) / len(doc_ids))))
                for at in range(0, len(doc_ids), step):
                    ends = offsets[at:at + step + 1]
                    yield pd.DataFrame({
                        "doc_id": doc_ids[at:at + step], "start": part["start"] + ends[:-1],
                        "n_tokens": np.diff(ends),
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]})

    n = len(files.parts)
    return spark.range(0, n, 1, max(1, n)).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write the documents in ascending ``doc_id`` order, read the files back, and
    return each document's place, length and CRC-32 of its ids."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = write_token_files(ordered, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
