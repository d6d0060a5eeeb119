"""Texts rearranged for fill-in-the-middle training, by a piece table.

A text becomes descriptors over buffers that never change: the text itself and
the marks. Cutting splits descriptors, an arrangement permutes them, and its
inverse brings them back. Characters are copied only when a text is written
out; a hash reads them slice by slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.session import ship_package

#: What stands before the prefix, the middle and the suffix.
MARKS = ("<P>", "<M>", "<S>")
#: Places of (mark, prefix, mark, middle, mark, suffix) in each form.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
#: Code points that a hash encodes at once.
SLICE = 1 << 20


@dataclass(frozen=True)
class PieceTable:
    """A text as pieces ``(buffer, start, end)``, in code points."""

    pieces: tuple[tuple[str, int, int], ...]

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls(((text, 0, len(text)),))

    def cut(self, *places: int) -> PieceTable:
        """Split the pieces at ascending ``places`` of the whole; a place given twice leaves an empty piece."""
        done, waiting, before = [], list(self.pieces), 0
        for place in places:
            while waiting and before + waiting[0][2] - waiting[0][1] < place:
                done.append(waiting.pop(0))
                before += done[-1][2] - done[-1][1]
            buffer, start, end = waiting.pop(0)
            middle = start + place - before
            done.append((buffer, start, middle))
            waiting.insert(0, (buffer, middle, end))
            before = place
        return PieceTable((*done, *waiting))

    def arrange(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(tuple(self.pieces[k] for k in order))

    def text(self) -> str:
        return "".join(buffer[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for buffer, start, end in self.pieces:
            for at in range(start, end, SLICE):
                digest.update(buffer[at:min(end, at + SLICE)].encode("utf-8", "surrogatepass"))
        return digest.hexdigest()


def marked(text: str, places: Sequence[int], form: str) -> PieceTable:
    """Cut a text in three, put a mark before each part and order them by ``form``."""
    prefix, middle, suffix = PieceTable.of(text).cut(*places).pieces
    marks = [(mark, 0, len(mark)) for mark in MARKS]
    return PieceTable((marks[0], prefix, marks[1], middle, marks[2], suffix)).arrange(ORDERS[form])


def restored(output: str, form: str) -> PieceTable:
    """The text before it was rearranged, as pieces of the output."""
    if form == "plain":
        return PieceTable.of(output)
    order, places, at = ORDERS[form], [], 0
    for mark in (MARKS[k // 2] for k in order if k % 2 == 0):
        at = output.index(mark, at)
        places += [at, at + len(mark)]
        at += len(mark)
    pieces = PieceTable.of(output).cut(*places[1:])
    inverse = [order.index(k) for k in range(len(order))]
    return PieceTable(pieces.arrange(inverse).pieces[1::2])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange every whole text so that a model learns to fill its middle.

    Returns per row of ``docs``: ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` (the new
    text) and ``output_sha256``. A hash of ``seed`` and ``doc_id`` draws both
    cuts and the form, so repeated rows give the same output and a rerun agrees:
    ``plain_percent`` of the texts stay as they are, and ``spm_percent`` of the
    others begin with the suffix, the rest with the prefix. A null text is
    empty. An empty text, and one that holds a mark, stays plain.
    """
    ship_package(docs.sparkSession)

    def rearrange(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digest in zip(texts, digests, strict=True):
            draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
            places = sorted(draw % (len(text) + 1) for draw in draws[:2])
            form = "spm" if draws[3] % 100 < spm_percent else "psm"
            if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
                form = "plain"
            table = PieceTable.of(text) if form == "plain" else marked(text, places, form)
            rows.append((len(text), form, places[0], places[1] - places[0], table.text(), table.sha256()))
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    done = F.pandas_udf(rearrange, "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", done(F.coalesce("text", F.lit("")), drawn).alias("_done")).select("doc_id", "_done.*")
    moved = F.col("form") != "plain"
    return (rows.withColumn("prefix_chars", F.when(moved, F.col("prefix_chars")))
            .withColumn("middle_chars", F.when(moved, F.col("middle_chars"))))


def restore(rows: DataFrame, hashed: bool = False) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone, or its SHA-256."""
    ship_package(rows.sparkSession)

    def rebuild(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        tables = (restored(output, form) for output, form in zip(outputs, forms, strict=True))
        return pd.Series([t.sha256() if hashed else t.text() for t in tables], dtype=object)

    return rows.withColumn("restored", F.pandas_udf(rebuild, "string")("output", "form"))
