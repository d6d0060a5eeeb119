"""Credentials in texts: known forms, and random strings by token efficiency.

A vocabulary learned from ordinary text needs few tokens for words and many for
random strings. Strings with few characters per token are reported, also where
signs join them to words as in paths and queries, unless they are digests,
numbers or identifiers made of words.
"""

from __future__ import annotations

import base64
import functools
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.storage import broadcast_file
from panelwise.session import ship_package

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


ASSIGN = re.compile("(" + "|".join(map(_any_case, NAMES)) + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Digests and UUIDs.
DIGEST = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32,128}")
#: What signs join in such a string, and the signs.
PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+|[+/_=-]+")
#: The form of identifiers: words and short numbers joined by signs or capitals.
IDENTIFIER = re.compile(r"([A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]{1,4}|[+/_=-])+")
LETTERS = re.compile(r"[A-Za-z]+")


@functools.lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def find_spans(text: str, vocabulary: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then by kind as listed in ``KINDS``."""
    lower = text.lower()
    spans = []
    if any(name in lower for name in NAMES):
        spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for m in STRING.finditer(text):
        at = m.start()
        for start, end in [*(k[:2] for k in sorted(known) if k[0] < m.end() and at < k[1]), (m.end(), m.end())]:
            spans += [(at + a, at + b, "random") for a, b in random_parts(text[at:start], vocabulary, max_ratio)]
            at = max(at, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def is_random(string: str, vocabulary: tiktoken.Encoding, max_ratio: float) -> bool:
    """Whether a string takes many tokens, and its letters too if it could be an identifier."""
    def dense(part: str) -> bool:
        return len(part) <= max_ratio * len(vocabulary.encode_ordinary(part))

    if len(string) < 20 or DIGEST.fullmatch(string) or not LETTERS.search(string) or not dense(string):
        return False
    if any(c.isdigit() for c in string) and not IDENTIFIER.fullmatch(string):
        return True
    words = LETTERS.findall(string)
    letters = sum(map(len, words))
    return 2 * letters >= len(string) and letters <= max_ratio * sum(len(vocabulary.encode_ordinary(w)) for w in words)


def random_parts(string: str, vocabulary: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int]]:
    """Where a string is random: all of it, or else stretches of the parts that signs join.

    A part counts by how many tokens it takes beyond those of ordinary text, and
    a stretch ends where its sum is largest, so words around it are left out.
    """
    if len(string) < 20:
        return []
    if is_random(string, vocabulary, max_ratio):
        return [(0, len(string))]
    parts = [m.span() for m in PART.finditer(string)]
    excess = [-math.inf if DIGEST.fullmatch(string, a, b) else max_ratio * len(vocabulary.encode_ordinary(string[a:b])) - (b - a)
              for a, b in parts]
    found, first = [], 0
    while first < len(parts):
        last, most, total = first, -1, 0
        for i in range(first, len(parts) if string[parts[first][0]].isalnum() else first):
            total += excess[i]
            if total < 0:
                break
            if total > most and string[parts[i][0]].isalnum():
                last, most = i, total
        if most >= 0:
            start, end = parts[first][0], parts[last][1]
            with_signs = (max(0, start - 1), min(len(string), end + 1))  # a key can begin or end with a sign
            whole = [(a, b) for a, b in ((start, end), with_signs) if is_random(string[a:b], vocabulary, max_ratio)]
            found += whole[:1] or [(a, b) for a, b in parts[first:last + 1] if is_random(string[a:b], vocabulary, max_ratio)]
        first = last + 1
    return found


def scanner(spark: SparkSession, vocabulary_file: str, max_ratio: float = 1.9, mask: str = "[secret]") -> Callable[[str], Column]:
    """A function of a text column: a struct of the masked ``text`` and the ``spans`` of its secrets."""
    ship_package(spark)
    ranks = broadcast_file(spark, vocabulary_file)

    @F.pandas_udf("text string, spans array<struct<start: int, end: int, kind: string>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(ranks.value)
        for texts in batches:
            found = [find_spans(t, vocabulary, max_ratio) if t else [] for t in texts]
            yield pd.DataFrame({
                "text": [masked(t, s, mask) if s else t for t, s in zip(texts, found, strict=True)],
                "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in found]})

    return scanned


def scan(docs: DataFrame, vocabulary_file: str, **options) -> DataFrame:
    """Find secrets in ``text`` and mask them.

    Adds ``spans``, an array of (start, end, kind) in characters with the end
    exclusive, in place of a column of that name, and replaces ``text`` by the
    text with each span masked. Other columns stay as they are. A null text
    stays null and has no spans; repeated rows each have theirs.
    """
    found = scanner(docs.sparkSession, vocabulary_file, **options)("text")
    columns = [F.col("_scan.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "spans"]
    return docs.withColumn("_scan", found).select(*columns, F.col("_scan.spans").alias("spans"))


def masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def listed(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of some kinds as text: ``kind:start:end``, joined by commas."""
    some = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
