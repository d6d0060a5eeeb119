"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text that are hashed at once.
CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _WORD, _NEXT = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_LETTER = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, "u8")
    powers[:1] = 1
    return np.cumprod(powers, dtype="u8")


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range, the same wherever it lies.

    It is a polynomial of the bytes: a difference of prefix sums, moved to power 0.
    """
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_LETTER[data] * _powers(_BASE, len(data)), dtype="u8")])
    shift = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return _mix((sums[ends] - sums[starts]) * shift[starts], _WORD)


def word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in bytes of text."""
    gap = np.concatenate([[True], _SPACE[data], [True]])
    return np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    starts, ends = word_ranges(data)
    texts_end = np.cumsum([len(t) + 1 for t in texts])
    return range_hashes(data, starts, ends), np.searchsorted(starts, np.r_[0, texts_end])


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Words are separated by ASCII white space, and A-Z equal a-z. A text with
    fewer than ``width`` words is one shingle; one without words, or null, has none.
    """
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _chunk_sets(chunk, width)
            chunk, size = [], 0
    yield from _chunk_sets(chunk, width)


def _chunk_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not texts:
        return
    words, begins = word_hashes(texts)
    shingles = words
    for k in range(1, width):
        shingles = _mix(shingles[:-1] * np.uint64(3) + words[k:], _NEXT) if len(shingles) > 1 else shingles[:0]
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        if b - a >= width:
            found = np.sort(shingles[a:b - width + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        else:
            whole = words[a:b][:1]
            for word in words[a + 1:b]:
                whole = _mix(whole * np.uint64(3) + word, _NEXT)
            yield whole


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set under each of the odd ``factors``."""
    return np.min([((shingles[at:at + 4096, None] * factors) >> np.uint64(32)).min(axis=0)
                   for at in range(0, len(shingles), 4096)], axis=0).astype("<u4")
