"""Token ids of whole texts, exactly as the tokenizers library gives them."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct words after which a Python worker forgets those that it has not met since the last time.
REMEMBERED_WORDS = 300_000
#: Bytes of remembered words after which it does the same.
REMEMBERED_BYTES = 32 << 20
#: Characters of text that are cut into words at once.
CHUNK = 4 << 20
_WIDE_GAPS = ("  ", "\n\n", " \n", "\n ")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_OTHER_ASCII_SPACES = b"\t\r\x0b\x0c\x1c\x1d\x1e\x1f"
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")


def has_wide_gap(text: str) -> bool:
    """Whether a text has two white spaces in a row, or one that is no space or line break."""
    if any(gap in text for gap in _WIDE_GAPS):
        return True
    if text.isascii():
        return len(text.encode().translate(None, _OTHER_ASCII_SPACES)) < len(text)
    return _OTHER_SPACE.search(text) is not None


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts without wide gaps, and how many words come before each text and after the last.

    A word begins at every space, before and after every line break, and where
    a digit or a mark of ASCII follows a letter from A to Z.
    """
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, "i8")[:len(texts) + 1]
    text = np.frombuffer(data, "u1")[:ends[-1]] if data else np.zeros(0, "u1")
    line = text == ord("\n")
    begins = (text == ord(" ")) | line
    begins[1:] |= line[:-1]
    letter = (text | 32) - np.uint8(ord("a")) < 26
    begins[1:] |= letter[:-1] & ~letter[1:] & (text[1:] < 128)
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(text))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)])
    return words, np.searchsorted(starts, ends)


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words.

    A byte-level tokenizer cuts a text before every single space, around every
    single line break and where letters end, whatever surrounds them, so the ids
    of a text are those of its words in turn. Each distinct word goes through
    the library once; words are found and put together as flat arrays. Texts with wider gaps or with added tokens, and all texts of other
    kinds of tokenizers, go through the library whole.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        cut = spec.get("pre_tokenizer") or {}
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_word = (not spec.get("normalizer") and cut.get("type") == "ByteLevel"
                        and cut.get("use_regex", True) and not cut.get("add_prefix_space"))
        # Byte-level models spell a text with one printable letter for each byte; most stand for themselves.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.space = spell(" ")[0][0]
        self.spelling = {b: spell(bytes([0xC3, b]).decode())[0][0][1] for b in range(0x80, 0xC0)}
        # Words and their ids, as flat arrays: those met since the last time of forgetting, and those met before it.
        self.words = self.ids = self.older = self.older_ids = pa.array([], pa.large_binary())

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # without places in the text

    def _letters(self, word: str) -> list[int]:
        """The ids of letters alone, perhaps after a space: they are never cut, so the model takes them at once."""
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
        return [token.id for token in self.tokenizer.model.tokenize(spelt.replace(" ", self.space))]

    def _learn(self, words: list[str], lead: str) -> list[bytes]:
        """The ids of words, each after ``lead``."""
        ids, ends = [], [0]
        for word in words:
            ids += (self._letters if _LETTERS.fullmatch(word) else self._whole)(lead + word)
            ends.append(len(ids) * self.dtype.itemsize)
        raw = np.array(ids, self.dtype).tobytes()
        return [raw[start:end] for start, end in pairwise(ends)]

    def _add(self, new: pa.Array) -> pa.Array:
        """The ids of words that are not among ``words``; older ones that occur again are not learnt again."""
        at = pc.index_in(new, self.older)
        ids = self.older_ids.take(at)
        unknown = [w.decode() for w in new.filter(at.is_null()).to_pylist()]
        spaced = iter(self._learn([w[1:] for w in unknown if w[0] == " "], " "))
        others = iter(self._learn([w for w in unknown if w[0] != " "], ""))
        learnt = pa.array([next(spaced if w[0] == " " else others) for w in unknown], pa.large_binary())
        return pc.replace_with_mask(ids, at.is_null(), learnt)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian integers of ``dtype``; a null is empty."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= CHUNK:
                yield from self._encode(some)
                some, size = [], 0
        if some:
            yield from self._encode(some)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = [not self.by_word or has_wide_gap(t) or any(a in t for a in self.added) for t in texts]
        words, first = cut_words(pa.array(["" if w else t for t, w in zip(texts, whole, strict=True)], pa.large_string()))
        if len(self.words) > REMEMBERED_WORDS or self.words.nbytes > REMEMBERED_BYTES:
            self.older, self.older_ids = self.words, self.ids
            self.words = self.ids = self.words[:0]
        known = len(self.words)
        numbered = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = numbered.dictionary
        self.ids = pa.concat_arrays([self.ids, self._add(self.words[known:])])
        _, ends, data = self.ids.take(numbered.indices[known:]).buffers()
        ends = np.frombuffer(ends, "i8")[first].tolist()
        for text, w, start, end in zip(texts, whole, ends[:-1], ends[1:], strict=True):
            yield np.array(self._whole(text), self.dtype).tobytes() if w else data[start:end].to_pybytes()


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: bytes) -> TextEncoder:
    """One encoder per worker process and tokenizer; later tasks find its words."""
    return TextEncoder(tokenizer_json)
