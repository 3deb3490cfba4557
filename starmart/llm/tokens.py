"""Encoding texts with a tokenizer file, one distinct word at a time.

Natural text repeats its words, so each distinct word (with the white space
before it) is encoded once and the ids of a text are put together from
those of its words.  This equals encoding the whole text for tokenizers
that never merge across the start of a run of white space or from letters
into punctuation, such as byte-level and word-end BPE files."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: A word with the white space before it; marks that follow letters or
#: digits are apart, so that a word is the same with and without them.
WORD = re.compile(r"\s*+(?:\w++(?<!_)(?=[.,;:!?])|\S+)|\s+\Z")
#: White space to Python, but not to the tokenizers library.
UNSURE = re.compile("[\x1c-\x1f]")


class _Codes(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        return code


class TextEncoder:
    """``encode`` gives the ids of texts as one array and their lengths.
    The table of known words starts anew past ``max_words``, which bounds
    memory and changes no result."""

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # no word is asked for twice, so its own cache only costs time
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.pool = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.codes) > self.max_words:
            self._forget()
        words = [[x] if UNSURE.search(x) else WORD.findall(x) for x in texts]
        known, n = len(self.codes), sum(map(len, words))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, n)
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:])
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if n else 0
        ids = self.pool[np.repeat(self.starts[codes] - (ends - sizes), sizes) + np.arange(total)]
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        upto = np.concatenate([[0], ends])[last]
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, max_words: int = 500_000) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(tokenizer_json, max_words)


def in_slices(texts: list[str | None], chars: int = 2_000_000):
    """Runs of texts of about ``chars`` characters, so that arrays made of
    them stay small; gives (first, past the last).  A longer text is alone."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > chars:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and sent along
    with it, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
