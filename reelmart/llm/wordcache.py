"""Per-word results remembered inside a Python worker."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """``cache[word]``, computed once and kept until ``limit`` words are held.

    Corpora repeat their words, so tokenizing each word once per worker does
    the work of tokenizing whole texts at a fraction of the time.  When full,
    the cache starts afresh, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[bytes], object], limit: int = 1_000_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word: bytes):
        value = self._compute(word)
        if len(self) >= self._limit:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value
