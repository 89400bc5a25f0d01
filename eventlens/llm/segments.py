"""Encode texts word by word, remembering the words already seen."""

from __future__ import annotations

import re
from collections.abc import Callable

LONG = 64  # longer words are encoded each time, not remembered


class WordEncoder:
    """Encodes texts whose encoding is that of their space-led words, one after the other.

    ``encode`` turns a list of words, each led by a space, into one byte string
    each. ``joined`` finds spaces that don't begin a word of their own, and
    ``cut`` then splits the text; without such spaces a plain split is right.
    About ``limit`` words are remembered; those not met lately are forgotten first.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], joined: re.Pattern, cut: re.Pattern, limit: int = 600_000):
        self.encode, self.joined, self.cut, self.limit = encode, joined, cut, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text that begins with a space, without their leading spaces."""
        if self.joined.search(text):
            return [w[1:] for w in self.cut.split(text) if w]
        return text.split(" ")[1:]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The encoding of every text; each begins with a space."""
        split = [self.words(t) for t in texts]
        if len(self.known) > self.limit // 2:
            self.known, self.older = {}, self.known
        unseen = set().union(*split).difference(self.known)
        new = [w for w in unseen if w not in self.older]
        self.known.update((w, self.older[w]) for w in unseen if w in self.older)
        self.known.update(zip(new, self.encode([" " + w for w in new])))
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > LONG:
                del self.known[w]
        return out
