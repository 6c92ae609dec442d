"""Encodes texts word by word and remembers the ids of words met before."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate, chain

_careful_cut = re.compile(r"(?= \S)").split
_needs_care = re.compile(r"\s\s|\0").search
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\n"


def cut_at_spaces(text: str) -> list[str]:
    """Cut a text before every space that a non-space follows, and after single line feeds.

    No piece of a byte-level split pattern reaches across such a place, so the
    parts can be encoded each on its own.
    """
    return _careful_cut(text) if _needs_care(text) else text.replace(" ", "\0 ").replace("\n", "\n\0").split("\0")


def without_marks(word: str) -> str:
    """A word without the punctuation at its end, which a split pattern parts from letters and digits; else the whole word."""
    stem = word.rstrip(MARKS)
    return stem if stem[-1:].isalnum() and stem[-1] < "Ԁ" else word


class WordCache:
    """Turns texts into packed ids; calls ``encode_words`` once for the different new words of a block.

    A word with punctuation at its end gets the ids of the word without it and those of the
    punctuation.  The cache keeps the first ``most_words`` words; later ones are encoded anew in each
    block, so that a worker's memory stays bounded.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most_words: int = 400_000):
        self.encode_words, self.most_words, self.known = encode_words, most_words, {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [cut_at_spaces(text) for text in texts]
        words = list(chain.from_iterable(cut))
        ids = list(map(self.known.get, words))
        unknown = [at for at, found in enumerate(ids) if found is None]
        fresh = self._encode_new(list({words[at] for at in unknown}))
        for at in unknown:
            ids[at] = fresh[words[at]]
        if len(self.known) < self.most_words:
            self.known |= fresh
        ends = list(accumulate(map(len, cut)))
        return [b"".join(ids[start:end]) for start, end in zip([0, *ends], ends)]

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        stems = list(map(without_marks, words))
        marks = [word[len(stem):] for word, stem in zip(words, stems)]
        parts = {part: self.known.get(part) for part in {*stems, *marks}}
        new = [part for part, ids in parts.items() if ids is None]
        parts.update(zip(new, self.encode_words(new)))
        parts.update([(word, parts[stem] + parts[mark]) for word, stem, mark in zip(words, stems, marks) if mark])
        return parts
