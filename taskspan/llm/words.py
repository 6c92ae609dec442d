"""Words of texts as hashes, many texts at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

_MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIERS[4]
    return values ^ (values >> np.uint64(29))


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts in a row, and their number in each text.

    Words are cut at ASCII white space; A-Z become lower case.
    """
    words = [text.encode().lower().split() for text in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [word for found in words for word in found]
    return flat, np.array([len(found) for found in words], np.int64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and the number of words in each text."""
    flat, lengths = split_words(texts)
    codes, different = pd.factorize(flat)
    return (pd.util.hash_array(different)[codes] if len(flat) else np.zeros(0, np.uint64)), lengths


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` words that begin at each position."""
    sequences = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for at in range(size):
        sequences += mix(hashes[at:at + len(sequences)] + np.uint64(at)) * _MULTIPLIERS[at % 5]
    return mix(sequences)


def shingle_sets(texts: list[str], size: int = 5) -> list[np.ndarray]:
    """Sorted hashes of the different ``size``-word shingles of each text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, lengths = word_hashes(texts)
    sequences, sets, end = sequence_hashes(hashes, size), [], 0
    for length in lengths.tolist():
        start, end = end, end + length
        if length >= size:
            sets.append(np.unique(sequences[start:end - size + 1]))
        else:
            sets.append(sequence_hashes(hashes[start:end], length) + np.uint64(length) if length else np.zeros(0, np.uint64))
    return sets
