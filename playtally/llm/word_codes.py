"""Short numbers for words, so that tables of word runs stay small.

Runs of words are counted by sending them through a shuffle. A word's 64-bit
hash takes eight bytes there, its rank by frequency mostly two. ``WordCodes``
holds the ranks of the ``DICTIONARY_WORDS`` most frequent words, which bounds
its size. Any other word keeps its hash, unless the dictionary is known to hold
every word that matters; then it has the code ``RARE``.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_WORDS = 1 << 20

RARE = 0
"""Code of a word that is too rare to matter."""


@dataclass
class WordCodes:
    """``keys`` are the dictionary's hashes in ascending order, ``codes`` their ranks from 1, ``counts`` are by rank."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    complete: bool

    @classmethod
    def most_frequent(cls, counted: DataFrame, words: int = DICTIONARY_WORDS) -> WordCodes:
        """Ranks of the most frequent words of ``counted`` (key, n), which holds every word that matters."""
        # How many words there are by magnitude tells above which count they fit in the dictionary.
        step = F.floor(F.log2("n") * 16)
        sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)
        held = sum(total <= words for total in itertools.accumulate(size for _, size in sizes))
        least = sizes[held - 1][0] if held else math.inf
        top = counted.where(step >= least).select("key", "n").toArrow()
        keys, counts = (column.to_numpy().astype(np.int64) for column in top.columns)
        by_rank = np.lexsort([keys, -counts])
        keys, counts = keys[by_rank], counts[by_rank]
        order = np.argsort(keys)
        return cls(keys[order], order + 1, counts, held == len(sizes))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The code of each word: its rank, or below zero its hash, or ``RARE``."""
        keys = keys.view(np.int64)
        other = np.full(len(keys), RARE) if self.complete else keys | np.int64(np.iinfo(np.int64).min)
        if not len(self.keys):
            return other
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.codes[place], other)


def leads(codes: np.ndarray, goes_on: np.ndarray, length: int) -> list[np.ndarray]:
    """For each position its word and the ``length`` - 1 words after it.

    ``goes_on`` tells for each word but the last whether a window may go on to
    the next one. Where it may not, the window is padded with ``RARE``.
    """
    columns = [codes]
    for k in range(1, length):
        ahead = np.zeros(len(codes), np.int64)
        if len(codes) > k:
            ahead[:-k] = np.where(goes_on[k - 1 :] & (columns[-1][:-k] != RARE), codes[k:], RARE)
        columns.append(ahead)
    return columns
