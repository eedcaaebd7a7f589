"""Encode texts word by word, each distinct word once.

Where a tokenizer never joins characters across a word boundary, a text's ids
are the ids of its words in order.  Words repeat, so a task keeps the ids of
the words it has seen and only looks them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]`` joined in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def text_runs(texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs (start, stop) of about ``chars`` characters, one text at least."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > chars:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


class WordIds:
    """Ids of words seen so far; forgets them all beyond ``most`` words, so memory stays bounded.

    ``encode`` takes new words and returns their ids joined, and the number of
    ids of each word.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(ids)
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))

    def look_up(self, words: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words joined, and the number of ids of each word."""
        coded = (words if isinstance(words, pa.Array) else pa.array(words, pa.large_string())).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(self.slots) + np.count_nonzero(slots < 0) > self.most:
            self.forget()
            slots[:] = -1
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = len(self.slots) + np.arange(len(new))
            self._learn([distinct[i] for i in new.tolist()])
        at = slots[coded.indices.to_numpy()]
        lengths = self.lengths[at]
        return gather(self.ids, self.starts[at], lengths), lengths
