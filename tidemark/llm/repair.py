"""Re-Pair grammar compression of id sequences, with random access.

Frequent neighbouring pairs are replaced by new symbols again and again; each
symbol stands for its pair, so a shard is a list of rules and a short sequence.
The length of every symbol's expansion is stored, so any range of ids can be
decoded without touching the rest.

Pairs are counted with a hashed table and replaced many at a time, from left to
right where they overlap.  A rule is made only for a pair that is then really
replaced often enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.units import gather

SLOT_BITS = 16


@dataclass
class Grammar:
    """``alphabet``: the distinct ids; symbols from len(alphabet) on are rules.

    ``pairs``: the two symbols of each rule; ``passes``: rules made up to the
    end of each pass; ``lengths``: ids that each rule expands to.
    """

    alphabet: np.ndarray
    pairs: np.ndarray
    passes: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _left_to_right(at: np.ndarray) -> np.ndarray:
    """Of neighbouring positions keep every other one, from the first of each run."""
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    run = np.repeat(first, np.diff(first, append=len(at)))
    return at[(np.arange(len(at)) - run) % 2 == 0]


def compress(ids: np.ndarray, passes: int = 3, uses: int = 16, symbols: int = 1 << 16) -> Grammar:
    """Build the grammar of ``ids``: at most ``passes`` passes, rules of ``uses`` uses at least, ``symbols`` in all
    (more only if the ids alone are more)."""
    seen = np.zeros(int(ids.max()) + 1 if len(ids) else 0, bool)
    seen[ids] = True
    alphabet = np.flatnonzero(seen)
    symbols = max(symbols, len(alphabet))
    # A pair fits one machine word: half of it for each symbol.
    word, half, odd = (np.uint32, 16, 0x9E3779B1) if symbols <= 1 << 16 else (np.uint64, 32, 0x9E3779B97F4A7C15)
    dense = np.zeros(len(seen), word)
    dense[alphabet] = np.arange(len(alphabet))
    seq, rules, ends, size = dense[ids], [np.zeros((0, 2), word)], [], np.ones(len(alphabet), np.int64)
    top = len(alphabet)
    for left in range(passes, 0, -1):
        room = min((symbols - top) // left, 1 << SLOT_BITS)
        if room <= 0 or len(seq) < 2 * uses:
            break
        pair = (seq[:-1] << word(half)) | seq[1:]
        slot = (pair * word(odd)) >> word(2 * half - SLOT_BITS)
        count = np.bincount(slot, minlength=1 << SLOT_BITS)
        least = max(uses, int(np.partition(count, -room)[-room]))
        owner = np.zeros(1 << SLOT_BITS, word)
        owner[slot] = pair
        at = np.flatnonzero((count >= least)[slot])
        at = _left_to_right(at[owner[slot[at]] == pair[at]])
        used = np.bincount(slot[at], minlength=1 << SLOT_BITS)
        made = np.flatnonzero(used >= uses)[:symbols - top]
        if not len(made):
            break
        number = np.zeros(1 << SLOT_BITS, word)
        number[made] = np.arange(top, top + len(made))
        at = at[number[slot[at]] > 0]
        new = np.stack([owner[made] >> word(half), owner[made] & word((1 << half) - 1)], 1)
        size = np.concatenate([size, size[new[:, 0]] + size[new[:, 1]]])
        seq[at] = number[slot[at]]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        rules.append(new)
        top += len(made)
        ends.append(top - len(alphabet))
    return Grammar(alphabet.astype(np.uint32), np.concatenate(rules).astype(np.uint32), np.array(ends, np.uint32),
                   size[len(alphabet):].astype(np.uint32), seq.astype(np.uint32))


class Decoder:
    """Ids of any range of a compressed sequence."""

    def __init__(self, grammar: Grammar):
        g = grammar
        self.sequence = g.sequence.astype(np.int64)
        self.lengths = np.concatenate([np.ones(len(g.alphabet), np.int64), g.lengths.astype(np.int64)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = g.alphabet.astype(np.uint32)
        done = 0
        for end in g.passes.tolist():
            # Both halves of a rule were made in earlier passes.
            halves = g.pairs[done:end].astype(np.int64).ravel()
            self.flat = np.concatenate([self.flat, gather(self.flat, self.starts[halves], self.lengths[halves])])
            done = end
        self.ends = np.cumsum(self.lengths[self.sequence])

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        total = int(self.ends[-1]) if len(self.ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, stop - 1], "right")
        part = self.sequence[a:b + 1]
        skip = start - int(self.ends[a] - self.lengths[part[0]])
        return gather(self.flat, self.starts[part], self.lengths[part])[skip:skip + stop - start]
