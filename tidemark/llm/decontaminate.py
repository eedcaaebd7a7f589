"""Find benchmark items in documents, even with a few characters changed.

A copy with at most k edits leaves at least one of any k+1 pieces of the item
untouched.  So every item is cut into k+1 pieces and all pieces are searched for
at once.  Around each hit the text is compared with the item by Myers'
bit-parallel edit distance, first with the part of the item next to the piece
and then with wider ones, so that chance hits are given up early.  No copy
within the budget is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits with single blanks between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = every, 0, len(item)
    best, end = edits, 0
    for j, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (every & ~(across | up)), up & across
        if more & last:
            edits += 1
        elif fewer & last:
            edits -= 1
            if edits < best:
                best, end = edits, j
        more, fewer = more << 1 & every, fewer << 1 & every
        along = same | down
        up, down = fewer | (every & ~(along | more)), more & along
    return best, end


@dataclass(frozen=True)
class Part:
    """Characters ``start`` to ``end`` of an item and the edits allowed in them.

    With k edits in a part, one of its halves has no more than its own share of
    k - 1, down to pieces that allow none: k + 1 of them.
    """

    item: int
    start: int
    end: int
    edits: int
    whole: Part | None = None

    def pieces(self) -> Iterator[Part]:
        if not self.edits:
            yield self
            return
        left = (self.edits - 1) // 2
        middle = self.start + (self.end - self.start) * (left + 1) // (self.edits + 1)
        yield from Part(self.item, self.start, middle, left, self).pieces()
        yield from Part(self.item, middle, self.end, self.edits - 1 - left, self).pieces()


class ItemFinder:
    """Search texts for all items at once."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(key, text) for key, text in items if text]
        owners: dict[str, list[Part]] = defaultdict(list)
        for n, (_, text) in enumerate(self.items):
            for piece in Part(n, 0, len(text), int(error_rate * len(text))).pieces():
                owners[text[piece.start:piece.end]].append(piece)
        self.pieces = ahocorasick.Automaton()
        for piece, parts in owners.items():
            self.pieces.add_word(piece, parts)
        self.pieces.make_automaton()

    def _around(self, text: str, part: Part, start: int) -> tuple[int, int, int] | None:
        """Widen an exact hit of ``part`` to the whole item: start, end, edits, or None if some wider part differs too much.

        ``start`` is where the item starts if nothing was inserted or left out before the hit.
        """
        item, found = self.items[part.item][1], None
        while part.whole:
            part = part.whole
            low = max(0, start + part.start - part.edits)
            near = text[low:start + part.end + part.edits]
            edits, end = best_match(item[part.start:part.end], near)
            if edits > part.edits:
                return None
            found = low + end, edits
        if not found:
            return None
        end, edits = found
        _, size = best_match(item[::-1], text[max(0, end - len(item) - edits):end][::-1])
        return end - size, end, edits

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item key, start, end, edits) of each copy in ``text``."""
        if not self.items or not text:
            return []
        found: dict[tuple[int, int], tuple[int, int]] = {}
        covered: dict[int, int] = {}  # where the last copy found of an item ends
        for at, parts in self.pieces.iter(text):
            for part in parts:
                key, item = self.items[part.item]
                start = at + 1 - part.end
                if covered.get(part.item, -1) > at:
                    continue
                if start >= 0 and text.startswith(item, start):
                    copy = (start, start + len(item), 0)
                else:
                    copy = self._around(text, part, start)
                if copy:
                    covered[part.item] = copy[1]
                    found[key, copy[0]] = copy[1:]
        return sorted((key, start, end, edits) for (key, start), (end, edits) in found.items())


def blocks(items: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of at most ``most_chars`` characters, one item at least."""
    held, size = [], 0
    for key, text in items.toLocalIterator():
        if held and size + len(text) > most_chars:
            yield held
            held, size = [], 0
        held.append((key, text))
        size += len(text)
    if held:
        yield held


def benchmark_matches(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
                      error_rate: float = 0.08, block_chars: int = 20_000_000) -> DataFrame:
    """One row per copy of an item in a text: key, item_id, start, end, edits.

    Both sides are compared as plain lower-case words; positions count
    characters of the text in that form.  Edits may be ``error_rate`` of the
    item's length.  Missing and empty texts and items match nothing.  The
    items are the query set: they are sent to the tasks in blocks of bounded
    size, with one pass over the documents for each block.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id {items.schema[item_key].dataType.simpleString()}, start bigint, end bigint, edits int"
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("text")).filter("text != ''")
    wanted = items.select(item_key, plain_words(F.col(item_text)).alias("text")).filter("text != ''")
    found = spark.createDataFrame([], schema)
    for block in blocks(wanted, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_rate)
            for frame in frames:
                rows = [(k, *m) for k, t in zip(frame["key"], frame["text"]) for m in finder.find(t)]
                yield pd.DataFrame(rows, columns=[key, "item_id", "start", "end", "edits"])

        found = found.unionByName(texts.mapInPandas(search, schema))
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text",
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
