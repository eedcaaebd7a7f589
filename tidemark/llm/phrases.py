"""Find word sequences that occur together more often than their parts suggest.

Frequent phrases are found by sampling first.  A part of the texts proposes
phrases that are probably frequent.  A pass over all texts then counts these
and their negative border: every phrase that was not proposed although the two
phrases one word shorter in it were.  A phrase can only be frequent if all its
parts are, so nothing is missed unless a border phrase turns out frequent.  It
is then proposed as well, and a further pass counts what that adds to the
border.  This pass also goes on from every phrase that it counts for the first
time, so that the longer phrases around it need no pass of their own.

Most border phrases are rare, so these passes shuffle 48-bit hashes in place of
words.  Hashes that occur often enough hold every frequent phrase, and a last
pass counts the phrases behind them by their words.  They travel as a bitmap of
a bounded size.  Two phrases that share a hash or a bit cause a phrase too many
to be counted, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.units import text_runs
from tidemark.session import shared_dir

BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
ODD = np.uint64(0x9E3779B97F4A7C15)
WINDOW = 500_000  # words counted at once
RUN_BYTES = 4_000_000
BITMAP_BITS = 1 << 15  # bits in one row of a Spark bitmap aggregate
MOST_BITS = 1 << 28
SHORT = np.uint64((1 << 48) - 1)  # the part of a hash that is shuffled
SPACE = pa.scalar(" ", pa.large_string())
BY_HASH = "hash bigint, n bigint"
BY_WORDS = "grp string, phrase string, n bigint"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(values: pa.Array) -> np.ndarray:
    """Polynomial hash of the bytes of every string."""
    plain = pa.concat_arrays([values.cast(pa.large_string())])
    offsets, raw = (np.frombuffer(b, t) if b else np.zeros(0, t) for b, t in zip(plain.buffers()[1:], (np.int64, np.uint8)))
    offsets = offsets[plain.offset:plain.offset + len(plain) + 1]
    lengths, raw = np.diff(offsets), raw[offsets[0]:offsets[-1]]
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, ODD))
    place = np.arange(len(raw)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * powers[place])])
    return _mix(sums[offsets[1:] - offsets[0]] - sums[offsets[:-1] - offsets[0]])


def _longer(hashed: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return _mix(hashed * np.uint64(31) + word_hashes)


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, with the number of their text and of the piece between two breaks that holds them."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[list(BLANKS)], kind[list(BREAKS)] = 1, 2
    kind = kind[raw]
    inside = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    first = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    return words, np.searchsorted(first, starts, "right") - 1, np.searchsorted(np.flatnonzero(kind == 2), starts)


class Proposed:
    """Phrases proposed so far, as bits at their hashes; without bits, every phrase counts as proposed."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(hashes), bool)
        at = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_window(words: pa.Array, group: np.ndarray, groups: pa.Array, piece: np.ndarray, starts: int, longest: int,
                 proposed: Proposed, counted: Proposed | None, spelled: bool) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin at the first ``starts`` words and whose two shorter phrases are both proposed.

    Phrases for which that also holds of ``counted`` are left out, as an earlier pass had them; those counted for
    the first time are as good as proposed.  ``spelled`` counts are those of proposed phrases only, by their words.
    """
    coded = words.dictionary_encode()
    vocabulary, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    code, distinct = pd.factorize(group * len(vocabulary) + word)
    singles = len(distinct)
    last_hash = _hashes(vocabulary)[distinct % len(vocabulary)]
    hashed = _mix(_hashes(groups)[distinct // len(vocabulary)] + last_hash)
    live, before = np.ones(len(word), bool), np.full(len(word), counted is not None)
    first = code
    for length in range(1, longest + 1):
        new = np.flatnonzero(live[:starts] & ~before[:starts])
        n = np.bincount(code[new], minlength=len(hashed))
        if spelled:
            at = np.zeros(len(hashed), np.int64)
            at[code[new]] = new  # any place of the phrase shows its words
            shown = np.flatnonzero((n > 0) & proposed.holds(hashed))
            at = at[shown]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(at + i)) for i in range(length)], SPACE)
            yield pa.RecordBatch.from_arrays([groups.take(pa.array(group[at])).cast(pa.string()), phrase.cast(pa.string()), pa.array(n[shown])],
                                             ["grp", "phrase", "n"])
        else:
            shown = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array((hashed[shown] & SHORT).view(np.int64)), pa.array(n[shown])], ["hash", "n"])
        if length == longest or len(code) < 2:
            return
        # Phrases one word longer: both phrases within them go on, and they end in the same piece.
        fine = live & (proposed.holds(hashed)[code] | (~before if counted else False))
        same = piece[:len(piece) - length] == piece[length:]
        live = fine[:-1] & fine[1:] & same
        if counted is None:
            before = np.zeros(len(live), bool)
        else:
            old = before & counted.holds(hashed)[code]
            before = old[:-1] & old[1:] & same
        at = np.flatnonzero(live)
        longer, distinct = pd.factorize(code[at] * singles + first[at + length])
        code = np.zeros(len(live), np.int64)
        code[at] = longer
        hashed = _longer(hashed[distinct // singles], last_hash[distinct % singles])
        if not len(distinct):
            return


def _window_counts(rows: DataFrame, longest: int, proposed: Proposed, counted: Proposed | None = None, spelled: bool = False) -> DataFrame:
    """Counts of every window of ``rows``: (hash, n), or (grp, phrase, n) if ``spelled``, where a group's empty phrase counts its words."""
    shared = rows.sparkSession.sparkContext.broadcast((proposed, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            coded = batch.column("grp").cast(pa.large_string()).dictionary_encode()
            groups, of_text = coded.dictionary, coded.indices.to_numpy()
            for a, b in text_runs(texts, RUN_BYTES):
                words, text, piece = split_words(texts[a:b])
                group = of_text[a:b][text].astype(np.int64)
                if spelled:
                    n = np.bincount(group, minlength=len(groups))
                    yield pa.RecordBatch.from_arrays([groups.cast(pa.string()), pa.array([""] * len(groups)), pa.array(n)], ["grp", "phrase", "n"])
                for i in range(0, len(words), WINDOW):
                    part = slice(i, i + WINDOW + longest - 1)
                    yield from count_window(words[part], group[part], groups, piece[part], WINDOW, longest, *shared.value, spelled)

    return rows.mapInArrow(count, BY_WORDS if spelled else BY_HASH)


def _frequent_hashes(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("hash").checkpoint()


def _bitmap_size(hashes: DataFrame) -> int:
    return min(MOST_BITS, max(1 << 20, 1 << (64 * hashes.count()).bit_length()))


def _bits(hashes: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits with those of the ``hashes`` set."""
    at = F.col("hash").bitwiseAND(F.lit(size - 1).cast("bigint"))
    rows = hashes.groupBy(F.shiftright(at, 15).alias("row")).agg(F.bitmap_construct_agg(at.bitwiseAND(BITMAP_BITS - 1)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for r in rows.toLocalIterator():
        bits[r["row"] * BITMAP_BITS // 8:(r["row"] + 1) * BITMAP_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, key: str, text: str, group: str, least: int = 30, longest: int = 4, share: int = 8,
                     missing: str = "und") -> DataFrame:
    """(grp, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times or more in their group.

    A-Z count as a-z; words are separated by blanks and tabs, and no phrase
    goes over a punctuation mark or line end.  One row per group has the empty
    phrase and counts all its words.  Missing texts are empty, rows without a
    group belong to ``missing``, and repeated rows count each time.  One in
    ``share`` of the keys is sampled, and half the proportional count proposes
    a phrase; the choice changes the work, not the result.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(missing)).alias("grp"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       F.col(key).alias("key"))
    sample = rows.filter(F.pmod(F.xxhash64("key"), F.lit(share)) == 0).select("grp", "text")
    likely = _frequent_hashes(_window_counts(sample, longest, Proposed()), max(1, least // share // 2 + 1))
    size = _bitmap_size(likely)
    rows = rows.select("grp", "text")
    proposed = Proposed(_bits(likely, size))
    often = _frequent_hashes(_window_counts(rows, longest, proposed), least)
    wider = Proposed(proposed.bits | _bits(often, size))
    if (wider.bits != proposed.bits).any():  # part of the border is frequent
        often = often.unionByName(_frequent_hashes(_window_counts(rows, longest, wider, proposed), least))
    frequent = Proposed(_bits(often, _bitmap_size(often)))
    total = _window_counts(rows, longest, frequent, spelled=True).groupBy("grp", "phrase").agg(F.sum("n").alias("n"))
    return total.filter((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()


def _words(parts: Column, start: int | Column, length: Column) -> Column:
    return F.array_join(F.slice(parts, start, length), " ")


def collocations(counts: DataFrame, top: int = 2000, factor: int = 2_000_000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two words or more of each group: grp, rank, phrase, a, l, r, n, score.

    ``counts`` are those of :func:`frequent_phrases`.  A phrase is cut in two
    where ``factor`` * a / (l + r) is smallest, rounded down: a, l and r count
    the phrase and its two parts.  Left out are phrases inside a longer one
    that occurs at least ``covered`` percent as often.
    """
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase != ''").select("grp", "phrase", "n", words.alias("words"), F.size(words).alias("length"))
    # A longer phrase around a shorter one has phrases of every length between, all at least as frequent.
    inner = F.explode(F.array(_words(F.col("words"), 1, F.col("length") - 1), _words(F.col("words"), 2, F.col("length") - 1)))
    around = phrases.filter("length > 2").select("grp", inner.alias("phrase"), "n").groupBy("grp", "phrase").agg(F.max("n").alias("around"))
    kept = phrases.filter("length > 1").join(around, ["grp", "phrase"], "left").filter(F.expr(f"around is null or 100 * around < {covered} * n"))
    cut = kept.select("grp", "phrase", "n", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cut = cut.select("grp", "phrase", F.col("n").alias("a"), "k", _words(F.col("words"), 1, F.col("k")).alias("left"),
                     _words(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    parts = counts.filter("phrase != ''")
    score = F.expr(f"cast(a as decimal(20, 0)) * {factor} div cast(l + r as decimal(20, 0))")
    scored = (cut.join(parts.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l")), ["grp", "left"])
                 .join(parts.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r")), ["grp", "right"])
                 .groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
                 .select("grp", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(64))  # few rows per group are left for the last ranking
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("grp", salt).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= top)
    return (ranked.join(counts.filter("phrase = ''").select("grp", "n"), "grp")
                  .select("grp", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading collocations of the documents of every language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return collocations(frequent_phrases(docs, "doc_id", "text", "lang")).withColumnRenamed("grp", "lang")
