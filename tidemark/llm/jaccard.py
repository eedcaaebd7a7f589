"""Link texts whose sets of word n-grams are nearly equal.

1. Every text is hashed to its set of shingles.  Texts with equal sets are one
   class, found by counting, and only one of them goes on.
2. Classes that may be similar meet in buckets: each takes 30 keys of three
   minimum hashes.  Two sets of similarity 0.75 share no key with a chance of
   7 in 100 million, more similar ones far less often.
3. In a bucket, a signature tree finds the similar pairs.  Its nodes hold the
   OR of their sets' bitmaps and the range of set sizes.  Two nodes are
   compared with all below them at once: if the common bits cannot make up the
   overlap that similar sets need, the pair of nodes is done.  Pairs that are
   left are compared exactly.
4. Only links between sets not yet connected matter.  A first round over stricter
   keys connects most of a large group of near copies: it cuts large buckets into
   blocks that have one set in common, and compares within blocks only.  In
   the second round a bucket's largest connected part is not compared with
   itself, and is cut into blocks that each meet the rest of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import shared_dir

SHINGLE_WORDS = 5
HASHES = 90
STRICT, LOOSE = 15, 3  # minimum hashes in a key of the first and of the second round
BLOCK_SETS, BLOCK_SHINGLES = 2000, 2_000_000  # most of a block, unless one set alone has more
SLICE = 1 << 14  # shingles hashed by all functions at once
LEAF = 8
BITMAP_WORDS = 32
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, x)])) for x in (ODD, inverse))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of the whole text if it has fewer; none without words.

    Words are separated by blanks, tabs and line ends; A-Z count as a-z.
    """
    raw = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(1 << max(12, len(raw).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)])])
    hashed = _mix((sums[ends] - sums[starts]) * inverses[starts])
    run = min(words, len(hashed))
    total = np.full(len(hashed) - run + 1, run, np.uint64)
    for i in range(run):
        total = total * ODD + hashed[i:len(hashed) - run + 1 + i]
    return np.unique(_mix(total))


def _minima(shingle_set: np.ndarray) -> np.ndarray:
    odd = np.random.default_rng(0).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    low = (shingle_set >> np.uint64(32)).astype(np.uint32)
    return np.min([(low[None, i:i + SLICE] * odd[:, None]).min(axis=1) for i in range(0, len(low), SLICE)], axis=0)


def _keys(minima: np.ndarray, together: int) -> np.ndarray:
    total = np.arange(len(minima) // together, dtype=np.uint64)
    for column in minima.reshape(-1, together).T.astype(np.uint64):
        total = _mix(total * ODD + column)
    return total.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class SignatureTree:
    """A binary tree over sets that finds links between sets of different groups."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, percent: int):
        # Sets with equal smallest hashes are mostly alike: side by side they share a node.
        order = sorted(range(len(sets)), key=lambda i: sets[i][:3].tolist())
        self.order, self.sets, self.percent = order, [sets[i] for i in order], percent
        self.group = np.unique(groups, return_inverse=True)[1][order]
        sizes = np.array([len(s) for s in self.sets])
        bits = np.zeros((len(sets), 64 * BITMAP_WORDS), np.uint8)
        for row, s in zip(bits, self.sets):
            row[(s % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)] = 1
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.sizes, self.hidden = sizes, sizes - bits.sum(axis=1, dtype=np.int64)  # members that share their bit with another
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self.links: list[tuple[int, int]] = []

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        """OR of the bitmaps, smallest and largest size, and most hidden members of sets a to b."""
        if (a, b) not in self.nodes:
            if b - a <= LEAF:
                found = (np.bitwise_or.reduce(self.bitmaps[a:b]), int(self.sizes[a:b].min()), int(self.sizes[a:b].max()),
                         int(self.hidden[a:b].max()))
            else:
                x, y = self.node(a, (a + b) // 2), self.node((a + b) // 2, b)
                found = x[0] | y[0], min(x[1], y[1]), max(x[2], y[2]), max(x[3], y[3])
            self.nodes[a, b] = found
        return self.nodes[a, b]

    def _apart(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether no set below one node can be similar to one below the other."""
        (bits_x, low_x, high_x, hidden_x), (bits_y, low_y, high_y, hidden_y) = self.node(*x), self.node(*y)
        most = min(int(np.bitwise_count(bits_x & bits_y).sum()) + min(hidden_x, hidden_y), high_x, high_y)
        return (100 + self.percent) * most < self.percent * (low_x + low_y) or 100 * most < self.percent * max(low_x, low_y)

    def _one_group(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        first = self.group[x[0]]
        return bool((self.group[x[0]:x[1]] == first).all() and (self.group[y[0]:y[1]] == first).all())

    def visit(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        if self._one_group(x, y) or x != y and self._apart(x, y):
            return
        if max(x[1] - x[0], y[1] - y[0]) <= LEAF:
            return self._compare(x, y)
        halves = [[(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF else [(a, b)] for a, b in (x, y)]
        if x == y:  # both halves first: what they connect need not be compared again
            left, right = halves[0]
            for pair in ((left, left), (right, right), (left, right)):
                self.visit(*pair)
        else:
            for a in halves[0]:
                for b in halves[1]:
                    self.visit(a, b)

    def _compare(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        (a, b), (c, d) = x, y
        most = np.bitwise_count(self.bitmaps[a:b, None] & self.bitmaps[None, c:d]).sum(axis=2, dtype=np.int64)
        most += np.minimum(self.hidden[a:b, None], self.hidden[None, c:d])
        enough = (100 + self.percent) * most >= self.percent * (self.sizes[a:b, None] + self.sizes[None, c:d])
        for i, j in zip(*(k.tolist() for k in np.nonzero(enough))):
            i, j = a + i, c + j
            if self.group[i] != self.group[j] and similar(self.sets[i], self.sets[j], self.percent):
                self.links.append((self.order[i], self.order[j]))
                self.group[self.group == self.group[j]] = self.group[i]

    def connect(self) -> list[tuple[int, int]]:
        """Links (positions of two sets) that connect all groups that similar sets connect."""
        whole = (0, len(self.sets))
        self.visit(whole, whole)
        return self.links


def _fingerprint(own: np.ndarray) -> tuple[int, int, int]:
    """Size, sum and mixed exclusive-or of a set: equal for equal sets only."""
    return len(own), int(own.sum().view(np.int64)), int(np.bitwise_xor.reduce(_mix(own)).view(np.int64)) if len(own) else 0


def _profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for key, text in zip(frame["key"], frame["text"]):
            own = shingles(text if isinstance(text, str) else None)
            least = _minima(own) if len(own) else np.zeros(0, np.uint32)
            rows.append((key, *_fingerprint(own), _keys(least, STRICT), _keys(least, LOOSE)))
        yield pd.DataFrame(rows, columns=["key", "n", "sum", "xor", "strict", "loose"])


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [shingles(t if isinstance(t, str) else None) for t in frame["text"]]
        yield pd.DataFrame([(*_fingerprint(own), own.tobytes()) for own in found], columns=["n", "sum", "xor", "members"])


def _buckets(profiles: DataFrame, column: str) -> DataFrame:
    """(bucket, set_id, shingles) of all buckets with two sets or more; of buckets with the same sets, one."""
    rows = profiles.select("set_id", F.col("n").alias("shingles"), F.posexplode(column).alias("at", "hash"))
    shared = (rows.groupBy("at", "hash").agg(F.count("*").alias("n"), F.min("set_id").alias("first"),
                                             F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("all"))
              .filter("n > 1").dropDuplicates(["n", "first", "all"]).select("at", "hash").checkpoint())
    return rows.join(shared, ["at", "hash"]).select(F.xxhash64("at", "hash").alias("bucket"), "set_id", "shingles")


def _blocks(sets: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(shingles / BLOCK_SHINGLES))


def _first_tasks(members: DataFrame) -> DataFrame:
    """(task, set_id, label): every set of a bucket in one block, and the bucket's smallest set in all.

    Blocks are not compared with one another, so a large bucket is shipped once.
    What this leaves unconnected is compared in the second round.
    """
    members = members.checkpoint()
    sizes = (members.groupBy("bucket").agg(F.min("set_id").alias("common"), _blocks(F.count("*"), F.sum("shingles")).alias("blocks")))
    own = F.array(F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    block = F.explode(F.when(F.col("set_id") == F.col("common"), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(own))
    return (members.join(sizes, "bucket").select("bucket", "set_id", block.alias("block"))
                   .select(F.xxhash64("bucket", "block").alias("task"), "set_id", F.col("set_id").alias("label")))


def _second_tasks(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(task, set_id, label) so that all sets of a bucket that are not connected yet meet in some task.

    ``labels`` names the component of sets connected so far.  Sets outside a
    bucket's largest component are compared with all, those inside only with
    the sets outside.  Both are cut into blocks, and a task has two of them.
    """
    named = members.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")).checkpoint()
    parts = named.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("shingles").alias("shingles"))
    sizes = (parts.groupBy("bucket").agg(F.max(F.struct("n", "shingles", "label")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
                  .filter("n > main.n")
                  .select("bucket", F.col("main.label").alias("main"), _blocks(F.col("main.n"), F.col("main.shingles")).alias("inside"),
                          _blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("outside")).checkpoint())
    placed = (named.join(sizes, "bucket").withColumn("is_main", F.col("label") == F.col("main"))
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.when(F.col("is_main"), F.col("inside")).otherwise(F.col("outside")))))
    # Blocks outside meet one another (0, i, j with i <= j) and every block inside (1, inside, outside).
    met = F.when(F.col("is_main"), F.expr("transform(sequence(0, outside - 1), j -> struct(1 as kind, block as i, j as j))")).otherwise(
        F.concat(F.expr("transform(sequence(0, inside - 1), i -> struct(1 as kind, i as i, block as j))"),
                 F.expr("if(outside > 1, transform(sequence(0, outside - 1), j -> struct(0 as kind, least(block, j) as i, greatest(block, j) as j)),"
                        " array())")))
    return (placed.select("bucket", "set_id", "label", F.explode(met).alias("met"))
                  .select(F.xxhash64("bucket", "met").alias("task"), "set_id", "label"))


def _links(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, as edges (a, b) of their labels."""
    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            task = frame["task"].to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist()]
            yield from map(found, (frame[a:b] for a, b in zip(cuts, cuts[1:])))
            rest = frame[cuts[-1]:]  # may go on in the next batch
        if rest is not None and len(rest):
            yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        labels = rows["label"].to_numpy()
        members = [np.frombuffer(m, np.uint64) for m in rows["members"]]
        links = SignatureTree(members, labels, percent).connect() if len(rows) > 1 else []
        return pd.DataFrame({"a": [labels[i] for i, _ in links], "b": [labels[j] for _, j in links]}, dtype="int64")

    n = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (tasks.join(sets, "set_id").repartition(n, "task").sortWithinPartitions("task")
                 .select("task", "label", "members").mapInPandas(connect, "a bigint, b bigint"))


def similar_components(docs: DataFrame, key: str, text: str, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    Two texts are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more (0.75 is the least that the bucket keys are made for).
    ``component_id`` is the smallest key reachable over links.  Texts without
    words, missing ones included, have no shingles and are alone.  Keys are
    integers; rows that repeat a key keep their own rows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    profiles = rows.mapInPandas(_profile, "key bigint, n bigint, sum bigint, xor bigint, strict array<bigint>, loose array<bigint>").checkpoint()
    alike = ["n", "sum", "xor"]
    # Sets are named by what they hold: texts that differ may share a key.
    set_id = F.xxhash64(*alike).alias("set_id")
    classes = (profiles.filter("n > 0").groupBy(*alike).agg(F.min("key").alias("key"), F.first("strict").alias("strict"),
                                                            F.first("loose").alias("loose")).select("*", set_id).checkpoint())
    loose = _buckets(classes, "loose").checkpoint()
    wanted = classes.join(loose, "set_id", "left_semi")
    sets = (rows.join(wanted, "key", "left_semi").mapInPandas(_sets, "n bigint, sum bigint, xor bigint, members binary")
                .select(set_id, "members").dropDuplicates(["set_id"]).checkpoint())
    strict = _buckets(wanted, "strict")
    first = components(_links(_first_tasks(strict), sets, percent)).toDF("set_id", "label")
    second = components(_links(_second_tasks(loose, first), sets, percent)).toDF("label", "component")
    # A set's component: that of its label in the first round, if that was connected further.
    named = (classes.select(*alike, "set_id", "key").join(first, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
                    .join(second, "label", "left").select(*alike, "key", F.coalesce("component", "label").alias("component")).checkpoint())
    final = named.join(named.groupBy("component").agg(F.min("key").alias("component_id")), "component").select(*alike, "component_id").checkpoint()
    return (profiles.select("key", *alike).join(final, alike, "left")
                    .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-equal documents."""
    return similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
