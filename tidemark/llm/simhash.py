"""Group texts whose fingerprints differ in few bits.

A bit of a fingerprint is set if it is set in most hashes of the text's word
runs.  Fingerprints with at most four differing bits are linked.  To meet, a
fingerprint is cut into three segments, and each is decoded with the binary
Golay code of length 23: any two segments that differ in up to two bits have a
codeword within distance four in common, and there are at most six such
codewords.  Four errors over three segments leave two segments with at most
two errors together: either one is equal and the other has a codeword in
common, or both have one error.  For the latter, the nearest codeword of each
segment of one fingerprint is always among those near the other's.

Within a bucket only links that connect something new are looked for, so a
large group of near copies takes few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import shared_dir

SEED = 42
MOST_BITS = 4  # that linked fingerprints differ in; the keys are made for this number
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SMALL = 16  # members of buckets that are compared side by side
BLOCK = 50_000  # members of a bucket that one task compares with as many others


def fingerprint(text: bytes, words: int = 4) -> int:
    """Fingerprint of the runs of ``words`` words, repeats included; zero without words."""
    found = text.lower().split()
    run = min(words, len(found))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(found, i, None) for i in range(run)))), repeat(SEED))
    total, n = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, 1 << 16), np.dtype("<u8"))):
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def _syndrome(vectors: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit vectors divided by the generator: zero for codewords."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def _near_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For every syndrome, the error patterns of up to four bits that lead to a codeword, fewest bits first, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.int64)
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
        table[syndrome, count[syndrome]] = pattern
        count[syndrome] += 1
    return table, count


def near_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within distance four of each segment, the nearest first, and which of the six places are used."""
    table, count = _near_patterns()
    syndrome = _syndrome(segments)
    return (segments[:, None] ^ table[syndrome]) >> 11, np.arange(6) < count[syndrome, None]


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet: (position of the fingerprint, key, whether it looks for all others there)."""
    segments = [(prints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64) for first, bits in SEGMENTS]
    near = [near_codewords(s) for s in segments]
    found = []
    for tag, (i, j) in enumerate(permutations(range(3), 2)):  # segment i equal, up to two errors in segment j
        row, place = np.nonzero(near[j][1])
        found.append((row, tag << 40 | segments[i][row] << 12 | near[j][0][row, place], np.ones(len(row), bool)))
    for tag, (i, j) in enumerate(combinations(range(3), 2), 6):  # one error in each
        row, a, b = np.nonzero(near[i][1][:, :, None] & near[j][1][:, None, :])
        found.append((row, tag << 40 | near[i][0][row, a] << 12 | near[j][0][row, b], (a == 0) & (b == 0)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_BITS


def spanning_links(prints: np.ndarray, own: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all members that links connect; of two members, one must be ``own``, and these come first."""
    n_own, links = int(own.sum()), []
    left, reached = np.arange(len(prints)), []
    while len(left):
        if reached:
            now = reached.pop()
        else:
            now, left = int(left[0]), left[1:]
        seen = len(left) if now < n_own else int(np.searchsorted(left, n_own))
        close = _close(prints[left[:seen]], prints[now])
        hits = left[:seen][close].tolist()
        if hits:
            links += zip(repeat(now), hits)
            reached += hits
            left = np.concatenate([left[:seen][~close], left[seen:]])
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the buckets in rows sorted by bucket; one may go on in the next batch."""
    rest = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)
    for batch in batches:
        new = batch.column("bucket").to_numpy(), batch.column("own").to_numpy(zero_copy_only=False), batch.column("print").to_numpy().view(np.uint64)
        bucket, own, prints = (np.concatenate(c) for c in zip(rest, new))
        end = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        yield _links_of(bucket[:end], own[:end], prints[:end])
        rest = bucket[end:], own[end:], prints[end:]
    yield _links_of(*rest)


def _links_of(bucket: np.ndarray, own: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    links = [np.zeros((0, 2), np.int64)]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(bucket)))
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL), sizes))
    for apart in range(1, SMALL):
        at = at[at + apart < len(bucket)]
        at = at[bucket[at] == bucket[at + apart]]
        linked = at[(own[at] | own[at + apart]) & _close(prints[at], prints[at + apart])]
        links.append(np.stack([linked, linked + apart], axis=1))
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        order = start + np.argsort(~own[start:start + size], kind="stable")
        found = spanning_links(prints[order], own[order])
        links.append(order[np.array(found, np.int64).reshape(-1, 2)])
    a, b = prints[np.concatenate(links)].view(np.int64).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _buckets(prints: DataFrame) -> DataFrame:
    """(bucket, own, print); buckets of more than BLOCK members as pairs of blocks, so that all still meet."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            row, bucket, own = bucket_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(own), pa.array(values[row])], ["bucket", "own", "print"])

    # A fingerprint takes about 120 rows here, so even a few megabytes of them need all tasks.
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prints.select("print").repartition(n, "print").mapInArrow(keys, "bucket bigint, own boolean, print bigint")
    hot = (rows.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
               .select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")).checkpoint())
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)))
    # At most a row for BLOCK rows: sent to all tasks, it saves a shuffle of every row.
    return (rows.join(F.broadcast(hot), "bucket", "left")
                .select(F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"), "own", "print"))


def print_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``print``) that differ in at most four bits from one to the next."""
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _buckets(prints).repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links, "a bigint, b bigint")


def fingerprint_components(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, print, component_id) of every row of ``docs``.

    Texts are linked if their fingerprints differ in at most four bits, and
    ``component_id`` is the smallest key reachable over links.  Texts without
    words, missing ones included, have the fingerprint zero and are linked like
    any other.  Keys are integers; rows that repeat a key are all returned.
    """
    shared_dir(docs.sparkSession)

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"") for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "print"])

    rows = (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
                .mapInArrow(prints_of, "key bigint, print bigint").checkpoint())
    distinct = rows.groupBy("print").agg(F.min("key").alias("key")).checkpoint()
    joined = components(print_links(distinct)).toDF("print", "component")
    named = distinct.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print")).checkpoint()
    final = named.join(named.groupBy("component").agg(F.min("key").alias("component_id")), "component").select("print", "component_id")
    return rows.join(final, "print").select(F.col("key").alias(key), "print", "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and its group of documents with close fingerprints."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (fingerprint_components(docs, "doc_id", "text")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
