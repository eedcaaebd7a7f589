"""Compress vectors to one byte per part, with integer arithmetic only.

Components become integers, every vector is cut into equal parts, and a part
is stored as the index of its nearest codebook entry.  The nearest entry is
found on Walsh-Hadamard transforms of the zero-padded parts and entries: the
transform multiplies every squared distance by its size, and puts most of the
difference of two vectors into the coefficients with few sign changes.  These
are added up first, and an entry is dropped as soon as its sum exceeds the
whole distance of an entry already known.  All sums are exact, so codes do not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_dir

FIRST = 2  # coefficients added up for all entries before the first are dropped
ROWS = 4096  # parts compared with all entries at once


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, zero-padded to a power of two, by rising number of sign changes."""
    n, length = rows.shape
    size = 1 << max(0, length - 1).bit_length()
    out = np.zeros((n, size), np.int64)
    out[:, :length] = rows
    signs = np.ones((1, 1), np.int64)
    half = 1
    while half < size:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    return out[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every part, the lower one of ties, and the squared distance."""
    found = [_nearest(walsh_hadamard(parts[i:i + ROWS]), walsh_hadamard(entries)) for i in range(0, len(parts), ROWS)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = parts.shape[1]
    sums = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(min(FIRST, size)):
        sums += (parts[:, k, None] - entries[None, :, k]) ** 2
    known = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= known[:, None])
    total = sums[row, entry]
    for k in range(FIRST, size):
        total += (parts[row, k] - entries[entry, k]) ** 2
        left = total <= known[row]
        row, entry, total = row[left], entry[left], total[left]
    # The known entry itself is never dropped, so every part has a row left.
    order = np.lexsort((entry, total, row))
    first = order[np.concatenate([[True], row[order][1:] != row[order][:-1]])]
    return entry[first], total[first] // size


def _integers(batch: pa.RecordBatch, scale: int, parts: int) -> np.ndarray:
    """The vectors of a batch as integers: rows, parts, positions."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * scale).astype(np.int64).reshape(batch.num_rows, parts, -1)


def usable_vectors(rows: DataFrame, vector: str, length: int, parts: int, scale: int) -> DataFrame:
    """Rows whose ``vector`` has ``length`` finite components, small enough for exact sums."""
    size = 1 << max(0, length // parts - 1).bit_length()
    largest = math.isqrt((1 << 61) // size ** 2) / scale
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < largest, F.lit(False)) & ~F.isnan(x))
    return rows.filter((F.size(vector) == length) & fine)


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4,
                  scale: int = 1024) -> np.ndarray:
    """Codebooks (part, entry, position) fitted to all ``vectors``.

    They start as the parts of the vectors with the smallest keys; each round
    moves every entry to the mean, rounded down, of the parts nearest to it.
    Every task adds up its own parts, so only sums are shuffled, and only the
    codebooks come to the driver.  Without a usable vector they are empty.
    The first vector by key that has finite components sets the length.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    first = rows.filter((F.size("vector") > 0) & finite).orderBy("key", "vector").select(F.size("vector").alias("n")).first()
    if first is None:
        return np.zeros((parts, 0, 0), np.int64)
    if first.n % parts:
        raise ValueError(f"vectors of length {first.n} cannot be cut into {parts} equal parts")
    rows = usable_vectors(rows, "vector", first.n, parts, scale)
    start = [r.vector for r in rows.orderBy("key", "vector").limit(entries).collect()]
    width = first.n // parts
    books = np.floor(np.array(start) * scale).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = (rows.select("vector").mapInArrow(_part_sums(books, scale), "part int, entry int, n bigint, total array<bigint>")
                    .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
        books = books.copy()
        for r in sums.toLocalIterator():
            books[r.part, r.entry] = np.array(r.total) // r.n
    return books


def _part_sums(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            cut = _integers(batch, scale, len(books))
            for part, book in enumerate(books):
                nearest, _ = nearest_entries(cut[:, part], book)
                counts[part] += np.bincount(nearest, minlength=len(book))
                np.add.at(totals[part], nearest, cut[:, part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                          pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return add_up


def encode_vectors(vectors: DataFrame, key: str, vector: str, books: np.ndarray, group: str | None = None, scale: int = 1024) -> DataFrame:
    """(key, group, code, error) of every usable row: two hex digits per part, and the squared distance to the entries.

    Rows whose vector is missing, has another length than the codebooks, or
    holds missing, infinite or too large components (above 90,000 for parts of
    16) are left out.  Rows that repeat a key are all kept.  ``group`` names a
    column to carry along; other columns are not read.
    """
    parts, entries, width = books.shape
    kind = dict(vectors.dtypes)
    rows = vectors.select(F.col(key).alias("key"), (F.col(group) if group else F.lit(None).cast("string")).alias("group"),
                          F.col(vector).cast("array<double>").alias("vector"))
    schema = f"key {kind[key]}, group {kind[group] if group else 'string'}, code string, error bigint"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _integers(batch, scale, parts)
            found = [nearest_entries(cut[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("group"), pa.array([bytes(c).hex() for c in codes], pa.string()),
                                              pa.array(sum(error for _, error in found))], ["key", "group", "code", "error"])

    if not entries:
        return vectors.sparkSession.createDataFrame([], schema)
    return usable_vectors(rows, "vector", parts * width, parts, scale).mapInArrow(encode, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings that share its label."""
    shared_dir(spark)
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    books = fit_codebooks(vectors, "vec_id", "embedding")
    coded = encode_vectors(vectors, "vec_id", "embedding", books, group="label").checkpoint()
    sums = coded.groupBy(F.col("group").alias("_group")).agg(F.sum("error").alias("label_error"))
    return (coded.join(sums, F.col("group").eqNullSafe(F.col("_group")))
                 .select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
