"""Web archives (WARC) compressed record by record with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary,
then has one frame for each record, so a reader can start at any record.
Equal payloads are stored once: further copies become revisit records that
name the record holding the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.files import read_files, write_file
from tidemark.session import run_dir

VERSION = b"WARC/1.1"
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Header of this writer: size of the payload that a revisit record leaves out.
FULL_SIZE = "X-Full-Payload-Length"
RECORDS = ("name string, at bigint, record_type string, record_id string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes bigint, payload binary, error string")


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": " ".join((uri or "urn:unknown").split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL, FULL_SIZE: str(len(payload))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes], dictionary_bytes: int = 1 << 16, sample_bytes: int = 4_000_000) -> bytes:
    """Compress records into one archive; its dictionary is trained on the first records."""
    sample, size = [], 0
    for r in records:
        if size > sample_bytes:
            break
        sample.append(r)
        size += len(r)
    try:
        # Segment sizes are given, so that training does not search for the best ones.
        dictionary = zstandard.train_dictionary(min(dictionary_bytes, size // 10), sample, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        dictionary = None  # too few records to learn from: an archive may go without
    packer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
    raw = dictionary.as_bytes() if dictionary else b""
    lead = DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw if raw else b""
    return lead + b"".join(map(packer.compress, records))


def frames(archive: bytes, step: int = 1 << 16) -> Iterator[tuple[int, bytes]]:
    """Offset and decompressed content of each record's frame."""
    view, at, dictionary = memoryview(archive), 0, None
    if int.from_bytes(view[:4], "little") == DICTIONARY_FRAME:
        at = 8 + int.from_bytes(view[4:8], "little")
        raw = bytes(view[8:at])
        if int.from_bytes(raw[:4], "little") == ZSTD_FRAME:  # dictionaries may be compressed themselves
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        start, one, parts = at, reader.decompressobj(), []
        while not one.eof:
            if at >= len(view):
                raise ValueError(f"the frame at {start} is cut off")
            piece = view[at:at + step]
            parts.append(one.decompress(piece))
            at += len(piece) - len(one.unused_data)
        yield start, b"".join(parts)


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one record; raises ValueError where header or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ValueError("no WARC header")
    named = [line.partition(":") for line in lines[1:]]
    if not all(colon for _, colon, _ in named):
        raise ValueError("a header line has no colon")
    fields = {k.strip().lower(): v.strip() for k, _, v in named}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing header {min(missing)}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes and its header says {length}")
    block = rest[:-4]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return {"record_type": kind, "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None,
            "payload_bytes": int(fields.get(FULL_SIZE.lower(), len(payload))), "payload": payload}


def read_archives(files: DataFrame, together: int = 8_000_000) -> DataFrame:
    """Records of archives given as (name, content) rows.

    A record that fails its checks gives a row with ``error`` set and the rest
    of the archive is still read; after a damaged frame the archive ends with
    such a row, as the next record's start is unknown.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows, size, at = [], 0, 0
                try:
                    for at, data in frames(content):
                        try:
                            rows.append({"name": name, "at": at} | parse_record(data))
                        except ValueError as e:
                            rows.append({"name": name, "at": at, "error": str(e)})
                        size += len(data)
                        if size > together:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as e:
                    rows.append({"name": name, "at": at, "error": f"damaged archive: {e}"})
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    return files.select("name", "content").mapInPandas(read, RECORDS)


def write_archives(pages: DataFrame, key: str, uri: str, payload: str, folder: str, date: str,
                   smallest_shared: int = 1000, archive_bytes: int = 32_000_000) -> DataFrame:
    """Write every page as a record in archives below ``folder``; returns the manifest (name, records).

    Of equal payloads of at least ``smallest_shared`` bytes the page with the
    largest key is stored; the others revisit it.  A missing payload is empty.
    ``date`` is the capture time written into the records.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Counted per digest before the join, so copies of one page never gather in a task;
    # the checkpoint leaves two plain shuffles to join, which are split where one digest is hot.
    stored = (rows.filter(F.octet_length("payload") >= smallest_shared).groupBy("digest")
                  .agg(F.max("key").alias("stored"), F.count("*").alias("copies"))
                  .filter("copies > 1").select("digest", "stored").checkpoint())
    placed = rows.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(F.col("stored") != F.col("key"), F.col("stored")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for key, uri, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                held.append(record(f"urn:page:{key}", uri, payload, digest, f"urn:page:{refers_to}" if refers_to else None, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"name": [write_file(folder, ".warc.zst", build_archive(held))], "records": [len(held)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"name": [write_file(folder, ".warc.zst", build_archive(held))], "records": [len(held)]})

    return (placed.select("key", "uri", "payload", "digest", F.col("refers_to").cast("string"))
                  .mapInPandas(write, "name string, records bigint").checkpoint())


def archived_pages(spark: SparkSession, sf_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    folder = run_dir(spark, "warc")
    manifest = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), "page_id", "url", "html", folder, date)

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("bigint")

    return read_archives(read_files(spark, folder, manifest)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "error")
