"""Resumable parse of newly committed archived bodies into bulk listing rows.

Only bodies with a successful fetch in the journal, and not parsed before,
are decoded (the cheap key filters run before the Python decode).  Work is
split into key-hash chunks; each chunk is written in one commit that holds
its listing rows and one marker row per body, so a stopped run loses at most
the chunk in flight and a restart skips every body already written.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import keys as K
from tidemark.operators.extract import card_rows
from tidemark.plans.archive import body_metadata, committed_keys
from tidemark.sources.bodies import decode_bodies
from tidemark.sources.payloads import item_rows, listing_rows
from tidemark.sources.store import RunStore
from tidemark.sources.tables import read_table, zoned_timestamps

BULK_COLUMNS = ["guid", "title", "price", "capture_ts", "source", "country", "bodyhash", "loaded_at"]
BODIES_PER_COMMIT = 1_000_000


def parse_decoded(decoded: DataFrame) -> DataFrame:
    """Bulk rows of decoded bodies with metadata (key, kind, text, timestamp,
    country): HTML cards and API item / listing payloads."""
    html = decoded.filter(F.col("kind") == "html")
    cards = (card_rows(html).join(decoded.select("key", "timestamp", "country"), "key")
             .select("guid", "title", "price", F.col("timestamp").alias("capture_ts"),
                     F.lit("cc_html").alias("source"), "country", F.col("key").alias("bodyhash")))
    js = decoded.filter(F.col("kind") == "json").select(
        "key", F.col("text").alias("payload"), F.col("timestamp").alias("capture_ts"), "country")
    items = item_rows(js, "payload", carry=("key",)).select(
        "guid", "title", "price", "capture_ts", F.lit("cc_api").alias("source"), "country",
        F.col("key").alias("bodyhash"))
    lists = listing_rows(js, "payload", carry=("key",)).select(
        "guid", "title", F.col("price_text").alias("price"), "capture_ts", F.lit("cc_api").alias("source"),
        "country", F.col("key").alias("bodyhash"))
    return cards.unionByName(items).unionByName(lists)


def bulk_store(spark: SparkSession, path: str) -> RunStore:
    """The store of parsed rows below ``path``, keyed by the body they come from."""
    return RunStore(spark, path, ("bodyhash",))


def refresh_bulk_rows(spark: SparkSession, root: str, store: RunStore, bodies: DataFrame | None = None,
                      bodies_per_commit: int = BODIES_PER_COMMIT) -> int:
    """Parse the fetched ``bodies`` (by default all) that neither ``cc_rows`` nor the store has; returns their number."""
    bodies = read_table(spark, root, "bodies") if bodies is None else bodies
    parsed = read_table(spark, root, "cc_rows").select(F.col("bodyhash").alias("key"))
    open_keys = (bodies.select("key").join(committed_keys(read_table(spark, root, "fetch_journal")), "key", "left_semi")
                       .join(parsed, "key", "left_anti").withColumnRenamed("key", "bodyhash"))
    todo = store.missing(open_keys).withColumnRenamed("bodyhash", "key").checkpoint()
    n = todo.count()
    chunks = math.ceil(n / bodies_per_commit)
    metadata = body_metadata(spark, root, todo).select("key", "timestamp", "country").checkpoint() if n else None
    for chunk in range(chunks):
        part = bodies.join(todo.filter(K.key_bucket("key", chunks) == chunk), "key", "left_semi")
        decoded = decode_bodies(part).join(metadata, "key", "left").checkpoint()
        marker = [F.lit(None).cast("string").alias(c) for c in ("guid", "title", "price")]
        markers = decoded.select(*marker, F.col("timestamp").alias("capture_ts"), F.lit("marker").alias("source"), "country",
                                 F.col("key").alias("bodyhash"))
        # One load time per commit, fixed before the write: a retried task
        # stamps its rows like every other task of the commit.
        loaded = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        store.append(parse_decoded(decoded).unionByName(markers).withColumn("loaded_at", F.lit(loaded).cast("timestamp_ntz")))
    return n


def parsed_rows(store: RunStore) -> DataFrame:
    """The listing rows of all stored bodies."""
    return zoned_timestamps(store.rows().filter(F.col("source") != "marker").select(*BULK_COLUMNS))
