"""Readers for the archive tables, with explicit schemas for the text stages.

Every table lives as ``<root>/<name>.parquet``.  Reading with an explicit
schema means no inference pass over 100 TB and a stable plan; Catalyst still
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S, True) for n in names])


# Crawl index: every field is text as the index service returns it.
INDEX_RECORDS = _text("url", "timestamp", "mime", "mime_detected", "status",
                      "filename", "offset", "length", "coll", "source_file")

BODIES = T.StructType([
    T.StructField("key", _S, True),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
])

FETCH_JOURNAL = _text("key", "cls", "url", "ts", "status")

CDX_PAGES = T.StructType([
    T.StructField("host", _S, True),
    T.StructField("page", T.LongType(), True),
    T.StructField("body", _S, True),
])

API_PAYLOADS = _text("capture_ts", "original", "mimetype", "country", "payload")

CC_ROWS = T.StructType(
    [T.StructField(n, _S, True) for n in
     ("guid", "title", "price", "capture_ts", "source", "country", "bodyhash")]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)])

WB_TEXT_COLUMNS = ("guid", "title", "price", "date_created", "date_moderated", "date_edited",
                   "seller_id", "seller_name", "phone", "category_id", "category_name",
                   "count_views", "fav_count", "adverts_count", "feedback_count", "rating",
                   "boost_badge", "capture_ts", "image_urls", "source", "country")

WB_ROWS = T.StructType([T.StructField(n, _S, True) for n in WB_TEXT_COLUMNS]
                       + [T.StructField("loaded_at", T.TimestampNTZType(), True)])

LISTING_RECORDS = T.StructType([
    T.StructField("guid", _S, True),
    T.StructField("title", _S, True),
    T.StructField("price_original", T.DoubleType(), True),
    T.StructField("currency", _S, True),
    T.StructField("price_kes", T.DoubleType(), True),
    T.StructField("location", _S, True),
    T.StructField("category", _S, True),
    T.StructField("subcategory", _S, True),
    T.StructField("domain", _S, True),
    T.StructField("url", _S, True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("crawl_source", _S, True),
    T.StructField("listing_id", _S, True),
    T.StructField("description", _S, True),
    T.StructField("seller_name", _S, True),
    T.StructField("image_count", T.LongType(), True),
])

FX_RATES = T.StructType([
    T.StructField("currency", _S, True),
    T.StructField("rate", T.DoubleType(), True),
    T.StructField("as_of", T.DateType(), True),
])

HOST_COUNTRIES = _text("host", "country", "currency")

POPULARITY_WEIGHTS = T.StructType([
    T.StructField("kind", _S, True),
    T.StructField("key", _S, True),
    T.StructField("weight", T.DoubleType(), True),
])

PRICE_SYMBOLS = _text("symbol", "currency")

SCHEMAS: dict[str, T.StructType] = {
    "index_records": INDEX_RECORDS,
    "bodies": BODIES,
    "fetch_journal": FETCH_JOURNAL,
    "cdx_pages": CDX_PAGES,
    "api_payloads": API_PAYLOADS,
    "cc_rows": CC_ROWS,
    "wb_rows": WB_ROWS,
    "listing_records": LISTING_RECORDS,
    "fx_rates": FX_RATES,
    "host_countries": HOST_COUNTRIES,
    "popularity_weights": POPULARITY_WEIGHTS,
    "price_symbols": PRICE_SYMBOLS,
}

# Lookups are fixed-size dimension tables; they may be broadcast once their
# row count is checked (see ``bounded_broadcast``).
LOOKUP_MAX_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned as is and the join shuffles (AQE may
    still pick a broadcast from run-time sizes).  The count reads Parquet
    footers only for a plain lookup scan.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """Present wall-clock (``timestamp_ntz``) output columns as ``timestamp``.

    Jobs compute on wall-clock times so results never depend on the session
    time zone; at the output the same wall-clock value is typed as a session
    timestamp, the type readers of the tables expect.
    """
    cols = [F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)
