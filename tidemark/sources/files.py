"""File sources and sinks of the archive stages.

* Crawl index files: one JSON object per line; blank or malformed lines are
  skipped, every field is read as text, and each record is tagged with the
  name of the file it came from.
* Row files: tab-separated text with a header line, written without quoting
  or escaping, a missing value written as the text ``None``.  Read with
  quoting off so quote characters inside titles stay as they are.
* Archived body files: one gzip file per capture, named by its capture key.

All readers take explicit schemas, so nothing is inferred by scanning the
data, and all of them split large inputs across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import CC_ROWS, WB_ROWS

# Fields of a crawl index record, as named in the index files.
INDEX_FIELDS = ("url", "timestamp", "mime", "mime-detected", "status", "filename", "offset", "length")

INDEX_FILE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in INDEX_FIELDS]
                                 + [T.StructField("_malformed", T.StringType(), True)])

# Text written for a missing value in row files.
MISSING_TEXT = "None"


def read_index_files(spark: SparkSession, path: str, coll: str | None = None) -> DataFrame:
    """Crawl index records of the JSON-lines files below ``path``.

    Columns follow the ``index_records`` table: ``mime-detected`` becomes
    ``mime_detected``, ``source_file`` is the file name and ``coll`` the
    crawl id given (or the parent folder name).  Numbers in the files are
    kept as their text.
    """
    raw = (spark.read.schema(INDEX_FILE_SCHEMA)
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed")
                .option("primitivesAsString", True)
                .json(path)
                .withColumn("_file", F.col("_metadata.file_path")))
    good = raw.filter(F.col("_malformed").isNull() & F.col("url").isNotNull())
    folder = F.element_at(F.split("_file", "/"), -2)
    return good.select(
        "url", "timestamp", "mime", F.col("`mime-detected`").alias("mime_detected"), "status",
        "filename", "offset", "length",
        (F.lit(coll) if coll is not None else folder).alias("coll"),
        F.element_at(F.split("_file", "/"), -1).alias("source_file"))


# Tab-separated text as the row files hold it: header line, no quoting or
# escaping, edge blanks and empty text kept, missing values as ``None``.
_TEXT_OPTIONS = {"sep": "\t", "header": "true", "quote": "\u0000", "escape": "\u0000",
                 "nullValue": MISSING_TEXT, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}


def _row_schema(kind: str) -> T.StructType:
    base = CC_ROWS if kind == "bulk" else WB_ROWS
    return T.StructType([f for f in base.fields if f.name != "loaded_at"])


def read_row_files(spark: SparkSession, path: str, kind: str = "bulk") -> DataFrame:
    """Bulk (``kind='bulk'``) or rich (``'rich'``) listing rows of the
    tab-separated files below ``path`` (plain or gzip).

    Quoting is off; empty text and the text ``None`` both read as NULL,
    since either marks a missing value in these files.
    """
    schema = _row_schema(kind)
    return spark.read.schema(schema).options(**_TEXT_OPTIONS).option("mode", "PERMISSIVE").csv(path)


def write_row_files(rows: DataFrame, path: str, kind: str = "bulk", compress: bool = True) -> None:
    """Append listing rows as tab-separated files (gzip unless told not to)."""
    cols = [f.name for f in _row_schema(kind).fields]
    w = rows.select(*cols).write.mode("append").options(**_TEXT_OPTIONS)
    if compress:
        w = w.option("compression", "gzip")
    w.csv(path)


def read_body_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived bodies stored one gzip file per capture: (key, content,
    fetched_at), the key being the file name without ``.gz``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
                  .option("recursiveFileLookup", True).load(path))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.regexp_replace(name, r"\.gz$", "").alias("key"), "content",
                        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"))
