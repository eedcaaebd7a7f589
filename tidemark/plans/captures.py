"""Crawl index jobs: classify, key, de-duplicate and bucket captures.

Reads ``index_records`` (and ``fetch_journal`` / ``host_countries``).  The
manifest is the list of captures worth fetching: junk dropped, one capture
per (url, timestamp), keyed by the SHA-1 of its file location and assigned to
one of 20 fetch-worker buckets.

Each job has a DuckDB SQL statement beside it that states the same result
over the raw tables; the tests compare both.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import keys as K
from tidemark.functions import urls as U
from tidemark.operators.ranking import global_row_number, top_k_per_group
from tidemark.session import run_dir
from tidemark.sources.tables import bounded_broadcast, read_table

# Order of the fetch queue: API first, then listing pages, category pages and
# other API paths.
FETCH_PRIORITY = ("api", "item_html", "cat_html", "api_other")

# Default selection of fetchable captures: the primary marketplace host, 2024.
CAPTURE_FILTER = {"prefix": "https://bazaaro-ke.example/", "date_from": "20240101",
                  "date_to": "20241231"}

TOP_PAGES_PER_HOST = 200
RECENT_CRAWLS = 3


# --------------------------------------------------------------------------
# Shared SQL: index records with their class.

CLASSIFIED_CTE = r"""
ir_p AS (SELECT *, lower(regexp_replace(url, '[?#].*$', '')) AS _path,
                lower(coalesce(mime_detected, mime, '')) AS _m FROM index_records),
ir_b AS (SELECT *, regexp_extract(_path, '[^/]*$') AS _base FROM ir_p),
ir_s AS (SELECT *, regexp_replace(_base, '\.[^.]*$', '') AS _seg FROM ir_b),
classified AS (
  SELECT * EXCLUDE (_path, _m, _base, _seg),
    CASE WHEN contains(_path, 'api_web/v1/') THEN
           CASE WHEN contains(_path, '/item') OR contains(_path, '/listing') THEN 'api' ELSE 'api_other' END
         WHEN _base = 'robots.txt' OR contains(_base, 'sitemap') OR ends_with(_base, '.xml') THEN 'junk'
         WHEN starts_with(_m, 'text/html') THEN
           CASE WHEN length(CASE WHEN contains(_seg, '-') THEN regexp_extract(_seg, '[^-]*$') ELSE '' END)
                     BETWEEN 18 AND 32 THEN 'item_html' ELSE 'cat_html' END
         ELSE 'junk' END AS cls
  FROM ir_s)
"""

MANIFEST_CTE = CLASSIFIED_CTE + r""",
keyed AS (SELECT *, sha1(filename || ':' || "offset" || ':' || length) AS key
          FROM classified WHERE filename IS NOT NULL AND cls <> 'junk'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY url, timestamp ORDER BY key) AS _rn FROM keyed),
manifest AS (
  SELECT key, CAST((('0x' || substr(key, 1, 8))::BIGINT % 20) AS INTEGER) AS bucket, cls, url, timestamp,
         coalesce(mime_detected, mime) AS mime, filename, "offset", length, coll
  FROM ranked WHERE _rn = 1)
"""


def classified_records(spark: SparkSession, root: str) -> DataFrame:
    ir = read_table(spark, root, "index_records")
    return ir.withColumn("cls", U.capture_class("url", "mime", "mime_detected"))


# --------------------------------------------------------------------------

def url_classify(spark: SparkSession, root: str) -> DataFrame:
    """Class of every index record (api, api_other, item_html, cat_html, junk)."""
    return classified_records(spark, root).select("url", "mime_detected", "mime", "cls")


URL_CLASSIFY_SQL = "WITH " + CLASSIFIED_CTE + "SELECT url, mime_detected, mime, cls FROM classified"


def capture_key_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Capture key and fetch bucket of every record that has a file location."""
    ir = read_table(spark, root, "index_records").filter(F.col("filename").isNotNull())
    key = K.capture_key("filename", "offset", "length")
    return (ir.select("filename", "offset", "length", key.alias("key"))
              .withColumn("bucket", K.key_bucket("key")))


CAPTURE_KEY_BUCKET_SQL = r"""
SELECT filename, "offset", length, key, CAST((('0x' || substr(key, 1, 8))::BIGINT % 20) AS INTEGER) AS bucket
FROM (SELECT *, sha1(filename || ':' || "offset" || ':' || length) AS key
      FROM index_records WHERE filename IS NOT NULL)
"""


MANIFEST_COLUMNS = ["key", "bucket", "cls", "url", "timestamp", "mime", "filename", "offset",
                    "length", "coll"]


_LOCATION = ["filename", "offset", "length"]
_KEPT_FIELDS = ["key", "cls", "mime", *_LOCATION, "coll"]


def capture_groups(spark: SparkSession, root: str, located: bool = True) -> DataFrame:
    """Index records reduced to one row per manifest entry plus counter rows.

    Records with a file location and a non-junk class are grouped by (url,
    timestamp) and keep the capture with the smallest key; junk records and
    records without a file collapse to one group each (NULL url and
    timestamp).  Every group carries its record count, so the manifest and
    its counters come from one scan and one shuffle.

    Without ``located``, the same captures are kept but their file locations
    are not shuffled.  A key stands for its location, so only captures without
    a key are still told apart by it.
    """
    ir = classified_records(spark, root)
    kind = (F.when(F.col("filename").isNull(), F.lit("no_file"))
             .when(F.col("cls") == "junk", F.lit("junk")).otherwise(F.lit("kept")))
    rows = (ir.withColumn("kind", kind)
              .withColumn("key", K.capture_key("filename", "offset", "length"))
              .withColumn("mime", U.effective_mime("mime", "mime_detected")))
    if not located:
        rows = rows.withColumns({c: F.when(F.col("key").isNull(), F.col(c)) for c in _LOCATION})
    best = F.when(F.col("kind") == "kept", F.struct(*[F.col(c) for c in _KEPT_FIELDS]))
    return (rows.groupBy("kind",
                         F.when(F.col("kind") == "kept", F.col("url")).alias("url"),
                         F.when(F.col("kind") == "kept", F.col("timestamp")).alias("timestamp"))
                .agg(F.count(F.lit(1)).alias("records"), F.min(best).alias("_r")))


def manifest_of(groups: DataFrame) -> DataFrame:
    kept = groups.filter(F.col("kind") == "kept")
    return (kept.select("url", "timestamp", *[F.col(f"_r.{c}").alias(c) for c in _KEPT_FIELDS])
                .withColumn("bucket", K.key_bucket("key")).select(*MANIFEST_COLUMNS))


def counters_of(groups: DataFrame) -> DataFrame:
    """kept / junk / duplicate / no-file counts from ``capture_groups``."""
    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("records"))), F.lit(0))
    s = groups.agg(total("junk").alias("junk"), F.count_if(F.col("kind") == "kept").alias("kept"),
                   total("kept").alias("_other"), total("no_file").alias("no_file"))
    return s.select(
        (F.col("junk") + F.col("_other")).cast("bigint").alias("total"),
        F.col("kept").cast("bigint").alias("kept"),
        F.col("junk").cast("bigint").alias("junk"),
        (F.col("_other") - F.col("kept")).cast("bigint").alias("dup"),
        F.col("no_file").cast("bigint").alias("no_file"),
    )


def manifest_frame(spark: SparkSession, root: str, located: bool = True) -> DataFrame:
    """The capture manifest as a lazy plan (see ``capture_manifest``), with or without file locations."""
    manifest = manifest_of(capture_groups(spark, root, located))
    return manifest if located else manifest.drop(*_LOCATION)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest with one folder per fetch bucket.

    Every task writes its share of each bucket, so no bucket is funnelled
    through a single task whatever the input size.
    """
    # Static: buckets of an earlier manifest at this path do not stay behind.
    manifest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)


def capture_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Build the capture manifest, write it by bucket, report the counters.

    Junk captures are dropped, then one capture is kept per (url, timestamp):
    the one with the smallest key, so the result does not depend on row order.
    The grouped records are checkpointed once; the manifest and the counters
    (kept, junk, duplicates) are both written from them.
    """
    out = run_dir(spark, "capture_manifest")
    groups = capture_groups(spark, root).checkpoint(eager=True)
    write_manifest(manifest_of(groups), f"{out}/manifest")
    counters_of(groups).coalesce(1).write.mode("overwrite").json(f"{out}/counters")
    return spark.read.parquet(f"{out}/manifest").select(*MANIFEST_COLUMNS) \
                .withColumn("bucket", F.col("bucket").cast("int"))


CAPTURE_MANIFEST_SQL = "WITH " + MANIFEST_CTE + "SELECT * FROM manifest"


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Manifest captures per fetch bucket."""
    return manifest_frame(spark, root).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


BUCKET_COUNTS_SQL = "WITH " + MANIFEST_CTE + "SELECT bucket, count(*) AS n FROM manifest GROUP BY bucket"


def partition_counters(spark: SparkSession, root: str) -> DataFrame:
    """Records kept, dropped as junk, dropped as duplicates, and without file."""
    return counters_of(capture_groups(spark, root))


PARTITION_COUNTERS_SQL = "WITH " + CLASSIFIED_CTE + r"""
, f AS (SELECT * FROM classified WHERE filename IS NOT NULL),
o AS (SELECT * FROM f WHERE cls <> 'junk')
SELECT (SELECT count(*) FROM f) AS total,
       (SELECT count(*) FROM (SELECT DISTINCT url, timestamp FROM o)) AS kept,
       (SELECT count(*) FROM f WHERE cls = 'junk') AS junk,
       (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT url, timestamp FROM o)) AS dup,
       (SELECT count(*) FROM index_records WHERE filename IS NULL) AS no_file
"""


def url_host_country(spark: SparkSession, root: str) -> DataFrame:
    """Host of every index record with its country and currency; unmapped
    hosts keep NULLs so they can be counted."""
    ir = read_table(spark, root, "index_records")
    hosts = ir.groupBy(U.url_host("url").alias("host")).agg(F.count(F.lit(1)).alias("n"))
    lookup = bounded_broadcast(read_table(spark, root, "host_countries"))
    return hosts.join(lookup, "host", "left").select("host", "country", "currency", "n")


URL_HOST_COUNTRY_SQL = r"""
SELECT h.host, c.country, c.currency, h.n
FROM (SELECT lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host, count(*) AS n
      FROM index_records GROUP BY 1) h
LEFT JOIN host_countries c ON c.host = h.host
"""


def url_listing_id(spark: SparkSession, root: str) -> DataFrame:
    """Listing id of every distinct index URL ('-m' run, else URL hash)."""
    urls = read_table(spark, root, "index_records").select("url").distinct()
    return urls.select("url", U.listing_id("url").alias("listing_id"))


URL_LISTING_ID_SQL = r"""
SELECT url, coalesce(nullif(regexp_extract(url, '-m([A-Za-z0-9]{15,})', 1), ''), substr(md5(url), 1, 16)) AS listing_id
FROM (SELECT DISTINCT url FROM index_records)
"""


def url_tail_id(spark: SparkSession, root: str) -> DataFrame:
    """Legacy tail id of every distinct index URL."""
    urls = read_table(spark, root, "index_records").select("url").distinct()
    return urls.select("url", U.tail_id("url").alias("tail_id"))


URL_TAIL_ID_SQL = r"""
SELECT url, nullif(regexp_extract(
         regexp_replace(regexp_extract(regexp_replace(regexp_replace(url, '[?#].*$', ''), '/+$', ''), '[^/]*$'),
                        '\.html$', ''),
         '([A-Za-z0-9_-]{18,32})$', 1), '') AS tail_id
FROM (SELECT DISTINCT url FROM index_records)
"""


def _category_page_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = classified_records(spark, root)
    return rows.filter((F.col("cls") == "cat_html") & ~U.has_listing_id("url")
                       & (F.size(F.split("url", "/")) <= 5))


def category_pages(spark: SparkSession, root: str) -> DataFrame:
    """Index records of category pages: no listing id and a short path."""
    return _category_page_rows(spark, root).select("url", "timestamp")


CATEGORY_PAGES_SQL = "WITH " + CLASSIFIED_CTE + r"""
SELECT url, timestamp FROM classified
WHERE cls = 'cat_html' AND NOT regexp_matches(url, '-m[A-Za-z0-9]{15,}') AND len(string_split(url, '/')) <= 5
"""


def select_captures(ir: DataFrame, prefix: str, date_from: str, date_to: str) -> DataFrame:
    """Fetchable HTML captures with status 200 for a URL prefix and a date range."""
    mime = F.lower(U.effective_mime("mime", "mime_detected"))
    day = F.substring("timestamp", 1, 8)
    return ir.filter((F.col("status") == "200") & mime.startswith("text/html")
                     & F.col("url").startswith(prefix) & F.col("filename").isNotNull()
                     & F.col("timestamp").isNotNull() & day.between(date_from, date_to))


def capture_filters(spark: SparkSession, root: str) -> DataFrame:
    """HTML captures of the primary host in 2024 with status 200."""
    ir = read_table(spark, root, "index_records")
    return select_captures(ir, **CAPTURE_FILTER).select("url", "timestamp", "filename")


CAPTURE_FILTERS_SQL = r"""
SELECT url, timestamp, filename FROM index_records
WHERE status = '200' AND starts_with(lower(coalesce(mime_detected, mime)), 'text/html')
  AND starts_with(url, 'https://bazaaro-ke.example/') AND filename IS NOT NULL
  AND timestamp IS NOT NULL AND substr(timestamp, 1, 8) BETWEEN '20240101' AND '20241231'
"""


def domain_crawl_counts(spark: SparkSession, root: str) -> DataFrame:
    """Index records and HTML records per host (without 'www.') and crawl."""
    rows = classified_records(spark, root)
    html = F.col("cls").isin("item_html", "cat_html")
    return (rows.groupBy(U.url_host_no_www("url").alias("host"), "coll")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(html).alias("n_html")))


DOMAIN_CRAWL_COUNTS_SQL = "WITH " + CLASSIFIED_CTE + r"""
SELECT regexp_replace(lower(regexp_extract(url, '://([^/:?#]*)', 1)), '^www\.', '') AS host, coll,
       count(*) AS n, count(*) FILTER (WHERE cls IN ('item_html', 'cat_html')) AS n_html
FROM classified GROUP BY 1, 2
"""


def recent_crawls(spark: SparkSession, root: str) -> DataFrame:
    """The most recent crawl ids (descending as text) with their record counts."""
    ir = read_table(spark, root, "index_records")
    per = ir.groupBy("coll").agg(F.count(F.lit(1)).alias("n"))
    return per.orderBy(F.col("coll").desc()).limit(RECENT_CRAWLS)


RECENT_CRAWLS_SQL = r"""
SELECT coll, count(*) AS n FROM index_records GROUP BY coll ORDER BY coll DESC LIMIT 3
"""


def top_pages_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """First category page captures per host, oldest first."""
    rows = _category_page_rows(spark, root).withColumn("host", U.url_host("url"))
    order = [F.col("timestamp").asc_nulls_last(), F.col("url"), F.col("filename"), F.col("offset")]
    top = top_k_per_group(rows, ["host"], order, TOP_PAGES_PER_HOST)
    return top.select("host", "url", "timestamp", F.col("rn").cast("int"))


TOP_PAGES_PER_DOMAIN_SQL = "WITH " + CLASSIFIED_CTE + r"""
, cp AS (SELECT *, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host FROM classified
         WHERE cls = 'cat_html' AND NOT regexp_matches(url, '-m[A-Za-z0-9]{15,}') AND len(string_split(url, '/')) <= 5),
r AS (SELECT host, url, timestamp,
             row_number() OVER (PARTITION BY host ORDER BY timestamp ASC NULLS LAST, url, filename, "offset") AS rn
      FROM cp)
SELECT host, url, timestamp, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 200
"""


def stub_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stub listing rows from listing-page URLs when no body is available.

    The price is unknown, so it is NULL rather than zero.
    """
    rows = classified_records(spark, root)
    per = (rows.groupBy("url")
               .agg(F.max((F.col("cls") == "item_html").cast("int")).alias("_item"),
                    F.min("timestamp").alias("first_capture"))
               .filter(F.col("_item") == 1))
    segs = F.filter(F.split(U.url_path("url"), "/"), lambda s: s != "")
    word = F.coalesce(U.capitalize_first(F.element_at(segs, 1)), F.lit("Unknown"))
    return per.select("url", U.listing_id("url").alias("listing_id"), word.alias("category_word"),
                      F.lit(None).cast("double").alias("price"), "first_capture")


STUB_LISTINGS_SQL = "WITH " + CLASSIFIED_CTE + r"""
, per AS (SELECT url, min(timestamp) AS first_capture FROM classified GROUP BY url
          HAVING bool_or(cls = 'item_html')),
seg AS (SELECT *, list_filter(string_split(regexp_extract(regexp_replace(url, '[?#].*$', ''),
                  '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1), '/'), lambda s: s <> '') AS segs FROM per)
SELECT url, coalesce(nullif(regexp_extract(url, '-m([A-Za-z0-9]{15,})', 1), ''), substr(md5(url), 1, 16)) AS listing_id,
       CASE WHEN len(segs) = 0 THEN 'Unknown' ELSE upper(substr(segs[1], 1, 1)) || substr(segs[1], 2) END AS category_word,
       CAST(NULL AS DOUBLE) AS price, first_capture
FROM seg
"""


def fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Manifest captures still to fetch, ranked in fetch priority order.

    Keys with at least one successful journal row are skipped (anti join);
    failed or skipped attempts stay queued.  The rank is global and gap-free.
    """
    manifest = manifest_frame(spark, root, located=False)
    done = (read_table(spark, root, "fetch_journal").filter(F.col("status") == "ok")
            .select("key").distinct())
    todo = manifest.join(done, "key", "left_anti")
    prio = F.lit(len(FETCH_PRIORITY))
    for i, c in reversed(list(enumerate(FETCH_PRIORITY))):
        prio = F.when(F.col("cls") == c, F.lit(i)).otherwise(prio)
    todo = todo.select("key", "cls", "url", "coll", "timestamp", prio.alias("_prio"))
    ranked = global_row_number(todo, [F.col("_prio").asc(), F.col("timestamp").desc_nulls_last(),
                                      F.col("key").asc()])
    return ranked.select("key", "cls", "url", "coll", "rank")


FETCH_QUEUE_SQL = "WITH " + MANIFEST_CTE + r"""
, todo AS (SELECT * FROM manifest WHERE key NOT IN (SELECT key FROM fetch_journal WHERE status = 'ok'))
SELECT key, cls, url, coll,
       row_number() OVER (ORDER BY CASE cls WHEN 'api' THEN 0 WHEN 'item_html' THEN 1 WHEN 'cat_html' THEN 2
                                            WHEN 'api_other' THEN 3 ELSE 4 END,
                                   timestamp DESC NULLS LAST, key) AS rank
FROM todo
"""


def pairs_to_collect(requested: DataFrame, index: DataFrame) -> DataFrame:
    """(host, coll) pairs of ``requested`` that have no record in ``index`` yet.

    A collection run asks a crawl index for the captures of several hosts in
    several crawls; pairs already present in the collected records are
    skipped.  Hosts compare lower-cased and without a leading ``www.``.  The
    collected side is reduced to its distinct pairs before the anti join.
    """
    def bare(host: Column) -> Column:
        return F.regexp_replace(F.lower(F.trim(host)), r"^www\.", "")

    have = index.select(U.url_host_no_www("url").alias("_h"), F.col("coll").alias("_c")).distinct()
    want = requested.withColumn("_h", bare(F.col("host"))).withColumn("_c", F.col("coll"))
    return want.join(have, ["_h", "_c"], "left_anti").drop("_h", "_c")


def requested_pairs_to_collect(spark: SparkSession, root: str) -> DataFrame:
    """Requested (host, coll) pairs that the crawl index does not hold yet, with their earliest request."""
    host = F.regexp_replace(F.lower(F.trim("host")), r"^www\.", "")
    requested = (read_table(spark, root, "crawl_requests").select(host.alias("host"), "coll", "requested_at")
                 .filter("host != '' AND coll != ''").groupBy("host", "coll").agg(F.min("requested_at").alias("requested_at")))
    have = read_table(spark, root, "index_records").select(F.lower(U.url_host_no_www("url")).alias("host"), "coll").distinct()
    return requested.join(have, ["host", "coll"], "left_anti").withColumn("requested_at", F.col("requested_at").cast("timestamp"))
