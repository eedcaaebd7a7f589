"""Jobs over archived bodies, the fetch journal, CDX pages and API payloads.

Bodies are decoded once (the only Python step, Arrow-batched) and everything
downstream is Catalyst: payload kind, anchors, text, cards, JSON rows.
Filters that need no payload (journal state, already-parsed keys) run before
the decode, since Spark cannot push a filter through a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import keys as K
from tidemark.functions import urls as U
from tidemark.operators.dedup import keep_first
from tidemark.operators.elements import listing_cards
from tidemark.operators.extract import anchors, card_rows as _card_rows, page_text as _page_text
from tidemark.plans.bulk import symbol_amounts
from tidemark.plans.captures import classified_records, manifest_frame
from tidemark.session import shared_dir
from tidemark.sources.bodies import decode_bodies
from tidemark.sources.cdx import cdx_rows, url_key
from tidemark.sources.payloads import ITEM_COLUMNS, LISTING_COLUMNS, item_rows, listing_rows
from tidemark.sources.store import RunStore
from tidemark.sources.tables import LOOKUP_MAX_ROWS, bounded_broadcast, read_table, zoned_timestamps


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_bodies(read_table(spark, root, "bodies"))


def _html(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).filter(F.col("kind") == "html")


def body_decode(spark: SparkSession, root: str) -> DataFrame:
    """Payload text and kind of every archived body; undecodable ones have
    ok false and NULL text."""
    return _decoded(spark, root).select("key", "ok", "kind", "text")


def anchor_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of the HTML bodies with href and inner markup, in page order."""
    return anchors(_html(spark, root))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each HTML body, blank runs collapsed, cut to 220 characters."""
    return _page_text(_html(spark, root))


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards (id, title, price, location) of HTML bodies, one per id per page."""
    return _card_rows(_html(spark, root)).select("key", "guid", "pos", "title", "price", "location", "href",
                                                 "tail_id")


def key_classes(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """(key, cls) of the index records with one of the ``keys``; copies of one capture share a class."""
    rows = classified_records(spark, root).filter(F.col("filename").isNotNull())
    return (rows.select(K.capture_key("filename", "offset", "length").alias("key"), "cls").join(keys, "key", "left_semi")
                .groupBy("key").agg(F.min("cls").alias("cls")))


def payload_route(spark: SparkSession, root: str) -> DataFrame:
    """Decoded bodies counted by payload kind and by the class of their capture."""
    d = _decoded(spark, root).select("key", F.coalesce("kind", F.lit("bad")).alias("kind"))
    j = d.join(key_classes(spark, root, read_table(spark, root, "bodies").select("key")), "key", "left")
    return (j.groupBy(F.coalesce("cls", F.lit("unknown")).alias("cls"), "kind")
             .agg(F.count(F.lit(1)).alias("n")))


def committed_keys(journal: DataFrame) -> DataFrame:
    """Keys with at least one successful fetch."""
    return journal.filter(F.col("status") == "ok").select("key").distinct()


def committed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies whose fetch succeeded and that are not parsed into bulk rows yet."""
    bodies = read_table(spark, root, "bodies").select("key", "fetched_at")
    parsed = read_table(spark, root, "cc_rows").select(F.col("bodyhash").alias("key")).distinct()
    ok = committed_keys(read_table(spark, root, "fetch_journal"))
    return zoned_timestamps(bodies.join(ok, "key", "left_semi").join(parsed, "key", "left_anti"))


COMMITTED_BODIES_SQL = """
SELECT key, fetched_at FROM bodies
WHERE key IN (SELECT key FROM fetch_journal WHERE status = 'ok')
  AND key NOT IN (SELECT bodyhash FROM cc_rows WHERE bodyhash IS NOT NULL)
"""


FUNNEL_STAGES = ("attempted", "fetched", "stored", "decoded", "parsed")


def capture_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Captures of the manifest per crawl and class, how many of them reached each stage, and the listings they gave."""
    shared_dir(spark)
    manifest = manifest_frame(spark, root).select("key", "coll", "cls").checkpoint()

    def reached(rows: DataFrame, **stages: Column) -> DataFrame:
        return rows.select("key", *[stages.get(name, F.lit(False)).alias(name) for name in FUNNEL_STAGES])

    parsed = (read_table(spark, root, "cc_rows").select(F.col("bodyhash").alias("key"), F.nullif(F.trim("guid"), F.lit("")).alias("guid"))
                                                .distinct().join(manifest, "key"))
    facts = (reached(read_table(spark, root, "fetch_journal"), attempted=F.lit(True), fetched=F.coalesce(F.col("status") == "ok", F.lit(False)))
             .unionByName(reached(_decoded(spark, root).select("key", "ok"), stored=F.lit(True), decoded=F.col("ok")))
             .unionByName(reached(parsed, parsed=F.lit(True)))
             .groupBy("key").agg(*[F.max(name).alias(name) for name in FUNNEL_STAGES]))
    counts = manifest.join(facts, "key", "left").groupBy("coll", "cls").agg(
        F.count("*").alias("captures"), *[F.count_if(name).alias(name) for name in FUNNEL_STAGES])
    listings = parsed.groupBy("coll", "cls").agg(F.count_distinct("guid").alias("listings"))
    return counts.join(listings, ["coll", "cls"], "left").withColumn("listings", F.coalesce("listings", F.lit(0)))


def body_metadata(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """(key, url, timestamp, capture_date, country) of the captures with one of the ``keys``."""
    ir = read_table(spark, root, "index_records").filter(F.col("filename").isNotNull())
    keyed = ir.select(K.capture_key("filename", "offset", "length").alias("key"), "url", "timestamp").join(keys, "key", "left_semi")
    one = keep_first(keyed, ["key"], ["url", "timestamp"], ["url", "timestamp"])
    hosts = bounded_broadcast(read_table(spark, root, "host_countries").select(
        F.col("host").alias("_host"), F.col("country")))
    j = one.withColumn("_host", U.url_host("url")).join(hosts, "_host", "left")
    return j.select("key", "url", "timestamp", D.ts14_date("timestamp").alias("capture_date"), "country")


def body_meta_attach(spark: SparkSession, root: str) -> DataFrame:
    """Capture URL, date and country attached to each body by its key."""
    bodies = read_table(spark, root, "bodies").select("key")
    return bodies.join(body_metadata(spark, root, bodies), "key", "left").select("key", "url", "capture_date", "country")


def page_listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Listing records from the cards of archived pages, the first card per page and listing with a price above 0.

    Links without a host belong to that of the page's own URL; they and the
    capture date are missing where the index does not have the page.
    """
    bodies = read_table(spark, root, "bodies")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Written once, dealt by key: cutting pages into cards and reading the cards' text need no further shuffle.
    pages = decode_bodies(bodies).filter(F.col("kind") == "html").select("key", "text").repartition(n, "key").checkpoint()
    symbols = read_table(spark, root, "price_symbols")
    cards = listing_cards(pages, [r.symbol for r in symbols.select("symbol").limit(LOOKUP_MAX_ROWS).collect()])
    priced = symbol_amounts(cards, symbols).filter(F.col("amount") > 0)
    first = keep_first(priced, ["key", "listing_id"], ["pos"], ["href", "title", "amount", "currency", "location"])
    meta = body_metadata(spark, root, bodies.select("key"))
    return first.join(meta, "key", "left").select(
        "key", "listing_id", "title", F.col("amount").alias("price"), "currency", "location",
        U.absolute_url("href", U.url_host("url")).alias("url"), "capture_date")


BODY_META_ATTACH_SQL = r"""
WITH k AS (SELECT sha1(filename || ':' || "offset" || ':' || length) AS key, url, timestamp
           FROM index_records WHERE filename IS NOT NULL),
one AS (SELECT key, arg_min(url, (url, timestamp)) AS url, arg_min(timestamp, (url, timestamp)) AS timestamp
        FROM k GROUP BY key)
SELECT b.key, one.url,
       CASE WHEN regexp_matches(substr(one.timestamp, 1, 8), '^[0-9]{8}$')
            THEN CAST(try_strptime(substr(one.timestamp, 1, 8), '%Y%m%d') AS DATE) END AS capture_date,
       h.country
FROM bodies b LEFT JOIN one ON one.key = b.key
LEFT JOIN host_countries h ON h.host = lower(regexp_extract(one.url, '://([^/:?#]*)', 1))
"""


def final_outcomes(journal: DataFrame) -> DataFrame:
    """(cls, key, status) of each key's latest journal row; ties by status, then class."""
    ts = D.text_timestamp("ts")
    neg = -D.micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
    order = F.struct(ts.isNull().alias("a"), neg.alias("b"), F.col("status").alias("c"), F.col("cls").alias("d"))
    return journal.groupBy("key").agg(F.min(order).alias("l")).select(F.col("l.d").alias("cls"), "key", F.col("l.c").alias("status"))


def outcome_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Keys per capture class by final fetch outcome, and all attempts."""
    journal = read_table(spark, root, "fetch_journal")
    fin = final_outcomes(journal)
    wide = fin.groupBy("cls").agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("ok", "fail", "skip")])
    attempts = journal.groupBy("cls").agg(F.count(F.lit(1)).alias("attempts"))
    return wide.join(attempts, "cls", "full_outer").select(
        "cls", *[F.coalesce(s, F.lit(0)).cast("bigint").alias(s) for s in ("ok", "fail", "skip")],
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


OUTCOME_PIVOT_SQL = """
WITH j AS (SELECT *, try_strptime(replace(trim(ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t FROM fetch_journal),
f AS (SELECT key, arg_min(status, (t IS NULL, -epoch_us(t), status, cls)) AS status,
             arg_min(cls, (t IS NULL, -epoch_us(t), status, cls)) AS cls FROM j GROUP BY key),
a AS (SELECT cls, count(*) AS attempts FROM j GROUP BY cls)
SELECT a.cls, count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'fail') AS fail,
       count(*) FILTER (WHERE status = 'skip') AS skip, a.attempts
FROM a LEFT JOIN f ON f.cls = a.cls GROUP BY a.cls, a.attempts
"""


def fetch_retry_list(spark: SparkSession, root: str) -> DataFrame:
    """Capture keys never fetched successfully, with their attempt count and
    latest attempt (newest time first, untimed last, ties by status, class
    and URL), so failed and skipped fetches are retried rather than lost."""
    journal = read_table(spark, root, "fetch_journal")
    ts = D.text_timestamp("ts")
    neg = -D.micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
    latest = F.min(F.struct(ts.isNull().alias("a"), neg.alias("b"), F.col("status").alias("c"),
                            F.col("cls").alias("d"), F.col("url").alias("e"), ts.alias("t")))
    per_key = journal.groupBy("key").agg(F.count(F.lit(1)).alias("attempts"),
                                         F.max((F.col("status") == "ok").cast("int")).alias("_ok"),
                                         latest.alias("_l"))
    out = per_key.filter(F.col("_ok") == 0).select(
        "key", F.col("_l.d").alias("cls"), F.col("_l.e").alias("url"), F.col("attempts").cast("bigint"),
        F.col("_l.c").alias("last_status"), F.col("_l.t").alias("last_attempt"))
    return zoned_timestamps(out)


_LATEST_ATTEMPT = "(t IS NULL, -epoch_us(t), status, cls, url)"

FETCH_RETRY_LIST_SQL = f"""
WITH j AS (SELECT *, try_strptime(replace(trim(ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t FROM fetch_journal)
SELECT key, arg_min(cls, {_LATEST_ATTEMPT}) AS cls, arg_min(url, {_LATEST_ATTEMPT}) AS url, count(*) AS attempts,
       arg_min(status, {_LATEST_ATTEMPT}) AS last_status, arg_min(t, {_LATEST_ATTEMPT}) AS last_attempt
FROM j GROUP BY key HAVING count(*) FILTER (WHERE status = 'ok') = 0
"""


def cdx_capture_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per capture listed on the archived CDX answer pages."""
    return cdx_rows(read_table(spark, root, "cdx_pages"))


CDX_CTE = """
cp AS (SELECT host, page, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                               THEN from_json(body, '[["VARCHAR"]]') END AS a FROM cdx_pages),
cr AS (SELECT host, page, a[1] AS h, unnest(a[2:]) AS r FROM cp WHERE len(a) > 1),
cdx AS (SELECT host, page,
  r[list_position(h, 'timestamp')] AS timestamp, r[list_position(h, 'original')] AS original,
  r[list_position(h, 'mimetype')] AS mimetype, r[list_position(h, 'statuscode')] AS statuscode,
  r[list_position(h, 'digest')] AS digest, r[list_position(h, 'length')] AS length FROM cr)
"""

CDX_CAPTURE_ROWS_SQL = "WITH " + CDX_CTE + "SELECT * FROM cdx"


def collapse_urlkey(spark: SparkSession, root: str) -> DataFrame:
    """Earliest status-200 CDX capture per normalised URL, with capture counts."""
    rows = cdx_capture_rows(spark, root).filter(F.col("statuscode") == "200") \
        .withColumn("urlkey", url_key(F.col("original")))
    first = F.min(F.struct("timestamp", "original", "digest"))
    agg = rows.groupBy("urlkey").agg(first.alias("_f"), F.count(F.lit(1)).alias("n_captures"))
    return agg.select("urlkey", F.col("_f.timestamp").alias("timestamp"), F.col("_f.original").alias("original"),
                      "n_captures")


COLLAPSE_URLKEY_SQL = "WITH " + CDX_CTE + r"""
, k AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(original), '^https?://', ''), '^www\.', ''), '#.*$', '') AS urlkey
        FROM cdx WHERE statuscode = '200')
SELECT urlkey, arg_min(timestamp, (timestamp, original, digest)) AS timestamp,
       arg_min(original, (timestamp, original, digest)) AS original, count(*) AS n_captures
FROM k GROUP BY urlkey
"""


def api_item_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One rich row per archived item payload, with id and image fallbacks."""
    return item_rows(read_table(spark, root, "api_payloads")).select(*ITEM_COLUMNS)


_JSON_OBJ = r"json_valid(payload) AND regexp_matches(payload, '^\s*\{')"
_DIGITS = "CASE WHEN regexp_matches(trim({x}), '^[0-9]+$') THEN TRY_CAST(trim({x}) AS BIGINT) END"

ITEM_SQL_CTE = rf"""
ip AS (SELECT capture_ts, country, payload::JSON AS j FROM api_payloads WHERE {_JSON_OBJ}),
ia AS (SELECT * FROM ip WHERE json_type(j, '$.advert') = 'OBJECT'),
iv AS (SELECT *,
  list_filter(json_extract_string(j, '$.advert.images[*].url'), lambda u: u IS NOT NULL AND u <> '') AS imgs,
  list_transform(list_filter(from_json(json_extract(j, '$.seo.og_image_list'), '[["VARCHAR"]]'), lambda p: p[1] = 'image'), lambda p: p[2]) AS og,
  list_filter(string_split(coalesce(json_extract_string(j, '$.seo.web_url'), ''), '/'), lambda s: s <> '') AS segs
  FROM ia),
items AS (SELECT
  coalesce(nullif(json_extract_string(j, '$.advert.guid'), ''), CASE WHEN len(segs) > 0 THEN segs[-1] END) AS guid,
  json_extract_string(j, '$.advert.title') AS title, json_extract_string(j, '$.seller.advert_price') AS price,
  {_DIGITS.format(x="json_extract_string(j, '$.advert.category_id')")} AS category_id,
  json_extract_string(j, '$.advert.category_name') AS category_name,
  {_DIGITS.format(x="json_extract_string(j, '$.seller.id')")} AS seller_id,
  json_extract_string(j, '$.seller.name') AS seller_name, json_extract_string(j, '$.seller.phone') AS phone,
  {_DIGITS.format(x="json_extract_string(j, '$.advert.count_views')")} AS count_views,
  coalesce(CASE WHEN len(imgs) > 0 THEN array_to_string(imgs, ';') END,
           CASE WHEN len(og) > 0 THEN array_to_string(og, ';') END) AS image_urls,
  capture_ts, country FROM iv)
"""

API_ITEM_FLATTEN_SQL = "WITH " + ITEM_SQL_CTE + "SELECT * FROM items WHERE guid IS NOT NULL"


def api_listing_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per advert of archived listing payloads."""
    return listing_rows(read_table(spark, root, "api_payloads")).select(*LISTING_COLUMNS)


LISTING_SQL_CTE = rf"""
lp AS (SELECT capture_ts, country, payload::JSON AS j FROM api_payloads WHERE {_JSON_OBJ}),
la AS (SELECT capture_ts, country, json_extract(j, '$.adverts_list.adverts') AS arr FROM lp
       WHERE json_type(j, '$.adverts_list.adverts') = 'ARRAY'),
le AS (SELECT capture_ts, country, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i, arr FROM la),
lx AS (SELECT capture_ts, country, CAST(i + 1 AS INTEGER) AS pos, json_extract(arr, '$[' || i || ']') AS a FROM le),
listings AS (SELECT
  coalesce(nullif(json_extract_string(a, '$.guid'), ''), nullif(json_extract_string(a, '$.id'), '')) AS guid, pos,
  json_extract_string(a, '$.title') AS title,
  TRY_CAST(json_extract_string(a, '$.price_obj.value') AS DOUBLE) AS price,
  json_extract_string(a, '$.price_obj.value') AS price_text,
  {_DIGITS.format(x="json_extract_string(a, '$.user_id')")} AS seller_id,
  json_extract_string(a, '$.user_phone') AS phone,
  {_DIGITS.format(x="json_extract_string(a, '$.category_id')")} AS category_id,
  json_extract_string(a, '$.category_name') AS category_name,
  CAST(coalesce(len(list_filter(json_extract_string(a, '$.images[*].url'), lambda u: u IS NOT NULL AND u <> '')), 0) AS INTEGER) AS image_count,
  list_filter(json_extract_string(a, '$.images[*].url'), lambda u: u IS NOT NULL AND u <> '') AS imgs,
  capture_ts, country FROM lx)
"""

API_LISTING_EXPLODE_SQL = ("WITH " + LISTING_SQL_CTE + "SELECT guid, pos, title, price, seller_id, phone, category_id, "
                           "category_name, image_count, capture_ts, country FROM listings WHERE guid IS NOT NULL")


RICH_KEYS = ["source", "capture_ts", "guid", "country"]
RICH_COLUMNS = ["guid", "title", "price", "category_id", "category_name", "seller_id", "seller_name", "phone",
                "image_urls", "capture_ts", "source", "country"]


def rich_rows(payloads: DataFrame) -> DataFrame:
    """Rich listing rows of item and listing payloads, one per
    (source, capture_ts, guid, country): greatest title, then price text."""
    items = item_rows(payloads).withColumn("source", F.lit("wb_item"))
    lists = (listing_rows(payloads).withColumn("source", F.lit("wb_listing"))
             .withColumn("price", F.col("price_text"))
             .withColumn("seller_name", F.lit(None).cast("string")))
    both = items.select(*RICH_COLUMNS).unionByName(lists.select(*RICH_COLUMNS))
    rest = [c for c in RICH_COLUMNS if c not in RICH_KEYS]
    kept = keep_first(both, RICH_KEYS, ["title", "price"] + [c for c in rest if c not in ("title", "price")],
                      rest, descending=True)
    return kept.select(*RICH_COLUMNS)


def rich_store(spark: SparkSession, path: str) -> RunStore:
    """The store of rich rows below ``path``: one row per source, capture time, listing and country."""
    return RunStore(spark, path, tuple(RICH_KEYS))


def store_rich_rows(payloads: DataFrame, store: RunStore) -> int:
    """Add the rich rows of archived API payloads that no earlier run has stored; returns their number."""
    return store.append(rich_rows(payloads))


def stored_rich_rows(store: RunStore) -> DataFrame:
    return store.rows().select(*RICH_COLUMNS)


RICH_ROWS_FROM_PAYLOADS_SQL = "WITH " + ITEM_SQL_CTE + ", " + LISTING_SQL_CTE + """
, u AS (SELECT guid, title, price, category_id, category_name, seller_id, seller_name, phone, image_urls,
               capture_ts, 'wb_item' AS source, country FROM items WHERE guid IS NOT NULL
        UNION ALL
        SELECT guid, title, price_text, category_id, category_name, seller_id, NULL, phone,
               CASE WHEN len(imgs) > 0 THEN array_to_string(imgs, ';') END, capture_ts, 'wb_listing', country
        FROM listings WHERE guid IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source, capture_ts, guid, country
                                   ORDER BY title DESC NULLS LAST, price DESC NULLS LAST, category_id DESC NULLS LAST,
                                   category_name DESC NULLS LAST, seller_id DESC NULLS LAST, seller_name DESC NULLS LAST,
                                   phone DESC NULLS LAST, image_urls DESC NULLS LAST) AS rn FROM u)
SELECT guid, title, price, category_id, category_name, seller_id, seller_name, phone, image_urls, capture_ts,
       source, country FROM r WHERE rn = 1
"""
