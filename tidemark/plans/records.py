"""Jobs over older listing records: features, encodings, statistics.

``listing_records`` holds several observations per listing with a price in
local currency (and sometimes already in KES), location, category, domain and
free-text description.  These jobs derive the calendar, content, popularity
and market-position features of each observation, the categorical codes, the
canonical (newest) row per listing and the summary statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import price as P
from tidemark.functions import text as X
from tidemark.functions import urls as U
from tidemark.operators import features as FE
from tidemark.operators.profile import numeric_summary as _numeric_summary
from tidemark.operators.profile import one_row, value_counts
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import rank_small, rank_within
from tidemark.sources.tables import read_table, zoned_timestamps

ENCODED_COLUMNS = ["category", "subcategory", "domain", "currency", "crawl_source"]

BASE_SQL_CTE = """
lb AS (SELECT l.*, coalesce(l.price_kes, l.price_original * coalesce(f.rate, 1.0)) AS base
       FROM listing_records l LEFT JOIN fx_rates f ON f.currency = l.currency)
"""

SEASON_SQL = ("CASE WHEN month(timestamp) IN (12, 1, 2) THEN 'Summer' WHEN month(timestamp) IN (3, 4, 5) THEN 'Autumn' "
              "WHEN month(timestamp) IN (6, 7, 8) THEN 'Winter' WHEN timestamp IS NOT NULL THEN 'Spring' END")

TIER_SQL = ("CASE WHEN base < 5000 THEN 'budget' WHEN base < 50000 THEN 'economy' WHEN base < 500000 THEN 'mid_range' "
            "WHEN base < 5000000 THEN 'premium' WHEN base IS NOT NULL THEN 'luxury' END")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_records")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekend flag, hour, weekday, month, quarter, season and epoch seconds
    of every observation time (UTC)."""
    lr = _records(spark, root)
    return zoned_timestamps(lr.select("guid", "timestamp", *FE.calendar_columns("timestamp")))


CALENDAR_FEATURES_SQL = f"""
SELECT guid, timestamp, CAST(isodow(timestamp) - 1 >= 5 AS INTEGER) AS is_weekend,
       CAST(hour(timestamp) AS INTEGER) AS hour_of_day, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(month(timestamp) AS INTEGER) AS month, CAST(quarter(timestamp) AS INTEGER) AS quarter,
       {SEASON_SQL} AS season, CAST(floor(epoch(timestamp)) AS BIGINT) AS epoch
FROM listing_records
"""


def content_features(spark: SparkSession, root: str) -> DataFrame:
    """Image, title and description size features of every observation."""
    return _records(spark, root).select("guid", *FE.content_columns())


CONTENT_FEATURES_SQL = r"""
SELECT guid, CAST(coalesce(image_count, 0) > 0 AS INTEGER) AS has_images,
       CAST(coalesce(image_count, 0) >= 4 AS INTEGER) AS image_rich,
       CAST(coalesce(length(title), 0) AS INTEGER) AS title_length,
       CAST(len(list_filter(regexp_split_to_array(coalesce(title, ''), '\s+'), lambda s: s <> '')) AS INTEGER) AS title_word_count,
       CAST(description IS NOT NULL AS INTEGER) AS has_description,
       CAST(coalesce(length(description), 0) AS INTEGER) AS description_length
FROM listing_records
"""


def popularity_features(spark: SparkSession, root: str) -> DataFrame:
    """Domain and category popularity of every observation, with defaults."""
    rows = FE.popularity(_records(spark, root), read_table(spark, root, "popularity_weights"))
    return rows.select("guid", "domain", "category", "domain_popularity", "category_popularity")


POPULARITY_FEATURES_SQL = """
WITH w AS (SELECT DISTINCT kind, key, weight FROM popularity_weights)
SELECT l.guid, l.domain, l.category, coalesce(d.weight, 0.5) AS domain_popularity,
       coalesce(c.weight * 100, 5.0) AS category_popularity
FROM listing_records l
LEFT JOIN w d ON d.kind = 'domain' AND d.key = l.domain
LEFT JOIN w c ON c.kind = 'category' AND c.key = l.category
"""


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Code table of the categorical columns: 0-based rank of each value among
    the sorted distinct values of its column, -1 for NULL."""
    lr = _records(spark, root)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                for c in ENCODED_COLUMNS]))
    vals = lr.select(pairs.alias("p")).select("p.*").distinct()
    known = vals.filter(F.col("value").isNotNull())
    coded = rank_within(known, "column", "value", "code").withColumn("code", (F.col("code") - 1).cast("int"))
    nulls = vals.filter(F.col("value").isNull()).withColumn("code", F.lit(-1))
    return coded.unionByName(nulls)


LABEL_ENCODE_SQL = "WITH v AS (" + " UNION ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM listing_records" for c in ENCODED_COLUMNS) + """)
SELECT "column", value, CAST(CASE WHEN value IS NULL THEN -1
       ELSE dense_rank() OVER (PARTITION BY "column", value IS NULL ORDER BY value) - 1 END AS INTEGER) AS code
FROM (SELECT DISTINCT "column", value FROM v)
"""


def slug_and_display_id(spark: SparkSession, root: str) -> DataFrame:
    """URL slug of each title and display id of each listing id."""
    lr = _records(spark, root).select("guid", "title").distinct()
    return lr.select("guid", "title", X.slug("title").alias("slug"), X.display_id("guid").alias("display_id"))


SLUG_AND_DISPLAY_ID_SQL = """
SELECT guid, title, substr(replace(replace(lower(title), ' ', '-'), ',', ''), 1, 50) AS slug,
       'JJ-' || upper(substr(md5(guid), 1, 12)) AS display_id
FROM (SELECT DISTINCT guid, title FROM listing_records)
"""


def mask_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with e-mail addresses and phone numbers masked."""
    lr = _records(spark, root).filter(F.col("description").isNotNull())
    masked, n = X.mask_contacts("description")
    return lr.select("guid", masked.alias("masked"), n.alias("n_masked"))


MASK_CONTACTS_SQL = rf"""
WITH e AS (SELECT guid, description,
                  len(regexp_extract_all(description, '{X.EMAIL_PATTERN}')) AS ne,
                  regexp_replace(description, '{X.EMAIL_PATTERN}', '[email]', 'g') AS d1
           FROM listing_records WHERE description IS NOT NULL)
SELECT guid, regexp_replace(d1, '{X.PHONE_PATTERN}', '[phone]', 'g') AS masked,
       CAST(ne + len(regexp_extract_all(d1, '{X.PHONE_PATTERN}')) AS INTEGER) AS n_masked
FROM e
"""


def location_type(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct location classified as capital, major city or other area."""
    locs = _records(spark, root).select("location").distinct()
    return locs.select("location", FE.location_type("location").alias("location_type"))


LOCATION_TYPE_SQL = """
SELECT location, CASE WHEN contains(lower(coalesce(location, '')), 'nairobi') THEN 'capital_city'
  WHEN regexp_matches(lower(coalesce(location, '')), 'mombasa|kisumu|nakuru|eldoret') THEN 'major_city'
  ELSE 'other_area' END AS location_type
FROM (SELECT DISTINCT location FROM listing_records)
"""


def url_category(spark: SparkSession, root: str) -> DataFrame:
    """Category word of each distinct listing URL from its path segments.

    The vocabulary of category words is the set of path words that stand
    right before a listing slug anywhere in the data, so new categories need
    no code change.  A URL takes its first segment found in the vocabulary;
    URLs with fewer than two path segments are 'General'.
    """
    urls = _records(spark, root).select("url").distinct().withColumn("segs", U.path_segments("url"))
    vocab = (urls.filter(F.size("segs") >= 2).select(F.element_at("segs", -2).alias("word")).distinct())
    exploded = urls.filter(F.size("segs") >= 2).select("url", F.posexplode("segs").alias("pos", "word"))
    hits = (exploded.join(vocab, "word", "left_semi")
                    .groupBy("url").agg(F.min(F.struct("pos", "word"))["word"].alias("word")))
    j = urls.join(hits, "url", "left")
    word = F.when(F.size("segs") >= 2, F.coalesce(U.capitalize_first(F.col("word")), F.lit("General"))) \
            .otherwise(F.lit("General"))
    return j.select("url", word.alias("category_word"))


URL_CATEGORY_SQL = r"""
WITH u AS (SELECT url, list_filter(string_split(lower(regexp_extract(regexp_replace(url, '[?#].*$', ''),
                 '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1)), '/'), lambda s: s <> '') AS segs
           FROM (SELECT DISTINCT url FROM listing_records)),
vocab AS (SELECT DISTINCT segs[len(segs) - 1] AS word FROM u WHERE len(segs) >= 2),
ex AS (SELECT url, unnest(segs) AS word, generate_subscripts(segs, 1) AS pos FROM u WHERE len(segs) >= 2),
hit AS (SELECT url, arg_min(word, pos) AS word FROM ex WHERE word IN (SELECT word FROM vocab) GROUP BY url)
SELECT u.url, CASE WHEN len(u.segs) >= 2 AND hit.word IS NOT NULL
                   THEN upper(substr(hit.word, 1, 1)) || substr(hit.word, 2) ELSE 'General' END AS category_word
FROM u LEFT JOIN hit ON hit.url = u.url
"""


def priced(spark: SparkSession, root: str) -> DataFrame:
    """Observations with their base-currency price ``base``."""
    return FE.base_price(_records(spark, root), read_table(spark, root, "fx_rates"))


def price_tier(spark: SparkSession, root: str) -> DataFrame:
    """Base-currency price and price tier of every observation."""
    rows = priced(spark, root)
    return rows.select("guid", "base", P.price_tier("base").alias("tier"))


PRICE_TIER_SQL = "WITH " + BASE_SQL_CTE + f"SELECT guid, base, {TIER_SQL} AS tier FROM lb"


def price_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations per price tier with share of all rows, largest first."""
    rows = priced(spark, root).select(P.price_tier("base").alias("tier"))
    return value_counts(rows, "tier").select("tier", "n", "pct", "rank")


PRICE_TIER_COUNTS_SQL = "WITH " + BASE_SQL_CTE + f"""
, t AS (SELECT {TIER_SQL} AS tier FROM lb),
c AS (SELECT tier, count(*) AS n FROM t GROUP BY tier)
SELECT tier, n, round(100.0 * n / (SELECT count(*) FROM lb), 2) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, tier ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact median, sample deviation, min and max of converted prices."""
    rows = FE.converted_price(_records(spark, root), read_table(spark, root, "fx_rates"))
    vals = rows.filter(F.col("price_original").isNotNull())
    stats = vals.agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                     F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                     F.max("value").alias("max"))
    med = exact_quantiles(vals, [], "value", {"median": 0.5}).select("median")
    out = one_row([stats, med], ["n", "mean", "median", "std", "min", "max"])
    return out.select(F.col("n").cast("bigint"), "mean", "median", "std", "min", "max")


PRICE_STATS_SQL = """
WITH v AS (SELECT l.price_original * coalesce(f.rate, 1.0) AS value
           FROM listing_records l LEFT JOIN fx_rates f ON f.currency = l.currency
           WHERE l.price_original IS NOT NULL)
SELECT count(value) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max FROM v
"""


def category_median_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's KES price over the exact median of its category."""
    rows = FE.median_ratio(_records(spark, root), "category", "price_kes")
    return rows.select("guid", "category", "price_kes", "category_median", "ratio")


CATEGORY_MEDIAN_RATIO_SQL = """
WITH m AS (SELECT category, median(price_kes) AS med FROM listing_records GROUP BY category)
SELECT l.guid, l.category, l.price_kes, m.med AS category_median,
       CASE WHEN l.price_kes IS NOT NULL AND m.med IS NOT NULL AND m.med <> 0
            THEN CAST(round(CAST(l.price_kes / m.med AS DECIMAL(38, 9)), 2) AS DOUBLE) ELSE 1.0 END AS ratio
FROM listing_records l LEFT JOIN m ON m.category = l.category
"""


def recompute_base_price(spark: SparkSession, root: str) -> DataFrame:
    """Fill KES prices from exchange rates only when the column is all NULL."""
    lr = _records(spark, root)
    rows = FE.converted_price(lr, read_table(spark, root, "fx_rates"), "_conv")
    any_kes = lr.select(F.count("price_kes")).scalar()
    kes = F.when(any_kes == 0, P.round_half_up(F.col("_conv"), 2)).otherwise(F.col("price_kes"))
    return rows.select("guid", "currency", "price_original", kes.alias("price_kes"))


RECOMPUTE_BASE_PRICE_SQL = """
SELECT l.guid, l.currency, l.price_original,
       CASE WHEN (SELECT count(price_kes) FROM listing_records) = 0
            THEN CAST(round(CAST(l.price_original * coalesce(f.rate, 1.0) AS DECIMAL(38, 9)), 2) AS DOUBLE)
            ELSE l.price_kes END AS price_kes
FROM listing_records l LEFT JOIN fx_rates f ON f.currency = l.currency
"""


def days_listed_v1(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since each listing's first observation, on every row."""
    lr = _records(spark, root).filter(F.col("timestamp").isNotNull())
    j = FE.group_min(lr, "guid", "timestamp", "first_seen")
    return zoned_timestamps(j.select("guid", "timestamp", "first_seen",
                                     D.whole_days(F.col("first_seen"), F.col("timestamp")).alias("days_listed")))


DAYS_LISTED_V1_SQL = """
SELECT guid, timestamp, first_seen, date_sub('day', first_seen, timestamp) AS days_listed
FROM (SELECT guid, timestamp, min(timestamp) OVER (PARTITION BY guid) AS first_seen
      FROM listing_records WHERE timestamp IS NOT NULL)
"""


def days_since_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Days from each observation to the newest one, and a decaying freshness."""
    lr = _records(spark, root).filter(F.col("timestamp").isNotNull())
    return zoned_timestamps(FE.days_since(lr).select("guid", "timestamp", "days_since_posting", "freshness_score"))


DAYS_SINCE_FRESHNESS_SQL = """
SELECT guid, timestamp, d AS days_since_posting, 1.0 / (1.0 + d / 30.0) AS freshness_score
FROM (SELECT guid, timestamp, date_sub('day', timestamp, (SELECT max(timestamp) FROM listing_records)) AS d
      FROM listing_records WHERE timestamp IS NOT NULL)
"""


def feature_averages(spark: SparkSession, root: str) -> DataFrame:
    """Averages of the temporal features over observations with a time."""
    lr = _records(spark, root).filter(F.col("timestamp").isNotNull())
    rows = FE.days_since(lr).select("days_since_posting", "freshness_score", *FE.calendar_columns())
    return rows.agg(F.avg("days_since_posting").alias("avg_days_since"),
                    F.avg("freshness_score").alias("avg_freshness"),
                    F.avg("is_weekend").alias("weekend_share"),
                    F.avg("hour_of_day").alias("avg_hour"))


FEATURE_AVERAGES_SQL = """
WITH r AS (SELECT timestamp, date_sub('day', timestamp, (SELECT max(timestamp) FROM listing_records)) AS d
           FROM listing_records WHERE timestamp IS NOT NULL)
SELECT avg(d) AS avg_days_since, avg(1.0 / (1.0 + d / 30.0)) AS avg_freshness,
       avg(CAST(isodow(timestamp) - 1 >= 5 AS INTEGER)) AS weekend_share, avg(hour(timestamp)) AS avg_hour
FROM r
"""


def dataset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct domains, sorted categories and time range."""
    lr = _records(spark, root)
    cats = lr.select("category").filter(F.col("category").isNotNull()).distinct() \
             .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    doms = lr.select("domain").filter(F.col("domain").isNotNull()).distinct() \
             .agg(F.count(F.lit(1)).alias("domains"))
    rest = lr.agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_ts"),
                  F.max("timestamp").alias("last_ts"))
    out = one_row([rest, doms, cats], ["n_rows", "domains", "categories", "first_ts", "last_ts"])
    return zoned_timestamps(out.select(F.col("n_rows").cast("bigint"), F.col("domains").cast("bigint"),
                                       "categories", "first_ts", "last_ts"))


DATASET_RANGES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT domain) AS domains,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM listing_records
"""


def value_counts_pct(spark: SparkSession, root: str) -> DataFrame:
    """Listing category frequencies with share of all rows, most frequent first."""
    return value_counts(_records(spark, root), "category").select("category", "n", "pct", "rank")


VALUE_COUNTS_PCT_SQL = """
SELECT category, n, round(100.0 * n / (SELECT count(*) FROM listing_records), 2) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT category, count(*) AS n FROM listing_records GROUP BY category)
"""


NUMERIC_COLUMNS = ["price_original", "price_kes", "image_count"]


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation and extremes of each numeric column."""
    return _numeric_summary(_records(spark, root), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM listing_records"
    for c in NUMERIC_COLUMNS)


CANONICAL_COLUMNS = ["guid", "title", "price_original", "currency", "timestamp", "obs_count", "first_seen",
                     "last_seen", "price_initial", "price_latest", "price_mean", "price_change"]


def canonical_listings(lr: DataFrame) -> DataFrame:
    """Newest observation per listing with its history summary.

    Newest = latest time (NULL last), then greatest price (NULL last), then
    greatest url, then greatest title; one partial-aggregating group-by.
    """
    rows = lr.filter(F.col("guid").isNotNull())
    t, p = F.col("timestamp"), F.col("price_original")
    newest = F.struct(t.isNotNull().alias("a"), t.alias("b"), p.isNotNull().alias("c"), p.alias("d"),
                      F.col("url").alias("e"), F.col("title").alias("f"), F.col("currency").alias("g"))
    timed_price = F.when(t.isNotNull() & p.isNotNull(), F.struct(t.alias("t"), p.alias("p")))
    agg = rows.groupBy("guid").agg(
        F.max(newest).alias("_n"), F.count(F.lit(1)).alias("obs_count"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.min(timed_price)["p"].alias("price_initial"), F.max(timed_price)["p"].alias("price_latest"),
        F.avg("price_original").alias("price_mean"))
    return agg.select("guid", F.col("_n.f").alias("title"), F.col("_n.d").alias("price_original"),
                      F.col("_n.g").alias("currency"), F.col("_n.b").alias("timestamp"), "obs_count",
                      "first_seen", "last_seen", "price_initial", "price_latest", "price_mean",
                      (F.col("price_latest") - F.col("price_initial")).alias("price_change"))


def v1_canonical_listings(spark: SparkSession, root: str) -> DataFrame:
    """The newest observation per listing from older records, with history."""
    return zoned_timestamps(canonical_listings(_records(spark, root)))


V1_CANONICAL_SQL_CTE = """
r AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY timestamp DESC NULLS LAST,
                                   price_original DESC NULLS LAST, url DESC, title DESC) AS rn
      FROM listing_records WHERE guid IS NOT NULL),
h AS (SELECT guid, count(*) AS obs_count, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
             arg_min(price_original, (timestamp, price_original)) FILTER (WHERE timestamp IS NOT NULL AND price_original IS NOT NULL) AS price_initial,
             arg_max(price_original, (timestamp, price_original)) FILTER (WHERE timestamp IS NOT NULL AND price_original IS NOT NULL) AS price_latest,
             avg(price_original) AS price_mean
      FROM listing_records WHERE guid IS NOT NULL GROUP BY guid),
canonical AS (
  SELECT r.guid, r.title, r.price_original, r.currency, r.timestamp, h.obs_count, h.first_seen, h.last_seen,
         h.price_initial, h.price_latest, h.price_mean, h.price_latest - h.price_initial AS price_change
  FROM r JOIN h ON h.guid = r.guid WHERE r.rn = 1)
"""

V1_CANONICAL_LISTINGS_SQL = "WITH " + V1_CANONICAL_SQL_CTE + "SELECT * FROM canonical"


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per category (bounded-memory sketch with
    rank error below 0.01% of the category size) and the exact count."""
    rows = priced(spark, root).filter(F.col("base").isNotNull())
    q = F.percentile_approx("base", [0.25, 0.5, 0.75], 10000)
    agg = rows.groupBy("category").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select("category", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "n")
