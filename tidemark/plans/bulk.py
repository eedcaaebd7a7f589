"""Jobs over parsed bulk rows (``cc_rows``) and rich API rows (``wb_rows``).

Bulk rows come from archived pages, rich rows from archived API payloads.
These jobs parse their text fields (stamps, prices), de-duplicate repeated
captures, build per-listing price histories and merge both sources by
listing id.  Per-listing work is always a partial-aggregating group-by, so
the promoted listing that holds a large share of all bulk rows is reduced in
every map task instead of landing whole in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import price as P
from tidemark.functions.text import missing_text, nonempty
from tidemark.operators.dedup import keep_first
from tidemark.operators.history import HISTORY_COLUMNS, bulk_captures, history_state, finish_history, price_history
from tidemark.operators.merge import (DEFAULT_COUNTRY, RICH_ATTRIBUTES, capture_dates_both, merge_sources,
                                      merged_state)
from tidemark.operators.merge import last_nonempty_attributes as _lna
from tidemark.operators.profile import one_row
from tidemark.session import run_dir
from tidemark.sources.sinks import export_table, write_document
from tidemark.sources.tables import bounded_broadcast, read_table, zoned_timestamps

# ---------------------------------------------------------------------------
# SQL building blocks for the DuckDB statements below.

AMOUNT_SQL = r"TRY_CAST(nullif(replace(regexp_extract({c}, '([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE)"


def _time_sql(c: str, date_only: bool) -> str:
    t = f"trim({c})"
    s = (f"CASE WHEN regexp_matches({t}, '^[0-9]{{14}}') THEN try_strptime(substr({t}, 1, 14), '%Y%m%d%H%M%S') "
         f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         f"THEN try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') ")
    if date_only:
        s += (f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d') ")
    return s + "END"


TIME_SQL = _time_sql("capture_ts", False)
STAMP_SQL = _time_sql("capture_ts", True)
DATE_SQL = f"CAST({STAMP_SQL} AS DATE)"

HISTORY_SQL_CTE = f"""
hc AS (SELECT trim(guid) AS guid, {TIME_SQL} AS t, {AMOUNT_SQL.format(c='price')} AS price, bodyhash FROM cc_rows),
hd AS (SELECT *, CAST(t AS DATE) AS d FROM hc WHERE guid <> ''),
ha AS (SELECT guid, min(d) AS first_seen, max(d) AS last_seen, count(DISTINCT d) AS capture_count,
         arg_min(price, (t, bodyhash, price)) FILTER (WHERE price IS NOT NULL AND t IS NOT NULL) AS price_first,
         arg_max(price, (t, bodyhash, price)) FILTER (WHERE price IS NOT NULL AND t IS NOT NULL) AS price_last,
         min(price) AS price_min, max(price) AS price_max
       FROM hd GROUP BY guid),
history AS (
  SELECT guid, first_seen, last_seen, capture_count,
         CAST(date_diff('day', first_seen, last_seen) AS INTEGER) AS days_seen,
         price_first, price_last, price_min, price_max, price_last - price_first AS price_delta,
         CAST(round(CAST((price_last - price_first) / nullif(price_first, 0) * 100 AS DECIMAL(38, 9)), 3) AS DOUBLE) AS price_pct_change,
         CASE WHEN price_last <> 0 AND price_max <> 0 THEN price_last / ((price_min + price_max) / 2) END
           AS relative_price
  FROM ha)
"""


# ---------------------------------------------------------------------------

def capture_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Capture stamps of every bulk row read as date and timestamp."""
    cc = read_table(spark, root, "cc_rows")
    day, time = D.strict_capture_stamp("capture_ts")
    return zoned_timestamps(cc.select("capture_ts", day.alias("capture_date"), time.alias("capture_time")))


CAPTURE_DATE_PARSE_SQL = f"""
SELECT capture_ts, CAST(ct AS DATE) AS capture_date, ct AS capture_time
FROM (SELECT capture_ts, {_time_sql('capture_ts', True)} AS ct FROM cc_rows)
"""


def price_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bulk price text with its first number."""
    cc = read_table(spark, root, "cc_rows")
    return cc.select("price").distinct().select("price", P.price_amount("price").alias("value"))


PRICE_TEXT_PARSE_SQL = f"SELECT price, {AMOUNT_SQL.format(c='price')} AS value FROM (SELECT DISTINCT price FROM cc_rows)"


def symbol_amounts(rows: DataFrame, price_symbols: DataFrame) -> DataFrame:
    """Add amount and currency to rows with a ``price`` text: its first number, and
    the currency of the symbol before it (the base currency if unknown)."""
    symbols = bounded_broadcast(price_symbols.select(F.col("symbol").alias("_symbol"), F.col("currency").alias("_currency")))
    known = F.when(P.has_digit("price"), F.col("_currency"))
    return (rows.join(symbols, P.price_symbol("price") == F.col("_symbol"), "left")
                .withColumn("amount", P.price_amount("price"))
                .withColumn("currency", F.coalesce(known, F.lit(P.BASE_CURRENCY))).drop("_symbol", "_currency"))


def price_symbol_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bulk price text split into amount and currency."""
    prices = read_table(spark, root, "cc_rows").select("price").distinct()
    return symbol_amounts(prices, read_table(spark, root, "price_symbols")).select("price", "amount", "currency")


PRICE_SYMBOL_PARSE_SQL = f"""
SELECT p.price, {AMOUNT_SQL.format(c='p.price')} AS amount,
       CASE WHEN regexp_matches(coalesce(p.price, ''), '[0-9]') THEN coalesce(s.currency, 'KES') ELSE 'KES' END AS currency
FROM (SELECT DISTINCT price FROM cc_rows) p
LEFT JOIN price_symbols s ON s.symbol = trim(regexp_extract(p.price, '^([^0-9]*)', 1))
"""


def normalize_currency(rows: DataFrame, host_countries: DataFrame, fx: DataFrame) -> DataFrame:
    """Add currency, amount and base-currency price to rows with country and price.

    country -> currency through the host lookup (one currency per country),
    currency -> rate through the exchange rates; unknown country gives the
    base currency and an unknown rate counts as 1.0.
    """
    cur = bounded_broadcast(host_countries.select("country", "currency").distinct()
                            .withColumnRenamed("country", "_cc").withColumnRenamed("currency", "_cur"))
    rates = bounded_broadcast(fx.select(F.col("currency").alias("_cur"), F.col("rate").alias("_rate")))
    j = (rows.withColumn("_cc", F.lower(F.trim("country")))
             .join(cur, "_cc", "left")
             .withColumn("currency", F.coalesce("_cur", F.lit(P.BASE_CURRENCY)))
             .join(rates.withColumnRenamed("_cur", "currency"), "currency", "left")
             .withColumn("amount", P.price_amount("price")))
    return (j.withColumn("price_kes", P.round_half_up(F.col("amount") * F.coalesce("_rate", F.lit(1.0)), 2))
             .drop("_cc", "_cur", "_rate"))


def currency_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Bulk row prices converted to the base currency."""
    cc = read_table(spark, root, "cc_rows")
    out = normalize_currency(cc, read_table(spark, root, "host_countries"), read_table(spark, root, "fx_rates"))
    return out.select("guid", "price", "country", "currency", "amount", "price_kes")


CURRENCY_NORMALIZE_SQL = f"""
WITH cur AS (SELECT DISTINCT country, currency FROM host_countries),
j AS (SELECT c.guid, c.price, c.country, coalesce(cur.currency, 'KES') AS currency,
             {AMOUNT_SQL.format(c='c.price')} AS amount
      FROM cc_rows c LEFT JOIN cur ON cur.country = lower(trim(c.country)))
SELECT j.guid, j.price, j.country, j.currency, j.amount, CAST(round(CAST(j.amount * coalesce(f.rate, 1.0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS price_kes
FROM j LEFT JOIN fx_rates f ON f.currency = j.currency
"""


def dedup_guid_capture(spark: SparkSession, root: str) -> DataFrame:
    """One bulk row per (trimmed guid, capture stamp): smallest body key, price, title."""
    cc = read_table(spark, root, "cc_rows").withColumn("guid", F.trim("guid")).filter(F.col("guid") != "")
    kept = keep_first(cc, ["guid", "capture_ts"], ["bodyhash", "price", "title"], ["price", "bodyhash", "title"])
    return kept.select("guid", "capture_ts", "price", "bodyhash", "title")


DEDUP_GUID_CAPTURE_SQL = """
SELECT guid, capture_ts, price, bodyhash, title FROM (
  SELECT trim(guid) AS guid, capture_ts, price, bodyhash, title,
         row_number() OVER (PARTITION BY trim(guid), capture_ts ORDER BY bodyhash, price, title) AS rn
  FROM cc_rows WHERE trim(guid) <> '') WHERE rn = 1
"""


def dedup_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of bulk rows before and after removing repeated captures."""
    cc = read_table(spark, root, "cc_rows")
    g = F.trim("guid")
    pairs = (cc.select(F.when(g != "", g).alias("g"), F.when(g != "", F.col("capture_ts")).alias("ts"),
                       (g != "").alias("has_id"))
               .groupBy("has_id", "g", "ts").agg(F.count(F.lit(1)).alias("c")))
    s = pairs.agg(F.sum("c").alias("rows_in"),
                  F.coalesce(F.sum(F.when(F.col("has_id"), F.col("c"))), F.lit(0)).alias("rows_with_id"),
                  F.count_if(F.col("has_id")).alias("rows_out"))
    return s.select(F.col("rows_in").cast("bigint"), F.col("rows_with_id").cast("bigint"),
                    F.col("rows_out").cast("bigint"),
                    (F.col("rows_with_id") - F.col("rows_out")).cast("bigint").alias("removed"))


DEDUP_BEFORE_AFTER_SQL = """
SELECT (SELECT count(*) FROM cc_rows) AS rows_in,
       (SELECT count(*) FROM cc_rows WHERE trim(guid) <> '') AS rows_with_id,
       (SELECT count(*) FROM (SELECT DISTINCT trim(guid), capture_ts FROM cc_rows WHERE trim(guid) <> '')) AS rows_out,
       (SELECT count(*) FROM cc_rows WHERE trim(guid) <> '')
         - (SELECT count(*) FROM (SELECT DISTINCT trim(guid), capture_ts FROM cc_rows WHERE trim(guid) <> '')) AS removed
"""


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: capture span, distinct capture days, price first/last/min/max
    and changes, from bulk rows.  First and last follow capture time with a
    unique tie-break, never input order."""
    return price_history(read_table(spark, root, "cc_rows")).select(*HISTORY_COLUMNS)


LISTING_PRICE_HISTORY_SQL = "WITH " + HISTORY_SQL_CTE + "SELECT * FROM history"


def sorted_capture_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, the ascending distinct capture dates of its bulk rows."""
    cc = read_table(spark, root, "cc_rows")
    rows = (cc.select(F.trim("guid").alias("guid"), D.capture_date("capture_ts").alias("d"))
              .filter((F.col("guid") != "") & F.col("d").isNotNull()))
    per = rows.groupBy("guid").agg(F.array_sort(F.collect_set("d")).alias("dates"))
    return per.select("guid", "dates", F.size("dates").cast("int").alias("n"))


SORTED_CAPTURE_DATES_SQL = f"""
SELECT guid, list_sort(list(DISTINCT d)) AS dates, CAST(count(DISTINCT d) AS INTEGER) AS n
FROM (SELECT trim(guid) AS guid, {DATE_SQL} AS d FROM cc_rows)
WHERE guid <> '' AND d IS NOT NULL GROUP BY guid
"""


def last_nonempty_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, the latest non-empty value of each rich attribute."""
    return _lna(read_table(spark, root, "wb_rows")).select("guid", *RICH_ATTRIBUTES)


_WB_ORDER = ("(capture_ts, loaded_at, (guid, title, price, date_created, date_moderated, date_edited, seller_id, "
             "seller_name, phone, category_id, category_name, count_views, fav_count, adverts_count, feedback_count, "
             "rating, boost_badge, capture_ts, image_urls, source, country))")

LAST_NONEMPTY_ATTRIBUTES_SQL = (
    "SELECT trim(guid) AS guid, "
    + ", ".join(f"arg_max({a}, {_WB_ORDER}) FILTER (WHERE trim({a}) <> '') AS {a}" for a in RICH_ATTRIBUTES)
    + " FROM wb_rows WHERE trim(guid) <> '' GROUP BY trim(guid)")


def merge_sources_flags(spark: SparkSession, root: str) -> DataFrame:
    """Full merge of bulk and rich listing ids with source flags, title and country."""
    return merge_sources(read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows"))


MERGE_SQL_CTE = f"""
b AS (SELECT trim(guid) AS guid,
        arg_max(title, ({TIME_SQL} IS NOT NULL, {TIME_SQL}, title)) FILTER (WHERE trim(title) <> '') AS cc_title,
        arg_max(lower(trim(country)), ({TIME_SQL} IS NOT NULL, {TIME_SQL}, lower(trim(country))))
          FILTER (WHERE trim(country) <> '') AS cc_country
      FROM cc_rows WHERE trim(guid) <> '' GROUP BY 1),
r AS (SELECT trim(guid) AS guid,
        arg_max(title, {_WB_ORDER}) FILTER (WHERE trim(title) <> '') AS wb_title,
        arg_max(lower(trim(country)), {_WB_ORDER}) FILTER (WHERE trim(country) <> '') AS wb_country
      FROM wb_rows WHERE trim(guid) <> '' GROUP BY 1),
merged AS (
  SELECT coalesce(b.guid, r.guid) AS guid, coalesce(r.wb_title, b.cc_title) AS title,
         coalesce(r.wb_country, b.cc_country, 'ke') AS country,
         CAST(CASE WHEN b.guid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS source_cc,
         CAST(CASE WHEN r.guid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS source_wayback
  FROM b FULL OUTER JOIN r ON b.guid = r.guid)
"""

MERGE_SOURCES_FLAGS_SQL = "WITH " + MERGE_SQL_CTE + "SELECT * FROM merged"


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merged listing ids per country."""
    return merge_sources_flags(spark, root).groupBy("country").agg(F.count(F.lit(1)).alias("n"))


COUNTRY_COUNTS_SQL = "WITH " + MERGE_SQL_CTE + "SELECT country, count(*) AS n FROM merged GROUP BY country"


def days_listed_merged(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days each merged listing was live: creation (or first
    sighting) to last sighting, over captures of both sources."""
    cc, wb = read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows")
    span = capture_dates_both(cc, wb).groupBy("guid").agg(F.min("d").alias("first_seen"),
                                                          F.max("d").alias("last_seen"))
    created = _lna(wb, ["date_created"]).select("guid", D.iso_date_prefix("date_created").alias("created"))
    j = span.join(created, "guid", "left")
    days = F.datediff("last_seen", F.coalesce("created", "first_seen"))
    return j.select("guid", "created", "first_seen", "last_seen", days.alias("days_listed"))


DAYS_LISTED_MERGED_SQL = f"""
WITH d AS (SELECT trim(guid) AS guid, {DATE_SQL} AS d FROM cc_rows
           UNION ALL SELECT trim(guid), {DATE_SQL} FROM wb_rows),
span AS (SELECT guid, min(d) AS first_seen, max(d) AS last_seen FROM d WHERE guid <> '' GROUP BY guid),
cr AS (SELECT trim(guid) AS guid, arg_max(date_created, {_WB_ORDER}) FILTER (WHERE trim(date_created) <> '') AS dc
       FROM wb_rows WHERE trim(guid) <> '' GROUP BY 1),
c2 AS (SELECT guid, CASE WHEN regexp_matches(substr(dc, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                    THEN CAST(try_strptime(substr(dc, 1, 10), '%Y-%m-%d') AS DATE) END AS created FROM cr)
SELECT s.guid, c2.created, s.first_seen, s.last_seen,
       CAST(date_diff('day', coalesce(c2.created, s.first_seen), s.last_seen) AS INTEGER) AS days_listed
FROM span s LEFT JOIN c2 ON c2.guid = s.guid
"""


def run_summary(cc: DataFrame, wb: DataFrame) -> DataFrame:
    """One-row summary of the merged listing input."""
    def rows(df: DataFrame, src: str) -> DataFrame:
        return df.select(F.lit(src).alias("src"), F.trim("guid").alias("guid"),
                         P.price_amount("price").isNotNull().alias("priced"),
                         D.capture_date("capture_ts").alias("d"),
                         F.lower(F.trim("country")).alias("country"))
    both = rows(cc, "cc").unionByName(rows(wb, "wb"))
    per_guid = (both.filter(F.col("guid") != "").groupBy("guid")
                    .agg(F.max(F.col("priced").cast("int")).alias("priced"),
                         F.count_distinct("d").alias("n_dates")))
    counts = both.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return one_row([
        counts.agg(F.sum(F.when(F.col("src") == "cc", F.col("n"))).cast("bigint").alias("bulk_rows"),
                   F.sum(F.when(F.col("src") == "wb", F.col("n"))).cast("bigint").alias("rich_rows")),
        per_guid.agg(F.count(F.lit(1)).alias("unique_guids"),
                     F.count_if(F.col("priced") == 1).alias("with_price"),
                     F.count_if(F.col("n_dates") > 1).alias("multi_capture")),
        both.filter(F.col("country") != "").select("country").distinct()
            .agg(F.count(F.lit(1)).alias("countries")),
    ], ["bulk_rows", "rich_rows", "unique_guids", "with_price", "multi_capture", "countries"])


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Run summary of the merged listing input, also written as a JSON document."""
    summary = run_summary(read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows"))
    out = run_dir(spark, "run_metadata")
    row = summary.first().asDict()
    spark.createDataFrame([(json.dumps(row),)], "value string").coalesce(1).write.text(f"{out}/metadata")
    return spark.read.schema(summary.schema).json(f"{out}/metadata")


RUN_METADATA_SQL = f"""
WITH b AS (SELECT trim(guid) AS guid, {AMOUNT_SQL.format(c='price')} IS NOT NULL AS priced, {DATE_SQL} AS d,
                  lower(trim(country)) AS country FROM cc_rows
           UNION ALL
           SELECT trim(guid), {AMOUNT_SQL.format(c='price')} IS NOT NULL, {DATE_SQL}, lower(trim(country)) FROM wb_rows),
g AS (SELECT guid, bool_or(priced) AS priced, count(DISTINCT d) AS n FROM b WHERE guid <> '' GROUP BY guid)
SELECT (SELECT count(*) FROM cc_rows) AS bulk_rows, (SELECT count(*) FROM wb_rows) AS rich_rows,
       (SELECT count(*) FROM g) AS unique_guids, (SELECT count(*) FROM g WHERE priced) AS with_price,
       (SELECT count(*) FROM g WHERE n > 1) AS multi_capture,
       (SELECT count(DISTINCT country) FROM b WHERE country <> '') AS countries
"""


CC_COLUMNS = ["guid", "title", "price", "capture_ts", "source", "country", "bodyhash", "loaded_at"]


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty and distinct counts of every bulk row column, in long form."""
    cc = read_table(spark, root, "cc_rows")
    pairs = []
    for c in CC_COLUMNS:
        is_text = dict(cc.dtypes)[c] == "string"
        empty = missing_text(c) if is_text else F.lit(False)
        pairs.append(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                              F.coalesce(empty, F.lit(False)).alias("empty")))
    long = cc.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"),
                                                    F.max(F.col("empty").cast("int")).alias("e"))
    return per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("e") == 1, F.col("c"))), F.lit(0)).cast("bigint").alias("n_empty"),
        F.count("value").cast("bigint").alias("n_distinct"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE trim({c}) = '' OR {c} = 'None')" if c != "loaded_at" else "CAST(0 AS BIGINT)")
    + f" AS n_empty, count(DISTINCT {c}) AS n_distinct FROM cc_rows" for c in CC_COLUMNS)


def approx_listings_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listing ids per bulk row country (HyperLogLog++),
    with exact row counts.  The sketch is bounded in size per country."""
    cc = read_table(spark, root, "cc_rows")
    g = F.trim("guid")
    return cc.groupBy("country").agg(
        F.approx_count_distinct(F.when(g != "", g), rsd=0.01).cast("bigint").alias("listings"),
        F.count(F.lit(1)).alias("rows"))


def image_join(spark: SparkSession, root: str) -> DataFrame:
    """Image counts and presence flags from semicolon-joined image URL text."""
    wb = read_table(spark, root, "wb_rows")
    n = F.coalesce(F.size(F.filter(F.split("image_urls", ";"), lambda s: s != "")), F.lit(0))
    n = F.when(F.col("image_urls").isNull(), F.lit(0)).otherwise(n).cast("int")
    return wb.select("image_urls", n.alias("image_url_count"), (n > 0).cast("int").alias("has_images"))


IMAGE_JOIN_SQL = """
SELECT image_urls, CAST(coalesce(len(list_filter(string_split(image_urls, ';'), lambda s: s <> '')), 0) AS INTEGER) AS image_url_count,
       CAST(coalesce(len(list_filter(string_split(image_urls, ';'), lambda s: s <> '')), 0) > 0 AS INTEGER) AS has_images
FROM wb_rows
"""


# ---------------------------------------------------------------------------
# The 32-column merged listing table.

MERGED_COLUMNS = ["guid", "title", "price", "price_local_currency", "currency", "price_kes", "country",
                  "category_name", "first_seen", "last_seen", "capture_count", "days_listed",
                  "price_first", "price_last", "price_min", "price_max", "price_delta",
                  "price_pct_change", "relative_price", "has_images", "image_url_count", "seller_id",
                  "seller_name", "count_views", "fav_count", "boost_badge", "rating", "adverts_count",
                  "feedback_count", "phone", "source_cc", "source_wayback"]


def merged_listings(cc: DataFrame, wb: DataFrame, host_countries: DataFrame, fx: DataFrame) -> DataFrame:
    """Merge bulk and rich rows into the 32-column listing table.

    Price history runs over the captures of both sources; rich attributes are
    the latest non-empty values; the displayed price is the latest non-empty
    price text (rich first), converted to base currency through the country.
    Phone numbers are not exported in clear: the column holds a SHA-256 of
    the digits so listings of one seller can still be grouped.
    """
    state = merged_state(cc, wb, RICH_ATTRIBUTES)
    j = finish_history(state, ["source_cc", "source_wayback", *[a for a in RICH_ATTRIBUTES if a != "title"]]
                       + [F.coalesce("wb_title", "cc_title").alias("title"),
                          F.coalesce("wb_country", "cc_country", F.lit(DEFAULT_COUNTRY)).alias("country"),
                          F.coalesce("wb_price", "cc_price").alias("price")])
    j = normalize_currency(j, host_countries, fx)
    digits = F.regexp_replace("phone", "[^0-9]", "")
    n_img = F.coalesce(F.size(F.filter(F.split("image_urls", ";"), lambda s: s != "")), F.lit(0)).cast("int")
    days = F.datediff("last_seen", F.coalesce(D.iso_date_prefix("date_created"), F.col("first_seen")))
    out = (j.withColumn("price_local_currency", F.col("amount"))
            .withColumn("days_listed", days)
            .withColumn("image_url_count", n_img)
            .withColumn("has_images", (n_img > 0).cast("int"))
            .withColumn("phone", F.when(digits != "", F.sha2(digits, 256))))
    return out.select(*MERGED_COLUMNS)


def merge_listings(spark: SparkSession, root: str) -> DataFrame:
    """The merged listing table of bulk and rich rows."""
    return merged_listings(read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows"),
                           read_table(spark, root, "host_countries"), read_table(spark, root, "fx_rates"))


def export_summary(merged: DataFrame, cc: DataFrame, wb: DataFrame) -> dict:
    """Run document of a merged listing table: its counts, those of its sources, and its columns."""
    totals = merged.agg(F.count(F.lit(1)).alias("rows"), F.count("price").alias("with_price"),
                        F.count_if(F.col("capture_count") > 1).alias("multi_capture")).first().asDict()
    # One entry for each country code.
    countries = {r["country"]: r["n"] for r in merged.groupBy("country").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {**totals, "bulk_rows": cc.count(), "rich_rows": wb.count(), "countries": countries, "columns": merged.columns}


def export_merged(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the merged listing table below ``folder`` as Parquet and CSV, with
    its run document in ``metadata``; returns the exported rows.

    Prices are exported as amounts in the currency of the listing's country.
    """
    export_table(merge_listings(spark, root).withColumn("price", F.col("price_local_currency")), folder)
    rows = spark.read.parquet(f"{folder}/parquet")
    summary = export_summary(rows, read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows"))
    write_document(spark, summary, f"{folder}/metadata")
    return rows


def merged_export(spark: SparkSession, root: str) -> DataFrame:
    """The merged listing table, exported to a new folder of its own."""
    return export_merged(spark, root, run_dir(spark, "merged_export"))


def touched_guids(*batches: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty listing ids of newly loaded rows."""
    ids = [b.select(F.trim("guid").alias("guid")) for b in batches]
    out = ids[0]
    for i in ids[1:]:
        out = out.unionByName(i)
    return out.filter(F.col("guid") != "").distinct()


def refresh_merged(merged: DataFrame, cc: DataFrame, wb: DataFrame, new_cc: DataFrame, new_wb: DataFrame,
                   host_countries: DataFrame, fx: DataFrame) -> DataFrame:
    """The merged listing table after new bulk / rich rows arrive.

    ``cc`` and ``wb`` hold every row stored so far (new ones included);
    ``merged`` is the table before the new rows.  Only listings the new rows
    touch are merged again, from all of their rows; every other listing keeps
    its stored row.  The result equals a full merge of all rows, at the cost
    of the touched listings only.
    """
    touched = touched_guids(new_cc, new_wb)

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, F.trim(rows["guid"]) == touched["guid"], "left_semi")

    fresh = merged_listings(of_touched(cc), of_touched(wb), host_countries, fx)
    kept = merged.join(touched, "guid", "left_anti")
    return kept.unionByName(fresh.select(*merged.columns))


CAPTURE_UNION_COLUMNS = ["guid", "title", "price", "capture_ts", "country", "source", "origin", "loaded_at"]


def tagged_captures(cc: DataFrame, wb: DataFrame) -> DataFrame:
    """Bulk and rich rows as one capture table with lineage: the row's own
    source (page kind or payload kind) and its origin stage (bulk or rich).
    The listing id is trimmed; every row is kept."""
    def tag(df: DataFrame, origin: str) -> DataFrame:
        return df.select(F.trim("guid").alias("guid"), "title", "price", "capture_ts", "country", "source",
                         F.lit(origin).alias("origin"), "loaded_at")
    return tag(cc, "bulk").unionByName(tag(wb, "rich"))


def source_union_tagged(spark: SparkSession, root: str) -> DataFrame:
    """All bulk and rich listing rows in one table with lineage tags."""
    return zoned_timestamps(tagged_captures(read_table(spark, root, "cc_rows"), read_table(spark, root, "wb_rows")))


SOURCE_UNION_TAGGED_SQL = """
SELECT trim(guid) AS guid, title, price, capture_ts, country, source, 'bulk' AS origin, loaded_at FROM cc_rows
UNION ALL
SELECT trim(guid) AS guid, title, price, capture_ts, country, source, 'rich' AS origin, loaded_at FROM wb_rows
"""
