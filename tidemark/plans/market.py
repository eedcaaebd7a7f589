"""Market movement: price changes of listings, monthly reports and forecasts per country and category, and price features as known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.history import bulk_captures
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import with_previous
from tidemark.plans.bulk import AMOUNT_SQL, TIME_SQL
from tidemark.plans.records import priced as priced_records
from tidemark.session import shared_dir
from tidemark.sources.tables import bounded_broadcast, read_table, zoned_timestamps


def priced_captures(spark: SparkSession, root: str) -> DataFrame:
    """(guid, t, price) of all bulk and rich rows with a capture time and a price; the lowest price of a time."""
    columns = ["guid", "capture_ts", "price"]
    rows = read_table(spark, root, "cc_rows").select(*columns, "bodyhash").unionByName(
        read_table(spark, root, "wb_rows").select(*columns, F.lit(None).cast("string").alias("bodyhash")))
    return bulk_captures(rows).filter(F.col("t").isNotNull() & F.col("price").isNotNull()).groupBy("guid", "t").agg(F.min("price").alias("price"))


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every capture whose price differs from that of the listing's capture before, in local currency."""
    rows = with_previous(priced_captures(spark, root), "guid", "t", "price", "price_before").filter("price != price_before")
    change = 100 * F.try_divide(F.col("price") - F.col("price_before"), "price_before")
    return zoned_timestamps(rows.select("guid", F.col("t").alias("changed_at"), "price_before", F.col("price").alias("price_after"),
                                        change.alias("pct_change")))


PRICE_CHANGE_EVENTS_SQL = f"""
WITH u AS (SELECT guid, capture_ts, price FROM cc_rows UNION ALL SELECT guid, capture_ts, price FROM wb_rows),
p AS (SELECT trim(guid) AS guid, {TIME_SQL} AS t, {AMOUNT_SQL.format(c='price')} AS price FROM u),
c AS (SELECT guid, t, min(price) AS price FROM p WHERE guid <> '' AND t IS NOT NULL AND price IS NOT NULL GROUP BY guid, t),
l AS (SELECT *, lag(price) OVER (PARTITION BY guid ORDER BY t) AS before FROM c)
SELECT guid, t AS changed_at, before AS price_before, price AS price_after, 100 * (price - before) / nullif(before, 0) AS pct_change
FROM l WHERE price <> before
"""


def monthly_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings, new listings, median base price and its change on the month before, per country and category."""
    group = ["country", "category"]
    hosts = bounded_broadcast(read_table(spark, root, "host_countries").select("host", "country"))
    rates = bounded_broadcast(read_table(spark, root, "fx_rates").select("currency", "rate"))
    rows = read_table(spark, root, "listing_records").filter(F.col("timestamp").isNotNull())
    price = F.when(F.col("price_original") > 0, F.col("price_original") * F.coalesce("rate", F.lit(1.0)))
    known = (rows.join(hosts, F.lower(F.trim("domain")) == F.col("host"), "left").join(rates, "currency", "left")
                 .select(F.trunc("timestamp", "month").alias("month"), F.coalesce("country", F.lit("unknown")).alias("country"), "category", "guid",
                         F.when(price.isNotNull(), F.struct("timestamp", price.alias("price"))).alias("priced")))
    # One row per listing and month feeds all figures; a listing with many rows is reduced before the shuffle.
    listings = known.groupBy("month", *group, "guid").agg(F.max("priced").alias("latest")).checkpoint()
    first = listings.groupBy(*group, "guid").agg(F.min("month").alias("month")).groupBy("month", *group).agg(F.count("*").alias("new_listings"))
    medians = exact_quantiles(listings.select("month", *group, F.col("latest.price").alias("price")), ["month", *group], "price", {"median_price": 0.5})
    counted = (listings.groupBy("month", *group).agg(F.count("*").alias("listings"))
                       .join(first, ["month", *group], "left").join(medians.drop("n"), ["month", *group], "left"))
    months = Window.partitionBy(*group).orderBy("month")  # one row per month
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("median_price").over(months))
    return counted.select("month", *group, "listings", F.coalesce("new_listings", F.lit(0)).alias("new_listings"), "median_price",
                          (100 * (F.try_divide("median_price", before) - 1)).alias("pct_change"))


MONTHLY_MARKET_REPORT_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, coalesce(h.country, 'unknown') AS country, category, guid, timestamp,
                  CASE WHEN price_original > 0 THEN price_original * coalesce(f.rate, 1.0) END AS price
           FROM listing_records l LEFT JOIN host_countries h ON h.host = lower(trim(l.domain)) LEFT JOIN fx_rates f ON f.currency = l.currency
           WHERE timestamp IS NOT NULL),
g AS (SELECT month, country, category, guid, arg_max(price, (timestamp, price)) FILTER (WHERE price IS NOT NULL) AS price FROM r GROUP BY ALL),
n AS (SELECT *, min(month) OVER (PARTITION BY country, category, guid) AS born FROM g),
m AS (SELECT month, country, category, count(*) AS listings, count(*) FILTER (WHERE born = month) AS new_listings, median(price) AS median_price
      FROM n GROUP BY ALL)
SELECT m.month, m.country, m.category, m.listings, m.new_listings, m.median_price, 100 * (m.median_price / nullif(p.median_price, 0) - 1) AS pct_change
FROM m LEFT JOIN m p ON p.country = m.country AND p.category = m.category AND p.month = m.month - INTERVAL 1 MONTH
"""


PRIOR_LISTINGS = 5


def price_forecast(spark: SparkSession, root: str, prior: float = PRIOR_LISTINGS) -> DataFrame:
    """Next month's median price per country and category, and the forecast that each past month would have had.

    A forecast is the mean log median of the months before, weighted by their
    listings, drawn towards that of the category in all countries as if by
    ``prior`` more listings.  Later months never enter a forecast.
    """
    shared_dir(spark)
    known = monthly_market_report(spark, root).select("month", "country", "category", "listings", "median_price").checkpoint()
    last = known.agg(F.max("month")).first()[0]
    # From here on there is one row per month, country and category.
    series = known.filter("median_price > 0").withColumn("logs", F.col("listings") * F.log("median_price"))
    ahead = series.select("country", "category").distinct().select(
        F.add_months(F.lit(last).cast("date"), 1).alias("month"), "country", "category", F.lit(0).cast("bigint").alias("listings"),
        F.lit(None).cast("double").alias("median_price"), F.lit(0.0).alias("logs"))
    months = series.unionByName(ahead)

    def before(*group: str) -> tuple[Column, Column]:
        w = Window.partitionBy(*group).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        return F.sum("logs").over(w), F.sum("listings").over(w)

    logs, weight = before("category")
    everywhere = (months.groupBy("category", "month").agg(F.sum("logs").alias("logs"), F.sum("listings").alias("listings"))
                        .select("category", "month", (logs / weight).alias("usual")))
    logs, weight = before("country", "category")
    own = months.withColumns({"past": logs, "weight": weight}).filter("weight IS NOT NULL")
    return own.join(everywhere, ["category", "month"]).select(
        "month", "country", "category", "median_price", F.exp((F.col("past") + prior * F.col("usual")) / (F.col("weight") + prior)).alias("forecast"))


MEDIAN_DAYS = 30


def point_in_time_features(spark: SparkSession, root: str, median_days: int = MEDIAN_DAYS) -> DataFrame:
    """Training rows for price models whose features use earlier days only.

    Listings are reduced to one row per day before any window, and prices of a
    category to their counts per day before each day is added to the
    ``median_days`` days that look back on it.
    """
    rows = (priced_records(spark, root).filter("timestamp IS NOT NULL").select("guid", "timestamp", "category", "base")
                                       .withColumn("day", F.col("timestamp").cast("date")))
    known = F.when(F.col("base").isNotNull(), F.struct("timestamp", "base"))
    days = Window.partitionBy("guid").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    history = rows.groupBy("guid", "day").agg(F.max(known).alias("latest")).select(
        "guid", "day", (F.row_number().over(days) - 1).cast("bigint").alias("seen_days"),
        F.datediff("day", F.min("day").over(days)).alias("days_known"),
        F.last("latest", ignorenulls=True).over(earlier)["base"].alias("previous_base"))
    prices = rows.filter("base IS NOT NULL").groupBy("category", "day", "base").agg(F.count("*").alias("n"))
    seen_from = prices.select("category", "base", "n", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", median_days))).alias("day"))
    medians = exact_quantiles(seen_from, ["category", "day"], "base", {"category_median": 0.5}, weight="n").drop("n")
    ratio = F.coalesce(F.try_divide("previous_base", "category_median"), F.lit(1.0))
    return zoned_timestamps(rows.join(history, ["guid", "day"]).join(medians, ["category", "day"], "left").select(
        "guid", "timestamp", "category", "base", "seen_days", "days_known", "previous_base", "category_median", ratio.alias("ratio")))


POINT_IN_TIME_FEATURES_SQL = """
WITH b AS (SELECT guid, timestamp, category, CAST(timestamp AS DATE) AS day, coalesce(price_kes, price_original * coalesce(f.rate, 1.0)) AS base
           FROM listing_records l LEFT JOIN fx_rates f ON f.currency = l.currency WHERE timestamp IS NOT NULL),
g AS (SELECT t.guid, t.day, count(DISTINCT b.day) AS seen_days, CAST(coalesce(date_diff('day', min(b.day), t.day), 0) AS INTEGER) AS days_known,
             arg_max(b.base, (b.timestamp, b.base)) FILTER (WHERE b.base IS NOT NULL) AS previous_base
      FROM (SELECT DISTINCT guid, day FROM b) t LEFT JOIN b ON b.guid = t.guid AND b.day < t.day GROUP BY t.guid, t.day),
m AS (SELECT t.category, t.day, median(b.base) AS category_median
      FROM (SELECT DISTINCT category, day FROM b) t JOIN b ON b.category = t.category AND b.day < t.day AND b.day >= t.day - 30 GROUP BY ALL)
SELECT b.guid, b.timestamp, b.category, b.base, seen_days, days_known, previous_base, category_median,
       coalesce(previous_base / nullif(category_median, 0), 1.0) AS ratio
FROM b JOIN g ON g.guid = b.guid AND g.day = b.day LEFT JOIN m ON m.category = b.category AND m.day = b.day
"""
