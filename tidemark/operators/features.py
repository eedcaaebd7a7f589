"""Feature operators for listing observations (older listing records).

Row-level features are native expressions.  Features that need a group value
(first sighting per listing, newest observation, category median) attach the
group result by a join on the group key rather than a window, so the promoted
listing is never gathered in one task: the per-group side is small and AQE
broadcasts it or splits the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import price as P
from tidemark.functions.text import word_count
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import rank_within
from tidemark.session import shared_dir
from tidemark.sources.tables import LOOKUP_MAX_ROWS, bounded_broadcast

# Location names that mark the capital and the other major cities.
CAPITAL_CITIES = ("nairobi",)
MAJOR_CITIES = ("mombasa", "kisumu", "nakuru", "eldoret")

DEFAULT_DOMAIN_POPULARITY = 0.5
DEFAULT_CATEGORY_POPULARITY = 5.0
FRESHNESS_DAYS = 30.0


def base_price(rows: DataFrame, fx: DataFrame, name: str = "base") -> DataFrame:
    """Base-currency price: price_kes if present, else price_original * rate
    (rate 1.0 for an unknown currency)."""
    rates = bounded_broadcast(fx.select(F.col("currency").alias("_fx_cur"), F.col("rate").alias("_fx_rate")))
    j = rows.join(rates, rows["currency"] == rates["_fx_cur"], "left")
    b = F.coalesce(F.col("price_kes"), F.col("price_original") * F.coalesce("_fx_rate", F.lit(1.0)))
    return j.withColumn(name, b).drop("_fx_cur", "_fx_rate")


def converted_price(rows: DataFrame, fx: DataFrame, name: str = "value") -> DataFrame:
    """price_original * rate (1.0 for an unknown currency)."""
    rates = bounded_broadcast(fx.select(F.col("currency").alias("_fx_cur"), F.col("rate").alias("_fx_rate")))
    j = rows.join(rates, rows["currency"] == rates["_fx_cur"], "left")
    return (j.withColumn(name, F.col("price_original") * F.coalesce("_fx_rate", F.lit(1.0)))
             .drop("_fx_cur", "_fx_rate"))


def calendar_columns(ts: str = "timestamp") -> list:
    t = F.col(ts)
    dow = F.weekday(t)
    month = F.month(t)
    return [
        F.when(t.isNotNull(), (dow >= 5).cast("int")).alias("is_weekend"),
        F.hour(t).alias("hour_of_day"),
        dow.alias("day_of_week"),
        month.alias("month"),
        F.quarter(t).alias("quarter"),
        D.season(month).alias("season"),
        D.epoch_seconds(t).alias("epoch"),
    ]


def content_columns() -> list:
    n = F.coalesce(F.col("image_count"), F.lit(0))
    return [
        (n > 0).cast("int").alias("has_images"),
        (n >= 4).cast("int").alias("image_rich"),
        F.coalesce(F.length("title"), F.lit(0)).cast("int").alias("title_length"),
        word_count("title").cast("int").alias("title_word_count"),
        F.col("description").isNotNull().cast("int").alias("has_description"),
        F.coalesce(F.length("description"), F.lit(0)).cast("int").alias("description_length"),
    ]


def location_type(loc: str = "location"):
    low = F.lower(F.coalesce(F.col(loc), F.lit("")))
    capital = None
    for c in CAPITAL_CITIES:
        capital = low.contains(c) if capital is None else capital | low.contains(c)
    major = None
    for c in MAJOR_CITIES:
        major = low.contains(c) if major is None else major | low.contains(c)
    return (F.when(capital, F.lit("capital_city")).when(major, F.lit("major_city"))
             .otherwise(F.lit("other_area")))


def popularity(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add domain_popularity and category_popularity from the weight lookup."""
    w = weights.select("kind", "key", "weight").distinct()
    dom = bounded_broadcast(w.filter(F.col("kind") == "domain")
                             .select(F.col("key").alias("_dk"), F.col("weight").alias("_dw")))
    cat = bounded_broadcast(w.filter(F.col("kind") == "category")
                             .select(F.col("key").alias("_ck"), F.col("weight").alias("_cw")))
    j = (rows.join(dom, rows["domain"] == dom["_dk"], "left")
             .join(cat, rows["category"] == cat["_ck"], "left"))
    return (j.withColumn("domain_popularity", F.coalesce("_dw", F.lit(DEFAULT_DOMAIN_POPULARITY)))
             .withColumn("category_popularity",
                         F.coalesce(F.col("_cw") * 100, F.lit(DEFAULT_CATEGORY_POPULARITY)))
             .drop("_dk", "_dw", "_ck", "_cw"))


def encode_many(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_encoded`` for several columns from one code table.

    The distinct (column, value) pairs are gathered in one pass, ranked per
    column and checkpointed; each column then joins its slice of that table.
    The slices are broadcast when the whole table is within the lookup bound
    (so the rows are not shuffled once per column), else the joins shuffle.
    """
    shared_dir(rows.sparkSession)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    vals = rows.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
    codes = rank_within(vals, "column", "value", "code").withColumn("code", (F.col("code") - 1).cast("int")).checkpoint(eager=True)
    small = codes.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS
    out = rows
    for c in columns:
        cc = codes.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        cc = F.broadcast(cc) if small else cc
        out = (out.join(cc, out[c].cast("string") == cc[f"_v_{c}"], "left")
                  .withColumn(f"{c}_encoded", F.coalesce(f"_c_{c}", F.lit(-1)).cast("int"))
                  .drop(f"_v_{c}", f"_c_{c}"))
    return out


def group_min(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Attach min(value) per key to every row by a join on the key."""
    per = rows.filter(F.col(value).isNotNull()).groupBy(key).agg(F.min(value).alias(name))
    return rows.join(per, key, "left")


def with_newest(rows: DataFrame, ts: str, name: str = "newest") -> DataFrame:
    """Attach the table-wide max of ``ts`` as a scalar subquery (computed once)."""
    return rows.withColumn(name, rows.select(F.max(ts)).scalar())


def days_since(rows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """days_since_posting to the newest observation and freshness score."""
    r = with_newest(rows, ts, "_newest")
    d = D.whole_days(F.col(ts), F.col("_newest"))
    return (r.withColumn("days_since_posting", d)
             .withColumn("freshness_score", F.lit(1.0) / (F.lit(1.0) + F.col("days_since_posting") / F.lit(FRESHNESS_DAYS)))
             .drop("_newest"))


def median_ratio(rows: DataFrame, group: str, value: str, digits: int = 2) -> DataFrame:
    """Add ``<group>_median`` (exact) and ``ratio`` = value / median, 1.0 when
    either is NULL or the median is 0."""
    med = exact_quantiles(rows, [group], value, {"median": 0.5}).select(group, F.col("median").alias("_med"))
    j = rows.join(med, group, "left")
    ratio = F.when(F.col(value).isNotNull() & F.col("_med").isNotNull() & (F.col("_med") != 0),
                   P.round_half_up(F.col(value) / F.col("_med"), digits)).otherwise(F.lit(1.0))
    return j.withColumn("category_median", F.col("_med")).withColumn("ratio", ratio).drop("_med")
