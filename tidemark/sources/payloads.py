"""Archived API payloads (item and listing JSON) parsed with explicit schemas.

``from_json`` with a declared schema parses on the JVM without an inference
pass; invalid JSON, HTML error pages and truncated bodies give NULL and are
dropped.  Leaf values that arrive sometimes as numbers and sometimes as text
are declared as strings (Spark renders a number token as text for a string
field; floats may come back in exponent form, see ``number_text``) and typed
afterwards with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import whole_json

_S = T.StringType()
_IMAGES = T.ArrayType(T.StructType([T.StructField("url", _S)]))
_BADGE = T.StructType([T.StructField("label", _S)])

ITEM_SCHEMA = T.StructType([
    T.StructField("advert", T.StructType([
        T.StructField("guid", _S), T.StructField("title", _S), T.StructField("images", _IMAGES),
        T.StructField("category_id", _S), T.StructField("category_name", _S),
        T.StructField("date_created", _S), T.StructField("date_moderated", _S),
        T.StructField("date_edited", _S), T.StructField("count_views", _S),
        T.StructField("fav_count", _S), T.StructField("badge_info", _BADGE),
    ])),
    T.StructField("seller", T.StructType([
        T.StructField("id", _S), T.StructField("name", _S), T.StructField("phone", _S),
        T.StructField("advert_price", _S), T.StructField("adverts_count", _S),
        T.StructField("feedback_count", _S), T.StructField("rating", _S),
    ])),
    T.StructField("seo", T.StructType([
        T.StructField("web_url", _S),
        T.StructField("og_image_list", T.ArrayType(T.ArrayType(_S))),
    ])),
])

ADVERT_SCHEMA = T.StructType([
    T.StructField("guid", _S), T.StructField("id", _S), T.StructField("title", _S),
    T.StructField("price_obj", T.StructType([T.StructField("value", _S)])),
    T.StructField("user_id", _S), T.StructField("user_phone", _S),
    T.StructField("category_id", _S), T.StructField("category_name", _S),
    T.StructField("badge_info", _BADGE), T.StructField("images", _IMAGES),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("adverts_list", T.StructType([
        T.StructField("adverts", T.ArrayType(ADVERT_SCHEMA)),
    ])),
])

ITEM_COLUMNS = ["guid", "title", "price", "category_id", "category_name", "seller_id", "seller_name", "phone",
                "count_views", "image_urls", "capture_ts", "country"]
LISTING_COLUMNS = ["guid", "pos", "title", "price", "seller_id", "phone", "category_id", "category_name",
                   "image_count", "capture_ts", "country"]


def _digits_long(c: Column) -> Column:
    """Integer of a text made of digits only, else NULL."""
    return F.when(F.trim(c).rlike(r"^[0-9]+$"), F.trim(c).try_cast("bigint"))


def _urls(images: Column) -> Column:
    return F.transform(F.filter(images, lambda i: F.coalesce(i["url"], F.lit("")) != ""), lambda i: i["url"])


def _object_payload(payload: Column) -> Column:
    return payload.rlike(r"^\s*\{") & payload.rlike(r"\}\s*$")


def _parse(payload: Column, schema: T.StructType) -> Column:
    """Parsed payload, NULL unless the whole text is one valid JSON object."""
    return F.when(_object_payload(payload), whole_json(payload, schema))


def number_text(text: Column) -> Column:
    """Plain decimal text of a JSON number that Spark rendered with an exponent."""
    plain = F.regexp_replace(text.try_cast("double").cast("decimal(38,10)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.rlike(r"^-?[0-9.]+E-?[0-9]+$"), plain).otherwise(text)


def item_rows(payloads: DataFrame, text: str = "payload", carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per item payload with an 'advert' object.

    guid falls back to the last non-empty segment of the web URL; images fall
    back to Open Graph pairs named 'image'.
    """
    j = payloads.withColumn("_j", _parse(F.col(text), ITEM_SCHEMA))
    j = j.filter(F.col("_j.advert").isNotNull())
    web_segs = F.filter(F.split(F.coalesce(F.col("_j.seo.web_url"), F.lit("")), "/"), lambda s: s != "")
    guid = F.coalesce(F.nullif(F.col("_j.advert.guid"), F.lit("")),
                      F.when(F.size(web_segs) > 0, F.element_at(web_segs, -1)))
    imgs = _urls(F.col("_j.advert.images"))
    og = F.transform(F.filter(F.col("_j.seo.og_image_list"), lambda p: F.get(p, F.lit(0)) == "image"), lambda p: F.get(p, F.lit(1)))
    image_urls = F.coalesce(F.when(F.size(imgs) > 0, F.array_join(imgs, ";")),
                            F.when(F.size(og) > 0, F.array_join(og, ";")))
    return (j.withColumn("guid", guid).filter(F.col("guid").isNotNull())
             .select("guid", F.col("_j.advert.title").alias("title"),
                     number_text(F.col("_j.seller.advert_price")).alias("price"),
                     _digits_long(F.col("_j.advert.category_id")).alias("category_id"),
                     F.col("_j.advert.category_name").alias("category_name"),
                     _digits_long(F.col("_j.seller.id")).alias("seller_id"),
                     F.col("_j.seller.name").alias("seller_name"),
                     F.col("_j.seller.phone").alias("phone"),
                     _digits_long(F.col("_j.advert.count_views")).alias("count_views"),
                     image_urls.alias("image_urls"), "capture_ts", "country", *carry))


def listing_rows(payloads: DataFrame, text: str = "payload", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per advert of listing payloads (pos is the 1-based array index)."""
    j = payloads.withColumn("_j", _parse(F.col(text), LISTING_SCHEMA))
    ex = j.select("capture_ts", "country", *carry, F.posexplode(F.col("_j.adverts_list.adverts")).alias("_p", "a"))
    guid = F.coalesce(F.nullif(F.col("a.guid"), F.lit("")), F.nullif(F.col("a.id"), F.lit("")))
    n_img = F.coalesce(F.size(_urls(F.col("a.images"))), F.lit(0))
    imgs = _urls(F.col("a.images"))
    return (ex.withColumn("guid", guid).filter(F.col("guid").isNotNull())
              .select("guid", (F.col("_p") + 1).cast("int").alias("pos"), F.col("a.title").alias("title"),
                      F.col("a.price_obj.value").try_cast("double").alias("price"),
                      number_text(F.col("a.price_obj.value")).alias("price_text"),
                      _digits_long(F.col("a.user_id")).alias("seller_id"),
                      F.col("a.user_phone").alias("phone"),
                      _digits_long(F.col("a.category_id")).alias("category_id"),
                      F.col("a.category_name").alias("category_name"),
                      F.when(n_img < 0, F.lit(0)).otherwise(n_img).cast("int").alias("image_count"),
                      F.when(F.size(imgs) > 0, F.array_join(imgs, ";")).alias("image_urls"),
                      "capture_ts", "country", *carry))
