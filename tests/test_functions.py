"""Column builders on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import dates as D
from tidemark.functions import price as P
from tidemark.functions import text as X
from tidemark.functions import urls as U


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_price_amount(spark):
    vals = ["KSh 1,250,000", "", "None", "1.5.3", "Contact for price", "1,000 - 2,000", "KSh 1,250.50 neg.", None]
    assert _one(spark, vals, P.price_amount("x")) == [1250000.0, None, None, 1.5, None, 1000.0, 1250.5, None]


def test_price_amount_legacy(spark):
    assert _one(spark, ["1,000 - 2,000", "KSh 1,250.50 neg."], P.price_amount_legacy("x")) == [10002000.0, None]


def test_price_symbol_and_tier(spark):
    assert _one(spark, ["R 500", "₦1,200", "GH₵ 30.5", ""], P.price_symbol("x")) == ["R", "₦", "GH₵", ""]
    tiers = _one(spark, [4999.99, 5000.0, 50000.0, 500000.0, 5000000.0, None], P.price_tier("x"), "x double")
    assert tiers == ["budget", "economy", "mid_range", "premium", "luxury", None]


def test_round_half_up(spark):
    assert _one(spark, [606275 * 0.051, 2.675, -1.005], P.round_half_up(F.col("x"), 2), "x double") == [30920.03, 2.68, -1.01]


def test_capture_time_formats(spark):
    vals = ["20240115123456", "2024-01-15T10:00:00Z", "2024-01-15 10:00:00", "2024-01-15", "2024", "",
            "None", "202401151234", "20241345123456", " 20240115123456 "]
    got = _one(spark, vals, D.capture_time("x"))
    assert got[0] == dt.datetime(2024, 1, 15, 12, 34, 56)
    assert got[1] == got[2] == dt.datetime(2024, 1, 15, 10, 0, 0)
    assert got[3] == dt.datetime(2024, 1, 15)
    assert got[4:9] == [None] * 5
    assert got[9] == got[0]
    # Without date-only stamps a bare date gives no time.
    assert _one(spark, ["2024-01-15"], D.capture_time("x", date_only=False)) == [None]


def test_capture_date_from_parsed_time(spark):
    vals = ["20240115123456", "2024-01-15T10:00:00Z", "2024-01-15 10:00:00", "2024-01-15", "2024-01-15T25:00:00",
            "20241345123456", "2024-02-30", "2024", "", "None", None, " 2024-01-15 "]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    t = D.capture_time("x", date_only=False)
    rows = df.select(D.capture_date("x").alias("a"), D.capture_date_of("x", t).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]


def test_whole_and_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(D.whole_days(F.col("a"), F.col("b")), F.datediff(F.col("b").cast("date"), F.col("a").cast("date"))).first()
    assert (r[0], r[1]) == (0, 1)


def test_season_and_weekday(spark):
    assert _one(spark, [12, 3, 6, 9, None], D.season(F.col("x")), "x int") == ["Summer", "Autumn", "Winter", "Spring", None]
    sat, mon = dt.datetime(2024, 1, 6, 10), dt.datetime(2024, 1, 8, 10)
    assert _one(spark, [sat, mon], F.weekday("x"), "x timestamp_ntz") == [5, 0]


def test_epoch_seconds(spark):
    assert _one(spark, [dt.datetime(2024, 1, 1, 0, 0, 1), None], D.epoch_seconds("x"), "x timestamp_ntz") == [1704067201, None]


def test_capture_class(spark):
    rows = [("https://h.example/api_web/v1/item/x", "application/json", None),
            ("https://h.example/api_web/v1/other", "application/json", None),
            ("https://h.example/robots.txt", "text/plain", None),
            ("https://h.example/sitemap-1", "text/html", None),
            ("https://h.example/a-abcdefghijklmnopqrstu.html", "text/html", None),
            ("https://h.example/cars/", "text/html", None),
            ("https://h.example/x.png", "image/png", None),
            ("https://h.example/cars/", "text/plain", "text/html")]
    df = spark.createDataFrame(rows, "url string, mime string, mime_detected string")
    got = [r[0] for r in df.select(U.capture_class("url", "mime", "mime_detected")).collect()]
    assert got == ["api", "api_other", "junk", "junk", "item_html", "cat_html", "junk", "cat_html"]


def test_listing_and_tail_ids(spark):
    urls = ["https://h.example/cars/x-mBVuBBJi2x0v8wazh0DuOSEY", "https://h.example/cars",
            "https://h.example/cars/toyota-corolla-2020-like-new-mBVuBBJi2x0v8wazh0DuOSEY?x=1#f"]
    ids = _one(spark, urls, U.listing_id("x"))
    assert ids[0] == "BVuBBJi2x0v8wazh0DuOSEY" and ids[2] == ids[0]
    assert len(ids[1]) == 16 and all(c in "0123456789abcdef" for c in ids[1])
    tails = _one(spark, urls + ["https://h.example/a/short", "https://h.example/a/abcdefghijklmnopqr.html/"], U.tail_id("x"))
    assert tails[0] == "x-mBVuBBJi2x0v8wazh0DuOSEY"
    assert tails[2] == "ike-new-mBVuBBJi2x0v8wazh0DuOSEY" and len(tails[2]) == 32
    assert tails[3] is None and tails[4] == "abcdefghijklmnopqr"


def test_text_helpers(spark):
    assert _one(spark, ["  a  b ", "", None], X.word_count("x")) == [2, 0, 0]
    assert _one(spark, ["<p>Hi\n <b>there</b></p>  "], X.strip_tags("x")) == ["Hi there"]
    # Contact details below are made up for the test.
    masked, n = X.mask_contacts("x")
    df = spark.createDataFrame([("Call +254 712 345 678 or mail jo.doe@mail.example now",)], "x string")
    r = df.select(masked, n).first()
    assert r[0] == "Call [phone] or mail [email] now" and r[1] == 2
    assert _one(spark, ["Nice Car, Very Clean"], X.slug("x")) == ["nice-car-very-clean"]
    assert _one(spark, ["abc"], X.display_id("x"))[0].startswith("JJ-")
