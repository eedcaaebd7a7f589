"""Hand-written rows with the values they must give; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F

from tidemark.functions import dates, price
from tidemark.plans.archive import final_outcomes
from tidemark.plans.captures import write_manifest
from tidemark.session import run_dir
from tidemark.sources.cdx import cdx_rows
from tidemark.sources.payloads import item_rows


def test_final_outcome_is_one_per_key(spark):
    rows = [("k", "api", "u", "2024-01-01T00:00:00", "ok"), ("k", "cat_html", "u", "2024-01-02 00:00:00", "fail")]
    got = final_outcomes(spark.createDataFrame(rows, "key string, cls string, url string, ts string, status string")).collect()
    assert [(r["cls"], r["key"], r["status"]) for r in got] == [("cat_html", "k", "fail")]


def test_item_payloads_with_odd_parts(spark):
    item = {"advert": {"guid": "g", "title": "t", "images": []}, "seller": {"advert_price": 15000000.0},
            "seo": {"og_image_list": [[], ["image"], ["image", "http://x/1.jpg"]]}}
    rows = [(json.dumps(item), "2024", "ke"), (json.dumps(item) + " and more", "2024", "ke")]
    got = item_rows(spark.createDataFrame(rows, "payload string, capture_ts string, country string")).collect()
    assert len(got) == 1 and float(got[0]["price"]) == 15_000_000 and "E" not in got[0]["price"]
    assert got[0]["image_urls"] == "http://x/1.jpg"


def test_cdx_page_followed_by_text_gives_no_rows(spark):
    page = '[["timestamp","original"],["20240101000000","http://x/"]]'
    frame = spark.createDataFrame([("h", 1, page), ("h", 2, page + " x")], "host string, page bigint, body string")
    assert [r["page"] for r in cdx_rows(frame).collect()] == [1]


def test_huge_amounts_do_not_stop_the_job(spark):
    frame = spark.createDataFrame([(2.675,), (1e30,), (None,)], "x double")
    assert [r[0] for r in frame.select(price.round_half_up(F.col("x"), 2)).collect()] == [2.68, 1e30, None]


def test_strict_capture_stamps(spark):
    stamps = ["20240101000000abc", " 20240115101112 ", "2024-01-15T25:00:00", "2024-01-15 01:02:03", "2024-01-15", "2024", None]
    day, time = dates.strict_capture_stamp("ts")
    got = spark.createDataFrame([(s,) for s in stamps], "ts string").select(day, time).collect()
    d = dt.date(2024, 1, 15)
    assert [tuple(r) for r in got] == [(None, None), (d, dt.datetime(2024, 1, 15, 10, 11, 12)), (d, None),
                                       (d, dt.datetime(2024, 1, 15, 1, 2, 3)), (d, dt.datetime(2024, 1, 15)), (None, None), (None, None)]


def test_manifest_at_a_used_path_replaces_all_buckets(spark):
    path = run_dir(spark, "manifest")
    for bucket in (1, 2):
        write_manifest(spark.createDataFrame([("k", bucket)], "key string, bucket int"), path)
    assert [r["bucket"] for r in spark.read.parquet(path).collect()] == [2]


def test_text_after_a_json_value_is_not_json(spark):
    table = '[["timestamp","original"],["2024","a"]]'
    pages = [table, table + " ", table + " [1]", table + "]", table[:-1], "[]", "", None]
    got = cdx_rows(spark.createDataFrame([("h", i, p) for i, p in enumerate(pages)], "host string, page bigint, body string"))
    assert sorted(r["page"] for r in got.collect()) == [0, 1]
    item = json.dumps({"advert": {"guid": "g"}})
    rows = [(p, str(i), "ke") for i, p in enumerate([item, f" {item} ", item + ' {"a":1}', item + "}", item[:-1], "<html>{}"])]
    got = item_rows(spark.createDataFrame(rows, "payload string, capture_ts string, country string"))
    assert sorted(r["capture_ts"] for r in got.collect()) == ["0", "1"]
