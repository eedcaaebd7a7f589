"""Captures of the manifest and the fetch queue on small, odd crawl indexes."""

from __future__ import annotations

from collections import Counter

from tidemark.plans import captures
from tidemark.sources.tables import FETCH_JOURNAL, INDEX_RECORDS

URL = "https://bazaaro-ke.example/api_web/v1/item"


def record(url=URL, timestamp="20240101000000", filename="f", offset="1", length="2", coll="c1", mime="application/json"):
    return (url, timestamp, mime, None, "200", filename, offset, length, coll, "s")


def test_captures_kept_without_location_are_the_same(spark, tmp_path):
    rows = [record(), record(coll="c0"), record(coll="b", mime="text/html"),  # copies of one capture
            record(timestamp=None, filename="g"), record(timestamp=None, filename="h"),
            *[record(URL + "/2", filename=f, offset=None, coll=c) for f, c in (("z", "a"), ("y", "b"), ("y", "c"))],  # no key
            record(None), record(filename=None), record("https://bazaaro-ke.example/x.png", mime="image/png")]
    spark.createDataFrame(rows + rows[:5], INDEX_RECORDS).write.parquet(f"{tmp_path}/index_records.parquet")
    full, slim = captures.manifest_frame(spark, str(tmp_path)), captures.manifest_frame(spark, str(tmp_path), located=False)
    assert slim.count() >= 3 and not {"filename", "offset", "length"} & set(slim.columns)
    assert Counter(map(tuple, slim.collect())) == Counter(map(tuple, full.select(slim.columns).collect()))
    assert {r["coll"] for r in slim.filter("key is null").collect()} == {"b"}
    grouped = captures.capture_groups(spark, str(tmp_path), located=False).filter("_r.key is not null")
    assert grouped.filter("_r.filename is not null or _r.offset is not null or _r.length is not null").count() == 0

    done = slim.filter("timestamp = '20240101000000' and key is not null").first()["key"]
    journal = [(done, "api", URL, "t", "ok"), (done, "api", URL, "t", "fail"), (None, "api", URL, "t", "ok")]
    spark.createDataFrame(journal, FETCH_JOURNAL).write.parquet(f"{tmp_path}/fetch_journal.parquet")
    queue = captures.fetch_queue(spark, str(tmp_path)).collect()
    assert sorted(r["rank"] for r in queue) == list(range(1, len(queue) + 1))
    assert Counter(r["key"] for r in queue) == Counter(r["key"] for r in full.collect() if r["key"] != done)
