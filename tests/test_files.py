"""File sources: index JSON lines, tab-separated row files, body files.

Each test writes files from table rows (plus a few odd lines it makes up)
into a fresh scratch folder and checks that reading them gives the rows back.
"""

from __future__ import annotations

import json
import os
import tempfile
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from table_folders import sf_dir
from tidemark.plans.captures import pairs_to_collect, requested_pairs_to_collect
from tidemark.sources.files import (INDEX_FIELDS, read_index_files, read_row_files,
                                    write_row_files)
from tidemark.sources.tables import CC_ROWS, read_table


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_index_files_skip_bad_lines(spark):
    recs = pq.read_table(f"{sf_dir('sf0.001')}/index_records.parquet").to_pylist()
    folder = os.path.join(_scratch(), "ARC-2024-10")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-a.jsonl"), "w") as f:
        for r in recs:
            obj = {("mime-detected" if k == "mime_detected" else k): r[k]
                   for k in ("url", "timestamp", "mime", "mime_detected", "status", "filename", "offset", "length")
                   if r[k] is not None}
            f.write(json.dumps(obj) + "\n")
        # Made-up damaged lines: blank, cut short, not an object, no url.
        f.write("\n")
        f.write('{"url": "https://example.test/a", "timest\n')
        f.write("not json at all\n")
        f.write('{"timestamp": "20240101000000"}\n')
    got = read_index_files(spark, folder)
    assert got.columns[:8] == ["url", "timestamp", "mime", "mime_detected", "status", "filename", "offset",
                               "length"]
    assert got.select("coll").distinct().collect()[0][0] == "ARC-2024-10"
    assert got.select("source_file").distinct().collect()[0][0] == "part-a.jsonl"
    want = _sorted(tuple(r[k] for k in ("url", "timestamp", "mime", "mime_detected", "status", "filename",
                                         "offset", "length")) for r in recs)
    rows = _sorted(tuple(r) for r in got.select(*got.columns[:8]).collect())
    assert rows == want
    assert len(INDEX_FIELDS) == 8


def test_row_files_round_trip(spark):
    cc = read_table(spark, sf_dir("sf0.001"), "cc_rows").drop("loaded_at")
    # Made-up odd rows: quotes, non-ASCII, empty and missing fields.
    odd = spark.createDataFrame(
        [('  "quoted" ', 'Sofa "3 seater", grey', "KSh 1,250.50 neg.", "", "cc_html", "ke", "k1", None),
         ("", "Ñandú — café", "None", "20240101000000", "cc_api", "", "k2", None),
         ("g3", None, "", "2024-01-01T10:00:00Z", "cc_html", "gh", "k3", None)],
        CC_ROWS).drop("loaded_at")
    rows = cc.unionByName(odd)
    path = os.path.join(_scratch(), "rows")
    write_row_files(rows, path)
    back = read_row_files(spark, path)
    assert back.columns == rows.columns

    def canon(df):
        # Row files mark a missing value as empty text or the text None; both read back as NULL.
        return _sorted(tuple(None if v in ("None", "") else v for v in r) for r in df.collect())

    assert canon(back) == canon(rows)
    assert any(f.endswith(".gz") for f in os.listdir(path))


def test_pairs_to_collect_skips_collected(spark):
    index = read_table(spark, sf_dir("sf0.001"), "index_records")
    have = index.select(F.regexp_extract("url", "://([^/:?#]*)", 1).alias("h"), "coll").distinct().first()
    host = have["h"].lower().removeprefix("www.")
    # Made-up request: one pair already collected (asked with another spelling), two new ones.
    requested = spark.createDataFrame(
        [("WWW." + host.upper(), have["coll"]), (host, "ARC-1999-01"), ("new-host.example", have["coll"])],
        "host string, coll string")
    got = sorted((r["host"], r["coll"]) for r in pairs_to_collect(requested, index).collect())
    assert got == sorted([(host, "ARC-1999-01"), ("new-host.example", have["coll"])])


def test_requested_pairs_are_listed_once_with_their_earliest_request(spark):
    root, want = sf_dir("sf0.001"), {}
    have = {((urlsplit(r["url"] or "").hostname or "").removeprefix("www."), r["coll"])
            for r in read_table(spark, root, "index_records").select("url", "coll").collect()}
    for r in read_table(spark, root, "crawl_requests").collect():
        pair = ((r["host"] or "").strip().lower().removeprefix("www."), r["coll"])
        if all(pair) and pair not in have:
            want[pair] = min(want.get(pair, r["requested_at"]), r["requested_at"])
    got = requested_pairs_to_collect(spark, root).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz")).collect()
    assert want and len(got) == len(want) and {(r["host"], r["coll"]): r["requested_at"] for r in got} == want
