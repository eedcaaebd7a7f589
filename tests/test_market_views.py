"""Forecasts and the capture funnel, which plain SQL cannot state."""

from __future__ import annotations

import datetime
import json
import tempfile

import numpy as np
import pytest

from oracle import duck
from table_folders import sf_dir
from tidemark.plans import archive, captures, market
from tidemark.sources.tables import read_table

KEYS = ["country", "category"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_repeating_the_last_median(spark, folder):
    root = sf_dir(folder)
    got = market.price_forecast(spark, root).toPandas()
    known = duck(root, market.MONTHLY_MARKET_REPORT_SQL)
    ahead = (known.month.max() + np.timedelta64(32, "D")).replace(day=1).date()
    known = known.dropna(subset=["median_price"]).sort_values("month")
    known["before"] = known.groupby(KEYS).median_price.shift()
    assert len(got) == known.before.notna().sum() + len(known[KEYS].drop_duplicates())
    assert (got.forecast > 0).all() and (got[got.median_price.isna()].month == ahead).all()

    known = known.dropna(subset=["before"])
    past = got.dropna(subset=["median_price"])
    error, plain = np.abs(np.log(past.forecast / past.median_price)).mean(), np.abs(np.log(known.before / known.median_price)).mean()
    assert len(past) >= 100 and error <= 0.9 * plain


def test_later_rows_do_not_change_a_forecast(spark):
    root, cut = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, root, "listing_records")
    middle = sorted(r[0] for r in rows.select("timestamp").dropna().collect())[rows.count() // 2].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    rows.filter(rows.timestamp < middle).write.parquet(f"{cut}/listing_records.parquet")
    for name in ("host_countries", "fx_rates"):
        read_table(spark, root, name).write.parquet(f"{cut}/{name}.parquet")
    whole = {(r.month, r.country, r.category): r.forecast for r in market.price_forecast(spark, root).collect()}
    early = [r for r in market.price_forecast(spark, cut).collect() if (r.month, r.country, r.category) in whole]
    assert early and all(r.forecast == pytest.approx(whole[r.month, r.country, r.category]) for r in early)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_counts_each_key_once(spark, folder):
    root = sf_dir(folder)
    manifest = captures.manifest_frame(spark, root).select("key", "coll", "cls").toPandas()
    rows = duck(root, "SELECT bodyhash AS key, trim(guid) AS guid FROM cc_rows WHERE bodyhash IS NOT NULL")
    journal = duck(root, "SELECT key, status FROM fetch_journal")
    bodies = archive.body_decode(spark, root).select("key", "ok").toPandas()
    reached = {"attempted": journal.key, "fetched": journal[journal.status == "ok"].key, "stored": bodies.key,
               "decoded": bodies[bodies.ok].key, "parsed": rows.key}
    got = archive.capture_funnel(spark, root).toPandas().set_index(["coll", "cls"])
    assert got.captures.sum() == len(manifest) and len(got) == len(manifest[["coll", "cls"]].drop_duplicates())
    for group, keys in manifest.groupby(["coll", "cls"]).key:
        keys = set(keys)
        for stage, found in reached.items():
            assert got.loc[group, stage] == len(keys & set(found)), (group, stage)
        assert got.loc[group, "listings"] == len(set(rows[rows.key.isin(keys)].guid) - {"", None})
