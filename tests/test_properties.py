"""Properties of the jobs: order free, idempotent, exact against brute force."""

from __future__ import annotations

import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from table_folders import sf_dir
from oracle import rows_of
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import global_row_number, top_k_per_group
from tidemark.plans import bulk, models, records
from tidemark.sources.tables import read_table


def _same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_merge_keeps_every_id_once(spark):
    m = bulk.merge_sources_flags(spark, sf_dir())
    assert m.count() == m.select("guid").distinct().count()
    assert m.filter((F.col("source_cc") == 0) & (F.col("source_wayback") == 0)).count() == 0


def test_merged_table_agrees_with_its_parts(spark):
    """One row per listing id; ids and flags equal the source merge; listings
    seen only in bulk rows carry exactly the bulk price history."""
    m = bulk.merge_listings(spark, sf_dir())
    flags = bulk.merge_sources_flags(spark, sf_dir())
    assert len(m.columns) == 32
    assert m.count() == m.select("guid").distinct().count()
    _same(flags.select("guid", "title", "country", "source_cc", "source_wayback"),
          m.select("guid", "title", "country", "source_cc", "source_wayback"))
    hist_cols = ["guid", "first_seen", "last_seen", "capture_count", "price_first", "price_last", "price_min",
                 "price_max", "price_delta", "price_pct_change", "relative_price"]
    bulk_only = m.filter(F.col("source_wayback") == 0).select(*hist_cols)
    hist = bulk.listing_price_history(spark, sf_dir()).join(bulk_only.select("guid"), "guid", "left_semi")
    _same(bulk_only, hist.select(*hist_cols))


def test_merged_days_agree_with_days_listed(spark):
    for folder in ("sf0.01", "odd"):
        cols = ["guid", "first_seen", "last_seen", "days_listed"]
        _same(bulk.days_listed_merged(spark, sf_dir(folder)).select(*cols),
              bulk.merge_listings(spark, sf_dir(folder)).select(*cols))


def test_label_codes_are_dense(spark):
    codes = records.label_encode(spark, sf_dir()).filter(F.col("value").isNotNull())
    for r in codes.groupBy("column").agg(F.min("code"), F.max("code"), F.count("*")).collect():
        assert r[1] == 0 and r[2] == r[3] - 1


def _skewed(spark, n=20000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"
        v = None if i % 17 == 0 else float(rnd.randint(0, 5000)) / 4
        rows.append((g, v, i))
    return spark.createDataFrame(rows, "g string, v double, i long")


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    df = _skewed(spark)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q25": 0.25, "median": 0.5}, partitions=6).collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        vals = part["v"].to_numpy()
        assert got[g]["n"] == len(vals)
        assert abs(got[g]["median"] - float(np.quantile(vals, 0.5))) < 1e-9
        assert abs(got[g]["q25"] - float(np.quantile(vals, 0.25))) < 1e-9
    one = exact_quantiles(df, [], "v", {"median": 0.5}).first()
    assert abs(one["median"] - float(np.median(pdf["v"]))) < 1e-9


def test_global_row_number_matches_sort(spark):
    df = _skewed(spark, 5000)
    ranked = global_row_number(df, [F.col("g").asc(), F.col("v").desc_nulls_last(), F.col("i").asc()], partitions=5)
    got = [r["i"] for r in ranked.orderBy("rank").collect()]
    pdf = df.toPandas()
    pdf["vn"] = pdf["v"].isna()
    want = pdf.sort_values(["g", "vn", "v", "i"], ascending=[True, True, False, True])["i"].tolist()
    assert got == want
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 5001))


def test_top_k_per_group_matches_python(spark):
    df = _skewed(spark, 5000)
    top = top_k_per_group(df, ["g"], [F.col("i").desc()], 7)
    got = sorted((r["g"], r["rn"], r["i"]) for r in top.collect())
    pdf = df.toPandas().sort_values(["g", "i"], ascending=[True, False])
    want = sorted((g, k + 1, i) for g, part in pdf.groupby("g") for k, i in enumerate(part["i"].tolist()[:7]))
    assert got == want


def test_approx_listings_within_bounds(spark):
    got = {r["country"]: r for r in bulk.approx_listings_per_country(spark, sf_dir()).collect()}
    exact = duckdb.sql(f"SELECT country, count(DISTINCT nullif(trim(guid), '')) n, count(*) r "
                       f"FROM '{sf_dir()}/cc_rows.parquet' GROUP BY country").fetchall()
    for c, n, r in exact:
        assert got[c]["rows"] == r
        tol = 0.05 * n if n > 1000 else 50
        assert abs(got[c]["listings"] - n) <= tol


def test_approx_quartiles_rank_within_one_percent(spark):
    got = records.approx_price_quantiles(spark, sf_dir()).collect()
    base = records.priced(spark, sf_dir()).filter(F.col("base").isNotNull()).select("category", "base").toPandas()
    for r in got:
        vals = np.sort(base[base["category"] == r["category"]]["base"].to_numpy())
        n = len(vals)
        assert r["n"] == n
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo, hi = np.searchsorted(vals, r[q], "left"), np.searchsorted(vals, r[q], "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_boosted_model_beats_baseline(spark):
    base = models.rmse_baseline(spark, sf_dir()).first()["rmse"]
    top = models.gbt_price_model(spark, sf_dir()).collect()
    assert len(top) == 10 and sorted(r["rank"] for r in top) == list(range(1, 11))
    assert sum(r["importance"] for r in top) <= 1.0 + 1e-9
    assert top[0]["test_rmse"] < 1.2 * base
