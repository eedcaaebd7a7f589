"""Order-based operators on tables where one group holds most rows."""

from __future__ import annotations

import random

from tidemark.operators.ranking import rank_within, with_previous


def rows_of(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [("hot" if rng.random() < 0.8 else f"g{rng.randrange(50)}", i, rng.choice([1.0, 2.0, None])) for i in rng.sample(range(10 * n), n)]


def test_previous_row_is_found_across_partitions(spark):
    rows = rows_of(3000)
    got = with_previous(spark.createDataFrame(rows, "guid string, t int, price double"), "guid", "t", "price")
    last, want = {}, {}
    for guid, t, price in sorted(rows, key=lambda r: r[1]):
        want[guid, t] = last.get(guid)
        last[guid] = price
    assert {(r["guid"], r["t"]): r["previous"] for r in got.collect()} == want
    assert with_previous(got.limit(0).drop("previous"), "guid", "t", "price").count() == 0


def test_ranks_start_anew_in_every_group(spark):
    rows = rows_of(2000)
    got = rank_within(spark.createDataFrame(rows, "guid string, t int, price double"), "guid", "t")
    seen, want = {}, {}
    for guid, t, _ in sorted(rows, key=lambda r: r[1]):
        want[guid, t] = seen[guid] = seen.get(guid, 0) + 1
    assert {(r["guid"], r["t"]): r["rank"] for r in got.collect()} == want


def test_a_large_group_spreads_over_tasks(spark):
    data = spark.range(20000).selectExpr("'hot' as guid", "id as t", "id % 7 as price").repartition(8)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small tasks would be put together again
    spark.conf.set(joined, "false")
    try:
        parts = [len(p) for p in with_previous(data, "guid", "t", "price").rdd.glom().collect()]
    finally:
        spark.conf.set(joined, "true")
    assert sum(parts) == 20000 and max(parts) < 10000
