"""The exported merged table: both formats hold the same rows, and the run document counts them."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from table_folders import sf_dir
from tidemark.plans import bulk
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_export_and_run_document_agree(spark, name):
    root, folder = sf_dir(name), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = bulk.export_merged(spark, root, folder)
    assert rows.columns == bulk.MERGED_COLUMNS
    ids = bulk.merge_sources_flags(spark, root).select("guid", "country", "source_cc", "source_wayback")
    assert rows.select(ids.columns).exceptAll(ids).isEmpty() and ids.exceptAll(rows.select(ids.columns)).isEmpty()

    listed = spark.read.csv(f"{folder}/csv", header=True, multiLine=True, escape="\\")
    assert listed.columns == rows.columns and listed.count() == rows.count()

    document = json.loads(spark.read.text(f"{folder}/metadata").first()["value"])
    assert document["rows"] == rows.count() == sum(document["countries"].values())
    assert document["bulk_rows"] == read_table(spark, root, "cc_rows").count()
    assert document["rich_rows"] == read_table(spark, root, "wb_rows").count()
    assert document["with_price"] == rows.filter("price IS NOT NULL").count()
    assert document["columns"] == rows.columns


def test_prices_of_the_export_lie_in_their_range(spark):
    rows = bulk.merged_export(spark, sf_dir("odd"))
    assert dict(rows.dtypes)["price"] == "double"
    for price in ("price", "price_first", "price_last"):
        inside = F.coalesce(F.col(price).between(F.col("price_min"), F.col("price_max")), F.lit(False))
        assert rows.filter(F.col(price).isNotNull() & ~inside).isEmpty()
    assert rows.filter(~F.col("price").eqNullSafe(F.col("price_local_currency"))).isEmpty()
