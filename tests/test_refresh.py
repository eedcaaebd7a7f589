"""Stores that are filled run by run: nothing twice, nothing lost, whatever the runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from oracle import assert_same
from table_folders import sf_dir
from tidemark.plans import archive
from tidemark.plans.archive import RICH_ROWS_FROM_PAYLOADS_SQL
from tidemark.plans.refresh import bulk_store, parsed_rows, refresh_bulk_rows
from tidemark.sources.tables import read_table


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rich_rows_of_two_runs_equal_one(spark, folder):
    root = sf_dir(folder)
    payloads = read_table(spark, root, "api_payloads")
    store = archive.rich_store(spark, new_folder())
    first = archive.store_rich_rows(payloads.filter("capture_ts < '20250101'"), store)
    second = archive.store_rich_rows(payloads, store)
    assert first > 0 and second > 0 and archive.store_rich_rows(payloads, store) == 0
    assert assert_same(archive.stored_rich_rows(store), root, RICH_ROWS_FROM_PAYLOADS_SQL) == first + second
