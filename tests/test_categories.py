"""The category model must do much better than the most frequent category."""

from __future__ import annotations

import pytest

from oracle import duck
from table_folders import sf_dir
from tidemark.plans.categories import category_prediction


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_beat_the_most_frequent_category(spark, folder):
    root = sf_dir(folder)
    rows = category_prediction(spark, root).toPandas()
    records = duck(root, "SELECT category, ('0x' || substr(sha1(guid), 1, 8))::BIGINT % 100 < 80 AS train FROM listing_records")
    assert len(rows) == (~records.train).sum()
    train = records[records.train].category.value_counts()
    assert rows.predicted.notna().all() and set(rows.predicted) <= set(train.index)
    known = rows[rows.category.notna()]
    wrong, plain = (known.predicted != known.category).mean(), (known.category != train.index[0]).mean()
    assert wrong <= 0.25 * plain
