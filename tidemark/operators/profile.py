"""Profiling operators: one-row summaries, value counts, numeric summaries.

Summaries are global aggregates (partial per task, one final row), never a
collect of the data.  Several one-row aggregates are combined by a union and
a second one-row aggregate instead of a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import rank_small


def one_row(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row."""
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return u.agg(*[F.max(c).alias(c) for c in columns])


def value_counts(df: DataFrame, column: str, total: DataFrame | None = None) -> DataFrame:
    """Rows per value with percent of all rows and a frequency rank.

    The per-value counts are small (one row per distinct value), so the share
    and rank windows run over the aggregate, not the data.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy())
    with_pct = counts.withColumn("pct", F.round(F.lit(100.0) * F.col("n") / tot, 2))
    return rank_small(with_pct, [F.col("n").desc(), F.col(column).asc_nulls_last()])


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample std, min, max of each numeric column, in long form."""
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return long.groupBy("column").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL count and distinct count of every column, long form."""
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns]
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"))
