"""Ordering operators that stay distributed: global ranks and top-k per group.

A window without a partition moves every row to one task, so a global rank
over a large table is built from a range partition instead: rows are range
partitioned and sorted on the order key, numbered inside their partition, and
offset by the row counts of the partitions before them (one row per
partition, a proven-small broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free row number over the whole frame in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  The numbered frame is checkpointed to the shared
    folder so partition membership is fixed even if executors are lost.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_m0"))
    # One row per partition: a window without partition is bounded here.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = staged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
    return (ranked.withColumn(name, (F.col("_off") + F.col("_mono") - F.col("_m0") + 1).cast("bigint"))
                  .drop("_pid", "_mono", "_off", "_m0"))


def rank_within(df: DataFrame, group: str, order: str, name: str = "rank") -> DataFrame:
    """Add a 1-based row number inside each ``group``, also where one group holds most rows.

    Rows are numbered over the whole frame, and the number before a group's
    first row is taken off: one small row per group, not one task per group.
    """
    ranked = global_row_number(df, [F.col(group), F.col(order)], "_all")
    first = ranked.groupBy(group).agg(F.min("_all").alias("_first")).withColumnRenamed(group, "_group")
    return (ranked.join(first, ranked[group] == first["_group"])
                  .withColumn(name, F.col("_all") - F.col("_first") + 1).drop("_all", "_first", "_group"))


def with_previous(df: DataFrame, group: str, order: str, value: str, name: str = "previous") -> DataFrame:
    """Add the ``value`` of the row just before in the same ``group``; NULL on a group's first row.

    Rows are range partitioned on group and order, so a large group spreads
    over many tasks.  Only the first row of a partition looks outside: at the
    last row of the partition before, of which there is one per partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so that every branch sees the same partitions.
    ranged = df.repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    ends = ranged.groupBy("_pid").agg(F.max(F.struct(group, order, value)).alias("_end"))
    before = ends.select("_pid", F.lag("_end").over(Window.orderBy("_pid")).alias("_before"))
    inside = F.lag(F.struct(value)).over(Window.partitionBy("_pid", group).orderBy(order))
    carried = F.when(F.col(f"_before.{group}") == F.col(group), F.col(f"_before.{value}"))
    return (ranged.withColumn("_inside", inside).join(F.broadcast(before), "_pid")
                  .withColumn(name, F.when(F.col("_inside").isNotNull(), F.col(f"_inside.{value}")).otherwise(carried))
                  .drop("_pid", "_inside", "_before"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rn") -> DataFrame:
    """First ``k`` rows per group in ``order`` with their 1-based position.

    Spark plans ``row_number() <= k`` with a partial WindowGroupLimit before
    the shuffle, so at most k rows per group leave each map task and a hot
    group never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row number over an aggregated frame whose size is bounded by its keys
    (for example one row per tier or per category)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
