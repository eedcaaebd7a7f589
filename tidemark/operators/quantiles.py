"""Exact quantiles without gathering a group in one task.

The built-in ``percentile`` keeps every distinct value of a group in one
buffer, so a group that holds a third of all rows would sit in one task.
Here the values are first counted per (group, value) with a partial
aggregate, then range partitioned on (group, value) so a hot group spreads
over many tasks.  Each partition computes running counts locally; partition
totals (one row per partition and group) give the offsets.  Only the rows that
hold the wanted ranks survive, at most two per quantile and group.

Quantiles use linear interpolation between the two closest ranks, as the SQL
``percentile`` / ``median`` functions do: position p * (n - 1), 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_ONE = "_all"


def exact_quantiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float],
                    partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """One row per group with one column per entry of ``probs`` and ``n``.

    NULL values are ignored; repeats count.  A row counts as often as its
    whole-number ``weight`` says, once if none is named.  With no group columns the result
    has one row (no row at all when there are no values).
    """
    spark = df.sparkSession
    keys = list(group) if group else [_ONE]
    base = df if group else df.withColumn(_ONE, F.lit(0))
    counts = (base.filter(F.col(value).isNotNull())
                  .groupBy(*keys, value).agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("_c")))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k) for k in keys] + [F.col(value)]
    # Checkpointed so every branch below sees the same range boundaries and
    # partition ids, however often the plan is evaluated or retried.
    shared_dir(spark)
    ranged = (counts.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
                    .checkpoint(eager=True))
    # Running count inside one range partition and group: bounded by the
    # partition size, never by the group size.
    local_w = (Window.partitionBy("_pid", *keys).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_cum", F.sum("_c").over(local_w))
    totals = local.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    sizes = totals.groupBy(*keys).agg(F.sum("_t").alias("n"))
    ranked = (local.join(offsets.select("_pid", *keys, "_off"), ["_pid", *keys])
                   .join(sizes, keys)
                   .withColumn("_hi_rank", F.col("_off") + F.col("_cum"))
                   .withColumn("_lo_rank", F.col("_hi_rank") - F.col("_c")))
    picks = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos) + 1
        hi = F.ceil(pos) + 1
        frac = pos - F.floor(pos)
        sel = ranked.select(
            *keys, "n",
            F.lit(name).alias("_q"),
            F.when((F.col("_lo_rank") < lo) & (lo <= F.col("_hi_rank")), F.col(value)).alias("_vlo"),
            F.when((F.col("_lo_rank") < hi) & (hi <= F.col("_hi_rank")), F.col(value)).alias("_vhi"),
            frac.alias("_frac"),
        ).filter(F.col("_vlo").isNotNull() | F.col("_vhi").isNotNull())
        picks.append(sel)
    allp = picks[0]
    for p in picks[1:]:
        allp = allp.unionByName(p)
    per_q = (allp.groupBy(*keys, "n", "_q")
                 .agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.max("_frac").alias("_frac"))
                 .withColumn("_v", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    out = per_q.groupBy(*keys, "n").pivot("_q", list(probs)).agg(F.first("_v"))
    return out.drop(_ONE) if not group else out
