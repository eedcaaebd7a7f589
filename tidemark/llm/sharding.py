"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked inside their source; a row's
fractional rank says how far through its source it comes.  Sorting all rows by
that fraction spreads every source evenly, and equal cuts of the sorted rows
give shards that each match the mixture.  Both orders are built with range
partitions, so a source holding a third of all rows is never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import global_row_number


def interleaved_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0) to ``rows``.

    Shard sizes differ by one row at most; with fewer rows than shards some
    shards stay empty.  A missing source is a source of its own.  Rows with
    equal keys are placed in some fixed order.  Existing columns named shard or
    slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    shuffled = F.xxhash64(F.lit(seed), key)
    ranked = global_row_number(
        rows.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), F.col(key).alias("_key"),
                    shuffled.alias("_mix")), [F.col("_source"), F.col("_mix"), F.col("_key")], "_rank")
    # One row per source.  Both join sides are plain shuffles, so a hot source is split at run time.
    sizes = ranked.groupBy("_source").agg(F.min("_rank").alias("_first"), F.count("*").alias("_size")).checkpoint()
    sizes = sizes.withColumnRenamed("_source", "_of")
    spread = (ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of")))
              .withColumn("_part", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size"))
              .select("_row", "_part", "_mix", "_key"))
    placed = global_row_number(spread, [F.col("_part"), F.col("_mix"), F.col("_key")], "_at")
    total = placed.count()
    at = F.col("_at") - 1
    return (placed.withColumn("shard", F.expr(f"(_at - 1) * {shards} div {max(total, 1)}").cast("int"))
                  .select("_row.*", "shard",
                          (at - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).cast("bigint").alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard, slot, size and checksum of every document; sizes count a separator byte."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return (interleaved_shards(sized, "doc_id", "source", shards)
            .select("doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
