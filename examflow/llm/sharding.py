"""Deal documents into shards that all hold the same mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked; a row's fraction is its rank over the
size of its source. Sorted by fraction, the sources interleave in proportion, so any run of rows holds
the overall mixture, and cutting the order into equal runs gives the shards.

Both rankings are distributed: rows are sorted in ranges, each range is counted, and the counts of the
ranges before it are added. No source, however large, is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus, settled


def numbered(df: DataFrame, keys: list[str | Column], name: str) -> DataFrame:
    """`df` with the position of each row, from 0, in the order of `keys`; rows with equal keys in any order."""
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = settled(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_range", F.spark_partition_id()).withColumn("_at", in_range))
    # One row per range, so this window and the broadcast hold as many rows as there are partitions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return ranged.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + F.col("_at")).drop("_range", "_at", "_start")


def stratified_shards(docs: DataFrame, n_shards: int, stratum: str = "source", seed: int = 0) -> DataFrame:
    """`(doc_id, size, text_crc32, shard, slot)` for every row of `docs`.

    `shard` counts from 0 and `slot` is the row's place in its shard, without gaps; shards differ by one row at
    most. `size` is the text's UTF-8 bytes plus one, and a null text has none. Rows without a source are a
    source of their own. Repeated rows are dealt one by one. The result depends on the rows and the seed alone.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.col(stratum).alias("stratum"))
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")
    ranked = numbered(rows.withColumn("draw", draw), ["stratum", "draw", "doc_id", "text_crc32", "size"], "place")
    strata = ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count("*").alias("n")).withColumnRenamed("stratum", "_stratum")
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("n")
    mixed = ranked.join(strata, F.col("stratum").eqNullSafe(F.col("_stratum"))).select("doc_id", "size", "text_crc32", "stratum", "place", fraction.alias("fraction"))
    ordered = numbered(mixed, ["fraction", "stratum", "place"], "rank")
    total = ordered.count()
    shard = F.expr(f"(rank * {n_shards}) div {max(total, 1)}")
    first_rank = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return ordered.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("rank") - first_rank).cast("bigint")) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    found = stratified_shards(read_corpus(spark, folder, "documents"), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
