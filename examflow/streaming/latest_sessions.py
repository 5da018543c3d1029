"""Newest session per (login, test_qti_id), kept current while session exports stream in.

Each micro-batch is reduced to its newest row per key and merged into a keyed snapshot table: a
row replaces the stored one only when it is newer (greater last_update_date, ties to the greater
delivery_execution_id), so the final table does not depend on arrival order or on re-runs.

A merge rewrites stored rows, so a batch takes files up to a number of bytes: many small files cost few merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import schemas
from examflow.sinks import merge as M

KEYS = ["login", "test_qti_id"]
BATCH_BYTES = 128 << 20
COLUMNS = ["login", "test_qti_id", "delivery_execution_id", "last_update_date"]


def newest_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEYS).agg(F.max(F.struct("last_update_date", "delivery_execution_id")).alias("top")).select(
        *KEYS, "top.delivery_execution_id", "top.last_update_date")


def newer(b, t):
    return (b("last_update_date") > t("last_update_date")) | (
        (b("last_update_date") == t("last_update_date")) & (b("delivery_execution_id") > t("delivery_execution_id")))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    reduced = newest_per_key(batch)
    M.merge_into(spark, target, reduced, KEYS, batch_id=f"b{batch_id}", newer=newer)


def run_stream(spark: SparkSession, source_glob: str, work: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    sessions = spark.readStream.schema(schemas.DELIVERIES).option("maxBytesPerTrigger", batch_bytes).parquet(source_glob)
    target = f"{work}/target"
    q = (
        sessions.select(*COLUMNS).writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, target))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    schema = "login string, test_qti_id string, delivery_execution_id string, last_update_date bigint"
    return M.current_snapshot(spark, target, schema).select(*COLUMNS)
