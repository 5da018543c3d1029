"""Distinct UI events per event-time hour and event type, maintained while the event log streams in.

Events can arrive days late and a hit can be delivered again later, so a watermark would either
drop late events or keep every id in state forever. Instead each micro-batch appends its
(hour, type, _id) rows to an id table and reads nothing of the earlier ones, so a batch costs the same
however many came before. The counts are of distinct ids over that table: a hit delivered again, or
a micro-batch written again after a failure, repeats ids and is counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import schemas
from examflow.functions import columns as C

BATCH_BYTES = 128 << 20
IDS = "_id string, hour_start timestamp, domEventType string"


def process_batch(batch: DataFrame, batch_id: int, ids_path: str) -> None:
    batch.write.mode("errorifexists").parquet(f"{ids_path}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def hourly_counts(spark: SparkSession, ids_path: str) -> DataFrame:
    # Id tables may hold batches with a folder for each hour; the files are the same at any depth.
    ids = spark.read.schema(IDS).option("recursiveFileLookup", True).parquet(ids_path)
    return ids.groupBy("hour_start", "domEventType").agg(F.count_distinct("_id").alias("n_events"))


def run_stream(spark: SparkSession, source_glob: str, work: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process everything available (resuming from the checkpoint) and return the counts."""
    events = spark.readStream.schema(schemas.UI_EVENTS).option("maxBytesPerTrigger", batch_bytes).parquet(source_glob)
    ids_path = f"{work}/ids"
    q = (
        events.select("_id", C.hour_start("timestamp").alias("hour_start"), "domEventType")
        .writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, ids_path))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return hourly_counts(spark, ids_path)
