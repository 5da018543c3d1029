"""Keyed merge (upsert) into a file table in buckets.

A row's bucket is a hash of its key. A merge rewrites only the buckets that its batch has keys in, as new files; a
manifest then names the files of all buckets, old and new. Readers take the newest manifest, so they always see a whole
table, and earlier ones stay readable. A stopped merge leaves files that no manifest names, and merging the same batch
again yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.sinks import files as K

BUCKET = "key_bucket"
_MANIFEST = "bucket int, buckets int, version string"


def _manifest(spark: SparkSession, target: str) -> list:
    """`(bucket, buckets, version)` for each folder of files of the table: one a bucket, or one an append."""
    fs, p = K._fs(spark, f"{target}/manifests")
    names = sorted(s.getPath().toString() for s in fs.listStatus(p) if K.table_exists(spark, s.getPath().toString())) if fs.exists(p) else []
    return spark.read.schema(_MANIFEST).json(names[-1]).collect() if names else []


def _read(spark: SparkSession, target: str, entries: list, schema) -> DataFrame:
    if not entries:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/data/{e.version}/{BUCKET}={e.bucket}" for e in entries])


def current_snapshot(spark: SparkSession, target: str, schema) -> DataFrame:
    return _read(spark, target, _manifest(spark, target), schema)


def merge_rows(current: DataFrame, batch: DataFrame, keys: list[str], protected: list[str] = (),
               newer=None) -> DataFrame:
    """The merged table: batch rows replace target rows with the same key (all non-key columns,
    nulls included) except `protected` columns, which keep the target's value; target rows absent
    from the batch stay. Null keys are equal to each other. With `newer(b, t)`, a batch row replaces a target row only when it holds."""
    cols = current.columns
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_b"))
    t = current.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_t"))
    cond = None
    for k in keys:
        e = F.col(f"_b_{k}").eqNullSafe(F.col(f"_t_{k}"))
        cond = e if cond is None else cond & e
    j = b.join(t, cond, "full")
    take_batch = F.col("_b").isNotNull()
    if newer is not None:
        take_batch = take_batch & (F.col("_t").isNull() | newer(lambda c: F.col(f"_b_{c}"), lambda c: F.col(f"_t_{c}")))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"_b_{c}"), F.col(f"_t_{c}")).alias(c))
        elif c in protected:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            out.append(F.when(take_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    return j.select(*out)


def merge_into(spark: SparkSession, target: str, batch: DataFrame, keys: list[str], protected: list[str] = (),
               batch_id: str = "batch", newer=None, reduce=None, buckets: int = 16) -> DataFrame:
    """Merge `batch` (one row per key) into the table at `target` and return the table.

    With no keys the batch is appended. `reduce` chooses the row kept per key within the batch (default: any, for batches
    whose rows with one key are copies). `buckets` is fixed by the first merge; choose it so that a bucket fits one task.
    """
    version = K.new_version_id()
    manifest = _manifest(spark, target)
    n = manifest[0].buckets if manifest else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int") if keys else F.lit(0)
    staged_path = f"{target}/_staging/{batch_id}-{version}"
    reduced = batch if not keys else (reduce(batch) if reduce else batch.dropDuplicates(keys))
    K.write_table(reduced.withColumn(BUCKET, bucket), staged_path, [BUCKET])
    touched = [int(b) for b in K.existing_partitions(spark, staged_path, BUCKET)]
    if not touched:
        return _read(spark, target, manifest, batch.schema)

    staged = spark.read.schema(batch.schema).parquet(*[f"{staged_path}/{BUCKET}={b}" for b in touched])
    kept = [e for e in manifest if not keys or e.bucket not in touched]
    if keys:
        current = _read(spark, target, [e for e in manifest if e.bucket in touched], batch.schema)
        staged = merge_rows(current, staged, keys, protected, newer)
    K.write_table(staged.withColumn(BUCKET, bucket).repartition(BUCKET) if keys else staged.withColumn(BUCKET, bucket), f"{target}/data/{version}", [BUCKET])
    entries = [(e.bucket, n, e.version) for e in kept] + [(b, n, version) for b in touched]
    K.write_json(spark.createDataFrame(entries, _MANIFEST).coalesce(1), f"{target}/manifests/{K.new_version_id()}")
    return current_snapshot(spark, target, batch.schema)
