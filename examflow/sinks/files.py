"""File sinks. Every writer commits through Spark's job commit, so a stopped run leaves either the
previous table or the new one, and a rerun converges on the same table.

Nothing here deletes: writers refuse to replace an existing path unless the caller asks for it, and
jobs publish each run as a new `version=<id>` folder under their table root, read back through the
newest committed version. A rerun therefore yields the same table without removing the earlier one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table folder counts as written once its job committed (the _SUCCESS marker exists)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def existing_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of `column` that already have a partition folder holding data files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            files = [s for s in fs.listStatus(status.getPath()) if not s.getPath().getName().startswith(("_", "."))]
            if files:
                values.append(name.split("=", 1)[1])
    return values


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
                fmt: str = "parquet", dynamic: bool = False) -> None:
    """Write a table; with `dynamic`, an overwrite replaces only the partitions present in `df`."""
    w = df.write.mode(mode).format(fmt)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_csv_dated(df: DataFrame, folder: str, name: str, run_date: str, partition_by: list[str] | None = None) -> str:
    """CSV with header under `<folder>/<name>_<run_date>`; the run date is a parameter, not the clock."""
    path = f"{folder.rstrip('/')}/{name}_{run_date}"
    w = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of `df` whose keys the table at `path` does not hold yet; return the table.

    A rerun finds every key present and appends nothing, so outputs already written are skipped.
    """
    if table_exists(spark, path):
        done = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
        new = df.join(done, keys, "left_anti")
    else:
        new = df
    write_table(new, path, partition_by, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """JSON lines, optionally one folder per partition value (e.g. one extract per country)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def new_version_id() -> str:
    """Sortable id of a new version: creation time in ms, then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, version: str | None = None) -> str:
    """Write `df` as a new committed version `<root>/version=<id>` and return its path."""
    path = f"{root.rstrip('/')}/version={version or new_version_id()}"
    write_table(df, path, partition_by)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under `root`, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith("version=")
                  and table_exists(spark, s.getPath().toString()))
    return done[-1] if done else None


def json_documents(df: DataFrame, key: str, order: list[str], field: str = "raw_data") -> DataFrame:
    """One `{key, <field>: [records]}` document per key, its records in `order`.

    A document is one row, whatever its length; choose a key whose records belong in one document.
    """
    docs = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order, F.struct(*df.columns).alias("_r")))).alias("_l"))
    return docs.select(key, F.transform("_l", lambda x: x["_r"]).alias(field))


def write_json_documents(df: DataFrame, key: str, path: str, order: list[str], field: str = "raw_data") -> None:
    """Write `json_documents` as JSON lines, one document per line."""
    write_json(json_documents(df, key, order, field), path)
