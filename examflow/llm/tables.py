"""Reading the corpus tables, and cutting the lineage of stages that several branches use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.session import checkpoint_root


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder.

    A lost executor costs only the tasks it ran: what was settled is read again, not computed again.
    Spark removes the files when the result is no longer referenced, if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
