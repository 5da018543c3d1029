"""Joins and lookups against small dimensions, planned by Spark from their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_contains_any(df: DataFrame, column: str, patterns: DataFrame, pattern_column: str, flag: str) -> DataFrame:
    """Add boolean `flag`: `column` contains at least one of the patterns as a substring.

    The patterns (unit ids of the codebook) are gathered into one array by a scalar subquery, which Spark runs once
    and hands to every task.
    """
    listed = patterns.agg(F.collect_set(pattern_column)).scalar()
    found = F.coalesce(F.exists("_patterns", lambda p: F.col(column).contains(p)), F.lit(False))
    return df.withColumn("_patterns", listed).withColumn(flag, found).drop("_patterns")


def flag_in(df: DataFrame, column: str, values_df: DataFrame, value_column: str, flag: str) -> DataFrame:
    """Add boolean `flag`: `column` equals one of the values (an equi-join; the planner sizes it)."""
    v = values_df.select(F.col(value_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.join(v.withColumn(flag, F.lit(True)), column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def zero_filled_counts(counts: DataFrame, combos_keys: list[str], fill_keys: list[str], group_key: str, value: str = "n") -> DataFrame:
    """Complete a count table: every combination of `combos_keys` meets every value of `fill_keys`
    seen within the same `group_key`; missing cells count 0.

    The grid is built by an equi-join on `group_key` between two distinct aggregates of the counts,
    so its size is the size of the output itself. The counts are written once and read three times; the
    planner knows their size and broadcasts the fill side (for example domains x countries).
    """
    counts = materialize(counts)
    combos = counts.select(*combos_keys).distinct()
    fills = counts.select(group_key, *fill_keys).distinct()
    grid = combos.join(fills, group_key, "inner")
    keys = list(dict.fromkeys([*combos_keys, *fill_keys]))
    return grid.join(counts, keys, "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a stage once as Parquet under the shared checkpoint folder and read it back.

    Used where a stage feeds several branches (the parsed items, the coded rows): without it each
    branch would parse and shuffle again, and a lost executor would rebuild from the raw input.
    One write job, unlike `checkpoint()`, which computes its input a second time to write it.
    """
    import uuid

    from examflow.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/examflow-stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
