"""Ordered running computations that stay parallel when one key, or the whole table, is one group.

A plain `Window.partitionBy(key).orderBy(...)` puts every row of a key in one task, and a window
with no key puts the whole table there. The operators here cut the rows into slices by (key, order), so a
hot key is split over many tasks, compute within each slice, and then carry a small per-slice
summary (one row per slice) across slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.operators.relational import materialize

DAY_MS = 86_400_000


def _slices(df: DataFrame, cols: list, n: int | None) -> DataFrame:
    """Range-partition on `cols` and tag each row with its slice.

    Range bounds come from a sample whose content depends on the order shuffle blocks arrive in,
    so the tagged rows are written once to the shared checkpoint folder: every
    later branch, and every retry after a lost executor, then sees the same slices.
    """
    n = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *cols).withColumn("_slice", F.spark_partition_id()))


def fill_down(df: DataFrame, order: list[str], value: str, out: str, slices: int | None = None) -> DataFrame:
    """`out` = `value` when non-null, else the value of the nearest earlier row (in `order` over
    the whole table) with a non-null value; null when there is none."""
    r = _slices(df, order, slices)
    w = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    # One row per slice: its last non-null value. At most `slices` rows, so broadcasting is bounded.
    tails = r.groupBy("_slice").agg(F.max_by("_local", F.struct(*order)).alias("_tail"))
    carry_w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.withColumn("_carry", F.last("_tail", ignorenulls=True).over(carry_w)).select("_slice", "_carry")
    return (
        r.join(F.broadcast(carry), "_slice", "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_slice", "_local", "_carry")
    )


def run_ids(df: DataFrame, key: str, order: list[str], value: str, out: str, slices: int | None = None) -> DataFrame:
    """Number runs of equal consecutive `value`s within each `key` in `order`: 1 plus the count of
    rows so far whose value differs from the row before them. Null is a value of its own.

    The first column in `order` is a number, and a slice holds the rows of a key in a stretch of it that is `slices` long; by
    default a day in milliseconds. So a row alone tells its slice, and one shuffle brings the rows of a slice together.
    """
    # Key and slice in one column that is never null, so that a plain join on it also finds the slices of a null key.
    part = F.struct(F.col(key).alias("key"), F.floor(F.col(order[0]) / (slices or DAY_MS)).alias("slice"))
    r = materialize(df).withColumn("_part", part)
    w = Window.partitionBy("_part").orderBy(*order)
    same = F.lag(value).over(w).eqNullSafe(F.col(value))
    r = r.withColumn("_change", F.when((F.row_number().over(w) == 1) | same, 0).otherwise(1)).withColumn(
        "_local", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ordering: Column = F.struct(*order)
    blocks = r.groupBy("_part").agg(
        F.min_by(F.struct(F.col(value).alias("v")), ordering).alias("_first"),
        F.max_by(F.struct(F.col(value).alias("v")), ordering).alias("_last"),
        F.sum("_change").alias("_n"),
    ).withColumn("_key", F.col("_part.key"))
    bw = Window.partitionBy("_key").orderBy("_part")
    prev_last = F.lag("_last", 1).over(bw)
    boundary = F.when(prev_last.isNotNull() & ~prev_last["v"].eqNullSafe(F.col("_first")["v"]), 1).otherwise(0)
    offsets = blocks.withColumn("_boundary", boundary).select(
        "_part",
        (F.sum("_boundary").over(bw.rowsBetween(Window.unboundedPreceding, 0))
         + F.coalesce(F.sum("_n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    return r.join(offsets, "_part").withColumn(out, (F.lit(1) + F.col("_offset") + F.col("_local")).cast("bigint")) \
        .withColumn(key, F.col("_part.key")).select(*df.columns, out)


def sequence_in_group(df: DataFrame, group: list[str], order: list, name: str, slices: int | None = None) -> DataFrame:
    """`name` = the row's place, from 1, among the rows with equal `group` columns, in `order`. Null is a group of its own.

    Rows with equal `group` and `order` are numbered in any order.
    """
    r = _slices(df, [*group, *order], slices)
    r = r.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
    counts = r.groupBy(*group, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_slice").alias("_in"), *[F.col(g).alias(f"_key_{g}") for g in group],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = F.col("_slice") == F.col("_in")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_key_{g}"))
    return r.join(starts, same).withColumn(name, F.col("_start") + F.col("_local")).select(*df.columns, name)
