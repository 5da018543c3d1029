"""Generic cleaning and profiling operators: sparse rows, defaults, empty columns, column profiles
and column naming. Each statistic over all columns is one aggregate, i.e. one pass over the data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_non_null(columns: list[str]) -> F.Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def split_sparse_rows(df: DataFrame, threshold: int = 2, subset: list[str] | None = None):
    """(kept, rejected): rows with at least `threshold` non-null values among `subset` (default: all
    columns) and the rest; both carry `n_values`. Repeated rows are judged one by one."""
    cols = subset or df.columns
    scored = df.withColumn("n_values", count_non_null(cols).cast("int"))
    return scored.filter(F.col("n_values") >= threshold), scored.filter(F.col("n_values") < threshold)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    return df.fillna(defaults)


def non_empty_columns(df: DataFrame) -> DataFrame:
    """(column_name, n_values) for every column with at least one non-null value, from one aggregate."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_values")) for i, c in enumerate(df.columns)
    ]))
    return counts.select(pairs).filter(F.col("n_values") > 0)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    keep = [r.column_name for r in non_empty_columns(df).collect()]
    return df.select(*[f"`{c}`" for c in keep])


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, null count and non-null count of every column, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 (F.col("_rows") - F.col(f"c{i}")).alias("null_count"), F.col(f"c{i}").alias("non_null_count"))
        for i, c in enumerate(df.columns)
    ]))
    return counts.select(pairs)


_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """'deliveryExecutionId' -> 'delivery_execution_id'; '_id' stays '_id'."""
    return _CAMEL.sub("_", name).lower()


def snake_case_columns(spark: SparkSession, df: DataFrame, pattern: str = ".*") -> DataFrame:
    """(original, renamed, position) for the columns whose renamed name fully matches `pattern`."""
    rx = re.compile(pattern)
    rows = [(c, snake_case(c), i + 1) for i, c in enumerate(df.columns) if rx.fullmatch(snake_case(c))]
    return spark.createDataFrame(rows, "original string, renamed string, position int")
