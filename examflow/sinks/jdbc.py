"""Relational targets over JDBC: append, replace, and keyed upsert through a staging table.

Writes go partition by partition through Spark's JDBC writer (batched statements, one transaction
per partition). An upsert first writes the batch, reduced to one row per key, to a staging table
and then runs a single merge statement on the database through a caller-supplied `execute`
callable, so a retried task never applies half a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def append(df: DataFrame, url: str, table: str, properties: dict, create_types: str | None = None,
           batch_size: int = 1000) -> None:
    w = df.write.mode("append").option("batchsize", batch_size)
    if create_types:
        w = w.option("createTableColumnTypes", create_types)
    w.jdbc(url, table, properties=properties)


def replace(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    df.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def merge_statement(table: str, staging: str, columns: list[str], keys: list[str], protected: list[str] = ()) -> str:
    """INSERT ... ON CONFLICT (keys) DO UPDATE of every non-key, non-protected column (nulls included)."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in keys and c not in protected)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({', '.join(keys)}) {action}"


def upsert(df: DataFrame, url: str, table: str, keys: list[str], properties: dict, execute: Callable[[str], None],
           protected: list[str] = (), staging: str | None = None) -> None:
    """Stage the batch (one row per key) and merge it in one statement; with no keys, append."""
    if not keys:
        append(df, url, table, properties)
        return
    staging = staging or f"{table}_staging"
    replace(df.dropDuplicates(keys), url, staging, properties)
    execute(merge_statement(table, staging, df.columns, keys, list(protected)))
