"""Tables and queries from a relational database over JDBC, read in parallel.

Comparisons in a query pushed as `predicates` (or a numeric `partition_column` range) split the
read into independent partitions; filters Spark cannot push (regular expressions, for example)
belong in the query text itself so the database applies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table_or_query: str, properties: dict,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8, predicates: list[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A table name, or a query wrapped as `(SELECT ...) q`, read by `partitions` tasks."""
    props = dict(properties, fetchsize=str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table_or_query, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)
