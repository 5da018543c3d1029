"""Generic flattening of the session documents: leaf paths, named leaves, dotted item attributes,
explode-everything, and nested object to table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import schemas
from examflow.functions import jsonwalk as J
from examflow.operators import relational as R
from examflow.operators import reshape as RS
from examflow.plans import sessions as S
from examflow.sources.tables import Tables


def documents(deliveries: DataFrame) -> DataFrame:
    """One row per session. The walks over a document give no rows where it is not valid JSON."""
    return S.distinct_sessions(deliveries.select("delivery_execution_id", "raw_data"))


def flatten_json_paths(deliveries: DataFrame, exclude=("items",)) -> DataFrame:
    return J.document_paths(documents(deliveries), exclude).withColumnRenamed("name", "column_name")


def item_attributes_long(deliveries: DataFrame, prefix: str = "", suffix: str = "") -> DataFrame:
    out = J.item_attributes(documents(deliveries)).withColumnsRenamed({"item": "itemId", "name": "attribute"})
    return out.filter(F.col("attribute").startswith(prefix) & F.col("attribute").endswith(suffix))


def flatten_leaves(deliveries: DataFrame) -> DataFrame:
    return J.item_named_leaves(documents(deliveries)).withColumnRenamed("item", "itemId")


def explode_all_lists(deliveries: DataFrame) -> DataFrame:
    """Every list of the session document exploded, children named by their parent path.

    Objects with free member names count as lists of (key, value). An answer that is itself a JSON list gives one
    row per element. Sibling lists multiply rows.
    """
    def parsed(entry):
        item = F.from_json(entry["value"], schemas.ITEM)
        answers = F.transform_values(item["responses"], lambda _, slot: F.struct(
            F.coalesce(F.when(slot["value"].startswith("["), F.from_json(slot["value"], "array<string>")), F.array(slot["value"])).alias("value"),
            slot["correct"].alias("correct")))
        return F.struct(entry["key"].alias("key"), item.withField("responses", answers).alias("value"))

    s = S.with_document(documents(deliveries)).filter(F.col("doc").isNotNull())
    items = F.transform(F.map_entries("doc.items"), parsed)
    return RS.explode_all(s.select("delivery_execution_id", "doc.metadata", "doc.ltiParameters", items.alias("items")))


def nested_to_table(deliveries: DataFrame) -> DataFrame:
    """Rows are parent paths below each session's items, columns the last keys of their leaves.

    The keys are read first, as they name the columns. Keys that differ only in case are told apart by a number.
    """
    path = F.concat_ws(".", "itemId", "attribute")
    cells = R.materialize(item_attributes_long(deliveries).select(
        "delivery_execution_id", F.regexp_replace(path, r"\.[^.]*$", "").alias("parent"),
        F.substring_index(path, ".", -1).alias("key"), "value"))
    keys = sorted(r.key for r in cells.select("key").distinct().collect())
    names, seen = ["delivery_execution_id", "parent"], Counter(["delivery_execution_id", "parent"])
    for key in keys:
        seen[key.lower()] += 1
        names.append(key if seen[key.lower()] == 1 else f"{key}_{seen[key.lower()]}")
    # A key repeated under one parent (repeated member names) keeps its greatest value.
    return cells.groupBy("delivery_execution_id", "parent").pivot("key", keys).agg(F.max("value")).toDF(*names)


def run_flatten_json_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_json_paths(Tables(spark, base_dir).deliveries)


def run_item_attributes_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_attributes_long(Tables(spark, base_dir).deliveries)


def run_flatten_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_leaves(Tables(spark, base_dir).deliveries)


def run_explode_all_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_all_lists(Tables(spark, base_dir).deliveries)


def run_nested_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return nested_to_table(Tables(spark, base_dir).deliveries)

