"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents again, except the
last, which returns where every piece of text lies in the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.decontamination import contamination
from examflow.llm.language_id import UNKNOWN, identify_languages
from examflow.llm.near_duplicates import near_duplicates
from examflow.llm.packing import pack
from examflow.llm.personal_data import personal_data
from examflow.llm.tables import read_corpus
from examflow.session import checkpoint_root


def _aside(docs: DataFrame) -> dict[str, Column]:
    """All columns but the text, each under a name that no operator gives to a result."""
    return {f"column_{n}": F.col(f"`{c}`").alias(f"column_{n}") for n, c in enumerate(docs.columns) if c != "text"}


def _restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, some of them `changed`."""
    return found.select(*[changed.get(c, F.col("text" if c == "text" else f"column_{n}")).alias(c) for n, c in enumerate(docs.columns)])


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; give the predicted language to those that name none."""
    aside = _aside(docs)
    found = identify_languages(docs.select("doc_id", "lang", "text", *aside.values()), ["text", *aside]).filter(F.col("lang_pred") != UNKNOWN)
    return _restored(found, docs, lang=F.coalesce(f"column_{docs.columns.index('lang')}", "lang_pred"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; rows without an id come last.

    A document is its id and its text, so different texts under one id are judged one by one.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    kept = groups.join(docs.select(row.alias("_row"), "doc_id").distinct(), "_row").groupBy("component_id") \
        .agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")).select("_row")
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a substantial part repeats benchmark items."""
    found = contamination(docs, read_corpus(spark, sf_dir, "benchmark")).filter("contaminated") \
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    return docs.join(found, same, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; no document is dropped."""
    aside = _aside(docs)
    found = personal_data(docs.select("text", *aside.values()), list(aside)).withColumnRenamed("redacted", "text")
    n_chars = F.when(F.size("all_spans") > 0, F.length("text").cast("bigint")).otherwise(F.col(f"column_{docs.columns.index('n_chars')}"))
    return _restored(found, docs, n_chars=n_chars)


def into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack(docs)


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data removal", without_personal_data),
    ("sequence packing", into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written to the shared folder and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    root = f"{checkpoint_root(spark).rstrip('/')}/corpus-pipeline/{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
