"""Exact duplicates: texts that are the same after folding A-Z to lower case.

Texts are grouped by a 128-bit hash together with their bytes, so that two texts whose hashes collide stay
apart. Copies are combined before the shuffle: a text that a third of all documents share sends one row per
task. Each document then meets its group by the hash alone, in a join of narrow rows.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus, settled


def exact_duplicates(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """`(doc_id, keep_id, group_size, kept, text_sha256)` for every row of `docs`.

    Of the documents with one text, that with the largest id is kept; `keep_id` names it and `group_size` counts
    the rows. A null text counts as empty. Rows that repeat both id and text are one document, and all of them
    are marked kept or none. Rows without an id are kept only if no row with their text has one.

    `fingerprint` gives the hash of the folded text. Any function of the text yields the same result; one that
    collides often costs a second pass over the texts concerned.
    """
    # The lower-case form of an ASCII text is quicker to compute, and the same.
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), folded.alias("folded")) \
        .select("doc_id", "folded", fingerprint(F.col("folded")).alias("hash"), F.sha2("folded", 256).alias("text_sha256"))
    texts = rows.groupBy("hash", "folded").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    shared = settled(texts.groupBy("hash").agg(F.count("*").alias("n_texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                     .filter("group_size > 1"))

    found = rows.drop("folded").join(shared, "hash", "left").filter("n_texts is null or n_texts = 1").drop("n_texts")
    colliding = shared.filter("n_texts > 1").select("hash")
    if not colliding.isEmpty():
        apart = texts.join(colliding, "hash", "left_semi")
        found = found.unionByName(rows.join(apart, ["hash", "folded"]).drop("folded"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))
