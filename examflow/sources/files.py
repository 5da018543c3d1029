"""File scans with declared schemas: CSV (single files and trees of differing width), JSON (records,
column-oriented extracts, {data: [...]} envelopes), id lists, and object listings."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV that gives every text back as it was: quotes doubled, white space and line breaks kept, null unquoted and '' quoted.
EXACT_CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, **options) -> DataFrame:
    """CSV files with a header line and the columns of `schema`, in its order. A value that doesn't fit its type stops the read."""
    # An unquoted empty field is read as the null value, which therefore must not be the empty text.
    exact = EXACT_CSV | {"multiLine": True, "mode": "FAILFAST", "nullValue": "\0", "emptyValue": ""}
    return spark.read.options(**exact | options).schema(schema).csv(path)


def _files_by_header(spark: SparkSession, path: str, glob: str) -> dict[tuple[str, ...], list[str]]:
    """The files below `path` by the names in their first line. Only first lines are read, many files at once."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    listed = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path).inputFiles()

    def header(file: str) -> tuple[str, tuple[str, ...]]:
        at = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(at.getFileSystem(conf).open(at), "UTF-8"))
        try:
            return at.toString(), tuple(next(csv.reader([reader.readLine() or ""]), ()))
        finally:
            reader.close()
    found = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, names in pool.map(header, listed):
            if names:
                found[names].append(file)
    return found


def scan_csv_tree(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.csv", **options) -> DataFrame:
    """All CSV files below `path` as one table with the columns of `schema`, matched by the names in each file's header.

    Columns may stand in any order; those a file lacks are null, and those not in `schema` are left out. Spaces in header names
    don't count. Files with the same header are one scan. Empty files have no rows, and neither has a tree without files.
    """
    out = spark.createDataFrame([], schema)
    for names, files in _files_by_header(spark, path, glob).items():
        clean = normalize_headers(list(names))
        fields = [schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in clean]
        found = scan_csv(spark, files, T.StructType(fields), **options).select(*[n for n in clean if n in schema.names])
        out = out.unionByName(found, allowMissingColumns=True)
    return out


def scan_json_envelope(spark: SparkSession, path: str, record: T.StructType, key: str = "data", total: str = "totalResults",
                       multi_line: bool = False) -> DataFrame:
    """One row per record of saved pages, documents of the form `{data: [...], totalResults: n}`; one a line, or one a file with `multi_line`.

    A page that doesn't hold as many records as it states stops the read with an error that names its file. Pages that state no
    number aren't checked.
    """
    pages = T.StructType([T.StructField(key, T.ArrayType(record)), T.StructField(total, T.LongType()), T.StructField("_broken", T.StringType())])
    read = spark.read.schema(pages).options(multiLine=multi_line, columnNameOfCorruptRecord="_broken").json(path)
    n = F.coalesce(F.size(key), F.lit(0))
    wrong = F.col("_broken").isNotNull() | (F.col(total) != n)
    error = F.concat(F.lit("page with "), n, F.lit(" readable records of "), F.coalesce(F.col(total).cast("string"), F.lit("?")), F.lit(" in "), F.col("_metadata.file_path"))
    return read.select(F.when(wrong, F.raise_error(error)).otherwise(F.col(key)).alias(key)).select(F.inline(key))


def scan_json_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Column-oriented JSON extracts `{column: {row: value}}` back to rows (row key kept in `row_key`).

    Each file is parsed once; every column's map is exploded to (row, value) and the columns are
    regrouped per (file, row): a shuffle keyed by row, never a whole file in memory as a table.
    """
    schema = T.StructType([T.StructField(c, T.MapType(T.StringType(), T.StringType())) for c in columns])
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.from_json("value", schema).alias("d"))
    cells = docs.select("file_path", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.map_entries(F.col(f"d.{c}")).alias("entries")) for c in columns])))
    cells = cells.select("file_path", "column", F.inline("entries").alias("row_key", "value"))
    return cells.groupBy("file_path", "row_key").pivot("column", columns).agg(F.first("value"))


def scan_by_filename(spark: SparkSession, path: str, glob: str | None = None, pattern: str | None = None,
                     ignore_case: bool = False, fmt: str = "text") -> DataFrame:
    """Files chosen by glob on the listing and by regex on the file name (optionally ignoring case)."""
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path).withColumn("file_name", F.col("_metadata.file_name"))
    if pattern:
        rx = f"(?i){pattern}" if ignore_case else pattern
        df = df.filter(F.col("file_name").rlike(rx))
    return df


def scan_id_lists(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """(country, id): one trimmed id per line; the country is the last three characters of the folder."""
    lines = scan_by_filename(spark, path, glob)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)/[^/]*$", 1)
    return lines.select(F.substring(folder, -3, 3).alias("country"), F.trim("value").alias("id")).filter(F.col("id") != "")


def scan_object_listing(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every object under a prefix (key, size, modification time) without reading the bodies."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path)
    return df.select(F.col("path").alias("object_key"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("last_modified"))


def normalize_headers(names: list[str], repeated: str = "cq_key") -> list[str]:
    """Strip spaces and no-break spaces from header names and number repeats of `repeated`
    (cq_key, cq_key2, ...)."""
    out, seen = [], 0
    for n in names:
        clean = re.sub("[ \u00a0]", "", n)
        if clean == repeated:
            seen += 1
            clean = repeated if seen == 1 else f"{repeated}{seen}"
        out.append(clean)
    return out
