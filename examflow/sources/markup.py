"""Tables in web pages, entries of stored news feeds, and rows of spreadsheet workbooks."""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TABLE = r"(?is)<table\b.*?</table>"
_ROW = r"(?is)<tr\b.*?</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"


def _text(c) -> F.Column:
    """Markup to text: tags dropped, common entities decoded, white space collapsed."""
    t = F.regexp_replace(c, r"(?s)<[^>]*>", " ")
    for entity, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(ch))
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def html_tables(pages: DataFrame, id_column: str, html_column: str, match: str = ".") -> DataFrame:
    """One row per (page, table, row, cell) for the tables whose text matches the regex `match`.

    Runs as column expressions on whole pages: tables, rows and cells are cut by pattern and
    numbered from 0 in document order.
    """
    tables = pages.select(id_column, F.posexplode(F.regexp_extract_all(F.col(html_column), F.lit(_TABLE), 0))
                          .alias("table_no", "table"))
    tables = tables.filter(_text(F.col("table")).rlike(match))
    rows = tables.select(id_column, "table_no", F.posexplode(F.regexp_extract_all("table", F.lit(_ROW), 0))
                         .alias("row_no", "row"))
    cells = rows.select(id_column, "table_no", "row_no", F.posexplode(F.regexp_extract_all("row", F.lit(_CELL), 1))
                        .alias("cell_no", "cell"))
    return cells.select(id_column, "table_no", "row_no", "cell_no", _text(F.col("cell")).alias("text"))


FEED_ITEM = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("pubDate", T.StringType()),
    T.StructField("guid", T.StringType()), T.StructField("category", T.StringType()),
])


def feed_items(spark: SparkSession, path: str, schema: T.StructType = FEED_ITEM) -> DataFrame:
    """One record per <item> of the stored feeds under `path`, with the feed file it came from."""
    df = spark.read.format("xml").option("rowTag", "item").schema(schema).load(path)
    return df.select("*", F.col("_metadata.file_path").alias("feed_file"))


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def read_workbook(data: bytes, wanted) -> list[tuple[str, int, list]]:
    """(sheet, row number from 0, cell texts) for the sheets `wanted(name)` accepts (stdlib only)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        out = []
        for sheet in ElementTree.fromstring(z.read("xl/workbook.xml")).find("m:sheets", _NS):
            name = sheet.get("name")
            if not wanted(name):
                continue
            target = rels[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            root = ElementTree.fromstring(z.read(target))
            for i, row in enumerate(root.iter(f"{{{_NS['m']}}}row")):
                cells = {}
                for c in row.findall("m:c", _NS):
                    v = c.find("m:v", _NS)
                    inline = c.find("m:is", _NS)
                    if c.get("t") == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif c.get("t") == "inlineStr" and inline is not None:
                        value = "".join(t.text or "" for t in inline.iter(f"{{{_NS['m']}}}t"))
                    else:
                        value = v.text if v is not None else None
                    cells[_col_index(c.get("r"))] = value
                width = max(cells) + 1 if cells else 0
                out.append((name, i, [cells.get(j) for j in range(width)]))
        return out


WORKBOOK_ROWS = "path string, sheet string, row_no int, cells array<string>"


def workbook_rows(spark: SparkSession, path: str, sheet: str | None = None, sheet_pattern: str | None = None,
                  glob: str = "*.xlsx") -> DataFrame:
    """Rows of cells of a named sheet, or of every sheet whose name matches `sheet_pattern`, from
    every workbook under `path`. Each workbook is read by one task; files are spread over tasks."""
    rx = re.compile(sheet_pattern) if sheet_pattern else None

    def wanted(name: str) -> bool:
        return (sheet is None or name == sheet) and (rx is None or rx.search(name) is not None)

    def parse(batches):
        for b in batches:
            rows = []
            for p, content in zip(b["path"], b["content"]):
                rows.extend((p, s, i, cells) for s, i, cells in read_workbook(content, wanted))
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(parse, WORKBOOK_ROWS)
