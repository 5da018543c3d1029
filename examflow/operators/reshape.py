"""Reshaping operators: explode every list of a nested schema, strict long-to-wide pivots,
unpivots and paired-column unpivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def explode_all(df: DataFrame, sep: str = ".") -> DataFrame:
    """Explode every array (arrays of arrays too) and lift every struct field to `parent.child`.

    Driven by the schema alone, level by level; sibling arrays multiply rows, an empty or null
    array keeps its row with a null. Maps are exploded as arrays of (key, value) entries.
    """
    while True:
        fields = df.schema.fields
        complex_fields = [f for f in fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
        if not complex_fields:
            return df
        f = complex_fields[0]
        others = [F.col(_q(x.name)) for x in fields if x.name != f.name]
        if isinstance(f.dataType, T.StructType):
            lifted = [F.col(_q(f.name)).getField(s.name).alias(f"{f.name}{sep}{s.name}") for s in f.dataType.fields]
            df = df.select(*others, *lifted)
        elif isinstance(f.dataType, T.MapType):
            df = df.select(*others, F.map_entries(F.col(_q(f.name))).alias(f.name))
        else:
            df = df.select(*others, F.explode_outer(F.col(_q(f.name))).alias(f.name))


def pivot_strict(df: DataFrame, index: list[str], column: str, value: str, values: list[str]) -> DataFrame:
    """Long to wide, one column for each of `values`. Rows where `column` is null add no cell but keep their index.

    Equal rows count once. A cell with different values stops the job with an error that names the cell and its values, and so
    does a `column` outside `values`.
    """
    cells = df.groupBy(*index, column).agg(F.collect_set(F.struct(F.col(value).alias("v"))).alias("_found"))
    place = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in [*index, column]])
    listed = F.array_join(F.transform("_found", lambda x: F.coalesce(x["v"].cast("string"), F.lit("null"))), " | ")
    checked = F.when(F.col(column).isNotNull() & ~F.col(column).isin(*values), F.raise_error(F.concat(F.lit("unknown column at "), place))) \
        .when(F.col(column).isNotNull() & (F.size("_found") > 1), F.raise_error(F.concat(F.lit("different values at "), place, F.lit(": "), listed))) \
        .otherwise(F.col("_found")[0]["v"])
    # Evaluated in the aggregate of every row, so no error is lost with a column that is not read.
    return cells.withColumn("_value", checked).groupBy(*index).agg(
        *[F.max(F.when(F.col(column).eqNullSafe(v), F.col("_value"))).alias(v) for v in values], F.count("_value").alias("_cells")) \
        .filter("_cells >= 0").drop("_cells")


def unpivot_paired(df: DataFrame, ids: list[str], slots: list[str], first: str = "value", second: str = "correct") -> DataFrame:
    """`<slot>.value` / `<slot>.correct` column pairs to one (slot, db_resp, db_correct) row per slot."""
    rows = F.inline(F.array(*[F.struct(
        F.lit(s).alias("slot"),
        F.col(_q(f"{s}.{first}")).cast("string").alias("db_resp"),
        F.col(_q(f"{s}.{second}")).cast("boolean").alias("db_correct"),
    ) for s in slots]))
    return df.select(*ids, rows)
