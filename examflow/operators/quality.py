"""Configurable data-quality rule suites.

A suite is plain Python data: (rule name, column(s), dimension, parameters). Every rule becomes a pair of
aggregate expressions: unexpected count and count examined. All rules on rows run in one aggregate over the
table; rules on distinct values share one grouped pass per column. The report has one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    column: str | tuple[str, ...]
    dimension: str
    params: dict = field(default_factory=dict)

    @property
    def column_label(self) -> str:
        return "; ".join(self.column) if isinstance(self.column, tuple) else self.column


def _not_null(rule: Rule):
    c = F.col(rule.column)
    return F.count_if(c.isNull()), F.count(F.lit(1))


def _in_set(rule: Rule):
    c = F.col(rule.column)
    return F.count_if(c.isNotNull() & ~c.isin(*rule.params["value_set"])), F.count(c)


def _length_eq(rule: Rule):
    c = F.col(rule.column)
    return F.count_if(c.isNotNull() & (F.length(c) != rule.params["value"])), F.count(c)


def _pair_equal(rule: Rule):
    a, b = (F.col(x) for x in rule.column)
    both_null = a.isNull() & b.isNull()
    return F.count_if(~both_null & ~a.eqNullSafe(b)), F.count_if(~both_null)


def _unique_in_row(rule: Rule):
    """Rows that hold one value in two of the columns; rows without any value are not examined."""
    values = F.filter(F.array(*[F.col(x) for x in rule.column]), lambda v: v.isNotNull())
    return F.count_if(F.size(F.array_distinct(values)) != F.size(values)), F.count_if(F.size(values) > 0)


def _unique(rule: Rule):
    """Every row of a repeated value is unexpected."""
    return F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.sum("_n")


def _distinct_in_set(rule: Rule):
    return F.count_if(~F.col(rule.column).isin(*rule.params["value_set"])), F.count(F.lit(1))


ROW_RULES = {
    "expect_column_values_to_not_be_null": _not_null,
    "expect_column_values_to_be_in_set": _in_set,
    "expect_column_value_lengths_to_equal": _length_eq,
    "expect_column_pair_values_to_be_equal": _pair_equal,
    "expect_select_column_values_to_be_unique_within_record": _unique_in_row,
}
# Rules on the distinct values of a column, with `_n` the number of rows of each.
VALUE_RULES = {
    "expect_column_values_to_be_unique": _unique,
    "expect_column_distinct_values_to_be_in_set": _distinct_in_set,
}
EXISTS = "expect_column_to_exist"


def run_suite(df: DataFrame, table: str, rules: list[Rule], count_examined: bool = False) -> DataFrame:
    """Evaluate `rules` over `df`; an unknown rule name fails before any work starts.

    `element_count` is the number of rows, or with `count_examined` the number of rows or values that the rule looked at.
    """
    unknown = [r.name for r in rules if r.name not in ROW_RULES | VALUE_RULES and r.name != EXISTS]
    if unknown:
        raise ValueError(f"unknown rule: {', '.join(unknown)}")
    on_rows = [F.count(F.lit(1)).alias("_rows")]
    on_values: dict[str, list] = {}
    results = []
    for i, r in enumerate(rules):
        if r.name == EXISTS:
            found = F.lit(0 if r.column in df.columns else 1), F.lit(1)
        elif r.name in ROW_RULES:
            on_rows += [c.alias(f"{n}{i}") for n, c in zip("ue", ROW_RULES[r.name](r))]
            found = F.col(f"u{i}"), F.col(f"e{i}")
        else:
            on_values.setdefault(r.column, []).extend(c.alias(f"{n}{i}") for n, c in zip("ue", VALUE_RULES[r.name](r)))
            found = F.col(f"_of_{r.column}.u{i}"), F.col(f"_of_{r.column}.e{i}")
        results.append(F.struct(
            F.lit(table).alias("table"), F.lit(r.column_label).alias("column"), F.lit(r.dimension).alias("dimension"),
            F.lit(r.name).alias("expectation_type"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in zip("ue", found)]))
    stats = df.agg(*on_rows)
    for column, aggregates in on_values.items():
        values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        stats = stats.withColumn(f"_of_{column}", values.agg(F.struct(*aggregates)).scalar())
    share = F.when(F.col("e") > 0, F.col("u") * 100.0 / F.col("e")).otherwise(F.lit(0.0))
    return stats.select("_rows", F.inline(F.array(*results))).select(
        "table", "column", "dimension", F.when(F.col("u") == 0, "PASSED").otherwise("FAILED").alias("status"),
        "expectation_type", F.col("u").alias("unexpected_count"), F.col("e" if count_examined else "_rows").alias("element_count"),
        share.alias("unexpected_percent"), (F.lit(100.0) - share).alias("percent"))
