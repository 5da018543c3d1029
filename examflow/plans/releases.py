"""What changed in students' scored answers between two releases of the long analysis file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.plans import scoring as SC
from examflow.sources.tables import Tables

# Sessions last updated before this time (2025-05-01 00:00 UTC, in ms) were in the earlier release.
CUT_OFF = 1_746_057_600_000


def answer_codes(long_rows: DataFrame) -> DataFrame:
    """`(login, domain, qtiLabel, codes)`: all score codes of a student's analysed rows of an item, sorted and joined."""
    rows = long_rows.filter((F.col("in_cq") == "1") & F.col("login").isNotNull() & F.col("domain").isNotNull() & F.col("qtiLabel").isNotNull())
    return rows.groupBy("login", "domain", "qtiLabel").agg(F.array_join(F.array_sort(F.collect_list("score_code")), ",").alias("codes"))


def release_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Items of students whose codes differ between two long files, or that only one of them has."""
    old, new = (answer_codes(rows).withColumnRenamed("codes", name) for rows, name in ((earlier, "old_codes"), (later, "new_codes")))
    change = F.when(F.col("old_codes").isNull(), "added").when(F.col("new_codes").isNull(), "removed").otherwise("changed")
    return old.join(new, ["login", "domain", "qtiLabel"], "full").filter(~F.col("old_codes").eqNullSafe(F.col("new_codes"))).withColumn("change", change)


def run_release_changes(spark: SparkSession, base_dir: str, cut_off: int = CUT_OFF) -> DataFrame:
    before = Tables(spark, base_dir)
    before.deliveries = before.deliveries.filter(F.col("last_update_date") < cut_off)
    return release_changes(SC.ScoringPlan(before).long_file(), SC.ScoringPlan(Tables(spark, base_dir)).long_file())


# The expected result, in DuckDB SQL over the input tables, used by the tests.

_CODES = f"""SELECT login, domain, qtiLabel, coalesce(string_agg(score_code, ',' ORDER BY score_code), '') AS codes FROM ({SC.EXPORT_LONG_FILE_SQL})
  WHERE in_cq = '1' AND login IS NOT NULL AND domain IS NOT NULL AND qtiLabel IS NOT NULL GROUP BY ALL"""

RELEASE_CHANGES_SQL = f"""
WITH o AS (WITH deliveries AS (SELECT * FROM main.deliveries WHERE last_update_date < {CUT_OFF}) {_CODES}), n AS ({_CODES})
SELECT login, domain, qtiLabel, o.codes AS old_codes, n.codes AS new_codes,
       CASE WHEN o.codes IS NULL THEN 'added' WHEN n.codes IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL JOIN n USING (login, domain, qtiLabel) WHERE o.codes IS DISTINCT FROM n.codes
"""
