"""Session extraction and loading jobs that write tables: per-country extracts by roster status,
the resumable incremental extract, the parsed session table with its quarantine, the keyed
session upsert and the whole scoring job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.plans import checks as CK
from examflow.plans import roster as RO
from examflow.plans import scoring as SC
from examflow.plans import sessions as S
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sinks import merge as M
from examflow.sources.tables import Tables

EXTRACT_COLUMNS = ["delivery_execution_id", "login", "test_qti_id", "country", "status", "language"]


def extract_sessions(deliveries: DataFrame, roster: DataFrame, countries: DataFrame, batch: str = "3", carry: tuple[str, ...] = ()) -> DataFrame:
    """Foreign-language sessions by country status: roster membership for 'now'/'post' countries,
    the cohort login rules for 'pre' countries; countries without a status are dropped. `carry` names further
    columns to keep."""
    status = RO.country_status(countries, roster, batch).select(F.col("isocntcd").alias("country"), "status")
    validated = roster.filter(F.col("source") == "validated").select("login").distinct().withColumn("_on_roster", F.lit(True))
    s = (
        deliveries.select(*dict.fromkeys(["delivery_execution_id", "login", "test_qti_id", "raw_data", *carry]))
        .filter(F.col("test_qti_id").startswith(S.FOREIGN_LANGUAGE_PREFIX))
        .withColumn("country", S.country_of_login())
        .join(status, "country", "inner")
        .join(validated, "login", "left")
    )
    keep = (F.col("status").isin("now", "post") & F.coalesce(F.col("_on_roster"), F.lit(False))) | (
        (F.col("status") == "pre") & S.cohort_filter())
    kept = S.with_document(S.distinct_sessions(s.filter(keep)))
    language = F.substring_index(F.col("doc.metadata").getItem("Test Languages"), "/", -1)
    return kept.select("delivery_execution_id", "login", "test_qti_id", "country", "status", language.alias("language"), *carry)


def incremental_extract(spark: SparkSession, extract: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Write each country's extract to its own partition, skipping countries already written unless
    `overwrite`; 'post' countries are never rewritten. All pending countries commit in one job, so
    a stopped run leaves no half-written country and the rerun writes exactly what is missing."""
    done = K.existing_partitions(spark, target, "country")
    if done:
        post = extract.filter(F.col("status") == "post").select("country").distinct()
        frozen = [r.country for r in post.filter(F.col("country").isin(*done)).collect()]
        skip = done if not overwrite else frozen
        pending = extract.filter(~F.col("country").isin(*skip)) if skip else extract
    else:
        pending = extract
    K.write_table(pending, target, ["country"], mode="overwrite", dynamic=True)
    return spark.read.schema(extract.schema).parquet(target).select(*EXTRACT_COLUMNS)


def run_extract_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return extract_sessions(t.deliveries, t.roster, t.countries)


def run_incremental_session_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return incremental_extract(spark, extract_sessions(t.deliveries, t.roster, t.countries),
                               f"{work_dir(spark, 'incremental_session_extract', base_dir)}/extract")


def ingest_deliveries_job(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Session table partitioned by country plus a quarantine of unparseable rows; each run commits
    new versions of both, so reruns give the same tables."""
    table = S.ingest_deliveries(deliveries)
    version = K.new_version_id()
    K.publish(table.filter(~F.col("json_ok")).select(*deliveries.columns), f"{target}/quarantine", version=version)
    session_cols = ["delivery_execution_id", "login", "test_qti_id", "country", "last_update_date", "is_deleted",
                    "json_ok", "session_start", "session_end", "n_items"]
    sessions = table.select(*session_cols)
    path = K.publish(sessions, f"{target}/sessions", ["country"], version=version)
    return spark.read.schema(sessions.schema).parquet(path).select(*session_cols)


def run_ingest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_deliveries_job(spark, Tables(spark, base_dir).deliveries, work_dir(spark, "ingest_deliveries", base_dir))


def upsert_sessions(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Two keyed loads: the sessions not deleted, then all sessions; row_id keeps its first value."""
    keys, protected = ["delivery_execution_id"], ["row_id"]
    M.merge_into(spark, target, deliveries.filter(~F.col("is_deleted")), keys, protected, batch_id="active")
    return M.merge_into(spark, target, deliveries, keys, protected, batch_id="all")


def run_upsert_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    target = f"{work_dir(spark, 'upsert_sessions', base_dir)}/target"
    return upsert_sessions(spark, Tables(spark, base_dir).deliveries, target)


def score_assessment(spark: SparkSession, t: Tables, target: str, run_date: str | None = None) -> DataFrame:
    """The whole scoring job: the long file for all countries, written partitioned by country and as
    one CSV per country and domain stamped with the run date (today, unless given), with row counts around
    each expansion."""
    plan = SC.ScoringPlan(t)
    long_rows = plan.long_file()
    long_rows = long_rows.withColumn("country", F.col("isoalpha3"))
    version = K.new_version_id()
    path = K.publish(long_rows, f"{target}/long", ["country"], version=version)
    written = spark.read.schema(long_rows.schema).parquet(path)
    # The folders are named by copies of the two columns, so the files keep them.
    folders = ["for_country", "for_domain"]
    files = written.drop("country").withColumns({"for_country": F.col("isoalpha3"), "for_domain": F.col("domain")}).repartition(*folders)
    K.write_csv_dated(files, f"{target}/csv/version={version}", "long", run_date or f"{date.today():%Y%m%d}", folders)
    K.publish(CK.reconcile_row_counts(t), f"{target}/row_counts", version=version)
    return written.select(*SC.LONG_FILE_COLUMNS)


def run_score_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_assessment(spark, Tables(spark, base_dir), work_dir(spark, "score_assessment", base_dir))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

EXTRACT_SESSIONS_SQL = f"""
WITH st AS (SELECT isocntcd AS country, status FROM ({RO.COUNTRY_STATUS_SQL})),
v AS (SELECT DISTINCT login FROM roster WHERE source = 'validated'),
d AS (SELECT DISTINCT delivery_execution_id, login, test_qti_id, raw_data FROM deliveries
      WHERE starts_with(test_qti_id, 'FLA-')),
c AS (SELECT *, CASE WHEN regexp_matches(substring(login, 2, 3), '^[0-9]{{3}}$') THEN substring(login, 2, 3) END
             AS country FROM d)
SELECT delivery_execution_id, login, test_qti_id, c.country, st.status,
       CASE WHEN json_valid(raw_data)
            THEN regexp_extract(json_extract_string(raw_data, '$.metadata."Test Languages"'), '[^/]*$') END AS language
FROM c JOIN st ON st.country = c.country
WHERE (st.status IN ('now', 'post') AND login IN (SELECT login FROM v))
   OR (st.status = 'pre' AND regexp_matches(login, '^[125][0-9]{{3}}') AND NOT contains(login, '9999')
       AND NOT contains(login, 'demo'))
"""

INGEST_DELIVERIES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM deliveries),
j AS (SELECT *, coalesce(json_valid(raw_data) AND regexp_matches(raw_data, '^\s*\{'), false) AS json_ok FROM d)
SELECT delivery_execution_id, login, test_qti_id,
       CASE WHEN regexp_matches(substring(login, 2, 3), '^[0-9]{3}$') THEN substring(login, 2, 3) END AS country,
       last_update_date, is_deleted, json_ok,
       CASE WHEN json_ok THEN make_timestamp(TRY_CAST(json_extract(raw_data, '$.sessionStartTime') AS BIGINT) * 1000) END
         AS session_start,
       CASE WHEN json_ok THEN make_timestamp(TRY_CAST(json_extract(raw_data, '$.sessionEndTime') AS BIGINT) * 1000) END
         AS session_end,
       CASE WHEN json_ok AND json_type(raw_data, '$.items') = 'OBJECT'
            THEN CAST(len(json_keys(raw_data, '$.items')) AS INTEGER) END AS n_items
FROM j
"""

UPSERT_SESSIONS_SQL = """
SELECT DISTINCT delivery_execution_id, row_id, battery_id, delivery_id, is_deleted, last_update_date, login, test_qti_id,
       test_qti_label, test_qti_title, raw_data
FROM deliveries
"""
