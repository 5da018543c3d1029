"""Who took part: students of each school by test, and how complete the records of the speaking tests are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.plans import recordings as RE
from examflow.plans import roster as RO
from examflow.plans import scoring as SC
from examflow.plans import sessions as S
from examflow.sources.tables import Tables

TESTS = {"n_reading": "FLA-R", "n_listening": "FLA-L", "n_speaking": "FLA-S"}


def school_participation(deliveries: DataFrame, roster: DataFrame) -> DataFrame:
    """Per school the listed students, those who took each test, and logins with sessions that no list names."""
    students = RO.consolidate_roster(roster).select("login", "isocntcd", C.chars("username", 5, 4).alias("school")).distinct()
    taken = deliveries.groupBy("login").agg(*[F.bool_or(F.col("test_qti_id").startswith(test)).alias(n) for n, test in TESTS.items()])
    listed = students.join(taken, "login", "left").withColumn("listed", F.lit(True))
    unlisted = S.cohort_sessions(deliveries).select("login").distinct().join(students, "login", "left_anti").select(
        "login", C.chars("login", 2, 3).alias("isocntcd"), C.chars("login", 5, 4).alias("school"), F.lit(False).alias("listed"))
    any_test = F.col("n_reading") | F.col("n_listening") | F.col("n_speaking")
    return listed.unionByName(unlisted, allowMissingColumns=True).groupBy("isocntcd", "school").agg(
        F.count_if("listed").alias("n_students"), F.count_if(any_test).alias("n_tested"),
        *[F.count_if(n).alias(n) for n in TESTS], F.count_if(~F.col("listed")).alias("n_unlisted"))


def audit_coverage(t: Tables) -> DataFrame:
    """Per country the share of speaking parts with a rating, with a recording, with timings, and with all three."""
    labels = SC.form_item_lookup(t.form_assembly).filter(F.col("qtiLabel").isNotNull()).select(
        F.col("testQtiLabel").alias("test_qti_id"), "qtiLabel").distinct()
    forms = SC.form_item_lookup(t.form_assembly).select(F.col("testQtiLabel").alias("test_qti_id")).distinct()
    cohort = S.cohort_sessions(t.deliveries).join(forms, "test_qti_id", "left_semi")
    parts = cohort.join(labels, "test_qti_id").select("country", "login", "qtiLabel").distinct()
    rated = t.speaking_ratings.select("login", F.col("item_id").alias("qtiLabel")).distinct().withColumn("rated", F.lit(True))
    recorded = RE.parse_recording_keys(t.audio_objects, t.item_mapping).select(F.col("StdID").alias("login"), F.col("item_id").alias("qtiLabel")) \
        .distinct().withColumn("recorded", F.lit(True))
    # Reduced to one row per session, item and type before any join.
    hits = t.ui_events.filter(F.col("domEventType").isin("play", "record")).select(
        F.col("deliveryExecutionId").alias("delivery_execution_id"), "itemId", "domEventType").distinct()
    clusters = t.item_mapping.select(F.col("clusterid").alias("itemId"), F.col("item_id").alias("qtiLabel")).distinct()
    timed = hits.join(clusters, "itemId").groupBy("delivery_execution_id", "qtiLabel") \
        .agg(F.count_distinct("domEventType").alias("n")).filter("n = 2") \
        .join(cohort.select("delivery_execution_id", "login"), "delivery_execution_id").select("login", "qtiLabel").distinct().withColumn("timed", F.lit(True))
    found = parts
    for marks in (rated, recorded, timed):
        found = found.join(marks, ["login", "qtiLabel"], "left")

    def share(*names):
        holds = F.lit(True)
        for n in names:
            holds = holds & F.coalesce(F.col(n), F.lit(False))
        return F.avg(holds.cast("int"))

    return found.groupBy("country").agg(
        F.count("*").alias("n_parts"), *[share(n).alias(f"{n}_share") for n in ("rated", "recorded", "timed")],
        share("rated", "recorded", "timed").alias("complete_share"))


def run_school_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return school_participation(t.deliveries, t.roster)


def run_audit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_coverage(Tables(spark, base_dir))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

SCHOOL_PARTICIPATION_SQL = f"""
WITH s AS (SELECT DISTINCT login, isocntcd, substring(username, 5, 4) AS school FROM ({RO.CONSOLIDATE_ROSTER_SQL})),
l AS (SELECT *, EXISTS (SELECT 1 FROM deliveries d WHERE d.login = s.login AND starts_with(test_qti_id, 'FLA-R')) AS r,
             EXISTS (SELECT 1 FROM deliveries d WHERE d.login = s.login AND starts_with(test_qti_id, 'FLA-L')) AS i,
             EXISTS (SELECT 1 FROM deliveries d WHERE d.login = s.login AND starts_with(test_qti_id, 'FLA-S')) AS p, 0 AS u FROM s),
u AS (SELECT DISTINCT login, substring(login, 2, 3) AS isocntcd, substring(login, 5, 4) AS school, false AS r, false AS i, false AS p, 1 AS u
      FROM ({S.COHORT_SESSIONS_SQL}) WHERE login NOT IN (SELECT login FROM s))
SELECT isocntcd, school, count(*) FILTER (u = 0) AS n_students, count(*) FILTER (r OR i OR p) AS n_tested, count(*) FILTER (r) AS n_reading,
       count(*) FILTER (i) AS n_listening, count(*) FILTER (p) AS n_speaking, count(*) FILTER (u = 1) AS n_unlisted
FROM (SELECT * FROM l UNION ALL SELECT * FROM u) GROUP BY isocntcd, school
"""

AUDIT_COVERAGE_SQL = f"""
WITH f AS ({SC.FORM_ITEM_LOOKUP_SQL}), c AS ({S.COHORT_SESSIONS_SQL}),
s AS (SELECT * FROM c WHERE test_qti_id IN (SELECT testQtiLabel FROM f)),
p AS (SELECT DISTINCT country, login, qtiLabel FROM s JOIN f ON testQtiLabel = test_qti_id WHERE qtiLabel IS NOT NULL),
k AS ({RE.PARSE_RECORDING_KEYS_SQL}),
h AS (SELECT p.*, EXISTS (SELECT 1 FROM speaking_ratings r WHERE r.login = p.login AND r.item_id = p.qtiLabel) AS a,
             EXISTS (SELECT 1 FROM k WHERE k.StdID = p.login AND k.item_id = p.qtiLabel) AS b,
             (p.login, p.qtiLabel) IN (
                SELECT (s.login, m.item_id) FROM s JOIN ui_events e ON e.deliveryExecutionId = s.delivery_execution_id JOIN item_mapping m ON m.clusterid = e.itemId
                WHERE m.item_id IS NOT NULL GROUP BY s.delivery_execution_id, s.login, m.item_id HAVING bool_or(domEventType = 'play') AND bool_or(domEventType = 'record')) AS t
      FROM p)
SELECT country, count(*) AS n_parts, avg(a::INT) AS rated_share, avg(b::INT) AS recorded_share, avg(t::INT) AS timed_share, avg((a AND b AND t)::INT) AS complete_share
FROM h GROUP BY country
"""
