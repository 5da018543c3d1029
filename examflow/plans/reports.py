"""Review reports over the scored data: how often each item is omitted, not administered, timed out
or not reached, per country; sessions and item times far from the rest of their test or unit; how
closely repeated speaking ratings agree; how long ratings take and which sessions still wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.plans import recordings as RC
from examflow.plans import scoring as SC
from examflow.plans import sessions as S
from examflow.sources.tables import Tables

# Missing-data codes reported per item, with the column names they get.
MISSING_CODES = {"9": "omitted", "7": "not_administered", "t": "timed_out", "r": "not_reached"}


def item_omission_rates(long_rows: DataFrame) -> DataFrame:
    """Per (domain, item, country): analysed rows and the count and share of each missing-data code."""
    rows = long_rows.filter((F.col("in_cq") == "1") & F.col("domain").isNotNull() & F.col("qtiLabel").isNotNull()
                            & F.col("isoalpha3").isNotNull())
    counts = [F.count_if(F.col("score_code") == code).alias(f"n_{name}") for code, name in MISSING_CODES.items()]
    g = rows.groupBy("domain", "qtiLabel", "isoalpha3").agg(F.count(F.lit(1)).alias("n"), *counts)
    return g.withColumns({f"rate_{name}": F.col(f"n_{name}") / F.col("n") for name in MISSING_CODES.values()})


def session_time_outliers(items: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Sessions whose duration lies outside [Q1 - k*IQR, Q3 + k*IQR] of their test.

    Quartiles come from a mergeable quantile sketch per test (one small table), which is joined
    back to the sessions; no test's durations are ever sorted in one task.
    """
    sessions = items.filter(F.col("session_dur").isNotNull()).groupBy("delivery_execution_id").agg(
        F.max("login").alias("login"), F.max("test_qti_id").alias("test_qti_id"),
        F.max("session_dur").alias("session_dur"))
    q = sessions.groupBy("test_qti_id").agg(F.percentile_approx("session_dur", [0.25, 0.75], accuracy).alias("q"))
    bounds = q.select("test_qti_id",
                      (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                      (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    j = sessions.join(bounds, "test_qti_id", "inner")
    side = F.when(F.col("session_dur") < F.col("low"), "short").when(F.col("session_dur") > F.col("high"), "long")
    return j.withColumn("side", side).filter(F.col("side").isNotNull()).select(
        "delivery_execution_id", "login", "test_qti_id", "session_dur", "low", "high", "side")


def item_time_outliers(items: DataFrame, k: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Item rows whose time (item_dur) lies outside [Q1 - k*IQR, Q3 + k*IQR] of their unit, plus all
    negative times: a check for broken item timers. Quartiles come from a sketch per unit."""
    rows = items.filter(F.col("unit_id").isNotNull() & F.col("item_dur").isNotNull())
    q = rows.groupBy("unit_id").agg(F.percentile_approx("item_dur", [0.25, 0.75], accuracy).alias("q"))
    bounds = q.select("unit_id", (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                      (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    side = (F.when(F.col("item_dur") < 0, "negative").when(F.col("item_dur") < F.col("low"), "short")
            .when(F.col("item_dur") > F.col("high"), "long"))
    return rows.join(bounds, "unit_id", "inner").withColumn("side", side).filter(F.col("side").isNotNull()).select(
        "delivery_execution_id", "itemId", "login", "unit_id", "item_dur", "low", "high", "side")


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """Agreement between the first and the last rating of each rated speaking part, per part code.

    First and last come from `min_by` / `max_by` on (rated_at, rating_id): partially aggregated, so a
    student with many ratings is reduced before the shuffle. Marks compare in canonical form; a
    numeric difference is taken where both are numbers.
    """
    order = F.struct("rated_at", "rating_id")
    mark = C.canonical_number("criteria_1")
    per_part = ratings.groupBy("login", "item_code").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(mark, order).alias("first"), F.max_by(mark, order).alias("last"))
    pairs = per_part.filter(F.col("n") >= 2)
    diff = F.abs(F.col("first").try_cast("double") - F.col("last").try_cast("double"))
    return pairs.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("first").eqNullSafe(F.col("last"))).alias("n_exact"),
        F.count_if(diff <= 0.5).alias("n_within_half"),
        F.avg(diff).alias("mean_abs_diff"),
    )


def run_rater_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return rater_agreement(Tables(spark, base_dir).speaking_ratings)


def rating_turnaround(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per country name of the ratings: students with a speaking session and ratings, mean hours from
    the end of their latest speaking session to their first and to their last rating, and how many
    were first rated before that session ended. Grouped aggregates only."""
    speaking = items.filter(F.col("test_qti_id").contains(SC.SPEAKING_TEST_MARK)
                            & F.col("itemId").contains(SC.SPEAKING_ITEM_MARK) & F.col("session_end").isNotNull())
    ends = speaking.groupBy("login").agg(F.max("session_end").alias("session_end"))
    rated = ratings.groupBy("login").agg(F.min("rated_at").alias("first"), F.max("rated_at").alias("last"),
                                         F.max("isoname").alias("isoname"))
    j = ends.join(rated, "login")
    to_first = (F.unix_millis("first") - F.col("session_end")) / 3_600_000.0
    to_last = (F.unix_millis("last") - F.col("session_end")) / 3_600_000.0
    return j.groupBy("isoname").agg(
        F.count(F.lit(1)).alias("n_students"), F.avg(to_first).alias("mean_hours_to_first"),
        F.avg(to_last).alias("mean_hours_to_last"), F.count_if(to_first < 0).alias("n_rated_before_end"))


def run_rating_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    items = S.session_items(S.with_document(S.latest_sessions(t.deliveries)))
    return rating_turnaround(items, t.speaking_ratings)


def rating_backlog(items: DataFrame, uploads: DataFrame, ratings: DataFrame) -> DataFrame:
    """Newest speaking sessions that have uploaded recordings but whose student has no rating yet,
    counted per country (characters 2-4 of the login) and week of the session end (UTC, weeks start
    on Monday). A semi join to the uploads and an anti join to the rated students."""
    speaking = items.filter(F.col("test_qti_id").contains(SC.SPEAKING_TEST_MARK)
                            & F.col("itemId").contains(SC.SPEAKING_ITEM_MARK))
    sessions = speaking.groupBy("delivery_execution_id").agg(F.max("login").alias("login"),
                                                             F.max("session_end").alias("session_end"))
    uploaded = uploads.select(F.col("deliveryExecutionId").alias("delivery_execution_id")).distinct()
    rated = ratings.select("login").distinct()
    waiting = sessions.join(uploaded, "delivery_execution_id", "left_semi").join(rated, "login", "left_anti")
    week = F.to_date(F.date_trunc("week", C.epoch_ms_to_ntz("session_end")))
    return waiting.groupBy(S.country_of_login().alias("country"), week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_sessions"))


def run_rating_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    items = S.session_items(S.with_document(S.latest_sessions(t.deliveries)))
    keys = RC.parse_recording_keys(t.audio_objects.select("object_key"), t.item_mapping)
    return rating_backlog(items, keys, t.speaking_ratings)


def run_item_time_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_time_outliers(SC.ScoringPlan(Tables(spark, base_dir)).items)


def run_item_omission_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_omission_rates(SC.ScoringPlan(Tables(spark, base_dir)).long_file())


def run_session_time_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_time_outliers(SC.ScoringPlan(Tables(spark, base_dir)).items)


# Statement of the expected result, in DuckDB SQL over the input tables, used by the tests.

ITEM_OMISSION_RATES_SQL = f"""
WITH l AS (SELECT * FROM ({SC.EXPORT_LONG_FILE_SQL})
           WHERE in_cq = '1' AND domain IS NOT NULL AND qtiLabel IS NOT NULL AND isoalpha3 IS NOT NULL),
g AS (SELECT domain, qtiLabel, isoalpha3, count(*) AS n,
             count(*) FILTER (WHERE score_code = '9') AS n_omitted,
             count(*) FILTER (WHERE score_code = '7') AS n_not_administered,
             count(*) FILTER (WHERE score_code = 't') AS n_timed_out,
             count(*) FILTER (WHERE score_code = 'r') AS n_not_reached
      FROM l GROUP BY ALL)
SELECT *, n_omitted / n AS rate_omitted, n_not_administered / n AS rate_not_administered,
       n_timed_out / n AS rate_timed_out, n_not_reached / n AS rate_not_reached
FROM g
"""

RATER_AGREEMENT_SQL = r"""
WITH m AS (SELECT *, CASE WHEN contains(criteria_1, '.')
                         THEN regexp_replace(regexp_replace(criteria_1, '(\.[0-9]*?)0+$', '\1'), '\.$', '')
                         ELSE criteria_1 END AS mark FROM speaking_ratings),
r AS (SELECT *, row_number() OVER (PARTITION BY login, item_code ORDER BY rated_at, rating_id) AS a,
             row_number() OVER (PARTITION BY login, item_code ORDER BY rated_at DESC, rating_id DESC) AS z,
             count(*) OVER (PARTITION BY login, item_code) AS n FROM m),
p AS (SELECT login, item_code, max(CASE WHEN a = 1 THEN mark END) AS first_mark,
             max(CASE WHEN z = 1 THEN mark END) AS last_mark FROM r WHERE n >= 2 GROUP BY login, item_code),
d AS (SELECT *, abs(TRY_CAST(first_mark AS DOUBLE) - TRY_CAST(last_mark AS DOUBLE)) AS diff FROM p)
SELECT item_code, count(*) AS n_pairs, count(*) FILTER (WHERE first_mark IS NOT DISTINCT FROM last_mark) AS n_exact,
       count(*) FILTER (WHERE diff <= 0.5) AS n_within_half, avg(diff) AS mean_abs_diff
FROM d GROUP BY item_code
"""

RATING_TURNAROUND_SQL = f"""
WITH it AS ({S._LATEST_ITEMS}),
ends AS (SELECT login, max(session_end) AS session_end FROM it
         WHERE contains(test_qti_id, 'FLA-S') AND contains(itemId, 'FLAS') AND session_end IS NOT NULL GROUP BY login),
rated AS (SELECT login, min(rated_at) AS first_at, max(rated_at) AS last_at, max(isoname) AS isoname
          FROM speaking_ratings GROUP BY login),
j AS (SELECT isoname, (epoch_ms(first_at) - session_end) / 3600000.0 AS to_first,
             (epoch_ms(last_at) - session_end) / 3600000.0 AS to_last FROM ends JOIN rated USING (login))
SELECT isoname, count(*) AS n_students, avg(to_first) AS mean_hours_to_first, avg(to_last) AS mean_hours_to_last,
       count(*) FILTER (WHERE to_first < 0) AS n_rated_before_end
FROM j GROUP BY isoname
"""

def _rating_backlog_sql() -> str:
    return f"""
WITH it AS ({S._LATEST_ITEMS}),
s AS (SELECT delivery_execution_id, max(login) AS login, max(session_end) AS session_end FROM it
      WHERE contains(test_qti_id, 'FLA-S') AND contains(itemId, 'FLAS') GROUP BY delivery_execution_id),
w AS (SELECT * FROM s
      WHERE delivery_execution_id IN (SELECT deliveryExecutionId FROM ({RC.PARSE_RECORDING_KEYS_SQL}))
        AND login NOT IN (SELECT login FROM speaking_ratings))
SELECT CASE WHEN regexp_matches(substring(login, 2, 3), '^[0-9]{{3}}$') THEN substring(login, 2, 3) END AS country,
       CAST(date_trunc('week', make_timestamp(session_end * 1000)) AS DATE) AS week_start, count(*) AS n_sessions
FROM w GROUP BY ALL
"""


RATING_BACKLOG_SQL = _rating_backlog_sql()
