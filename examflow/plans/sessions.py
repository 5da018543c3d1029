"""Session exports: dedupe, choose the newest session per test, parse the session document and
flatten it to items and answer slots.

The document is parsed once per plan with a declared schema (`from_json`), so every later step works
on typed columns. Exact copies of an export row share their `delivery_execution_id`, so dedupe is a
shuffle on that near-unique key and never concentrates a hot student in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow import schemas
from examflow.functions import columns as C
from examflow.sources.tables import Tables

FOREIGN_LANGUAGE_PREFIX = "FLA-"


def distinct_sessions(deliveries: DataFrame) -> DataFrame:
    """One row per delivery_execution_id (rows sharing the id are exact copies)."""
    return deliveries.dropDuplicates(["delivery_execution_id"])


def with_document(sessions: DataFrame) -> DataFrame:
    """Add `json_ok` (raw_data is exactly one JSON value) and the typed document `doc`."""
    return sessions.withColumn("json_ok", C.json_valid("raw_data")).withColumn(
        "doc", F.when(F.col("json_ok"), F.from_json("raw_data", schemas.SESSION_DOC))
    )


def latest_session_keys(deliveries: DataFrame) -> DataFrame:
    """Newest session per (login, test_qti_id): greatest last_update_date, ties to the greatest id.

    One grouped aggregate with map-side partial aggregation, so a student with thousands of
    sessions is reduced before the shuffle. raw_data is never read.
    """
    return (
        deliveries.select("login", "test_qti_id", "delivery_execution_id", "last_update_date")
        .groupBy("login", "test_qti_id")
        .agg(
            F.max(F.struct("last_update_date", "delivery_execution_id")).alias("top"),
            F.count_distinct("delivery_execution_id").alias("n_sessions"),
        )
        .select(
            "login", "test_qti_id", F.col("top.delivery_execution_id").alias("delivery_execution_id"),
            F.col("top.last_update_date").alias("last_update_date"), "n_sessions",
        )
    )


def latest_sessions(deliveries: DataFrame) -> DataFrame:
    """Full rows of the newest session per (login, test_qti_id), copies collapsed."""
    rest = [c for c in deliveries.columns if c not in ("login", "test_qti_id", "last_update_date", "delivery_execution_id")]
    return (
        deliveries.groupBy("login", "test_qti_id")
        .agg(F.max(F.struct("last_update_date", "delivery_execution_id", *rest)).alias("top"))
        .select("login", "test_qti_id", "top.*")
        .select(*deliveries.columns)
    )


def session_items(sessions_with_doc: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (session, itemId) for every object entry of the document's item map.

    Each item is parsed by itself: an entry that is no object gives no row and costs no other item. An invalid
    document has no items. Keeps the item's `responses` map for the slot expansion that follows; `carry` names
    further session columns to repeat on every item row.
    """
    exploded = sessions_with_doc.select(
        "delivery_execution_id", "login", "last_update_date", "test_qti_id", *carry,
        C.text_after_last(F.col("doc.metadata").getItem("Test Languages"), "/").alias("language"),
        F.col("doc.sessionStartTime").alias("session_start"),
        F.col("doc.sessionEndTime").alias("session_end"),
        F.explode(F.col("doc.items")).alias("itemId", "item"),
    ).filter(F.col("item").startswith("{")).withColumn("item", F.from_json("item", schemas.ITEM_WITH_SLOT_TEXTS))
    return exploded.select(
        "delivery_execution_id", "login", "last_update_date", "test_qti_id", *carry, "language", "session_start",
        "session_end", "itemId",
        F.col("item.qtiId").alias("unit_id"), F.col("item.qtiLabel").alias("qti_label"),
        F.col("item.score").alias("score"), F.col("item.maxScore").alias("max_score"),
        F.col("item.duration").alias("duration"), F.col("item.numAttempts").alias("num_attempts"),
        F.col("item.itemStartTime").alias("item_start"), F.col("item.itemEndTime").alias("item_end"),
        F.col("item.submissionTime").alias("submission_time"),
        F.col("item.statusCorrect").alias("status_correct"),
        F.col("item.completionStatus").alias("completion_status"),
        F.col("item.responses").alias("responses"),
    )


SESSION_ITEM_COLUMNS = [
    "delivery_execution_id", "login", "last_update_date", "test_qti_id", "language", "session_start", "session_end",
    "itemId", "unit_id", "qti_label", "score", "max_score", "duration", "num_attempts", "item_start", "item_end",
    "submission_time", "status_correct", "completion_status",
]


def item_responses(items: DataFrame) -> DataFrame:
    """One row per answer slot; an item with no slots (absent, null, `[]` or `{}`) gives one null row.

    A slot that is no object keeps its row, with a null answer. Item columns are carried along, so later steps need no join back to the item rows.
    """
    keep = [c for c in items.columns if c != "responses"]
    out = items.select(*keep, F.explode_outer("responses").alias("slot", "response")) \
        .withColumn("response", F.from_json(F.when(F.col("response").startswith("{"), F.col("response")), schemas.RESPONSE))
    return out.select(
        *keep, "slot",
        F.regexp_replace("slot", r"^(?s).*RESPONSE", "RESPONSE").alias("resp_cat"),
        F.col("response.value").alias("db_resp"),
        F.col("response.correct").alias("db_correct"),
    )


def flag_duplicate_items(items: DataFrame) -> DataFrame:
    """dup_std_item = 'duplicate' when the student answered the item in a later-ending kept session.

    Dense rank above 1 by session_end (descending) is the same as "a greater session_end exists in
    the (login, itemId) group", which needs only a grouped max, not a sort of the group.
    """
    w = Window.partitionBy("login", "itemId")
    newest = F.max("session_end").over(w)
    return items.withColumn(
        "dup_std_item", F.when(F.col("session_end") < newest, F.lit("duplicate")).otherwise(F.lit(""))
    )


def session_timings(items: DataFrame) -> DataFrame:
    """Durations in ms (null-propagating, negatives kept) and UTC texts truncated to the second."""
    return items.withColumns({
        "session_dur": F.col("session_end") - F.col("session_start"),
        "item_dur": F.col("item_end") - F.col("item_start"),
        "session_start_text": C.epoch_ms_to_text("session_start"),
        "session_end_text": C.epoch_ms_to_text("session_end"),
        "item_start_text": C.epoch_ms_to_text("item_start"),
        "item_end_text": C.epoch_ms_to_text("item_end"),
    })


def country_of_login(login="login"):
    """Characters 2-4 of the login when they are three digits."""
    return C.digits_or_null(login, 2, 3)


def cohort_filter(login="login", test="test_qti_id"):
    """Foreign-language sessions of cohort students: login starts 1, 2 or 5, has a 3-digit country
    at characters 2-4, and contains neither '9999' nor 'demo'."""
    lg = F.col(login)
    return (
        F.col(test).startswith(FOREIGN_LANGUAGE_PREFIX)
        & lg.rlike("^[125][0-9]{3}")
        & ~lg.contains("9999")
        & ~lg.contains("demo")
    )


def cohort_sessions(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.select("delivery_execution_id", "login", "test_qti_id")
        .filter(cohort_filter())
        .dropDuplicates(["delivery_execution_id"])
        .withColumn("country", C.chars("login", 2, 3))
    )


def students_per_country(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("country").agg(
        F.count_distinct("login").alias("n_students"),
        F.count_distinct("delivery_execution_id").alias("n_sessions"),
        F.count_distinct("login", "test_qti_id").alias("n_student_tests"),
    )


def approx_students_per_country(cohort: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per country: a fixed-size, mergeable sketch per group."""
    return cohort.groupBy("country").agg(
        F.approx_count_distinct("login", rsd).cast("double").alias("n_students_est")
    )


def duplicate_session_keys(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("login", "test_qti_id")
        .agg(F.count_distinct("delivery_execution_id").alias("n"))
        .filter(F.col("n") > 1)
    )


def login_shape_filter(deliveries: DataFrame) -> DataFrame:
    """Logins of 11 or 12 characters starting 1, 2, 5 or d, without the test-school marks at
    characters 5-8 ('9999') or 5-9 ('A9999'), and without 'demo'."""
    lg = F.col("login")
    keep = (
        F.length(lg).isin(11, 12)
        & lg.rlike("^[125d]")
        & (C.chars(lg, 5, 4) != "9999")
        & (C.chars(lg, 5, 5) != "A9999")
        & ~lg.contains("demo")
    )
    return deliveries.select("delivery_execution_id", "login", "test_qti_id").filter(keep).dropDuplicates(
        ["delivery_execution_id"]
    )


def offline_sessions(deliveries: DataFrame) -> DataFrame:
    """Sessions whose attempt id starts 'VM_' (taken offline on a local machine)."""
    s = with_document(distinct_sessions(deliveries.filter(F.col("test_qti_id").startswith(FOREIGN_LANGUAGE_PREFIX))))
    attempt = F.col("doc.ltiParameters").getItem("spec_lti_claim_custom_deliverySettings_attemptId")
    return s.select(
        "delivery_execution_id", "row_id", "login", "test_qti_id", "last_update_date", attempt.alias("offline")
    ).filter(F.col("offline").startswith("VM_"))


def check_json_valid(deliveries: DataFrame) -> DataFrame:
    return distinct_sessions(deliveries.select("delivery_execution_id", "raw_data")).select(
        "delivery_execution_id", C.json_valid("raw_data").alias("json_valid")
    )


def check_item_keys(deliveries: DataFrame) -> DataFrame:
    """Number of item-map keys and whether every key names an item ('item-')."""
    s = distinct_sessions(deliveries.select("delivery_execution_id", "raw_data"))
    items = F.array_distinct(F.json_object_keys(F.get_json_object("raw_data", "$.items")))
    return (
        s.withColumn("ok", C.json_valid("raw_data"))
        .withColumn("items", F.when(F.col("ok"), items))
        .select(
            "delivery_execution_id",
            F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("n_keys"),
            F.when(F.col("items").isNotNull(), F.forall("items", lambda k: k.contains("item-"))).alias("keys_ok"),
        )
    )


def token_prefix_search(deliveries: DataFrame, terms=("1056", "fla")) -> DataFrame:
    """Sessions whose id fields hold, for every term, a token starting with it (case-insensitive)."""
    s = distinct_sessions(deliveries.select("delivery_execution_id", "login", "test_qti_id"))
    text = F.lower(F.concat_ws(" ", "login", "test_qti_id", "delivery_execution_id"))
    tokens = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1)
    def starts_with(prefix):
        return lambda tok: tok.startswith(prefix)

    cond = F.lit(True)
    for term in terms:
        cond = cond & F.exists(F.col("tokens"), starts_with(term.lower()))
    return s.withColumn("tokens", tokens).filter(cond).select("delivery_execution_id", "login", "test_qti_id")


def test_form_of_document() -> F.Column:
    """Assembled form from the launch address: the text after 'test-assembly-' up to the next '-'."""
    uri = F.col("doc.ltiParameters").getItem("spec_lti_claim_target_link_uri")
    pattern = "test-assembly-([^-]*)-"
    return F.when(uri.rlike(pattern), F.regexp_extract(uri, pattern, 1))


def test_forms(latest_with_doc: DataFrame) -> DataFrame:
    return latest_with_doc.select("login", "test_qti_id", test_form_of_document().alias("test_form"))


def ingest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Session table: parsed times and item counts per distinct session; json_ok marks parseable rows."""
    s = distinct_sessions(deliveries)
    is_object = C.json_valid("raw_data") & F.col("raw_data").rlike(r"^\s*\{")
    doc = F.from_json("raw_data", "sessionStartTime long, sessionEndTime long, items map<string,string>")
    return (
        s.withColumn("json_ok", is_object)
        .withColumn("d", F.when(F.col("json_ok"), doc))
        .select(
            "delivery_execution_id", "login", "test_qti_id", country_of_login().alias("country"), "last_update_date",
            "is_deleted", "json_ok",
            C.epoch_ms_to_timestamp("d.sessionStartTime").alias("session_start"),
            C.epoch_ms_to_timestamp("d.sessionEndTime").alias("session_end"),
            F.when(F.col("d.items").isNotNull(), F.size("d.items")).cast("int").alias("n_items"),
            *[c for c in deliveries.columns if c not in (
                "delivery_execution_id", "login", "test_qti_id", "last_update_date", "is_deleted")],
        )
    )


# Items that the platform delivered under a wrong unit, and the unit they belong to.
MISFILED_ITEMS = {
    "FLALDTB1002": ["FLAL02.*item-19", "FLAL05.*item-10", "FLAL07.*item-7", "FLAL08.*item-3", "FLAL09.*item-16", "FLAL14.*item-22"],
}


def recode_unit_ids(items: DataFrame, misfiled: dict[str, list[str]] | None = None) -> DataFrame:
    """Give items whose id contains one of a unit's patterns that unit; `recoded` tells which."""
    out = items.select("delivery_execution_id", "itemId", "unit_id").withColumn("recoded", F.lit(False))
    for unit, patterns in (misfiled or MISFILED_ITEMS).items():
        matched = F.coalesce(F.col("itemId").rlike("(?s)" + "|".join(patterns)), F.lit(False))
        out = out.withColumns({"recoded": F.col("recoded") | matched, "unit_id": F.when(matched, unit).otherwise(F.col("unit_id"))})
    return out


# Entry points over a data folder -------------------------------------------------------------

def run_latest_session_per_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_session_keys(Tables(spark, base_dir).deliveries)


def run_session_items(spark: SparkSession, base_dir: str) -> DataFrame:
    d = Tables(spark, base_dir).deliveries
    return session_items(with_document(distinct_sessions(d))).select(*SESSION_ITEM_COLUMNS)


def run_recode_unit_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return recode_unit_ids(session_items(with_document(distinct_sessions(Tables(spark, base_dir).deliveries))))


def run_item_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    d = Tables(spark, base_dir).deliveries
    items = session_items(with_document(distinct_sessions(d)))
    return item_responses(items.select("delivery_execution_id", "itemId", "responses")).select(
        "delivery_execution_id", "itemId", "slot", "resp_cat", "db_resp", "db_correct"
    )


def latest_items(deliveries: DataFrame) -> DataFrame:
    """Items of the newest session per student and test."""
    return session_items(with_document(latest_sessions(deliveries)))


def run_flag_duplicate_items(spark: SparkSession, base_dir: str) -> DataFrame:
    items = latest_items(Tables(spark, base_dir).deliveries)
    return flag_duplicate_items(items).select("delivery_execution_id", "itemId", "login", "dup_std_item")


def run_session_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    items = session_items(with_document(distinct_sessions(Tables(spark, base_dir).deliveries)))
    return session_timings(items).select(
        "delivery_execution_id", "itemId", "session_dur", "item_dur", "session_start_text", "session_end_text",
        "item_start_text", "item_end_text",
    )


def run_cohort_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_sessions(Tables(spark, base_dir).deliveries)


def run_students_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return students_per_country(cohort_sessions(Tables(spark, base_dir).deliveries))


def run_approx_students_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_students_per_country(cohort_sessions(Tables(spark, base_dir).deliveries))


def run_duplicate_session_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_session_keys(Tables(spark, base_dir).deliveries)


def run_login_shape_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_shape_filter(Tables(spark, base_dir).deliveries)


def run_offline_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return offline_sessions(Tables(spark, base_dir).deliveries)


def run_check_json_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_json_valid(Tables(spark, base_dir).deliveries)


def run_check_item_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_item_keys(Tables(spark, base_dir).deliveries)


def run_token_prefix_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_prefix_search(Tables(spark, base_dir).deliveries)


def run_test_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    d = Tables(spark, base_dir).deliveries
    return test_forms(with_document(latest_sessions(d)))


def run_latest_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from examflow.session import work_dir
    from examflow.streaming import latest_sessions

    work = work_dir(spark, "latest_sessions_stream", base_dir)
    return latest_sessions.run_stream(spark, f"{base_dir.rstrip('/')}/deliveries*.parquet", work)


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

LATEST_SESSION_PER_TEST_SQL = """
WITH d AS (SELECT DISTINCT login, test_qti_id, delivery_execution_id, last_update_date FROM deliveries),
r AS (SELECT *, row_number() OVER (PARTITION BY login, test_qti_id
        ORDER BY last_update_date DESC, delivery_execution_id DESC) AS rn,
      count(DISTINCT delivery_execution_id) OVER (PARTITION BY login, test_qti_id) AS n_sessions FROM d)
SELECT login, test_qti_id, delivery_execution_id, last_update_date, n_sessions FROM r WHERE rn = 1
"""

COHORT_SESSIONS_SQL = """
SELECT DISTINCT delivery_execution_id, login, test_qti_id, substring(login, 2, 3) AS country
FROM deliveries
WHERE starts_with(test_qti_id, 'FLA-') AND regexp_matches(login, '^[125][0-9]{3}')
  AND NOT contains(login, '9999') AND NOT contains(login, 'demo')
"""

STUDENTS_PER_COUNTRY_SQL = f"""
WITH c AS ({COHORT_SESSIONS_SQL})
SELECT country, count(DISTINCT login) AS n_students, count(DISTINCT delivery_execution_id) AS n_sessions,
       count(DISTINCT (login, test_qti_id)) AS n_student_tests
FROM c GROUP BY country
"""

DUPLICATE_SESSION_KEYS_SQL = """
SELECT login, test_qti_id, count(DISTINCT delivery_execution_id) AS n FROM deliveries
GROUP BY login, test_qti_id HAVING count(DISTINCT delivery_execution_id) > 1
"""

LOGIN_SHAPE_FILTER_SQL = """
SELECT DISTINCT delivery_execution_id, login, test_qti_id FROM deliveries
WHERE length(login) IN (11, 12) AND regexp_matches(login, '^[125d]')
  AND substring(login, 5, 4) <> '9999' AND substring(login, 5, 5) <> 'A9999' AND NOT contains(login, 'demo')
"""

OFFLINE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT delivery_execution_id, row_id, login, test_qti_id, last_update_date, raw_data
           FROM deliveries WHERE starts_with(test_qti_id, 'FLA-')),
j AS (SELECT *, CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data,
        '$.ltiParameters.spec_lti_claim_custom_deliverySettings_attemptId') END AS offline FROM d)
SELECT delivery_execution_id, row_id, login, test_qti_id, last_update_date, offline FROM j
WHERE starts_with(offline, 'VM_')
"""

TEST_FORMS_SQL = """
WITH d AS (SELECT DISTINCT login, test_qti_id, delivery_execution_id, last_update_date, raw_data FROM deliveries),
r AS (SELECT *, row_number() OVER (PARTITION BY login, test_qti_id
        ORDER BY last_update_date DESC, delivery_execution_id DESC) AS rn FROM d),
u AS (SELECT login, test_qti_id, CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data,
        '$.ltiParameters.spec_lti_claim_target_link_uri') END AS uri FROM r WHERE rn = 1)
SELECT login, test_qti_id,
       CASE WHEN regexp_matches(uri, 'test-assembly-[^-]*-') THEN regexp_extract(uri, 'test-assembly-([^-]*)-', 1) END
         AS test_form
FROM u
"""

TOKEN_PREFIX_SEARCH_SQL = """
WITH d AS (SELECT DISTINCT delivery_execution_id, login, test_qti_id FROM deliveries),
t AS (SELECT *, regexp_extract_all(lower(concat_ws(' ', login, test_qti_id, delivery_execution_id)),
        '[\\p{L}\\p{N}]+') AS tokens FROM d)
SELECT delivery_execution_id, login, test_qti_id FROM t
WHERE len(list_filter(tokens, lambda x: starts_with(x, '1056'))) > 0
  AND len(list_filter(tokens, lambda x: starts_with(x, 'fla'))) > 0
"""

_VALID_SESSIONS = "(SELECT DISTINCT * FROM deliveries WHERE json_valid(raw_data))"

SESSION_ITEMS_SQL = f"""
WITH i AS (
  SELECT v.delivery_execution_id, v.login, v.last_update_date, v.test_qti_id,
         json_extract_string(v.raw_data, '$.metadata."Test Languages"') AS lang_uri,
         TRY_CAST(json_extract(v.raw_data, '$.sessionStartTime') AS BIGINT) AS session_start,
         TRY_CAST(json_extract(v.raw_data, '$.sessionEndTime') AS BIGINT) AS session_end,
         e.key AS itemId, e.value AS item, e.type AS t
  FROM {_VALID_SESSIONS} v, json_each(v.raw_data, '$.items') e)
SELECT delivery_execution_id, login, last_update_date, test_qti_id, regexp_extract(lang_uri, '[^/]*$') AS language,
       session_start, session_end, itemId,
       json_extract_string(item, '$.qtiId') AS unit_id, json_extract_string(item, '$.qtiLabel') AS qti_label,
       TRY_CAST(json_extract(item, '$.score') AS DOUBLE) AS score,
       TRY_CAST(json_extract(item, '$.maxScore') AS DOUBLE) AS max_score,
       TRY_CAST(json_extract(item, '$.duration') AS BIGINT) AS duration,
       TRY_CAST(json_extract(item, '$.numAttempts') AS INTEGER) AS num_attempts,
       TRY_CAST(json_extract(item, '$.itemStartTime') AS BIGINT) AS item_start,
       TRY_CAST(json_extract(item, '$.itemEndTime') AS BIGINT) AS item_end,
       TRY_CAST(json_extract(item, '$.submissionTime') AS BIGINT) AS submission_time,
       json_extract_string(item, '$.statusCorrect') AS status_correct,
       json_extract_string(item, '$.completionStatus') AS completion_status
FROM i WHERE t = 'OBJECT'
"""

_ITEM_JSON = f"""
  SELECT v.delivery_execution_id, v.login, e.key AS itemId, e.value AS item
  FROM {_VALID_SESSIONS} v, json_each(v.raw_data, '$.items') e WHERE e.type = 'OBJECT'
"""

ITEM_RESPONSES_SQL = f"""
WITH it AS ({_ITEM_JSON}),
withslots AS (SELECT * FROM it WHERE json_type(item, '$.responses') = 'OBJECT'
              AND len(json_keys(item, '$.responses')) > 0),
slots AS (SELECT w.delivery_execution_id, w.itemId, r.key AS slot, r.value AS entry
          FROM withslots w, json_each(w.item, '$.responses') r)
SELECT delivery_execution_id, itemId, slot, regexp_replace(slot, '^.*RESPONSE', 'RESPONSE') AS resp_cat,
       CASE WHEN json_type(entry, '$.value') = 'VARCHAR' THEN json_extract_string(entry, '$.value')
            WHEN json_type(entry, '$.value') IN ('NULL') THEN NULL
            ELSE CAST(json_extract(entry, '$.value') AS VARCHAR) END AS db_resp,
       CASE WHEN json_type(entry, '$.correct') = 'BOOLEAN' THEN CAST(json_extract(entry, '$.correct') AS BOOLEAN) END
         AS db_correct
FROM slots
UNION ALL
SELECT delivery_execution_id, itemId, NULL, NULL, NULL, NULL FROM it
WHERE NOT (coalesce(json_type(item, '$.responses') = 'OBJECT', false)
           AND coalesce(len(json_keys(item, '$.responses')), 0) > 0)
"""

SESSION_TIMINGS_SQL = f"""
SELECT delivery_execution_id, itemId, session_end - session_start AS session_dur, item_end - item_start AS item_dur,
       strftime(make_timestamp(session_start * 1000), '%Y-%m-%d %H:%M:%S') AS session_start_text,
       strftime(make_timestamp(session_end * 1000), '%Y-%m-%d %H:%M:%S') AS session_end_text,
       strftime(make_timestamp(item_start * 1000), '%Y-%m-%d %H:%M:%S') AS item_start_text,
       strftime(make_timestamp(item_end * 1000), '%Y-%m-%d %H:%M:%S') AS item_end_text
FROM ({SESSION_ITEMS_SQL})
"""

_LATEST_ITEMS = f"""
SELECT s.* FROM ({SESSION_ITEMS_SQL}) s
JOIN ({LATEST_SESSION_PER_TEST_SQL}) l USING (delivery_execution_id)
"""

FLAG_DUPLICATE_ITEMS_SQL = f"""
WITH s AS ({_LATEST_ITEMS}),
r AS (SELECT *, CASE WHEN session_end IS NULL THEN NULL
                     ELSE dense_rank() OVER (PARTITION BY login, itemId ORDER BY session_end DESC NULLS LAST) END AS rk
      FROM s)
SELECT delivery_execution_id, itemId, login, CASE WHEN rk > 1 THEN 'duplicate' ELSE '' END AS dup_std_item FROM r
"""

CHECK_JSON_VALID_SQL = """
SELECT DISTINCT delivery_execution_id, coalesce(json_valid(raw_data), false) AS json_valid FROM deliveries
"""

CHECK_ITEM_KEYS_SQL = """
WITH d AS (SELECT DISTINCT delivery_execution_id, raw_data FROM deliveries),
k AS (SELECT delivery_execution_id,
             CASE WHEN json_valid(raw_data) AND json_type(raw_data, '$.items') = 'OBJECT'
                  THEN json_keys(raw_data, '$.items') END AS keys FROM d)
SELECT delivery_execution_id, CAST(len(keys) AS INTEGER) AS n_keys,
       CASE WHEN keys IS NOT NULL THEN len(list_filter(keys, lambda x: NOT contains(x, 'item-'))) = 0 END AS keys_ok
FROM k
"""

LATEST_SESSIONS_STREAM_SQL = f"""
SELECT login, test_qti_id, delivery_execution_id, last_update_date FROM ({LATEST_SESSION_PER_TEST_SQL})
"""

RECODE_UNIT_IDS_SQL = f"""
SELECT delivery_execution_id, itemId, CASE WHEN m THEN 'FLALDTB1002' ELSE unit_id END AS unit_id, m AS recoded
FROM (SELECT *, regexp_matches(itemId, '{"|".join(MISFILED_ITEMS["FLALDTB1002"])}', 's') AS m FROM ({SESSION_ITEMS_SQL}))
"""
