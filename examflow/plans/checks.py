"""Checks of the data and of the flattening: the roster rule suite, item shape violations, a second
independent flattening and its reconciliation, fan-out row counts, and item timing quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.operators import quality as Q
from examflow.operators import relational as R
from examflow.plans import codebook as CB
from examflow.plans import roster as RO
from examflow.plans import scoring as SC
from examflow.plans import sessions as S
from examflow.sources.tables import Tables

# The roster suite: completeness, uniqueness and validity of student ids, valid codes, and
# agreement of login with username.
ROSTER_SUITE = [
    Q.Rule("expect_column_values_to_not_be_null", "username", "Completeness"),
    Q.Rule("expect_column_values_to_be_unique", "username", "Uniqueness"),
    Q.Rule("expect_column_value_lengths_to_equal", "username", "Validity", {"value": 11}),
    Q.Rule("expect_column_values_to_be_in_set", "gender", "Validity", {"value_set": ["1", "2"]}),
    Q.Rule("expect_column_values_to_be_in_set", "ppart1", "Validity", {"value_set": ["0", "1", "2", "3", "4", "5", "9"]}),
    Q.Rule("expect_column_pair_values_to_be_equal", ("login", "username"), "Consistency"),
]

# Rules over the tables that scoring starts from and ends with.
ASSESSMENT_SUITES = {
    "countries": [Q.Rule("expect_column_to_exist", c, "Completeness") for c in ("isoalpha3", "isocntcd")],
    "sessions": [Q.Rule("expect_column_distinct_values_to_be_in_set", "json_valid", "Validity", {"value_set": [True]})],
    "codebook": [Q.Rule("expect_select_column_values_to_be_unique_within_record", tuple(CB.OPTION_COLUMNS), "Uniqueness")],
    "sum_scores": [Q.Rule("expect_column_pair_values_to_be_equal", ("score", "n_correct"), "Consistency")],
}

# Keys every item object must have, by expected JSON type.
STRING_KEYS = ["qtiId", "qtiLabel", "qtiTitle", "statusCorrect", "completionStatus"]
INTEGER_KEYS = ["numAttempts", "duration", "submissionTime", "itemStartTime", "itemEndTime"]
OBJECT_KEYS = ["outcomes", "responses"]
REQUIRED_KEYS = ["qtiId", "qtiLabel", "qtiTitle", "numAttempts", "score", "maxScore", "duration", "submissionTime",
                 "itemStartTime", "itemEndTime", "statusCorrect", "completionStatus", "outcomes", "responses"]


def _type_ok(key: str, v) -> F.Column:
    t = F.schema_of_variant(v)
    if key in STRING_KEYS:
        return t == "STRING"
    if key in INTEGER_KEYS:
        # Whole numbers beyond 64 bits are decimals of 19 digits or more.
        return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    if key in OBJECT_KEYS:
        return t.startswith("OBJECT")
    return F.lit(True)


def item_schema_violations(deliveries: DataFrame) -> DataFrame:
    """One row per failed check of each item against the required item shape."""
    s = S.distinct_sessions(deliveries.select("delivery_execution_id", "raw_data")).filter(C.json_valid("raw_data"))
    items = s.select(
        "delivery_execution_id",
        F.explode(F.try_variant_get(F.try_parse_json("raw_data"), "$.items", "map<string,variant>")).alias("itemId", "v"),
    )
    m = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    items = items.withColumn("m", F.when(F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)), m))

    def check(key):
        val = F.col("m").getItem(key)
        present = F.map_contains_key("m", key)
        problem = F.when(~present, "missing").when(~F.coalesce(_type_ok(key, val), F.lit(False)), "type")
        if key == "numAttempts":
            problem = problem.when(F.try_variant_get(val, "$", "bigint") < 0, "range")
        return F.struct(F.lit(key).alias("field"), problem.alias("problem"))

    def slot_checks(entry):
        e = F.try_variant_get(entry["value"], "$", "map<string,variant>")
        is_obj = F.coalesce(F.schema_of_variant(entry["value"]).startswith("OBJECT"), F.lit(False))
        base = F.concat(F.lit("responses."), entry["key"])
        value_bad = F.map_contains_key(e, "value") & ~F.coalesce(F.schema_of_variant(e.getItem("value")) == "STRING", F.lit(False))
        correct_bad = F.map_contains_key(e, "correct") & ~F.coalesce(
            F.schema_of_variant(e.getItem("correct")) == "BOOLEAN", F.lit(False))
        return F.array(
            F.struct(base.alias("field"), F.when(~is_obj, F.lit("type")).alias("problem")),
            F.struct(F.concat(base, F.lit(".value")).alias("field"), F.when(is_obj & value_bad, F.lit("type")).alias("problem")),
            F.struct(F.concat(base, F.lit(".correct")).alias("field"), F.when(is_obj & correct_bad, F.lit("type")).alias("problem")),
        )

    responses = F.try_variant_get(F.col("m").getItem("responses"), "$", "map<string,variant>")
    slot_rows = F.flatten(F.transform(F.map_entries(F.coalesce(responses, F.create_map().cast("map<string,variant>"))), slot_checks))
    key_rows = F.array(*[check(k) for k in REQUIRED_KEYS])
    not_object = F.array(F.struct(F.lit("item").alias("field"), F.lit("type").alias("problem")))
    all_rows = F.when(F.col("m").isNull(), not_object).otherwise(F.concat(key_rows, slot_rows))
    return items.select("delivery_execution_id", "itemId", F.inline(all_rows)).filter(F.col("problem").isNotNull())


def response_slots_by_listing(deliveries: DataFrame, roster: DataFrame, built: DataFrame) -> DataFrame:
    """Second flattening: response keys of object-typed responses, listed from the schemaless
    document (keys exactly as written, unit from the item's qtiLabel), kept where the codebook
    knows the (unit, slot)."""
    validated = roster.filter(F.col("source") == "validated").select("login").distinct()
    s = (
        deliveries.select("delivery_execution_id", "login", "test_qti_id", "raw_data")
        .filter(F.col("test_qti_id").startswith(S.FOREIGN_LANGUAGE_PREFIX))
        .join(validated, "login", "left_semi")
        .filter(C.json_valid("raw_data"))
    )
    items = s.select("login", F.explode(
        F.try_variant_get(F.try_parse_json("raw_data"), "$.items", "map<string,variant>")).alias("itemId", "v"))
    slots = items.select(
        "login", "itemId", F.try_variant_get("v", "$.qtiLabel", "string").alias("unit_id"),
        F.explode(F.map_keys(F.try_variant_get("v", "$.responses", "map<string,variant>"))).alias("resp_cat"),
    )
    cbk = built.select("unit_id", "resp_cat", "qtiLabel")
    return slots.join(cbk, ["unit_id", "resp_cat"], "inner").select(
        "login", "itemId", "unit_id", "resp_cat", "qtiLabel").distinct()


def reconcile_sources(attached: DataFrame, listing: DataFrame, built: DataFrame) -> DataFrame:
    left = (
        attached.filter(F.col("in_cq") == "1").join(CB.gap_units(built), "unit_id", "left_anti")
        .select("login", "qtiLabel").filter(F.col("login").isNotNull() & F.col("qtiLabel").isNotNull())
        .distinct().withColumn("_l", F.lit(True))
    )
    right = (
        listing.select("login", "qtiLabel").filter(F.col("login").isNotNull() & F.col("qtiLabel").isNotNull())
        .distinct().withColumn("_r", F.lit(True))
    )
    j = left.join(right, ["login", "qtiLabel"], "full")
    return j.select("login", "qtiLabel", F.when(F.col("_l") & F.col("_r"), "match").when(F.col("_l"), "dat")
                    .otherwise("sql").alias("source"))


def reconcile_row_counts(t: Tables) -> DataFrame:
    """Expected against actual rows at each fan-out: items, responses, gaps, embedded answers.

    The expected items are counted in the text of each document, apart from the parse that gives the item rows.
    """
    built = R.materialize(CB.build_codebook(t.codebook))
    sessions = S.distinct_sessions(t.deliveries.select("delivery_execution_id", "login", "last_update_date", "test_qti_id", "raw_data"))
    listed = F.from_json(F.get_json_object("raw_data", "$.items"), "map<string,string>")
    entries = sessions.filter(C.json_valid("raw_data")).agg(F.sum(F.size(F.map_filter(listed, lambda _, v: v.isNotNull()))))
    items = R.materialize(S.session_items(S.with_document(sessions)).select("delivery_execution_id", "itemId", "unit_id", "responses"))
    of_items = items.agg(F.struct(F.count("*").alias("n"), F.sum(F.greatest(F.size("responses"), F.lit(1))).alias("slots")))
    flagged = SC.flag_unit_kinds(S.item_responses(items), built)
    embedded = F.col("is_emb") & F.col("db_resp").contains("string")
    counts = flagged.agg(
        F.count("*").alias("slots"),
        (F.count_if("is_gap") * SC.STANDARD_GAPS).alias("gaps_in"),
        F.sum(F.when(F.col("is_gap"), F.size(SC.gap_slots("db_resp")))).alias("gaps"),
        (F.count_if(embedded) * SC.EMBEDDED_SLOTS).alias("embedded_in"),
        F.sum(F.when(F.col("is_emb"), F.size(SC.embedded_slots("db_resp", "unit_id")))).alias("embedded"),
    ).withColumns({"items": of_items.scalar(), "entries": entries.scalar()})
    steps = {"items": ("entries", "items.n"), "responses": ("items.slots", "slots"), "gaps": ("gaps_in", "gaps"),
             "embedded": ("embedded_in", "embedded")}
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for n, c in zip(("expected", "actual"), pair)])
        for step, pair in steps.items()]))).withColumn("ok", F.col("expected") == F.col("actual"))


def item_duration_quantiles(items_with_timings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of item time per unit from a mergeable quantile sketch
    (relative rank error 1/accuracy), so no unit's durations are ever sorted in one task."""
    r = items_with_timings.filter(F.col("unit_id").isNotNull() & F.col("item_dur").isNotNull())
    q = F.percentile_approx("item_dur", [0.5, 0.9], accuracy)
    return r.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "unit_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def assessment_quality_run(t: Tables, suites: dict[str, list[Q.Rule]] | None = None) -> DataFrame:
    """One row per rule of each table's suite."""
    plan = SC.ScoringPlan(t)
    checked = {
        "countries": lambda: RO.country_status(t.countries, t.roster),
        "sessions": lambda: S.check_json_valid(t.deliveries),
        "codebook": lambda: plan.built,
        "sum_scores": lambda: SC.unit_scores(plan.long_file(), plan.built).withColumn("score", F.col("score").cast("bigint")),
    }
    reports = [Q.run_suite(checked[table](), table, rules, count_examined=True) for table, rules in (suites or ASSESSMENT_SUITES).items()]
    return reduce(DataFrame.unionByName, reports)


def run_assessment_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return assessment_quality_run(Tables(spark, base_dir))


def run_quality_suite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.run_suite(Tables(spark, base_dir).roster, "roster", ROSTER_SUITE)


def run_item_schema_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_schema_violations(Tables(spark, base_dir).deliveries)


def run_response_slots_by_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return response_slots_by_listing(t.deliveries, t.roster, CB.build_codebook(t.codebook))


def run_reconcile_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    plan = SC.ScoringPlan(t, materialize=False)
    return reconcile_sources(plan.attached(), response_slots_by_listing(t.deliveries, t.roster, plan.built), plan.built)


def run_reconcile_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_row_counts(Tables(spark, base_dir))


def run_item_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    items = S.session_items(S.with_document(S.distinct_sessions(Tables(spark, base_dir).deliveries)))
    return item_duration_quantiles(S.session_timings(items))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

def _rule_row(column, dimension, rule, unexpected, examined) -> str:
    return f"""
SELECT 'roster' AS "table", '{column}' AS "column", '{dimension}' AS dimension,
       CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status, '{rule}' AS expectation_type,
       u AS unexpected_count, n AS element_count,
       CASE WHEN e > 0 THEN u * 100.0 / e ELSE 0.0 END AS unexpected_percent,
       100.0 - CASE WHEN e > 0 THEN u * 100.0 / e ELSE 0.0 END AS percent
FROM (SELECT {unexpected} AS u, {examined} AS e, (SELECT count(*) FROM roster) AS n FROM roster)"""


QUALITY_SUITE_REPORT_SQL = "\nUNION ALL".join([
    _rule_row("username", "Completeness", "expect_column_values_to_not_be_null",
              "count(*) FILTER (WHERE username IS NULL)", "count(*)"),
    _rule_row("username", "Uniqueness", "expect_column_values_to_be_unique",
              "coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM roster WHERE username IS NOT NULL "
              "GROUP BY username HAVING count(*) > 1)), 0)", "count(username)"),
    _rule_row("username", "Validity", "expect_column_value_lengths_to_equal",
              "count(*) FILTER (WHERE username IS NOT NULL AND length(username) <> 11)", "count(username)"),
    _rule_row("gender", "Validity", "expect_column_values_to_be_in_set",
              "count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('1', '2'))", "count(gender)"),
    _rule_row("ppart1", "Validity", "expect_column_values_to_be_in_set",
              "count(*) FILTER (WHERE ppart1 IS NOT NULL AND ppart1 NOT IN ('0', '1', '2', '3', '4', '5', '9'))",
              "count(ppart1)"),
    _rule_row("login; username", "Consistency", "expect_column_pair_values_to_be_equal",
              "count(*) FILTER (WHERE NOT (login IS NULL AND username IS NULL) AND login IS DISTINCT FROM username)",
              "count(*) FILTER (WHERE NOT (login IS NULL AND username IS NULL))"),
])

RESPONSE_SLOTS_BY_LISTING_SQL = f"""
WITH v AS (SELECT DISTINCT login FROM roster WHERE source = 'validated'),
d AS (SELECT DISTINCT delivery_execution_id, login, raw_data FROM deliveries
      WHERE starts_with(test_qti_id, 'FLA-') AND login IN (SELECT login FROM v) AND json_valid(raw_data)),
it AS (SELECT d.login, e.key AS itemId, e.value AS item FROM d, json_each(d.raw_data, '$.items') e),
sl AS (SELECT it.login, it.itemId, json_extract_string(it.item, '$.qtiLabel') AS unit_id, r.key AS resp_cat
       FROM it, json_each(it.item, '$.responses') r WHERE json_type(it.item, '$.responses') = 'OBJECT'),
b AS ({CB.BUILD_CODEBOOK_SQL})
SELECT DISTINCT sl.login, sl.itemId, sl.unit_id, sl.resp_cat, b.qtiLabel
FROM sl JOIN b ON b.unit_id = sl.unit_id AND b.resp_cat = sl.resp_cat
"""

RECONCILE_SOURCES_SQL = f"""
WITH gu AS (SELECT DISTINCT unit_id FROM ({CB.BUILD_CODEBOOK_SQL}) WHERE starts_with(resp_cat, 'gap')),
l AS (SELECT DISTINCT a.login, a.qtiLabel FROM ({SC._ATTACHED}) a WHERE a.in_cq = '1'
      AND NOT EXISTS (SELECT 1 FROM gu WHERE gu.unit_id = a.unit_id) AND a.login IS NOT NULL
      AND a.qtiLabel IS NOT NULL),
r AS (SELECT DISTINCT login, qtiLabel FROM ({RESPONSE_SLOTS_BY_LISTING_SQL})
      WHERE login IS NOT NULL AND qtiLabel IS NOT NULL)
SELECT coalesce(l.login, r.login) AS login, coalesce(l.qtiLabel, r.qtiLabel) AS qtiLabel,
       CASE WHEN l.login IS NOT NULL AND r.login IS NOT NULL THEN 'match' WHEN l.login IS NOT NULL THEN 'dat'
            ELSE 'sql' END AS source
FROM l FULL JOIN r ON l.login = r.login AND l.qtiLabel = r.qtiLabel
"""

RECONCILE_ROW_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT delivery_execution_id, raw_data FROM deliveries WHERE json_valid(raw_data)),
ei AS (SELECT count(*) AS n FROM v, json_each(v.raw_data, '$.items') e WHERE e.type <> 'NULL'),
si AS ({S.SESSION_ITEMS_SQL}),
it AS (SELECT v.delivery_execution_id, e.key AS itemId, e.value AS item
       FROM v, json_each(v.raw_data, '$.items') e WHERE e.type = 'OBJECT'),
er AS (SELECT sum(greatest(CASE WHEN json_type(item, '$.responses') = 'OBJECT'
                                THEN len(json_keys(item, '$.responses')) ELSE 0 END, 1)) AS n FROM it),
ir AS ({S.ITEM_RESPONSES_SQL}),
{SC._UNIT_KINDS},
ru AS (SELECT ir.*, si.unit_id FROM ir JOIN si USING (delivery_execution_id, itemId)),
eg AS (SELECT 5 * count(*) AS n FROM ru WHERE EXISTS (SELECT 1 FROM gu WHERE contains(ru.unit_id, gu.unit_id))),
ee AS (SELECT 10 * count(*) AS n FROM ru WHERE unit_id IN (SELECT unit_id FROM eu) AND contains(db_resp, 'string')),
c AS (
  SELECT 'items' AS step, (SELECT n FROM ei) AS expected, (SELECT count(*) FROM si) AS actual
  UNION ALL SELECT 'responses', (SELECT n FROM er), (SELECT count(*) FROM ir)
  UNION ALL SELECT 'gaps', (SELECT n FROM eg), (SELECT count(*) FROM ({SC.GAP_RESPONSES_SQL}))
  UNION ALL SELECT 'embedded', (SELECT n FROM ee), (SELECT count(*) FROM ({SC.EMBEDDED_RESPONSES_SQL})))
SELECT step, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS ok FROM c
"""

_INT = "('BIGINT', 'UBIGINT')"


def _field_check(key: str) -> str:
    t = f"json_type(item, '$.\"{key}\"')"
    if key in STRING_KEYS:
        ok = f"{t} = 'VARCHAR'"
    elif key in INTEGER_KEYS:
        ok = f"{t} IN {_INT}"
    elif key in OBJECT_KEYS:
        ok = f"{t} = 'OBJECT'"
    else:
        ok = "TRUE"
    rng = (f" WHEN TRY_CAST(json_extract(item, '$.\"{key}\"') AS BIGINT) < 0 THEN 'range'"
           if key == "numAttempts" else "")
    return (f"SELECT delivery_execution_id, itemId, '{key}' AS field, CASE WHEN {t} IS NULL THEN 'missing' "
            f"WHEN NOT ({ok}) THEN 'type'{rng} END AS problem FROM it WHERE t = 'OBJECT'")


ITEM_SCHEMA_VIOLATIONS_SQL = f"""
WITH v AS (SELECT DISTINCT delivery_execution_id, raw_data FROM deliveries WHERE json_valid(raw_data)),
it AS (SELECT v.delivery_execution_id, e.key AS itemId, e.value AS item, e.type AS t
       FROM v, json_each(v.raw_data, '$.items') e),
sl AS (SELECT it.delivery_execution_id, it.itemId, r.key AS slot, r.value AS entry, r.type AS et
       FROM it, json_each(it.item, '$.responses') r WHERE it.t = 'OBJECT' AND json_type(it.item, '$.responses') = 'OBJECT'),
checks AS (
  SELECT delivery_execution_id, itemId, 'item' AS field, 'type' AS problem FROM it WHERE t <> 'OBJECT'
  UNION ALL {" UNION ALL ".join(_field_check(k) for k in REQUIRED_KEYS)}
  UNION ALL SELECT delivery_execution_id, itemId, 'responses.' || slot, CASE WHEN et <> 'OBJECT' THEN 'type' END FROM sl
  UNION ALL SELECT delivery_execution_id, itemId, 'responses.' || slot || '.value',
                   CASE WHEN et = 'OBJECT' AND json_type(entry, '$.value') IS NOT NULL
                             AND json_type(entry, '$.value') <> 'VARCHAR' THEN 'type' END FROM sl
  UNION ALL SELECT delivery_execution_id, itemId, 'responses.' || slot || '.correct',
                   CASE WHEN et = 'OBJECT' AND json_type(entry, '$.correct') IS NOT NULL
                             AND json_type(entry, '$.correct') <> 'BOOLEAN' THEN 'type' END FROM sl)
SELECT delivery_execution_id, itemId, field, problem FROM checks WHERE problem IS NOT NULL
"""
