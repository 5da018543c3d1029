"""The scoring codebook: one row per scored answer slot with its reported label, domain, key and
answer options, plus the checks and lookups derived from it.

The codebook is a fixed-size dimension (one row per item slot of the assessment), so its derived
tables are tiny; joins against them are left to adaptive execution, which broadcasts them after
measuring their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.functions import columns as C
from examflow.operators.reshape import pivot_strict
from examflow.operators.windows import sequence_in_group
from examflow.sources.files import scan_csv_tree
from examflow.sources.tables import Tables

# Option columns of the codebook and the answer codes they stand for, in order.
OPTION_CODES = ["1", "2", "3", "4", "5", "6", "A", "B"]
OPTION_COLUMNS = ["opt_1", "opt_2", "opt_3", "opt_4", "opt_5", "opt_6", "opt_a", "opt_b"]

BUILD_COLUMNS = [
    "unit_id", "resp_cat", "qtiLabel", "unit_label", "domain", "item_format", "item_type", "item_order", "cq_key",
    "db_key", *OPTION_COLUMNS,
]


def gap_key_parts(db_key) -> F.Column:
    """Positions and cleaned keys of a pipe-separated drag-and-drop key, as array<struct<pos, key>>.

    Empty parts keep their position. A trailing ' gap_<n>' is cut and outer spaces are trimmed.
    """
    parts = F.split(F.col(db_key) if isinstance(db_key, str) else db_key, r"\|", -1)
    return F.transform(
        parts,
        lambda p, i: F.struct((i + 1).alias("pos"), F.trim(F.regexp_replace(p, " gap_[0-9]+$", "")).alias("key")),
    )


def expand_answer_keys(codebook: DataFrame) -> DataFrame:
    rows = codebook.filter(F.col("db_key").contains("|")).distinct()
    return rows.select("unit_id", "qtiLabel2", F.inline(gap_key_parts("db_key"))).select(
        "unit_id", "qtiLabel2", F.concat(F.lit("gap_"), F.col("pos").cast("string")).alias("resp_cat"),
        F.col("key").alias("db_key"),
    )


def build_codebook(codebook: DataFrame) -> DataFrame:
    """Scored slots of the '_CQ' sheets (not Speaking, stimulus 0), gap keys expanded per gap."""
    rows = codebook.filter(
        F.col("sheet").contains("_CQ") & ~F.col("sheet").contains("Speaking") & (F.col("stimulus") == 0)
    ).distinct()
    second_part = F.split(F.col("sheet"), "_", -1).getItem(1)
    base = rows.select(
        "unit_id", "resp_cat", C.trim_spaces("qtiLabel2").alias("qtiLabel"), C.trim_spaces("qtiLabel").alias("unit_label"),
        F.concat(F.lit("FLA-"), F.substring(second_part, 1, 1)).alias("domain"),
        "item_format", "item_type", "item_order", "cq_key", "db_key",
        *[F.col(f"choice_identifier_{i + 1}").alias(c) for i, c in enumerate(OPTION_COLUMNS)],
    )
    is_gap = F.coalesce(F.col("resp_cat") == "gap", F.lit(False))
    # A gap row becomes one row per gap of its key; other rows pass through as a one-element array.
    parts = F.when(is_gap & F.col("db_key").contains("|"), gap_key_parts("db_key")).when(
        is_gap, F.array().cast("array<struct<pos:int,key:string>>")
    )
    exploded = base.withColumn("_parts", parts).select(
        "*", F.explode_outer("_parts").alias("_part")
    ).filter(~is_gap | F.col("_part").isNotNull())
    return exploded.select(
        "unit_id",
        F.when(is_gap, F.concat(F.lit("gap_"), F.col("_part.pos").cast("string"))).otherwise(F.col("resp_cat")).alias("resp_cat"),
        "qtiLabel", "unit_label", "domain", "item_format", "item_type", "item_order", "cq_key",
        F.when(is_gap, F.col("_part.key")).otherwise(F.col("db_key")).alias("db_key"),
        *OPTION_COLUMNS,
    )


def option_code_of(value, options=OPTION_COLUMNS) -> F.Column:
    """The first option code (1..6, A, B) whose option id equals `value`; null if none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(*[F.when(F.col(o) == v, F.lit(code)) for o, code in zip(options, OPTION_CODES)])


def codebook_options_long(built: DataFrame) -> DataFrame:
    slots = built.filter(F.col("resp_cat").isNotNull())
    stacked = F.inline(F.array(*[
        F.struct(F.lit(code).alias("cq_cat"), F.col(o).alias("db_resp")) for o, code in zip(OPTION_COLUMNS, OPTION_CODES)
    ]))
    return slots.select("unit_id", "resp_cat", stacked).filter(F.col("db_resp").isNotNull())


# Answer-key files: one option a row; `code` and `option` are null for a slot without options.
KEY_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ("unit_id", "label", "resp_cat", "db_key", "code", "option")])


def codebook_from_keys(keys: DataFrame) -> DataFrame:
    """Answer slots from `KEY_FILE` rows: numbered and labelled within their unit, each option under its code's column.

    Slots are numbered in text order of their number, so slot 10 comes before 2. Equal rows count once. Different labels, keys or
    options for one slot stop the job with an error that names them.
    """
    slot = ["unit_id", "resp_cat"]
    facts = keys.select(*slot, F.inline(F.array(*[F.struct(F.lit(c).alias("fact"), F.col(c).alias("value")) for c in ("label", "db_key")])))
    options = pivot_strict(keys, slot, "code", "option", OPTION_CODES).withColumnsRenamed(dict(zip(OPTION_CODES, OPTION_COLUMNS)))
    slots = pivot_strict(facts, slot, "fact", "value", ["label", "db_key"])
    number = F.when(F.col("resp_cat") == "RESPONSE", "0").otherwise(F.replace("resp_cat", F.lit("RESPONSE_"), F.lit("")))
    numbered = sequence_in_group(slots.withColumn("_number", number), ["unit_id"], ["_number", "resp_cat"], "_place")
    slot_no = F.lpad(F.col("_place").cast("string"), F.greatest(F.lit(2), F.length(F.col("_place").cast("string"))), F.lit("0"))
    label = F.when(F.col("resp_cat").startswith("gap"), F.col("label")).otherwise(F.concat("label", slot_no))
    same = F.col("unit_id").eqNullSafe(F.col("_unit_id")) & F.col("resp_cat").eqNullSafe(F.col("_resp_cat"))
    return numbered.join(options.withColumnsRenamed({c: f"_{c}" for c in slot}), same) \
        .select(*slot, slot_no.alias("slot_no"), label.alias("qtiLabel"), "db_key", *OPTION_COLUMNS)


def read_key_files(spark: SparkSession, path: str) -> DataFrame:
    """All answer-key files below `path`, as `KEY_FILE` rows."""
    return scan_csv_tree(spark, path, KEY_FILE)


def check_codebook_keys(built: DataFrame) -> DataFrame:
    slots = built.filter(F.col("resp_cat").isNotNull())
    found = option_code_of("db_key")
    check = (
        F.when(F.col("found_key").isNull() | F.col("cq_key").isNull(), "Missing")
        .when(F.col("found_key") == F.col("cq_key"), "Ok")
        .otherwise("Check")
    )
    return slots.withColumn("found_key", found).select(
        "unit_id", "resp_cat", "qtiLabel", "cq_key", "db_key", "found_key", check.alias("check")
    )


def gap_units(built: DataFrame) -> DataFrame:
    return built.filter(F.col("resp_cat").startswith("gap")).select("unit_id").distinct()


def embedded_units(built: DataFrame, label_prefix: str = "RMMB2") -> DataFrame:
    return built.filter(F.col("qtiLabel").startswith(label_prefix)).select("unit_id").distinct()


def total_rows(built: DataFrame) -> DataFrame:
    """Codebook rows that define a unit total: multi-part units whose label ends 'T'."""
    return built.filter((F.col("item_type") == "CMC") & F.col("qtiLabel").endswith("T")).select(
        "unit_id", "qtiLabel", "domain"
    )


def with_options(built: DataFrame) -> DataFrame:
    """Codebook rows that list at least one answer option."""
    any_option = F.col(OPTION_COLUMNS[0]).isNotNull()
    for o in OPTION_COLUMNS[1:]:
        any_option = any_option | F.col(o).isNotNull()
    return built.filter(any_option)


def codebook_coverage(data_units: DataFrame, built: DataFrame) -> DataFrame:
    d = data_units.select("unit_id").filter(F.col("unit_id").isNotNull()).distinct().withColumn("in_data", F.lit(True))
    c = built.select("unit_id").distinct().withColumn("in_cbk", F.lit(True))
    j = d.join(c, "unit_id", "full")
    return j.filter(F.col("in_data").isNull() | F.col("in_cbk").isNull()).select(
        "unit_id", F.when(F.col("in_data").isNull(), "codebook_only").otherwise("data_only").alias("side")
    )


def run_build_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_codebook(Tables(spark, base_dir).codebook)


def run_expand_answer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_answer_keys(Tables(spark, base_dir).codebook)


def run_codebook_options_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return codebook_options_long(build_codebook(Tables(spark, base_dir).codebook))


def run_check_codebook_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_codebook_keys(build_codebook(Tables(spark, base_dir).codebook))


def run_codebook_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from examflow.plans import sessions as S

    t = Tables(spark, base_dir)
    items = S.session_items(S.with_document(S.distinct_sessions(
        t.deliveries.filter(F.col("test_qti_id").startswith(S.FOREIGN_LANGUAGE_PREFIX)))))
    return codebook_coverage(items.select("unit_id"), build_codebook(t.codebook))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

EXPAND_ANSWER_KEYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM codebook WHERE contains(db_key, '|')),
p AS (SELECT unit_id, qtiLabel2, unnest(string_split(db_key, '|')) AS part,
             generate_subscripts(string_split(db_key, '|'), 1) AS pos FROM r)
SELECT unit_id, qtiLabel2, 'gap_' || pos AS resp_cat, trim(regexp_replace(part, ' gap_[0-9]+$', '')) AS db_key FROM p
"""

BUILD_CODEBOOK_SQL = """
WITH r AS (SELECT DISTINCT * FROM codebook WHERE contains(sheet, '_CQ') AND NOT contains(sheet, 'Speaking')
           AND stimulus = 0),
b AS (SELECT unit_id, resp_cat, regexp_replace(qtiLabel2, '^[ \u00a0]+|[ \u00a0]+$', '', 'g') AS qtiLabel,
             regexp_replace(qtiLabel, '^[ \u00a0]+|[ \u00a0]+$', '', 'g') AS unit_label,
             'FLA-' || substring(split_part(sheet, '_', 2), 1, 1) AS domain, item_format, item_type, item_order,
             cq_key, db_key, choice_identifier_1 AS opt_1, choice_identifier_2 AS opt_2, choice_identifier_3 AS opt_3,
             choice_identifier_4 AS opt_4, choice_identifier_5 AS opt_5, choice_identifier_6 AS opt_6,
             choice_identifier_7 AS opt_a, choice_identifier_8 AS opt_b FROM r),
g AS (SELECT * EXCLUDE (db_key, resp_cat), unnest(string_split(db_key, '|')) AS part,
             generate_subscripts(string_split(db_key, '|'), 1) AS pos
      FROM b WHERE resp_cat = 'gap' AND contains(db_key, '|'))
SELECT unit_id, resp_cat, qtiLabel, unit_label, domain, item_format, item_type, item_order, cq_key, db_key,
       opt_1, opt_2, opt_3, opt_4, opt_5, opt_6, opt_a, opt_b FROM b WHERE resp_cat IS DISTINCT FROM 'gap'
UNION ALL
SELECT unit_id, 'gap_' || pos, qtiLabel, unit_label, domain, item_format, item_type, item_order, cq_key,
       trim(regexp_replace(part, ' gap_[0-9]+$', '')), opt_1, opt_2, opt_3, opt_4, opt_5, opt_6, opt_a, opt_b FROM g
"""

CODEBOOK_OPTIONS_LONG_SQL = f"""
WITH b AS ({BUILD_CODEBOOK_SQL}),
u AS (UNPIVOT (SELECT unit_id, resp_cat, opt_1 AS "1", opt_2 AS "2", opt_3 AS "3", opt_4 AS "4", opt_5 AS "5",
                      opt_6 AS "6", opt_a AS "A", opt_b AS "B" FROM b WHERE resp_cat IS NOT NULL)
      ON "1", "2", "3", "4", "5", "6", "A", "B" INTO NAME cq_cat VALUE db_resp)
SELECT unit_id, resp_cat, cq_cat, db_resp FROM u WHERE db_resp IS NOT NULL
"""

CHECK_CODEBOOK_KEYS_SQL = f"""
WITH b AS (SELECT * FROM ({BUILD_CODEBOOK_SQL}) WHERE resp_cat IS NOT NULL),
f AS (SELECT *, CASE WHEN opt_1 = db_key THEN '1' WHEN opt_2 = db_key THEN '2' WHEN opt_3 = db_key THEN '3'
                     WHEN opt_4 = db_key THEN '4' WHEN opt_5 = db_key THEN '5' WHEN opt_6 = db_key THEN '6'
                     WHEN opt_a = db_key THEN 'A' WHEN opt_b = db_key THEN 'B' END AS found_key FROM b)
SELECT unit_id, resp_cat, qtiLabel, cq_key, db_key, found_key,
       CASE WHEN found_key IS NULL OR cq_key IS NULL THEN 'Missing' WHEN found_key = cq_key THEN 'Ok' ELSE 'Check' END
         AS "check"
FROM f
"""


def _codebook_coverage_sql() -> str:
    from examflow.plans.sessions import SESSION_ITEMS_SQL

    return f"""
WITH d AS (SELECT DISTINCT unit_id FROM ({SESSION_ITEMS_SQL}) WHERE starts_with(test_qti_id, 'FLA-')
           AND unit_id IS NOT NULL),
c AS (SELECT DISTINCT unit_id FROM ({BUILD_CODEBOOK_SQL}))
SELECT unit_id, 'data_only' AS side FROM d WHERE unit_id NOT IN (SELECT unit_id FROM c)
UNION ALL
SELECT unit_id, 'codebook_only' AS side FROM c WHERE unit_id NOT IN (SELECT unit_id FROM d)
"""


CODEBOOK_COVERAGE_SQL = _codebook_coverage_sql()
