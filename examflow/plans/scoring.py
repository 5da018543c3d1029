"""Assessment scoring: answer slots -> codebook lookup -> scores and missing-data codes -> speaking
marks -> not-reached coding -> unit totals -> roster attributes -> the long analysis file.

All countries run in one plan. Steps 3 and 4 of the slot expansion (packed gap answers and JSON
answers of embedded units) are one conditional array per response row followed by a single
`inline`, so the parsed document is never split into branches that would each re-parse it.
Dimensions (codebook, forms, countries) are small and fixed; facts are partitioned by student.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.operators import relational as R
from examflow.plans import codebook as CB
from examflow.plans import roster as RO
from examflow.plans import sessions as S
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sources.tables import Tables

SPEAKING_ITEM_MARK = "FLAS"
SPEAKING_TEST_MARK = "FLA-S"
SPEAKING_DOMAIN = "FLA-S"
# Speaking parts every rated student is given, in part order.
SPEAKING_UNITS = ["FLA25SP1", "FLA25SP2", "FLA25SP3", "FLA25SP4"]
# Gaps every drag-and-drop answer reports, whether mentioned or not.
STANDARD_GAPS = 5
# Sub-items of an embedded-response unit.
EMBEDDED_SLOTS = 10
# Speaking marks 0..6 in half points and their letter bands.
MARK_BANDS = {
    "0": "A", "0.5": "B", "1": "C", "1.5": "D", "2": "E", "2.5": "F", "3": "G",
    "3.5": "H", "4": "I", "4.5": "J", "5": "K", "5.5": "L", "6": "M",
}
# Roster attributes carried into the analysis files.
ROSTER_COLUMNS = [
    "username", "grade", "gender", "dob_mm", "dob_yy", "sen", "mpop1", "ppart1", "isoalpha3", "isoname", "isocntcd",
    "test_attendance", "questionnaire_attendance", "batch",
]

LONG_FILE_COLUMNS = [
    "isocntcd", "isoalpha3", "isoname", "username", "login", "last_update_date", "domain", "mpop1", "ppart1", "gender",
    "batch", "language", "testQtiLabel", "test_form", "itemId", "qtiLabel", "score", "sessionStartTime",
    "sessionEndTime", "session_dur", "itemStartTime", "itemEndTime", "item_dur", "item_completionStatus",
    "statusCorrect", "unit_id", "item_format", "item_order", "db_key", "db_score_code", "db_resp", "score_code",
    "cq_cat", "cq_score", "in_cq",
]


# Slot expansion ------------------------------------------------------------------------------

def gap_slots(db_resp) -> F.Column:
    """Packed drag-and-drop answer -> array<struct<resp_cat, db_resp>>, one per gap.

    The n-th 'gap_<d>' token pairs with the n-th 'choice_<d>' token; a repeated gap keeps its last
    pairing; gaps 1..5 always appear, plus any other gap number mentioned.
    """
    v = F.col(db_resp) if isinstance(db_resp, str) else db_resp
    gaps = F.transform(F.regexp_extract_all(v, F.lit("gap_([0-9]+)"), 1), lambda g: g.try_cast("bigint"))
    gaps = F.coalesce(gaps, F.array().cast("array<bigint>"))
    choices = F.regexp_extract_all(v, F.lit("(choice_[0-9]+)"), 1)
    pairs = F.transform(gaps, lambda g, i: F.struct(g.alias("g"), F.try_element_at(choices, i + 1).alias("c")))
    numbers = F.array_union(F.sequence(F.lit(1).cast("bigint"), F.lit(STANDARD_GAPS).cast("bigint")), F.array_distinct(gaps))
    return F.transform(numbers, lambda n: F.struct(
        F.concat(F.lit("gap_"), n.cast("string")).alias("resp_cat"),
        F.try_element_at(F.filter(pairs, lambda p: p["g"] == n), F.lit(-1))["c"].alias("db_resp"),
    ))


def embedded_slots(db_resp, unit_id) -> F.Column:
    """JSON answer of an embedded unit -> ten slots RESPONSE, RESPONSE_1..9 (empty when the answer
    carries no 'string' part). The third array element's base.string maps sub-item labels
    (<unit_id>01..10) to answers."""
    v = F.col(db_resp) if isinstance(db_resp, str) else db_resp
    u = F.col(unit_id) if isinstance(unit_id, str) else unit_id
    answers = F.try_variant_get(F.try_parse_json(v), "$[2].base.string", "map<string,string>")
    slots = F.transform(F.sequence(F.lit(1), F.lit(EMBEDDED_SLOTS)), lambda i: F.struct(
        F.when(i == 1, F.lit("RESPONSE")).otherwise(F.concat(F.lit("RESPONSE_"), (i - 1).cast("string"))).alias("resp_cat"),
        F.try_element_at(answers, F.concat(u, F.lpad(i.cast("string"), 2, "0"))).alias("db_resp"),
    ))
    return F.when(v.contains("string"), slots).otherwise(F.array().cast(slots_type()))


def slots_type() -> str:
    return "array<struct<resp_cat:string,db_resp:string>>"


def flag_unit_kinds(responses: DataFrame, built: DataFrame) -> DataFrame:
    """Mark rows of gap units (unit id contains a gap unit id) and embedded units (equal id)."""
    r = R.flag_contains_any(responses, "unit_id", CB.gap_units(built), "unit_id", "is_gap")
    return R.flag_in(r, "unit_id", CB.embedded_units(built), "unit_id", "is_emb")


def expand_special_slots(responses: DataFrame) -> DataFrame:
    """Replace gap and embedded rows by their expanded slots in one pass (one `inline`)."""
    plain = F.array(F.struct(F.col("resp_cat"), F.col("db_resp"))).cast(slots_type())
    slots = F.when(F.col("is_gap"), gap_slots("db_resp")).when(
        F.col("is_emb"), embedded_slots("db_resp", "unit_id")
    ).otherwise(plain)
    keep = [c for c in responses.columns if c not in ("resp_cat", "db_resp", "slot", "db_correct")]
    return responses.select(*keep, F.inline(slots))


def gap_responses(responses_flagged: DataFrame) -> DataFrame:
    return responses_flagged.filter("is_gap").select(
        "delivery_execution_id", "itemId", F.inline(gap_slots("db_resp"))
    )


def embedded_responses(responses_flagged: DataFrame) -> DataFrame:
    return responses_flagged.filter("is_emb").select(
        "delivery_execution_id", "itemId", F.inline(embedded_slots("db_resp", "unit_id"))
    )


# Codebook lookup and scoring ------------------------------------------------------------------

def attach_codebook(slots: DataFrame, built: DataFrame) -> DataFrame:
    """Option code, key and item metadata for every slot; cbk_status and in_cq.

    Left join on (unit_id, resp_cat) with null-safe resp_cat, against codebook rows that list
    options. The codebook is one row per slot, so the row count is preserved.
    """
    cbk = CB.with_options(built).select(
        F.col("unit_id").alias("_cb_unit"), F.col("resp_cat").alias("_cb_resp"), "qtiLabel", "domain", "item_order",
        "item_type", "item_format", "db_key", "cq_key", *CB.OPTION_COLUMNS, F.lit(True).alias("_present"),
    )
    cond = (F.col("unit_id") == F.col("_cb_unit")) & F.col("resp_cat").eqNullSafe(F.col("_cb_resp"))
    j = slots.join(cbk, cond, "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return j.withColumns({
        "cq_cat": CB.option_code_of("db_resp"),
        "cbk_status": F.when(present, "present").otherwise("stimulus"),
        "in_cq": F.when(present & (F.col("dup_std_item") == ""), "1").otherwise("0"),
    }).drop("_cb_unit", "_cb_resp", "_present", *CB.OPTION_COLUMNS)


def score_responses(attached: DataFrame) -> DataFrame:
    """Answer against key, then the not-administered (7), timed-out (t) and omitted (9) overrides."""
    resp, key = F.col("db_resp"), F.col("db_key")
    db_score = (
        F.when(resp.isNotNull() & key.isNotNull() & (resp == key), "1")
        .when(resp.isNotNull() & key.isNotNull(), "0")
        .when(key.isNotNull(), "9")
    )
    skipped = F.col("status_correct") == "skipped"
    not_attempted = (F.col("completion_status") == "not_attempted") & skipped
    timed_out = F.col("completion_status").isin("unknown", "completed") & skipped & (F.col("item_dur") == 0)
    omitted = F.col("db_score_code") == "9"
    override = F.when(not_attempted, "7").when(timed_out, "t").when(omitted, "9")
    return attached.withColumn("db_score_code", db_score).withColumns({
        "score_code": F.coalesce(F.when(not_attempted | timed_out | omitted, override), F.col("db_score_code")),
        "cq_cat": F.when(not_attempted | timed_out | omitted, override).otherwise(F.col("cq_cat")),
    }).withColumn("cq_score", F.col("score_code"))


# Speaking -------------------------------------------------------------------------------------

def complete_rater_marks(ratings: DataFrame) -> DataFrame:
    """Four rows per rated student: the latest mark per part, '9' for parts never rated.

    One aggregate per login with a conditional latest-value per part: a single shuffle with
    map-side partial aggregation, no join back.
    """
    r = ratings.filter(F.col("item_code").startswith("FLA"))
    order = F.struct("rated_at", "rating_id")
    parts = [
        F.max_by(F.when(F.col("item_code") == u, F.struct(C.canonical_number("criteria_1").alias("m"))),
                 F.when(F.col("item_code") == u, order)).alias(f"p{i}")
        for i, u in enumerate(SPEAKING_UNITS)
    ]
    per_login = r.groupBy("login").agg(*parts)
    rows = F.array(*[
        F.struct(F.lit(u).alias("unit_id"), F.coalesce(F.col(f"p{i}.m"), F.lit("9")).alias("db_resp"),
                 F.lit(u[-1]).alias("item_order"))
        for i, u in enumerate(SPEAKING_UNITS)
    ])
    return per_login.select("login", F.inline(rows))


def band(c) -> F.Column:
    """Speaking mark 0..6 in halves -> letter band A..M; any other value passes through."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for kv in MARK_BANDS.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def form_item_lookup(form_assembly: DataFrame) -> DataFrame:
    """(form, part N) -> testQtiLabel 'FLA-S-<n>', unit 'FLA25SP<N>' and item 'FLAS<P>0<V>'."""
    forms = form_assembly.distinct()
    parts = F.inline(F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"part{n}").alias("cell")) for n in range(1, 5)]))
    shape = r"^Part([0-9]+)Ver([0-9]+)$"
    form_no = F.substring(F.col("form"), -2, 2).try_cast("int")
    return forms.select("form", parts).select(
        "form",
        F.concat(F.lit("FLA25SP"), F.col("n").cast("string")).alias("unit_id"),
        F.concat(F.lit("FLA-S-"), form_no.cast("string")).alias("testQtiLabel"),
        F.when(F.col("cell").rlike(shape), F.concat(
            F.lit("FLAS"), F.regexp_extract("cell", shape, 1), F.lit("0"), F.regexp_extract("cell", shape, 2)
        )).alias("qtiLabel"),
    )


def speaking_scores(items: DataFrame, marks: DataFrame, lookup: DataFrame) -> DataFrame:
    """One scored row per rated part of each speaking session of the newest sessions."""
    speaking_items = items.filter(
        F.col("test_qti_id").contains(SPEAKING_TEST_MARK) & F.col("itemId").contains(SPEAKING_ITEM_MARK)
    )
    fields = [c for c in ("login", "test_qti_id", "last_update_date", "language", "session_start", "session_end",
                          "test_form") if c in speaking_items.columns]
    sessions = speaking_items.groupBy("delivery_execution_id").agg(*[F.max(c).alias(c) for c in fields])
    labels = lookup.groupBy(F.col("testQtiLabel").alias("test_qti_id"), "unit_id").agg(F.min("qtiLabel").alias("qtiLabel"))
    j = sessions.join(marks.drop("item_order"), "login", "left").join(labels, ["test_qti_id", "unit_id"], "left")
    return j.withColumns({
        "domain": F.lit(SPEAKING_DOMAIN),
        "item_order": F.substring("unit_id", -1, 1).try_cast("int"),
        "in_cq": F.when(F.col("qtiLabel").isNotNull(), "1").otherwise("0"),
        "score_code": F.col("db_resp"),
        "cq_score": F.col("db_resp"),
        "cq_cat": band("db_resp"),
        "db_score_code": F.col("db_resp"),
        "db_key": F.col("db_resp"),
        "item_format": F.lit("Open response"),
    })


# Not reached and totals -----------------------------------------------------------------------

def code_not_reached(rows: DataFrame) -> DataFrame:
    """Recode a student's final run of omitted ('9') items per domain as not reached ('r').

    Eligible rows are in the analysis with a code other than null, 't' or 'u'. With n the row's
    position and a the last position not coded '9', rows with a null or n > a + 1 are recoded: the
    first omission of the final run stays. A speaking group is recoded only with exactly four rows.
    Eligibility is part of the window key, so ineligible rows pass through without a join back.
    """
    eligible = (F.col("in_cq") == "1") & F.col("cq_cat").isNotNull() & ~F.col("cq_cat").isin("t", "u")
    r = rows.withColumn("_elig", F.coalesce(eligible, F.lit(False)))
    key = ["domain", "login", "_elig"]
    order = [
        F.floor(F.col("item_end") / 1000).asc_nulls_last(), F.col("item_order").asc_nulls_last(),
        F.col("qtiLabel").asc_nulls_last(), F.col("delivery_execution_id").asc_nulls_last(),
        F.col("itemId").asc_nulls_last(), F.col("resp_cat").asc_nulls_last(),
    ]
    w_order = Window.partitionBy(*key).orderBy(*order)
    w_all = Window.partitionBy(*key)
    r = r.withColumn("_n", F.row_number().over(w_order))
    r = r.withColumn("_a", F.max(F.when(F.col("cq_cat") != "9", F.col("_n"))).over(w_all)).withColumn(
        "_size", F.count(F.lit(1)).over(w_all))
    recode = (
        F.col("_elig")
        & (F.col("_a").isNull() | (F.col("_n") > F.col("_a") + 1))
        & ((F.col("domain") != SPEAKING_DOMAIN) | (F.col("_size") == 4))
    )
    return r.withColumns({
        c: F.when(recode, F.lit("r")).otherwise(F.col(c)) for c in ("score_code", "cq_cat", "cq_score")
    }).drop("_elig", "_n", "_a", "_size")


def composite_scores(rows: DataFrame, built: DataFrame) -> DataFrame:
    """One total row per session group for each multi-part unit with a total in the codebook."""
    totals = CB.total_rows(built).select(
        F.col("unit_id"), F.col("qtiLabel").alias("_t_label"), F.col("domain").alias("_t_domain"))
    keys = ["language", "login", "session_dur", "session_end"]
    r = rows.filter(F.col("in_cq") == "1").select(*keys, "unit_id", "cq_score")
    j = r.join(totals, "unit_id", "inner")
    for k in keys:
        j = j.filter(F.col(k).isNotNull())
    g = j.groupBy(*keys, "_t_label", "_t_domain").agg(
        F.bool_and(F.col("cq_score").eqNullSafe("9")).alias("_all9"),
        F.count_if(F.col("cq_score") == "1").alias("_n1"),
    )
    total = F.when(F.col("_all9"), F.lit("9")).otherwise(F.col("_n1").cast("string"))
    return g.select(
        *keys, F.col("_t_label").alias("qtiLabel"), F.col("_t_domain").alias("domain"),
        total.alias("cq_score"), total.alias("cq_cat"), total.alias("score_code"), F.lit("1").alias("in_cq"),
    )


def roster_by_login(roster: DataFrame) -> DataFrame:
    """Consolidated roster reduced to the row with the greatest row_no per login."""
    c = RO.consolidate_roster(roster)
    return c.groupBy("login").agg(F.max_by(F.struct(*ROSTER_COLUMNS), F.col("row_no")).alias("r")).select("login", "r.*")


def attach_participants(rows: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Roster attributes ('' for null values) on every row; students not on the roster leave the analysis."""
    rr = roster_rows.select("login", *[F.col(c).alias(f"_r_{c}") for c in ROSTER_COLUMNS], F.lit(True).alias("_matched"))
    j = rows.drop(*[c for c in ROSTER_COLUMNS if c in rows.columns]).join(rr, "login", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return j.withColumns({
        **{c: F.when(matched, F.coalesce(F.col(f"_r_{c}"), F.lit(""))) for c in ROSTER_COLUMNS},
        "in_cq": F.when(matched, F.col("in_cq")).otherwise(F.lit("0")),
    }).drop(*[f"_r_{c}" for c in ROSTER_COLUMNS], "_matched")


# The chain ------------------------------------------------------------------------------------

class ScoringPlan:
    """The whole scoring chain over one set of input tables, with each stage exposed as a plan.

    Two stages feed several branches and are materialized once: the parsed items of the newest
    sessions (with timings, duplicate flags and the session's test form) and the coded rows after
    not-reached coding (which also feed the unit totals). Jobs that use a stage only once turn its
    materialization off. The codebook is built once and
    written, so the planner knows its size and broadcasts it.
    """

    def __init__(self, tables: Tables, speaking_ratings: DataFrame | None = None, materialize: bool = True,
                 materialize_coded: bool | None = None):
        self.t = tables
        self._materialize = materialize
        self._materialize_coded = materialize if materialize_coded is None else materialize_coded
        self.built = R.materialize(CB.build_codebook(tables.codebook))
        latest_doc = S.with_document(S.latest_sessions(tables.deliveries)).withColumn(
            "test_form", S.test_form_of_document())
        items = S.session_items(latest_doc, carry=("test_form",))
        self.items = self._stage(S.session_timings(S.flag_duplicate_items(items)))
        self.ratings = speaking_ratings if speaking_ratings is not None else tables.speaking_ratings
        self._coded = None

    def _stage(self, df: DataFrame) -> DataFrame:
        return R.materialize(df) if self._materialize else df

    def fla_responses(self) -> DataFrame:
        """Answer slots of foreign-language items (speaking items excluded), unit kinds flagged."""
        fla = self.items.filter(
            F.col("test_qti_id").startswith(S.FOREIGN_LANGUAGE_PREFIX) & ~F.col("itemId").contains(SPEAKING_ITEM_MARK)
        )
        return flag_unit_kinds(S.item_responses(fla), self.built)

    def attached(self) -> DataFrame:
        return attach_codebook(expand_special_slots(self.fla_responses()), self.built)

    def scored(self) -> DataFrame:
        return score_responses(self.attached())

    def marks(self) -> DataFrame:
        return complete_rater_marks(self.ratings)

    def speaking(self) -> DataFrame:
        lookup = R.materialize(form_item_lookup(self.t.form_assembly))
        s = speaking_scores(self.items, self.marks(), lookup)
        return s.withColumn("session_dur", F.col("session_end") - F.col("session_start"))

    def not_reached_input(self) -> DataFrame:
        return self.scored().unionByName(self.speaking(), allowMissingColumns=True)

    def not_reached(self) -> DataFrame:
        if self._coded is None:
            coded = code_not_reached(self.not_reached_input())
            self._coded = R.materialize(coded) if self._materialize_coded else coded
        return self._coded

    def totals(self, coded: DataFrame | None = None) -> DataFrame:
        return composite_scores(coded if coded is not None else self.not_reached(), self.built)

    def participants(self) -> DataFrame:
        coded = self.not_reached()
        rows = coded.unionByName(self.totals(coded).withColumn("_total", F.lit(True)), allowMissingColumns=True)
        return attach_participants(rows, roster_by_login(self.t.roster))

    def long_file(self) -> DataFrame:
        j = self.participants()
        is_total = F.coalesce(F.col("_total"), F.lit(False))
        return j.select(
            "isocntcd", "isoalpha3", "isoname", "username", "login",
            F.when(~is_total, F.col("last_update_date")).alias("last_update_date"),
            "domain", "mpop1", "ppart1", "gender", "batch", "language",
            F.col("test_qti_id").alias("testQtiLabel"), "test_form", "itemId", "qtiLabel", "score",
            F.when(~is_total, C.epoch_ms_to_text("session_start")).alias("sessionStartTime"),
            F.when(~is_total, C.epoch_ms_to_text("session_end")).alias("sessionEndTime"),
            "session_dur",
            F.col("item_start_text").alias("itemStartTime"), F.col("item_end_text").alias("itemEndTime"), "item_dur",
            F.col("completion_status").alias("item_completionStatus"), F.col("status_correct").alias("statusCorrect"),
            "unit_id", "item_format", "item_order", "db_key", "db_score_code", "db_resp", "score_code", "cq_cat",
            "cq_score", "in_cq",
        )


# Reports over the long file -------------------------------------------------------------------

def score_frequency_by_country(long_rows: DataFrame) -> DataFrame:
    """Rows per (domain, item, score code, country), zero-filled across the countries of each domain."""
    keys = ["domain", "qtiLabel", "score_code", "isoalpha3"]
    rows = long_rows.filter(F.col("in_cq") == "1")
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return R.zero_filled_counts(counts, ["domain", "qtiLabel", "score_code"], ["isoalpha3"], "domain").select(*keys, "n")


FREQUENCY_REPORTS = ["score_overall", "option_overall", "option_by_country", "speaking_by_country"]


def frequency_reports(long_rows: DataFrame, marks: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Rows per (report, item, code), overall or by country, with a zero for combinations that do not occur.

    Overall reports give every item every code of the report; country reports give every occurring (item, code) every
    country of the report. Rows without a value that their report needs are left out.
    """
    rows = long_rows.filter("in_cq = '1'")
    spoken = marks.join(roster_rows.select("login", "isoalpha3"), "login")
    none = F.lit(None).cast("string")
    inputs = [
        rows.select(F.inline(F.array(
            F.struct(F.lit("score_overall").alias("report"), F.col("qtiLabel").alias("item"), F.col("score_code").alias("code"), none.alias("isoalpha3")),
            F.struct(F.lit("option_overall").alias("report"), F.col("qtiLabel").alias("item"), F.col("cq_cat").alias("code"), none.alias("isoalpha3")),
            F.struct(F.lit("option_by_country").alias("report"), F.col("qtiLabel").alias("item"), F.col("cq_cat").alias("code"), F.col("isoalpha3").alias("isoalpha3"))))),
        spoken.select(F.lit("speaking_by_country").alias("report"), F.col("unit_id").alias("item"), F.col("db_resp").alias("code"), "isoalpha3"),
    ]
    split = F.col("report").endswith("by_country")
    counts = inputs[0].unionByName(inputs[1]).filter(F.col("item").isNotNull() & F.col("code").isNotNull() & (~split | F.col("isoalpha3").isNotNull())) \
        .groupBy("report", "item", "code", "isoalpha3").agg(F.count("*").alias("n"))
    counts = R.materialize(counts)
    overall = R.zero_filled_counts(counts.filter(~split).drop("isoalpha3"), ["report", "item"], ["code"], "report").withColumn("isoalpha3", none)
    by_country = R.zero_filled_counts(counts.filter(split), ["report", "item", "code"], ["isoalpha3"], "report")
    return overall.unionByName(by_country).select("report", "item", "code", "isoalpha3", "n")


def count_not_reached_speakers(speaking_coded: DataFrame) -> DataFrame:
    per_login = speaking_coded.groupBy("login").agg(
        F.count_if(F.col("in_cq") == "1").alias("rows"),
        F.bool_or((F.col("in_cq") == "1") & (F.col("score_code") == "r")).alias("any_r"),
        F.bool_or(F.col("score_code") == "r").alias("has_r"),
    )
    return per_login.agg(
        F.count_if((F.col("rows") == 4) & F.col("any_r")).alias("n_students"),
        F.count_if(F.col("has_r")).alias("n_with_r"),
    )


def unit_scores(long_rows: DataFrame, built: DataFrame) -> DataFrame:
    """The platform's item score beside the score recomputed from slot codes, per student and unit."""
    rows = long_rows.filter(F.col("in_cq") == "1").join(
        CB.gap_units(built), "unit_id", "left_anti")
    check = F.when(F.col("score_code") == "1", 1).when(F.col("score_code").isin("0", "9"), 0)
    return (
        rows.filter(F.col("username").isNotNull() & F.col("unit_id").isNotNull() & F.col("score").isNotNull())
        .groupBy("username", "unit_id", "score")
        .agg(F.coalesce(F.sum(check), F.lit(0)).cast("bigint").alias("n_correct"))
    )


def reconcile_scores(long_rows: DataFrame, built: DataFrame) -> DataFrame:
    """Unit scores recomputed from slot codes that disagree with the platform's item score."""
    return unit_scores(long_rows, built).filter(F.col("score").cast("bigint") != F.col("n_correct"))


WIDE_IDS = ["isocntcd", "isoalpha3", "isoname", "username", "login", "gender", "language", "mpop1", "ppart1"]
ROSTER_EXTRAS = ["grade", "dob_mm", "dob_yy", "sen", "test_attendance", "questionnaire_attendance"]


def export_wide(long_rows: DataFrame, built: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per student, domain and language with a group of columns for every reported item.

    `<item>` is the score code (7 where the student has no row for an item of the domain), `<item>-Resp` the chosen
    option, `-Time`, `-StartT` and `-EndT` the item's timing. Items of other domains are null. The columns follow the
    codebook, then the speaking parts, so they are the same for every data set; one column each is the
    output itself, and so their names are read before the plan is built. If a student answered an item in several
    sessions, the session that started last counts, then the greatest values.
    """
    listed = built.filter("domain is not null and qtiLabel is not null").groupBy("domain", "qtiLabel") \
        .agg(F.min("item_order").alias("place")).orderBy("domain", "place", "qtiLabel").collect()
    items = {r.qtiLabel: r.domain for r in listed} | {u: SPEAKING_DOMAIN for u in SPEAKING_UNITS}
    parts = {"": "score_code", "-Resp": "cq_cat", "-Time": "item_dur", "-StartT": "itemStartTime", "-EndT": "itemEndTime"}
    rows = long_rows.filter("in_cq = '1' and mpop1 = '1'") \
        .filter(~F.coalesce(F.col("ppart1").isin("0", "2", "3", "4", "5", "9"), F.lit(False))) \
        .select(*WIDE_IDS, "domain", F.col("qtiLabel").alias("item"), F.struct("sessionStartTime", *parts.values()).alias("cell"))
    wide = rows.groupBy(*WIDE_IDS, "domain").pivot("item", list(items)).agg(F.max("cell"))
    columns = []
    for item, domain in items.items():
        for suffix, field in parts.items():
            value = F.col(f"`{item}`").getField(field)
            columns.append((F.coalesce(value, F.when(F.col("domain") == domain, F.lit("7"))) if not suffix else value).alias(f"{item}{suffix}"))
    extras = roster.groupBy("login").agg(F.max_by(F.struct(*ROSTER_EXTRAS), "row_no").alias("r")).select("login", "r.*")
    return wide.select(*WIDE_IDS, "domain", *columns).join(extras, "login", "left") \
        .select(*WIDE_IDS, *ROSTER_EXTRAS, "domain", *[F.col(f"`{i}{s}`") for i in items for s in parts])


# Entry points over a data folder -------------------------------------------------------------

def _all_responses_flagged(t: Tables, built: DataFrame) -> DataFrame:
    items = S.session_items(S.with_document(S.distinct_sessions(t.deliveries)))
    return flag_unit_kinds(S.item_responses(items.select("delivery_execution_id", "itemId", "unit_id", "responses")), built)


def run_gap_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    built = CB.build_codebook(t.codebook)
    return gap_responses(_all_responses_flagged(t, built))


def run_embedded_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    built = CB.build_codebook(t.codebook)
    return embedded_responses(_all_responses_flagged(t, built))


def run_attach_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir), materialize=False).attached().select(
        "delivery_execution_id", "itemId", "resp_cat", "login", "test_qti_id", "unit_id", "db_resp", "cq_cat",
        "qtiLabel", "domain", "item_order", "item_type", "db_key", "cq_key", "dup_std_item", "cbk_status", "in_cq",
    )


def run_score_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir), materialize=False).scored().select(
        "delivery_execution_id", "itemId", "resp_cat", "login", "qtiLabel", "domain", "db_resp", "db_key",
        "db_score_code", "score_code", "cq_cat", "cq_score", "in_cq",
    )


def run_complete_rater_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rater_marks(Tables(spark, base_dir).speaking_ratings)


def run_band_speaking_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    m = complete_rater_marks(Tables(spark, base_dir).speaking_ratings)
    return m.select("login", "unit_id", "db_resp", band("db_resp").alias("band"))


def run_form_item_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return form_item_lookup(Tables(spark, base_dir).form_assembly)


def run_speaking_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir), materialize=False).speaking().select(
        "delivery_execution_id", "login", "test_qti_id", "unit_id", "qtiLabel", "domain", "item_order", "db_resp",
        "score_code", "cq_score", "cq_cat", "in_cq",
    )


def run_code_not_reached(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir), materialize_coded=False).not_reached().select(
        "delivery_execution_id", "login", "domain", "qtiLabel", "item_order", "score_code", "cq_cat", "cq_score", "in_cq",
    )


def run_composite_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir), materialize_coded=False).totals()


def run_attach_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir)).participants().select(
        "login", "qtiLabel", "domain", "score_code", "cq_cat", "in_cq", *ROSTER_COLUMNS,
    )


def run_export_long_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoringPlan(Tables(spark, base_dir)).long_file()


def run_score_frequency_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_frequency_by_country(ScoringPlan(Tables(spark, base_dir)).long_file())


def run_count_not_reached_speakers(spark: SparkSession, base_dir: str) -> DataFrame:
    coded = ScoringPlan(Tables(spark, base_dir), materialize_coded=False).not_reached()
    return count_not_reached_speakers(coded.filter(F.col("domain") == SPEAKING_DOMAIN))


def run_reconcile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = ScoringPlan(Tables(spark, base_dir))
    return reconcile_scores(plan.long_file(), plan.built)


def run_export_wide_file(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = ScoringPlan(Tables(spark, base_dir))
    return export_wide(plan.long_file(), plan.built, RO.consolidate_roster(plan.t.roster))


def run_frequency_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequency reports, each also written as a CSV stamped with today's date."""
    plan = ScoringPlan(Tables(spark, base_dir))
    found = R.materialize(frequency_reports(plan.long_file(), plan.marks(), roster_by_login(plan.t.roster)))
    folder = f"{work_dir(spark, 'frequency_reports', base_dir)}/version={K.new_version_id()}"
    for report in FREQUENCY_REPORTS:
        K.write_csv_dated(found.filter(F.col("report") == report).drop("report").coalesce(1), folder, report, f"{date.today():%Y%m%d}")
    return found


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

COMPLETE_RATER_MARKS_SQL = r"""
WITH r AS (SELECT * FROM speaking_ratings WHERE starts_with(item_code, 'FLA')),
k AS (SELECT login, item_code, criteria_1,
             row_number() OVER (PARTITION BY login, item_code ORDER BY rated_at DESC, rating_id DESC) AS rn FROM r),
m AS (SELECT login, item_code,
             CASE WHEN contains(criteria_1, '.')
                  THEN regexp_replace(regexp_replace(criteria_1, '(\.[0-9]*?)0+$', '\1'), '\.$', '')
                  ELSE criteria_1 END AS mark
      FROM k WHERE rn = 1),
l AS (SELECT DISTINCT login FROM r),
u AS (SELECT unnest(['FLA25SP1', 'FLA25SP2', 'FLA25SP3', 'FLA25SP4']) AS unit_id)
SELECT l.login, u.unit_id, coalesce(m.mark, '9') AS db_resp, right(u.unit_id, 1) AS item_order
FROM l CROSS JOIN u LEFT JOIN m ON m.login = l.login AND m.item_code = u.unit_id
"""

BAND_SPEAKING_MARKS_SQL = f"""
SELECT login, unit_id, db_resp,
       CASE db_resp WHEN '0' THEN 'A' WHEN '0.5' THEN 'B' WHEN '1' THEN 'C' WHEN '1.5' THEN 'D' WHEN '2' THEN 'E'
                    WHEN '2.5' THEN 'F' WHEN '3' THEN 'G' WHEN '3.5' THEN 'H' WHEN '4' THEN 'I' WHEN '4.5' THEN 'J'
                    WHEN '5' THEN 'K' WHEN '5.5' THEN 'L' WHEN '6' THEN 'M' ELSE db_resp END AS band
FROM ({COMPLETE_RATER_MARKS_SQL})
"""

FORM_ITEM_LOOKUP_SQL = """
WITH f AS (SELECT DISTINCT * FROM form_assembly),
u AS (UNPIVOT f ON part1, part2, part3, part4 INTO NAME part VALUE cell)
SELECT form, 'FLA25SP' || right(part, 1) AS unit_id,
       'FLA-S-' || CAST(TRY_CAST(right(form, 2) AS INTEGER) AS VARCHAR) AS testQtiLabel,
       CASE WHEN regexp_matches(cell, '^Part([0-9]+)Ver([0-9]+)$')
            THEN 'FLAS' || regexp_extract(cell, '^Part([0-9]+)Ver([0-9]+)$', 1) || '0'
                 || regexp_extract(cell, '^Part([0-9]+)Ver([0-9]+)$', 2) END AS qtiLabel
FROM u
"""

_RESPONSES_WITH_UNIT = f"""
SELECT r.*, s.unit_id, s.login, s.test_qti_id, s.language, s.session_start, s.session_end, s.item_start, s.item_end,
       s.last_update_date, s.completion_status, s.status_correct, s.score
FROM ({S.ITEM_RESPONSES_SQL}) r JOIN ({S.SESSION_ITEMS_SQL}) s USING (delivery_execution_id, itemId)
"""

_UNIT_KINDS = f"""
built AS ({CB.BUILD_CODEBOOK_SQL}),
gu AS (SELECT DISTINCT unit_id FROM built WHERE starts_with(resp_cat, 'gap')),
eu AS (SELECT DISTINCT unit_id FROM built WHERE starts_with(qtiLabel, 'RMMB2'))
"""


def _gap_rows(source: str) -> str:
    """Gap expansion of the rows of `source` (a relation with delivery_execution_id, itemId, db_resp)."""
    return f"""
SELECT * EXCLUDE (gaps, choices, ns, n, db_resp, resp_cat), 'gap_' || n AS resp_cat,
       CASE WHEN list_contains(gaps, n) THEN choices[len(gaps) - list_position(list_reverse(gaps), n) + 1] END AS db_resp
FROM (SELECT *, unnest(ns) AS n FROM (
  SELECT *, list_distinct(list_concat([1, 2, 3, 4, 5]::BIGINT[], gaps)) AS ns FROM (
    SELECT *, coalesce(list_transform(regexp_extract_all(db_resp, 'gap_([0-9]+)', 1), lambda x: TRY_CAST(x AS BIGINT)),
                       []::BIGINT[]) AS gaps,
              coalesce(regexp_extract_all(db_resp, '(choice_[0-9]+)', 1), []::VARCHAR[]) AS choices
    FROM {source})))
"""


def _embedded_rows(source: str) -> str:
    """Ten-slot expansion of embedded answers in `source` (rows must contain 'string')."""
    return f"""
SELECT * EXCLUDE (obj, i, sub, db_resp, resp_cat),
       CASE WHEN i = 1 THEN 'RESPONSE' ELSE 'RESPONSE_' || (i - 1) END AS resp_cat,
       CASE json_type(obj, sub) WHEN 'VARCHAR' THEN json_extract_string(obj, sub) WHEN 'NULL' THEN NULL
            ELSE CAST(json_extract(obj, sub) AS VARCHAR) END AS db_resp
FROM (SELECT *, '$."' || unit_id || lpad(CAST(i AS VARCHAR), 2, '0') || '"' AS sub FROM (
  SELECT *, unnest(range(1, 11)) AS i,
         CASE WHEN json_valid(db_resp) THEN json_extract(db_resp, '$[2].base.string') END AS obj
  FROM {source} WHERE contains(db_resp, 'string')))
"""


GAP_RESPONSES_SQL = f"""
WITH {_UNIT_KINDS},
resp AS ({_RESPONSES_WITH_UNIT}),
g AS (SELECT delivery_execution_id, itemId, resp_cat, db_resp FROM resp
      WHERE EXISTS (SELECT 1 FROM gu WHERE contains(resp.unit_id, gu.unit_id)))
SELECT delivery_execution_id, itemId, resp_cat, db_resp FROM ({_gap_rows('g')})
"""

EMBEDDED_RESPONSES_SQL = f"""
WITH {_UNIT_KINDS},
resp AS ({_RESPONSES_WITH_UNIT}),
e AS (SELECT delivery_execution_id, itemId, unit_id, resp_cat, db_resp FROM resp WHERE unit_id IN (SELECT unit_id FROM eu))
SELECT delivery_execution_id, itemId, resp_cat, db_resp FROM ({_embedded_rows('e')})
"""

_ATTACHED = f"""
WITH {_UNIT_KINDS},
latest AS ({S.LATEST_SESSION_PER_TEST_SQL}),
dup AS ({S.FLAG_DUPLICATE_ITEMS_SQL}),
resp AS (SELECT r.* FROM ({_RESPONSES_WITH_UNIT}) r JOIN latest USING (delivery_execution_id)
         WHERE starts_with(r.test_qti_id, 'FLA-') AND NOT contains(r.itemId, 'FLAS')),
flag AS (SELECT resp.* EXCLUDE (slot, db_correct),
                EXISTS (SELECT 1 FROM gu WHERE contains(resp.unit_id, gu.unit_id)) AS is_gap,
                coalesce(resp.unit_id IN (SELECT unit_id FROM eu), false) AS is_emb FROM resp),
g AS (SELECT * EXCLUDE (is_gap, is_emb) FROM flag WHERE is_gap),
e AS (SELECT * EXCLUDE (is_gap, is_emb) FROM flag WHERE is_emb AND NOT is_gap),
slots AS (SELECT * EXCLUDE (is_gap, is_emb) FROM flag WHERE NOT is_gap AND NOT is_emb
          UNION ALL BY NAME SELECT * FROM ({_gap_rows('g')})
          UNION ALL BY NAME SELECT * FROM ({_embedded_rows('e')})),
opts AS (SELECT * FROM built WHERE coalesce(opt_1, opt_2, opt_3, opt_4, opt_5, opt_6, opt_a, opt_b) IS NOT NULL)
SELECT s.*, d.dup_std_item, o.qtiLabel, o.domain, o.item_order, o.item_type, o.item_format, o.db_key, o.cq_key,
       CASE WHEN o.opt_1 = s.db_resp THEN '1' WHEN o.opt_2 = s.db_resp THEN '2' WHEN o.opt_3 = s.db_resp THEN '3'
            WHEN o.opt_4 = s.db_resp THEN '4' WHEN o.opt_5 = s.db_resp THEN '5' WHEN o.opt_6 = s.db_resp THEN '6'
            WHEN o.opt_a = s.db_resp THEN 'A' WHEN o.opt_b = s.db_resp THEN 'B' END AS cq_cat,
       CASE WHEN o.unit_id IS NOT NULL THEN 'present' ELSE 'stimulus' END AS cbk_status,
       CASE WHEN o.unit_id IS NOT NULL AND d.dup_std_item = '' THEN '1' ELSE '0' END AS in_cq,
       s.item_end - s.item_start AS item_dur, s.session_end - s.session_start AS session_dur
FROM slots s JOIN dup d USING (delivery_execution_id, itemId)
LEFT JOIN opts o ON o.unit_id = s.unit_id AND o.resp_cat IS NOT DISTINCT FROM s.resp_cat
"""

ATTACH_CODEBOOK_SQL = f"""
SELECT delivery_execution_id, itemId, resp_cat, login, test_qti_id, unit_id, db_resp, cq_cat, qtiLabel, domain,
       item_order, item_type, db_key, cq_key, dup_std_item, cbk_status, in_cq
FROM ({_ATTACHED})
"""

_SCORED = f"""
WITH a AS ({_ATTACHED}),
b AS (SELECT *, CASE WHEN db_resp IS NOT NULL AND db_key IS NOT NULL AND db_resp = db_key THEN '1'
                     WHEN db_resp IS NOT NULL AND db_key IS NOT NULL THEN '0'
                     WHEN db_key IS NOT NULL THEN '9' END AS db_score_code FROM a),
c AS (SELECT *, CASE WHEN completion_status = 'not_attempted' AND status_correct = 'skipped' THEN '7'
                     WHEN completion_status IN ('unknown', 'completed') AND status_correct = 'skipped' AND item_dur = 0
                       THEN 't'
                     WHEN db_score_code = '9' THEN '9' END AS override FROM b)
SELECT * EXCLUDE (override, cq_cat), coalesce(override, db_score_code) AS score_code,
       CASE WHEN override IS NOT NULL THEN override ELSE cq_cat END AS cq_cat,
       coalesce(override, db_score_code) AS cq_score
FROM c
"""

SCORE_RESPONSES_SQL = f"""
SELECT delivery_execution_id, itemId, resp_cat, login, qtiLabel, domain, db_resp, db_key, db_score_code, score_code,
       cq_cat, cq_score, in_cq
FROM ({_SCORED})
"""

_SPEAKING = f"""
WITH latest AS ({S.LATEST_SESSION_PER_TEST_SQL}),
items AS (SELECT s.* FROM ({S.SESSION_ITEMS_SQL}) s JOIN latest USING (delivery_execution_id)
          WHERE contains(s.test_qti_id, 'FLA-S') AND contains(s.itemId, 'FLAS')),
sessions AS (SELECT delivery_execution_id, max(login) AS login, max(test_qti_id) AS test_qti_id,
                    max(language) AS language, max(session_start) AS session_start, max(session_end) AS session_end,
                    max(last_update_date) AS last_update_date
             FROM items GROUP BY delivery_execution_id),
marks AS ({BAND_SPEAKING_MARKS_SQL}),
lookup AS (SELECT testQtiLabel, unit_id, min(qtiLabel) AS qtiLabel FROM ({FORM_ITEM_LOOKUP_SQL}) GROUP BY ALL)
SELECT s.delivery_execution_id, s.login, s.test_qti_id, m.unit_id, l.qtiLabel, 'FLA-S' AS domain,
       TRY_CAST(right(m.unit_id, 1) AS INTEGER) AS item_order, m.db_resp, m.db_resp AS score_code,
       m.db_resp AS cq_score, m.band AS cq_cat, CASE WHEN l.qtiLabel IS NOT NULL THEN '1' ELSE '0' END AS in_cq,
       s.language, s.session_start, s.session_end, s.session_end - s.session_start AS session_dur, s.last_update_date
FROM sessions s LEFT JOIN marks m USING (login)
LEFT JOIN lookup l ON l.testQtiLabel = s.test_qti_id AND l.unit_id = m.unit_id
"""

SPEAKING_SCORES_SQL = f"""
SELECT delivery_execution_id, login, test_qti_id, unit_id, qtiLabel, domain, item_order, db_resp, score_code,
       cq_score, cq_cat, in_cq
FROM ({_SPEAKING})
"""

_CODED = f"""
WITH u AS (
  SELECT delivery_execution_id, login, domain, qtiLabel, item_order, score_code, cq_cat, cq_score, in_cq, item_end,
         itemId, resp_cat, unit_id, language, session_dur, session_end, session_start, item_start, item_dur,
         test_qti_id, last_update_date, score, completion_status, status_correct, item_format, db_key, db_score_code,
         db_resp FROM ({_SCORED})
  UNION ALL
  SELECT delivery_execution_id, login, domain, qtiLabel, item_order, score_code, cq_cat, cq_score, in_cq, NULL,
         NULL, NULL, unit_id, language, session_dur, session_end, session_start, NULL, NULL,
         test_qti_id, last_update_date, NULL, NULL, NULL, 'Open response', db_resp, db_resp, db_resp FROM ({_SPEAKING})),
e AS (SELECT *, coalesce(in_cq = '1' AND cq_cat IS NOT NULL AND cq_cat NOT IN ('t', 'u'), false) AS elig FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY domain, login, elig ORDER BY floor(item_end / 1000) NULLS LAST,
             item_order NULLS LAST, qtiLabel NULLS LAST, delivery_execution_id NULLS LAST, itemId NULLS LAST,
             resp_cat NULLS LAST) AS rn FROM e),
a AS (SELECT *, max(CASE WHEN cq_cat <> '9' THEN rn END) OVER (PARTITION BY domain, login, elig) AS am,
             count(*) OVER (PARTITION BY domain, login, elig) AS sz FROM n),
f AS (SELECT *, elig AND (am IS NULL OR rn > am + 1) AND (domain IS DISTINCT FROM 'FLA-S' OR sz = 4) AS recode FROM a)
SELECT * EXCLUDE (score_code, cq_cat, cq_score, elig, rn, am, sz, recode),
       CASE WHEN recode THEN 'r' ELSE score_code END AS score_code,
       CASE WHEN recode THEN 'r' ELSE cq_cat END AS cq_cat,
       CASE WHEN recode THEN 'r' ELSE cq_score END AS cq_score
FROM f
"""

CODE_NOT_REACHED_SQL = f"""
SELECT delivery_execution_id, login, domain, qtiLabel, item_order, score_code, cq_cat, cq_score, in_cq FROM ({_CODED})
"""

COMPOSITE_SCORES_SQL = f"""
WITH {_UNIT_KINDS},
t AS (SELECT unit_id, qtiLabel, domain FROM built WHERE item_type = 'CMC' AND ends_with(qtiLabel, 'T')),
r AS (SELECT c.language, c.login, c.session_dur, c.session_end, c.cq_score, t.qtiLabel, t.domain
      FROM ({_CODED}) c JOIN t ON c.unit_id = t.unit_id
      WHERE c.in_cq = '1' AND c.language IS NOT NULL AND c.login IS NOT NULL AND c.session_dur IS NOT NULL
        AND c.session_end IS NOT NULL),
g AS (SELECT language, login, session_dur, session_end, qtiLabel, domain,
             CASE WHEN bool_and(coalesce(cq_score = '9', false)) THEN '9'
                  ELSE CAST(count(*) FILTER (WHERE cq_score = '1') AS VARCHAR) END AS cq_score
      FROM r GROUP BY ALL)
SELECT language, login, session_dur, session_end, qtiLabel, domain, cq_score, cq_score AS cq_cat,
       cq_score AS score_code, '1' AS in_cq
FROM g
"""

_ROSTER_BY_LOGIN = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY login ORDER BY row_no DESC) AS rn
                            FROM ({RO.CONSOLIDATED_ROSTER_ALL_SQL})) WHERE rn = 1
"""

_ROSTER_COLUMNS_SQL = ", ".join(
    f"CASE WHEN rr.login IS NOT NULL THEN coalesce(rr.{c}, '') END AS {c}" for c in ROSTER_COLUMNS)

ATTACH_PARTICIPANTS_SQL = f"""
WITH c AS (SELECT login, qtiLabel, domain, score_code, cq_cat, in_cq FROM ({_CODED})
           UNION ALL SELECT login, qtiLabel, domain, score_code, cq_cat, in_cq FROM ({COMPOSITE_SCORES_SQL})),
rr AS ({_ROSTER_BY_LOGIN})
SELECT c.login, c.qtiLabel, c.domain, c.score_code, c.cq_cat,
       CASE WHEN rr.login IS NULL THEN '0' ELSE c.in_cq END AS in_cq, {_ROSTER_COLUMNS_SQL}
FROM c LEFT JOIN rr ON rr.login = c.login
"""

EXPORT_LONG_FILE_SQL = f"""
WITH coded AS ({_CODED}),
rows AS (SELECT *, false AS is_total FROM coded
         UNION ALL BY NAME SELECT *, true AS is_total FROM ({COMPOSITE_SCORES_SQL})),
rr AS ({_ROSTER_BY_LOGIN}),
tf AS ({S.TEST_FORMS_SQL}),
j AS (SELECT rows.*, tf.test_form, {_ROSTER_COLUMNS_SQL}, rr.login AS _matched
      FROM rows LEFT JOIN rr ON rr.login = rows.login
      LEFT JOIN tf ON tf.login = rows.login AND tf.test_qti_id = rows.test_qti_id)
SELECT isocntcd, isoalpha3, isoname, username, login, CASE WHEN NOT is_total THEN last_update_date END AS last_update_date,
       domain, mpop1, ppart1, gender, batch, language, test_qti_id AS testQtiLabel, test_form, itemId, qtiLabel, score,
       CASE WHEN NOT is_total THEN strftime(make_timestamp(session_start * 1000), '%Y-%m-%d %H:%M:%S') END
         AS sessionStartTime,
       CASE WHEN NOT is_total THEN strftime(make_timestamp(session_end * 1000), '%Y-%m-%d %H:%M:%S') END
         AS sessionEndTime,
       session_dur, strftime(make_timestamp(item_start * 1000), '%Y-%m-%d %H:%M:%S') AS itemStartTime,
       strftime(make_timestamp(item_end * 1000), '%Y-%m-%d %H:%M:%S') AS itemEndTime, item_dur,
       completion_status AS item_completionStatus, status_correct AS statusCorrect, unit_id, item_format, item_order,
       db_key, db_score_code, db_resp, score_code, cq_cat, cq_score,
       CASE WHEN _matched IS NULL THEN '0' ELSE in_cq END AS in_cq
FROM j
"""

SCORE_FREQUENCY_BY_COUNTRY_SQL = f"""
WITH f AS (SELECT domain, qtiLabel, score_code, isoalpha3 FROM ({EXPORT_LONG_FILE_SQL})
           WHERE in_cq = '1' AND domain IS NOT NULL AND qtiLabel IS NOT NULL AND score_code IS NOT NULL
             AND isoalpha3 IS NOT NULL),
c AS (SELECT domain, qtiLabel, score_code, isoalpha3, count(*) AS n FROM f GROUP BY ALL),
combos AS (SELECT DISTINCT domain, qtiLabel, score_code FROM f),
ctry AS (SELECT DISTINCT domain, isoalpha3 FROM f)
SELECT combos.domain, combos.qtiLabel, combos.score_code, ctry.isoalpha3, coalesce(c.n, 0) AS n
FROM combos JOIN ctry USING (domain) LEFT JOIN c USING (domain, qtiLabel, score_code, isoalpha3)
"""

COUNT_NOT_REACHED_SPEAKERS_SQL = f"""
WITH p AS (SELECT login, count(*) FILTER (WHERE in_cq = '1') AS n_rows,
                  coalesce(bool_or(in_cq = '1' AND score_code = 'r'), false) AS any_r,
                  coalesce(bool_or(score_code = 'r'), false) AS has_r
           FROM ({_CODED}) WHERE domain = 'FLA-S' GROUP BY login)
SELECT count(*) FILTER (WHERE n_rows = 4 AND any_r) AS n_students, count(*) FILTER (WHERE has_r) AS n_with_r FROM p
"""

RECONCILE_SCORES_SQL = f"""
WITH {_UNIT_KINDS},
l AS (SELECT * FROM ({EXPORT_LONG_FILE_SQL}) WHERE in_cq = '1' AND unit_id NOT IN (SELECT unit_id FROM gu)),
g AS (SELECT username, unit_id, score,
             coalesce(sum(CASE WHEN score_code = '1' THEN 1 WHEN score_code IN ('0', '9') THEN 0 END), 0) AS n_correct
      FROM l WHERE username IS NOT NULL AND unit_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
SELECT username, unit_id, score, n_correct FROM g WHERE CAST(trunc(score) AS BIGINT) <> n_correct
"""

FREQUENCY_REPORTS_SQL = f"""
WITH l AS (SELECT * FROM ({EXPORT_LONG_FILE_SQL}) WHERE in_cq = '1'),
roster_rows AS (SELECT login, isoalpha3 FROM ({RO.CONSOLIDATE_ROSTER_SQL}) QUALIFY row_number() OVER (PARTITION BY login ORDER BY row_no DESC) = 1),
o AS (SELECT 'score_overall' AS report, qtiLabel AS item, score_code AS code, NULL::VARCHAR AS isoalpha3 FROM l
      UNION ALL SELECT 'option_overall', qtiLabel, cq_cat, NULL FROM l
      UNION ALL SELECT 'option_by_country', qtiLabel, cq_cat, isoalpha3 FROM l WHERE isoalpha3 IS NOT NULL
      UNION ALL SELECT 'speaking_by_country', unit_id, db_resp, isoalpha3 FROM ({COMPLETE_RATER_MARKS_SQL}) JOIN roster_rows USING (login)),
c AS (SELECT report, item, code, isoalpha3, count(*) AS n FROM o WHERE item IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT a.report, a.item, b.code, NULL::VARCHAR AS isoalpha3 FROM c a JOIN c b USING (report) WHERE report LIKE '%overall'
      UNION ALL SELECT DISTINCT a.report, a.item, a.code, b.isoalpha3 FROM c a JOIN c b USING (report) WHERE report LIKE '%country')
SELECT g.report, g.item, g.code, g.isoalpha3, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.report = g.report AND c.item = g.item AND c.code = g.code AND c.isoalpha3 IS NOT DISTINCT FROM g.isoalpha3
"""
