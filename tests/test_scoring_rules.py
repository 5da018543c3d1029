"""Scoring rules on small hand-built rows (all ids and answers below are made up for the tests)."""

from pyspark.sql import functions as F

from examflow.plans import scoring as SC
from examflow.plans import sessions as S


def _coded(spark, domain, codes, in_cq="1"):
    rows = [("s1", "L1", domain, f"Q{i:02d}", i, c, c, c, in_cq, 1_000 * i, f"i{i}", "RESPONSE")
            for i, c in enumerate(codes)]
    df = spark.createDataFrame(rows, "delivery_execution_id string, login string, domain string, qtiLabel string, "
                                     "item_order int, score_code string, cq_cat string, cq_score string, in_cq string, "
                                     "item_end bigint, itemId string, resp_cat string")
    out = SC.code_not_reached(df).orderBy("item_order").select("cq_cat").collect()
    return [r.cq_cat for r in out]


def test_not_reached_cases(spark):
    cases = [
        ("FLA-R", ["1", "9", "9", "9"], ["1", "9", "r", "r"]),
        ("FLA-R", ["9", "9", "9"], ["r", "r", "r"]),
        ("FLA-R", ["9"], ["r"]),
        ("FLA-R", ["1", "2", "9"], ["1", "2", "9"]),
        ("FLA-R", ["9", "9", "1"], ["9", "9", "1"]),
        ("FLA-R", ["1", "9", "t", "9"], ["1", "9", "t", "r"]),
        ("FLA-R", ["1", "9", None, "9"], ["1", "9", None, "r"]),
        ("FLA-R", ["1", "9", "9", "7"], ["1", "9", "9", "7"]),
        ("FLA-S", ["C", "9", "9", "9"], ["C", "9", "r", "r"]),
        ("FLA-S", ["C", "9", "9"], ["C", "9", "9"]),
    ]
    for domain, given, expected in cases:
        assert _coded(spark, domain, given) == expected, (domain, given)


def test_not_reached_ignores_rows_outside_the_analysis(spark):
    assert _coded(spark, "FLA-R", ["9", "9"], in_cq="0") == ["9", "9"]


def test_score_and_overrides(spark):
    rows = [
        ("a", "a", "completed", "correct", 10), ("b", "a", "completed", "correct", 10),
        (None, "a", "completed", "correct", 10), ("a", None, "completed", "correct", 10),
        ("", "a", "completed", "correct", 10),
        ("a", "a", "not_attempted", "skipped", 10), ("a", "a", "completed", "skipped", 0),
        ("a", "a", "completed", "skipped", -5),
    ]
    df = spark.createDataFrame(
        [(i, *r, None) for i, r in enumerate(rows)],
        "i int, db_resp string, db_key string, completion_status string, status_correct string, item_dur bigint, "
        "cq_cat string")
    out = {r.i: (r.db_score_code, r.score_code, r.cq_score) for r in SC.score_responses(df).collect()}
    assert out[0] == ("1", "1", "1")
    assert out[1] == ("0", "0", "0")
    assert out[2] == ("9", "9", "9")
    assert out[3] == (None, None, None)
    assert out[4] == ("0", "0", "0")
    assert out[5][1] == "7"
    assert out[6][1] == "t"
    assert out[7][1] == "1"


def test_bands(spark):
    df = spark.createDataFrame([("0",), ("3.5",), ("6",), ("9",), (None,), ("x",)], "m string")
    assert [r.b for r in df.select(SC.band("m").alias("b")).collect()] == ["A", "H", "M", "9", None, "x"]


def test_gap_slots(spark):
    df = spark.createDataFrame(
        [(1, "[choice_3 gap_1; choice_1 gap_4]"), (2, None), (3, "[choice_2 gap_1; choice_5 gap_1; choice_4 gap_7]"),
         (4, "[gap_2; choice_1 gap_3]")], "k int, v string")
    out = {}
    for r in df.select("k", F.inline(SC.gap_slots("v"))).collect():
        out.setdefault(r.k, {})[r.resp_cat] = r.db_resp
    assert out[1] == {"gap_1": "choice_3", "gap_2": None, "gap_3": None, "gap_4": "choice_1", "gap_5": None}
    assert out[2] == {f"gap_{i}": None for i in range(1, 6)}
    assert out[3]["gap_1"] == "choice_5" and out[3]["gap_7"] == "choice_4" and len(out[3]) == 6
    # The n-th gap pairs with the n-th choice, whatever the text between them.
    assert out[4]["gap_2"] == "choice_1" and out[4]["gap_3"] is None


def test_embedded_slots(spark):
    answer = '[{"base": {"identifier": "RESPONSE"}}, {"base": null}, {"base": {"string": {"U102": "choice_2", "U110": 3}}}]'
    df = spark.createDataFrame([("U1", answer), ("U1", "choice_1"), ("U1", '[1, {"string": "broken"')],
                               "unit_id string, v string")
    rows = df.select("v", F.inline(SC.embedded_slots("v", "unit_id"))).collect()
    first = {r.resp_cat: r.db_resp for r in rows if r.v == answer}
    assert len(first) == 10 and first["RESPONSE_1"] == "choice_2" and first["RESPONSE_9"] == "3"
    assert first["RESPONSE"] is None
    assert not [r for r in rows if r.v == "choice_1"]
    assert len([r for r in rows if r.v.startswith("[1,")]) == 10


def test_complete_rater_marks(spark):
    rows = [(1, "L1", "FLA25SP2", "3.50", "2025-05-01 10:00:00"), (2, "L2", "FLA25SP1", "4.0", "2025-05-01 10:00:00"),
            (3, "L2", "FLA25SP1", "2.50", "2025-05-02 10:00:00"), (4, "L2", "FLA25SP3", None, "2025-05-01 10:00:00"),
            (5, "L3", "XYZ", "5", "2025-05-01 10:00:00")]
    df = spark.createDataFrame(rows, "rating_id long, login string, item_code string, criteria_1 string, rated_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at"))
    out = {(r.login, r.unit_id): r.db_resp for r in SC.complete_rater_marks(df).collect()}
    assert [out[("L1", u)] for u in SC.SPEAKING_UNITS] == ["9", "3.5", "9", "9"]
    assert [out[("L2", u)] for u in SC.SPEAKING_UNITS] == ["2.5", "9", "9", "9"]
    assert not [k for k in out if k[0] == "L3"]


def test_form_item_lookup(spark):
    df = spark.createDataFrame([("FLASF07", "Part1Ver1", "Part2Ver3", "bad", "Part4Ver4")], "form string, part1 string, "
                               "part2 string, part3 string, part4 string")
    out = {r.unit_id: (r.testQtiLabel, r.qtiLabel) for r in SC.form_item_lookup(df).collect()}
    assert out["FLA25SP2"] == ("FLA-S-7", "FLAS203")
    assert out["FLA25SP3"] == ("FLA-S-7", None)


def test_composite_totals(spark):
    built = spark.createDataFrame([("U", None, "UT", "FLA-R", "CMC")],
                                  "unit_id string, resp_cat string, qtiLabel string, domain string, item_type string")
    groups = {"a": ["1", "0", "1"], "b": ["9", "9"], "c": ["9", "r"], "d": ["r", "r"]}
    rows = [("eng", g, 100, 200, "U", c, "1") for g, codes in groups.items() for c in codes]
    rows.append(("eng", None, 100, 200, "U", "1", "1"))
    df = spark.createDataFrame(rows, "language string, login string, session_dur long, session_end long, "
                                     "unit_id string, cq_score string, in_cq string")
    out = {r.login: r.cq_score for r in SC.composite_scores(df, built).collect()}
    assert out == {"a": "2", "b": "9", "c": "0", "d": "0"}


def test_item_responses_slot_names_and_empty(spark):
    doc = ('{"items": {"item-A": {"qtiId": "A", "responses": {"X_RESPONSE_2": {"value": "c1", "correct": true}}},'
           ' "item-B": {"qtiId": "B", "responses": []}, "item-C": null}}')
    d = spark.createDataFrame([("e1", "L1", 1, "FLA-R-1", doc)],
                              "delivery_execution_id string, login string, last_update_date long, test_qti_id string, "
                              "raw_data string")
    items = S.session_items(S.with_document(d))
    out = {r.itemId: (r.slot, r.resp_cat, r.db_resp) for r in S.item_responses(items).collect()}
    assert out == {"item-A": ("X_RESPONSE_2", "RESPONSE_2", "c1"), "item-B": (None, None, None)}


def test_speaking_rows_carry_their_mark_as_key(spark):
    items = spark.createDataFrame([("s1", "l1", "FLA-S-1", "x-FLAS-y")], "delivery_execution_id string, login string, test_qti_id string, itemId string")
    marks = spark.createDataFrame([("l1", "FLA25SP1", 1, "3.5")], "login string, unit_id string, item_order int, db_resp string")
    lookup = spark.createDataFrame([("FLA-S-1", "FLA25SP1", "P1")], "testQtiLabel string, unit_id string, qtiLabel string")
    row = SC.speaking_scores(items, marks, lookup).first()
    assert (row.item_format, row.db_key, row.db_score_code, row.score_code) == ("Open response", "3.5", "3.5", "3.5")
