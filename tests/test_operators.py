"""Generic operators against brute-force Python on small rows with nulls, repeats and one hot key."""

import io
import random
import wave

import pyarrow as pa
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.functions import jsonwalk as J
from examflow.functions.wav import wav_duration
from examflow.operators import quality as Q
from examflow.operators import windows as W


def _events(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((f"id{i:04d}", key, rnd.randint(0, 50), rnd.choice(["a", "b", None])))
    return rows


def test_run_ids_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "_id string, key string, ts long, v string")
    got = {r._id: r.run_id for r in W.run_ids(df, "key", ["ts", "_id"], "v", "run_id", slices=5).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        seq = sorted([r for r in rows if r[1] == key], key=lambda r: (r[2], r[0]))
        run, prev = 1, object()
        for j, r in enumerate(seq):
            if j > 0 and r[3] != prev:
                run += 1
            expected[r[0]] = run
            prev = r[3]
    assert got == expected


def test_run_ids_go_on_over_days_and_keep_null_keys_apart(spark):
    rnd = random.Random(11)
    rows = [(f"id{i:03d}", rnd.choice(["hot", "hot", "", None]), rnd.choice([None, -1, 0, *range(0, 400_000_000, 18_000_000)]), rnd.choice(["a", "", None]))
            for i in range(500)]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "_id string, key string, ts long, v string, more string")
    found = W.run_ids(df, "key", ["ts", "_id"], "v", "run_id")
    assert found.columns == [*df.columns, "run_id"]
    expected = set()
    for key in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        run = 1
        for before, r in zip([seq[0], *seq], seq):
            run += before[3] != r[3]
            expected.add((*r, "kept", run))
    assert {tuple(r) for r in found.collect()} == expected


def test_fill_down_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["X", "y ", None, None])) for i in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.k: r.f for r in W.fill_down(df, ["k"], "v", "f", slices=6).collect()}
    last, expected = None, {}
    for k, v in sorted(rows):
        last = v if v is not None else last
        expected[k] = last
    assert got == expected


def test_json_valid(spark):
    texts = ['{"a": 1}', ' [1, 2] ', 'null', '"s"', '{"a": 1} junk', '{"a": 1', '1] [2', '1, 2', '', None, '{"a": NaN}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(C.json_valid("t").alias("ok")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_canonical_number_and_padding(spark):
    df = spark.createDataFrame([("3.50",), ("4.0",), ("9.00",), ("10",), ("3.5",), (None,)], "m string")
    assert [r.c for r in df.select(C.canonical_number("m").alias("c")).collect()] == ["3.5", "4", "9", "10", "3.5", None]
    df = spark.createDataFrame([("56",), ("056",), ("1234",)], "c string")
    assert [r.p for r in df.select(C.pad_left_keep_long("c", 3).alias("p")).collect()] == ["056", "056", "1234"]


def test_us_datetime_is_zone_free(spark):
    df = spark.createDataFrame([("03/10/2024 02:30:09 AM",), ("12/31/2023 12:00:00 PM",), ("13/01/2024 01:00:00 AM",),
                                ("2024-01-01 10:00:00",)], "t string")
    got = [str(r.ts) if r.ts else None for r in df.select(C.parse_us_datetime("t").alias("ts")).collect()]
    assert got == ["2024-03-10 02:30:09", "2023-12-31 12:00:00", None, None]


def _wav(seconds=1.5, rate=8000):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(b"\x00\x00" * int(seconds * rate))
    return buf.getvalue()


def test_wav_duration():
    data = _wav()
    assert wav_duration(data) == (1.5, "ok")
    assert wav_duration(data[: len(data) - 8000])[1] == "ok"
    assert abs(wav_duration(data[: len(data) - 8000])[0] - 1.0) < 1e-9
    assert wav_duration(b"") == (0.0, "empty")
    assert wav_duration(b"not a wave file at all") == (0.0, "unreadable")
    assert wav_duration(data + b"LIST" + b"\xff" * 40) == (1.5, "ok")


def test_recording_audit_takes_the_first_file_and_measures_it(spark):
    """Ratings, keys and files are made up; the retry r2 and the unrated r3 must not appear."""
    from examflow.plans import recordings

    ratings = spark.createDataFrame([(2, "l", "n", "i", "c", "f", "red"), (1, "l", "n", "i", "c", "f", "black"), (3, "m", "n", "i", "c", "g", None)],
                                    "rating_id long, login string, isoname string, item_id string, item_code string, audio_filename string, flag string")
    keys = spark.createDataFrame([("r2", "e", "k", "l", "i"), ("r1", "e", "k", "l", "i"), ("r3", "x", "k", "z", "i")],
                                 "object_key string, deliveryExecutionId string, clusterid string, StdID string, item_id string")
    objects = spark.createDataFrame([("r1", bytearray(_wav())), ("r2", bytearray(b"")), ("r3", None)], "object_key string, content binary")
    ui = spark.createDataFrame([("e", "k", 3.0, 5.0)], "deliveryExecutionId string, itemId string, dur_ui_1 double, dur_ui_2 double")
    found = recordings.recording_audit(recordings.rated_recordings(ratings, keys), objects, ui).collect()
    assert [(r.object_key, r.flag, r.dur_file, r.dur_ui_1, r.dur_ui_2) for r in found] == [("r1", "black", 1.5, 3.0, 5.0)]


def test_json_walk_keeps_text_and_order():
    doc = J.parse('{"a": 1.50, "b": {"c": [1, {"d": true}], "e": {}}, "items": {"x": 1}, "f": null}')
    assert list(J.leaves(doc, (), frozenset({"items"}))) == [
        (("a",), "1.50"), (("b", "c", "0"), "1"), (("b", "c", "1", "d"), "true"), (("f",), None)]
    item = J.parse('{"qtiId": "A", "r": {"qtiId": "B", "list": [1, 2.0]}, "list": []}')
    assert J.named_leaves(item) == [("qtiId", "B"), ("list", "[]")]


def test_unique_rule_counts_every_repeated_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "u string")
    rep = Q.run_suite(df, "t", [Q.Rule("expect_column_values_to_be_unique", "u", "Uniqueness")]).first()
    assert (rep.unexpected_count, rep.element_count, rep.status) == (2, 4, "FAILED")
    assert abs(rep.unexpected_percent - 200 / 3) < 1e-9


def test_unknown_rule_fails(spark):
    df = spark.createDataFrame([("a",)], "u string")
    try:
        Q.run_suite(df, "t", [Q.Rule("expect_the_moon", "u", "Validity")])
    except ValueError:
        return
    raise AssertionError("unknown rule accepted")


def test_event_durations_case(spark):
    from examflow.plans import events as EV

    rows = [("e1", "cluster-1", "play", 1000, None), ("e1", "cluster-1", "record", 4000, None),
            ("e1", "cluster-1", "click", 9000, '{"type": "move"}'), ("e1", "cluster-1", "play", 1000, None),
            ("e2", "cluster-1", "play", 1000, '{"type": "move"}')]
    df = spark.createDataFrame(rows, "deliveryExecutionId string, itemId string, domEventType string, timestamp long, "
                                     "metadata string")
    out = {r.deliveryExecutionId: (r.dur_ui_1, r.dur_ui_2) for r in EV.event_durations(df).collect()}
    assert out == {"e1": (3.0, 5.0), "e2": (0.0, 0.0)}


def test_contains_match_for_any_number_of_patterns(spark):
    from examflow.operators import relational as R

    df = spark.createDataFrame([("FLALDD2201",), ("XLDD22",), ("FLARMC1001",), (None,), ("",)], "u string")
    pats = spark.createDataFrame([("LDD22",), ("RMC1",), *((f"Z{i}",) for i in range(12_000))], "p string")
    found = {r.u: r.f for r in R.flag_contains_any(df, "u", pats, "p", "f").collect()}
    assert found == {"FLALDD2201": True, "XLDD22": True, "FLARMC1001": True, None: False, "": False}


def test_json_validity_is_strict_and_the_same_over_several_lines(spark):
    texts = {"{'a':1}": False, '{"a":1,"a":2}': True, '{"a":1,\n"a":2}': True, '{"a":"x\ty"}': False, " [1] ": True, "1 2": False,
             '{"a":1}}': False, '"a" "b"': False, '{"a":"it\'s"}': True, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", C.json_valid("t").alias("v")).collect()} == texts


def test_one_malformed_item_or_slot_costs_only_itself(spark):
    """The session document is made up; a text and an empty list stand where objects belong."""
    from examflow.plans import sessions

    doc = """{"items": {"a": {"qtiId": "u", "responses": {"R1": {"value": "x"}, "R2": "text"}}, "b": "text", "c": [], "d": null,
              "e": {"qtiId": "v", "responses": []}}}"""
    df = spark.createDataFrame([("s", "l", 1, "t", doc)], "delivery_execution_id string, login string, last_update_date long, "
                                                          "test_qti_id string, raw_data string")
    items = sessions.session_items(sessions.with_document(df))
    assert {(r.itemId, r.unit_id) for r in items.collect()} == {("a", "u"), ("e", "v")}
    assert {(r.itemId, r.slot, r.db_resp) for r in sessions.item_responses(items).collect()} == {("a", "R1", "x"), ("a", "R2", None), ("e", None, None)}


def test_json_text_escaping(spark):
    df = spark.createDataFrame([("a\tb\nc",)], "s string").select(F.struct("s").alias("v"))
    plain, escaped = df.select(C.json_text("v").alias("p"), C.json_text("v", True).alias("e")).first()
    assert plain == '{"s":"a\\tb\\nc"}'
    assert escaped == '{"s":"a\\\\tb\\\\nc"}'


def test_nested_to_table_tolerates_repeated_member_names(spark):
    from examflow.plans import nested

    # Made-up session document with a member name written twice.
    doc = '{"items": {"item-A": {"qtiId": "A", "qtiId": "B", "responses": {"R": {"value": "c1"}}}}}'
    d = spark.createDataFrame([("e1", doc)], "delivery_execution_id string, raw_data string")
    out = {r.parent: (r.qtiId, r.value) for r in nested.nested_to_table(d).collect()}
    assert out == {"item-A": ("B", None), "item-A.responses.R": (None, "c1")}


def test_nested_to_table_tells_keys_apart_that_differ_in_case(spark):
    from examflow.plans import nested

    # Made-up session document.
    doc = '{"items": {"item-A": {"score": 1.0, "outcomes": {"SCORE": "2"}}}}'
    out = nested.nested_to_table(spark.createDataFrame([("e1", doc)], "delivery_execution_id string, raw_data string"))
    assert out.columns == ["delivery_execution_id", "parent", "SCORE", "score_2"]
    assert {tuple(r)[1:] for r in out.collect()} == {("item-A", None, "1.0"), ("item-A.outcomes", "2", None)}


def test_explode_all_lists_multiplies_sibling_lists(spark):
    from examflow.plans import nested

    # Made-up session document: two metadata members, one answer of two elements and one plain answer.
    doc = ('{"metadata": {"a": "1", "b": "2"}, "items": {"item-A": {"responses": '
           '{"R": {"value": "[\\"x\\",\\"y\\"]"}, "S": {"value": "z"}}}}}')
    out = nested.explode_all_lists(spark.createDataFrame([("e1", doc)], "delivery_execution_id string, raw_data string"))
    got = sorted((r["metadata.key"], r["items.value.responses.key"], r["items.value.responses.value.value"]) for r in out.collect())
    assert got == [(m, s, v) for m in "ab" for s, v in [("R", "x"), ("R", "y"), ("S", "z")]]


def test_rules_on_columns_distinct_values_and_single_rows(spark):
    df = spark.createDataFrame([("a", "1", "1"), ("b", "1", "2"), ("b", None, None), (None, "3", None)], "k string, x string, y string")
    rules = [
        Q.Rule("expect_column_to_exist", "k", "Completeness"),
        Q.Rule("expect_column_to_exist", "gone", "Completeness"),
        Q.Rule("expect_column_distinct_values_to_be_in_set", "k", "Validity", {"value_set": ["a"]}),
        Q.Rule("expect_column_values_to_be_unique", "k", "Uniqueness"),
        Q.Rule("expect_select_column_values_to_be_unique_within_record", ("x", "y"), "Uniqueness"),
    ]
    report = Q.run_suite(df, "t", rules, count_examined=True)
    got = [(r.column, r.unexpected_count, r.element_count, r.status) for r in report.collect()]
    assert got == [("k", 0, 1, "PASSED"), ("gone", 1, 1, "FAILED"), ("k", 1, 2, "FAILED"), ("k", 2, 3, "FAILED"), ("x; y", 1, 3, "FAILED")]
    # One pass for the rules on rows and one for both rules on the values of k.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_session_event_documents_hold_every_event(spark, data_root):
    import json
    import os

    from examflow.plans import session_files
    from examflow.sources.tables import Tables

    base = os.path.join(data_root, "odd")
    wanted = {}
    for r in Tables(spark, base).ui_events.select("_id", "deliveryExecutionId", "timestamp").distinct().collect():
        wanted.setdefault(r.deliveryExecutionId, []).append((r.timestamp, r._id))
    docs = session_files.run_session_event_documents(spark, base).collect()
    assert docs
    for d in docs:
        listed = json.loads(d.document)["raw_data"]
        assert [(e["timestamp"], e["_id"]) for e in listed] == sorted(wanted[d.deliveryExecutionId])
        assert (d.n_events, d.first_event, d.last_event) == (len(listed), listed[0]["timestamp"], listed[-1]["timestamp"])
        assert all(len(e) == 13 for e in listed)


def test_documents_are_walked_a_part_at_a_time():
    seen = []

    def walk(text):
        seen.append(text)
        return [("name", text)]

    n = 5 * J.DOCUMENTS_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"id": [f"s{i}" for i in range(n)], "text": [str(i) for i in range(n)]})
    parts = J.walked([batch], walk, ["id", "name", "value"])
    first = next(parts)
    assert len(seen) == first.num_rows == J.DOCUMENTS_AT_ONCE
    rows = [r for part in (first, *parts) for r in part.to_pylist()]
    assert rows == [{"id": f"s{i}", "name": "name", "value": str(i)} for i in range(n)]
