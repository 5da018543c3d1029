"""Physical plans: the scoring path stays in the JVM, never funnels into one partition, and input
filters and column selections reach the Parquet scan."""

import json
import os
import re

from examflow import schemas
from examflow.operators import relational as R
from examflow.operators import windows as W
from examflow.plans import item_statistics, nested, scoring, session_files, sessions
from examflow.sources.tables import Tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_path_has_no_python_and_no_single_partition(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = scoring.ScoringPlan(Tables(spark, base))
    for df in (plan.items, plan.not_reached(), plan.long_file()):
        text = _plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "SinglePartition" not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = _plan(sessions.run_cohort_sessions(spark, base))
    assert "StringStartsWith(test_qti_id,FLA-)" in text
    assert "ReadSchema: struct<delivery_execution_id:string,login:string,test_qti_id:string>" in text


def test_newest_session_choice_never_reads_the_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = _plan(sessions.run_latest_session_per_test(spark, base))
    scans = [line for line in text.split("\n") if "ReadSchema" in line]
    assert scans and all("raw_data" not in line.split("ReadSchema")[1] for line in scans)


def test_distractor_analysis_broadcasts_no_students(spark):
    rows = [("L1", "R", "i1", "a", 1), ("L1", "R", "i2", None, 0), ("L2", "R", "i1", "b", 0), ("L2", "R", "i2", "a", 1), ("L2", "R", "i2", "a", 0)]
    answered = R.materialize(spark.createDataFrame(rows, "login string, domain string, qtiLabel string, cq_cat string, worth int"))
    out = item_statistics.distractor_analysis(answered)
    assert "Broadcast" not in _plan(out)
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("R", "i1", "a", 1, 1, 0.0, False), ("R", "i1", "b", 1, 0, 0.5, True), ("R", "i2", "a", 1, 1, 0.0, False), ("R", "i2", None, 1, 0, 1.0, False)]


def test_numbered_rows_stay_in_their_slice(spark):
    rows = spark.createDataFrame([("e1", "s1", 1, "a"), ("e2", "s1", 90_000_000, "b")], "_id string, key string, ts long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = W.run_ids(rows, "key", ["ts", "_id"], "v", "run")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan[plan.index("SortMergeJoin"):plan.index("+- Window")]


def test_flatten_leaves_holds_no_array_of_all_leaves(spark):
    rows = spark.createDataFrame([("s1", '{"items":{"i1":{"a":{"b":1.50}}}}')], "delivery_execution_id string, raw_data string")
    out = nested.flatten_leaves(rows)
    assert "Generate" not in _plan(out)
    assert [tuple(r) for r in out.collect()] == [("s1", "i1", "b", "1.50")]


def test_item_attributes_hold_no_array_of_all_leaves(spark):
    rows = spark.createDataFrame([("s1", '{"items":{"i1":{"a":{"b":1.50}}}}')], "delivery_execution_id string, raw_data string")
    out = nested.item_attributes_long(rows)
    assert "Generate" not in _plan(out)
    assert [tuple(r) for r in out.collect()] == [("s1", "i1", "a.b", "1.50")]


def test_session_documents_are_built_in_parts_by_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(session_files, "EVENTS_PER_PART", 2)
    hits = [("e1", "s1", 5), ("e2", "s1", 3), ("e2", "s1", 3), ("e3", "s2", 4), ("e4", "other", 1), ("e5", "other", 2), ("e6", "other", 3)]
    events = spark.createDataFrame([{"_id": i, "deliveryExecutionId": s, "timestamp": t} for i, s, t in hits], schemas.TABLES["ui_events"])
    chosen = spark.createDataFrame([("s1", "056"), ("s2", "442"), ("s3", "442")], "delivery_execution_id string, country string")
    docs = session_files.session_event_documents(events, chosen)
    text = _plan(docs)
    assert re.search(r"hashpartitioning\(deliveryExecutionId#\d+, 4\), REPARTITION_BY_NUM", text)
    # Events of sessions that are not chosen go before anything is sorted.
    assert "Sort" not in text[text.rindex("LeftSemi"):]
    got = {r.deliveryExecutionId: (r.country, r.n_events, [e["_id"] for e in json.loads(r.document)["raw_data"]]) for r in docs.collect()}
    assert got == {"s1": ("056", 2, ["e2", "e1"]), "s2": ("442", 1, ["e3"])}
