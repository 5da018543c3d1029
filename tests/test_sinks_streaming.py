"""Writers and streams: reruns change nothing, merges keep protected columns, streams resume.

All ids, logins and timestamps below are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from examflow.plans import extracts as EX
from examflow.sinks import files as K
from examflow.sinks import merge as M
from examflow.streaming import hourly_counts, latest_sessions

SCHEMA = "k string, row_id long, v string"


def test_merge_overwrites_keeps_protected_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    M.merge_into(spark, target, spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], SCHEMA), ["k"], ["row_id"], "b1")
    second = spark.createDataFrame([("a", 9, None), ("c", 3, "z"), ("c", 3, "z")], SCHEMA)
    out = M.merge_into(spark, target, second, ["k"], ["row_id"], "b2")
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("a", 1, None), ("b", 2, "y"), ("c", 3, "z")]
    again = M.merge_into(spark, target, second, ["k"], ["row_id"], "b2")
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = [(f"k{i}", i, "old") for i in range(200)] + [(None, 200, "old")]
    first = M.merge_into(spark, target, spark.createDataFrame(rows, SCHEMA), ["k"], batch_id="b1")
    before = set(first.inputFiles())
    out = M.merge_into(spark, target, spark.createDataFrame([("k7", 7, "new"), (None, 200, "new"), ("more", 1, "new")], SCHEMA), ["k"], batch_id="b2")
    kept = before & set(out.inputFiles())
    assert 12 <= len(before) <= 16 and len(kept) >= len(before) - 3
    expected = {r[0]: r[2] for r in rows} | {"k7": "new", None: "new", "more": "new"}
    found = out.collect()
    assert {r.k: r.v for r in found} == expected and len(found) == len(expected)
    assert sorted(r.k or "" for r in first.collect()) == sorted(r[0] or "" for r in rows)  # the earlier table stays readable
    assert M.merge_into(spark, target, spark.createDataFrame([], SCHEMA), ["k"]).count() == len(expected)


def test_merge_without_keys_appends(spark, tmp_path):
    target = str(tmp_path / "t")
    M.merge_into(spark, target, spark.createDataFrame([("a", 1, "x")], SCHEMA), [], batch_id="b1")
    out = M.merge_into(spark, target, spark.createDataFrame([("a", 1, "x")], SCHEMA), [], batch_id="b2")
    assert out.count() == 2


def test_incremental_extract_resumes_and_protects_post(spark, tmp_path):
    target = str(tmp_path / "extract")
    rows = [("e1", "L1", "FLA-R-1", "040", "post", "deu"), ("e2", "L2", "FLA-R-1", "056", "now", "fra"),
            ("e3", "L3", "FLA-L-1", "191", "pre", "hrv")]
    cols = "delivery_execution_id string, login string, test_qti_id string, country string, status string, language string"
    full = spark.createDataFrame(rows, cols)
    EX.incremental_extract(spark, full.filter(F.col("country") == "040"), target)
    changed = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], "changed") for r in rows], cols)
    out = EX.incremental_extract(spark, changed, target)
    got = {r.delivery_execution_id: r.language for r in out.collect()}
    assert got == {"e1": "deu", "e2": "changed", "e3": "changed"}
    forced = {r.delivery_execution_id: r.language for r in EX.incremental_extract(spark, full, target, overwrite=True).collect()}
    assert forced == {"e1": "deu", "e2": "fra", "e3": "hrv"}
    assert sorted(K.existing_partitions(spark, target, "country")) == ["040", "056", "191"]


def _write_events(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "_id string, timestamp long, domEventType string")
    full = df.select("_id", F.lit("i").alias("itemId"), F.lit(None).cast("string").alias("metadata"),
                     F.lit("t").alias("tenantId"), F.lit("b").alias("batteryId"), F.lit("m").alias("messageId"),
                     "timestamp", F.lit("d").alias("deliveryId"), F.lit("r").alias("responseId"),
                     F.lit(None).cast("string").alias("metadataRaw"), "domEventType",
                     F.lit(1).cast("long").alias("last_update_date"), F.lit("x").alias("deliveryExecutionId"))
    full.coalesce(1).write.parquet(os.path.join(folder, name))


def test_hourly_counts_count_late_and_repeated_hits_once(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    hour = 3_600_000
    _write_events(spark, src, "ui_events_1.parquet", [("a", 10, "play"), ("b", hour + 5, "play"), ("c", 20, None)])
    work = str(tmp_path / "work")
    first = {(str(r.hour_start), r.domEventType): r.n_events
             for r in hourly_counts.run_stream(spark, f"{src}/ui_events_*.parquet", work).collect()}
    assert sum(first.values()) == 3
    # A later file repeats hit "a" and brings an event that is days late for hour 0.
    _write_events(spark, src, "ui_events_2.parquet", [("a", 10, "play"), ("d", 30, "play")])
    second = hourly_counts.run_stream(spark, f"{src}/ui_events_*.parquet", work).collect()
    counts = {(r.domEventType, r.n_events) for r in second if r.hour_start.timestamp() == 0}
    assert counts == {("play", 2), (None, 1)}


def test_latest_sessions_stream_ignores_arrival_order(spark, tmp_path):
    src = str(tmp_path / "src")
    cols = ("delivery_execution_id string, row_id long, battery_id string, delivery_id string, is_deleted boolean, "
            "last_update_date long, login string, test_qti_id string, test_qti_label string, test_qti_title string, "
            "raw_data string")

    def batch(name, rows):
        spark.createDataFrame([(e, 1, "b", "d", False, t, "L1", "T", "", "", "{}") for e, t in rows], cols) \
            .coalesce(1).write.parquet(os.path.join(src, name))

    batch("deliveries_1.parquet", [("e2", 200), ("e1", 100)])
    work = str(tmp_path / "work")
    latest_sessions.run_stream(spark, f"{src}/deliveries_*.parquet", work)
    batch("deliveries_2.parquet", [("e0", 50), ("e3", 200)])
    out = latest_sessions.run_stream(spark, f"{src}/deliveries_*.parquet", work).collect()
    assert [(r.delivery_execution_id, r.last_update_date) for r in out] == [("e3", 200)]


def test_scoring_job_writes_long_table_csv_and_counts(spark, data_root, tmp_path):
    from examflow.plans import scoring
    from examflow.sources.tables import Tables

    base = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "job")
    first = EX.score_assessment(spark, Tables(spark, base), target, run_date="20250701")
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert rows == sorted(map(tuple, scoring.run_export_long_file(spark, base).collect()), key=repr)
    version = K.latest_version(spark, os.path.join(target, "long")).rsplit("/", 1)[1]
    csv_root = os.path.join(target, "csv", version, "long_20250701")
    countries = [d for d in os.listdir(csv_root) if d.startswith("for_country=")]
    assert countries and all(any(x.startswith("for_domain=") for x in os.listdir(os.path.join(csv_root, c))) for c in countries)
    counts = {r.step for r in spark.read.parquet(K.latest_version(spark, os.path.join(target, "row_counts"))).collect()}
    assert counts == {"items", "responses", "gaps", "embedded"}
    again = EX.score_assessment(spark, Tables(spark, base), target, run_date="20250701")
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    # The earlier run's version is kept; the newest one holds the same rows.
    assert len([d for d in os.listdir(os.path.join(target, "long")) if d.startswith("version=")]) == 2


def test_json_documents_hold_all_records_of_a_key_in_order(spark, tmp_path):
    rows = [("hot", i % 7, f"h{i}") for i in range(6000)] + [("cold", 1, "c1"), ("cold", 0, "c0")]
    df = spark.createDataFrame(rows, "execution string, ts long, _id string").repartition(5)
    docs = {d.execution: [(r.ts, r._id) for r in d.raw_data] for d in K.json_documents(df, "execution", ["ts", "_id"]).collect()}
    assert docs == {k: sorted((ts, i) for e, ts, i in rows if e == k) for k in ("hot", "cold")}
    K.write_json_documents(df, "execution", str(tmp_path / "docs"), ["ts", "_id"])
    assert spark.read.json(str(tmp_path / "docs")).count() == 2


def test_hourly_counts_need_no_batch_a_file_and_no_folder_an_hour(spark, tmp_path):
    source, work = tmp_path / "events", tmp_path / "work"
    source.mkdir()
    for i in range(4):
        _write_events(spark, source, f"{i}.parquet", [(f"e{i}", i * 3_600_000, "x"), ("e0", 0, "x")])
    out = hourly_counts.run_stream(spark, f"{source}/*.parquet", str(work)).collect()
    assert sorted((r.hour_start.timestamp(), r.n_events) for r in out) == [(i * 3600, 1) for i in range(4)]
    assert len(list(work.glob("*/commits/[0-9]*"))) == 1
    assert not list(work.glob("ids/**/hour_key=*"))


def test_many_small_session_files_are_merged_at_once(spark, tmp_path):
    source, work = tmp_path / "sessions", tmp_path / "work"
    source.mkdir()
    for i in range(4):
        spark.createDataFrame([(f"e{i}", i, "L1", "T")], "delivery_execution_id string, last_update_date long, login string, test_qti_id string") \
            .coalesce(1).write.parquet(str(source / f"{i}.parquet"))
    out = latest_sessions.run_stream(spark, f"{source}/*.parquet", str(work)).collect()
    assert [r.delivery_execution_id for r in out] == ["e3"]
    assert len(list(work.glob("target/manifests/*"))) == 1
