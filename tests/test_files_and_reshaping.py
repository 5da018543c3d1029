"""File trees, saved pages, numbering within hot groups and strict pivots (all values are made up for the tests)."""

import random

import pytest
from pyspark.sql import types as T

from examflow.operators.reshape import pivot_strict
from examflow.operators.windows import sequence_in_group
from examflow.plans import codebook, events, recordings
from examflow.sources import files as SF

TEXTS = [None, "", " ", "  both ends  ", 'say "hi"', '"', '""', "a,b", "line\nbreak", "carriage\r\nreturn\r", "\t", "é ü 日本", "null", "\\", "\\n", 'end\\"', "#no comment", "text"]


def test_csv_tree_gives_back_every_value(spark, tmp_path):
    schema = T._parse_datatype_string("id int, text string, size double, kind string")
    rows = [(i, text, [0.1 + 0.2, -1e-300, None, 5e15][i % 4], f"k{i}" if i % 2 else None) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, schema)
    table.repartition(3).write.options(**SF.EXACT_CSV).csv(str(tmp_path / "a" / "all"))
    table.select("size", "text", "id").write.options(**SF.EXACT_CSV).csv(str(tmp_path / "b"))
    (tmp_path / "more.csv").write_text("kind , id,unknown\nx,77,\"1,2\"\n")
    (tmp_path / "empty.csv").write_text("")
    found = SF.scan_csv_tree(spark, str(tmp_path), schema)
    assert found.dtypes == table.dtypes
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*rows, *[(*r[:3], None) for r in rows], (77, None, None, "x")], key=str)


def test_csv_tree_refuses_values_of_another_type(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id\nten\n")
    with pytest.raises(Exception, match="ten|MALFORMED"):
        SF.scan_csv_tree(spark, str(tmp_path), T._parse_datatype_string("id int")).collect()


def test_saved_pages_are_read_whole_and_checked(spark, tmp_path):
    record = T._parse_datatype_string("id string, n bigint")
    (tmp_path / "pages.json").write_text('{"totalResults": 2, "data": [{"id": "a", "n": 1, "more": {}}, {"id": ""}]}\n{"data": []}\n')
    assert sorted(map(tuple, SF.scan_json_envelope(spark, str(tmp_path), record).collect())) == [("", None), ("a", 1)]
    (tmp_path / "short.json").write_text('{"totalResults": 3, "data": [{"id": "a", "n": 1}]}')
    with pytest.raises(Exception, match="1 readable records of 3 in .*short.json"):
        SF.scan_json_envelope(spark, str(tmp_path), record).collect()


def test_listed_sessions_without_events_are_shown(spark, tmp_path):
    lists = tmp_path / "lists" / "sessions-056"
    lists.mkdir(parents=True)
    (lists / "one.txt").write_text("s1\n s1 \n\ns2\n")
    from examflow import schemas
    rows = [{"_id": "e1", "deliveryExecutionId": "s1", "timestamp": 5}, {"_id": "e1", "deliveryExecutionId": "s1", "timestamp": 5},
            {"_id": "e2", "deliveryExecutionId": "s1", "timestamp": 3}, {"_id": "e3", "deliveryExecutionId": "S2", "timestamp": 1}]
    table = spark.createDataFrame([tuple(r.get(f) for f in schemas.UI_EVENTS.names) for r in rows], schemas.UI_EVENTS)
    found = events.listed_session_events(spark, str(tmp_path / "lists"), table, str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("056", "s1", 2, 3, 5), ("056", "s2", 0, None, None)]


def test_events_of_listed_sessions_are_shuffled_once(spark, tmp_path, monkeypatch):
    from examflow import schemas
    from examflow.sinks import files as K
    for country, ids in {"056": "s1\ns2\n", "724": "s1\ns4\n"}.items():
        (tmp_path / "lists" / f"sessions-{country}").mkdir(parents=True)
        (tmp_path / "lists" / f"sessions-{country}" / "one.txt").write_text(ids)
    events_of = {"s1": ["a", "b", "a"], "s2": ["c", "c"], "s3": ["d"], None: ["e", "e"], "": ["f"]}
    rows = [{"_id": i, "deliveryExecutionId": s, "timestamp": None if i == "c" else ord(i)} for s, ids in events_of.items() for i in ids]
    table = spark.createDataFrame([tuple(r.get(f) for f in schemas.UI_EVENTS.names) for r in rows], schemas.UI_EVENTS)
    seen, publish = [], K.publish

    def watched(df, root, partition_by):
        seen.extend([df._jdf.queryExecution().executedPlan().toString(), publish(df, root, partition_by)])
        return seen[-1]
    monkeypatch.setattr(K, "publish", watched)
    found = events.listed_session_events(spark, str(tmp_path / "lists"), table, str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("056", "s1", 2, 97, 98), ("056", "s2", 1, None, None), ("724", "s1", 2, 97, 98), ("724", "s4", 0, None, None)]
    plan, path = seen
    assert "hashpartitioning(_id" not in plan
    written = spark.read.parquet(path).selectExpr("lpad(country, 3, '0')", "deliveryExecutionId", "_id")
    assert sorted(map(tuple, written.collect())) == [("056", "s1", "a"), ("056", "s1", "b"), ("056", "s2", "c"), ("724", "s1", "a"), ("724", "s1", "b")]


@pytest.mark.parametrize("slices", [1, 7])
def test_rows_of_a_hot_group_are_numbered_without_gaps(spark, slices):
    rng = random.Random(8)
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", None]), i) for i in rng.sample(range(9000), 3000)]
    found = sequence_in_group(spark.createDataFrame(rows, "k string, n int"), ["k"], ["n"], "place", slices).collect()
    for key in ("hot", "a", None):
        placed = sorted((r.n, r.place) for r in found if r.k == key)
        assert [p for _, p in placed] == list(range(1, len(placed) + 1))
    assert len(found) == len(rows)


def test_strict_pivot(spark):
    def pivoted(*rows):
        return pivot_strict(spark.createDataFrame(rows, "id string, q string, v string"), ["id"], "q", "v", ["Q1", "Q2"])
    assert sorted(map(tuple, pivoted(("s1", "Q1", "a"), ("s1", "Q1", "a"), ("s1", "Q2", ""), (None, "Q2", None), ("s2", None, None)).collect()), key=str) == \
        [("s1", "a", ""), ("s2", None, None), (None, None, None)]
    with pytest.raises(Exception, match=r"different values at id=s1, q=Q1: (a \| null|null \| a)"):
        pivoted(("s1", "Q1", "a"), ("s1", "Q1", None)).collect()
    with pytest.raises(Exception, match="unknown column at id=s1, q=Q9"):
        pivoted(("s1", "Q9", "a")).select("id").collect()


def test_slots_from_answer_keys(spark):
    slots = ["RESPONSE", "RESPONSE_1", "RESPONSE_2", "RESPONSE_10"]
    rows = [("U1", "L", s, "k", "1", f"o{s}") for s in slots] + [("U1", "L", "RESPONSE", "k", "A", ""), ("U2", "M", "gap_1", None, None, None)]
    found = {(r.unit_id, r.resp_cat): r for r in codebook.codebook_from_keys(spark.createDataFrame(rows + rows[:2], codebook.KEY_FILE)).collect()}
    assert {k[1]: (r.slot_no, r.qtiLabel) for k, r in found.items()} == {
        "RESPONSE": ("01", "L01"), "RESPONSE_1": ("02", "L02"), "RESPONSE_10": ("03", "L03"), "RESPONSE_2": ("04", "L04"), "gap_1": ("01", "M")}
    first = found["U1", "RESPONSE"]
    assert (first.db_key, first.opt_1, first.opt_a, first.opt_2) == ("k", "oRESPONSE", "", None) and found["U2", "gap_1"].db_key is None
    with pytest.raises(Exception, match="different values at unit_id=U1, resp_cat=RESPONSE, fact=db_key"):
        codebook.codebook_from_keys(spark.createDataFrame([*rows, ("U1", "L", "RESPONSE", "other", "2", "x")], codebook.KEY_FILE)).collect()


def test_lost_recordings(spark):
    items = spark.createDataFrame(
        [("s1#a", "FLAS1", "P1", {"R": '{"value": "x_1.wav, y_2.wav"}'}), ("s1#a", "FLAS2", "P2", {"R": '{"value": "x_1.wav"}'}), ("s1#a", "other", "P3", {"R": '{"value": "x_1.wav"}'})],
        "delivery_execution_id string, itemId string, unit_id string, responses map<string, string>")
    stored = [("s1#a", "c1", 9), ("s1#a", "c1", 4), ("s1#a", "c4", 7), ("s9#b", "c1", 0), ("s9#b", "c2", 3)]
    objects = spark.createDataFrame([(f"up/{s}/{c}/r/{n}", n) for s, c, n in stored], "object_key string, size bigint")
    mapping = spark.createDataFrame([("c1", "P1"), ("c1", "P1"), ("c2", "P2"), ("c4", "P4")], "clusterid string, item_id string")
    sessions = spark.createDataFrame([("s1#a", "login1"), ("s1#a", "login1")], "delivery_execution_id string, login string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in recordings.lost_recordings(items, objects, mapping, sessions).collect()}
    assert {k: v[0] for k, v in found.items()} == {("s1#a", "P1"): "login1", ("s1#a", "P2"): "login1", ("s1#a", "P4"): "login1", ("s9#b", "P1"): "9s", ("s9#b", "P2"): "9s"}
    assert {k: v[2:] for k, v in found.items()} == {
        ("s1#a", "P1"): (2, 9, "ok"), ("s1#a", "P2"): (0, None, "missing"), ("s1#a", "P4"): (1, 7, "unnamed"), ("s9#b", "P1"): (1, 0, "empty"), ("s9#b", "P2"): (1, 3, "unknown session")}
