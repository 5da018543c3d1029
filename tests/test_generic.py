"""Generic operators, sources and sinks on small rows (all values are made up for the tests)."""


from pyspark.sql import functions as F

from examflow.operators import generic as G
from examflow.operators import reshape as RS
from examflow.sources import files as SF
from examflow.sinks import jdbc


def test_join_suffixes_and_null_safe_keys(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, "b", "y")], "k int, s string, v string")
    b = spark.createDataFrame([(1, None, "p"), (2, "c", "q")], "k int, s string, v string")
    out = G.join_with_suffixes(a, b, ["k", "s"], "left", null_safe=True).orderBy("k").collect()
    assert [(r.k, r.v_left, r.v_right) for r in out] == [(1, "x", "p"), (2, "y", None)]


def test_full_join_prefers_one_side(spark):
    a = spark.createDataFrame([(1, None), (2, "a2")], "k int, v string")
    b = spark.createDataFrame([(1, "b1"), (3, "b3")], "k int, v string")
    out = {r.k: r.v for r in G.full_join_prefer(a, b, ["k"]).collect()}
    assert out == {1: "b1", 2: "a2", 3: "b3"}


def test_keep_per_key_and_grid(spark):
    df = spark.createDataFrame([("u", 1, "old"), ("u", 2, "new"), ("w", 5, "only")], "k string, n int, v string")
    assert {r.k: r.v for r in G.keep_per_key(df, ["k"], ["n"]).collect()} == {"u": "new", "w": "only"}
    assert {r.k: r.v for r in G.keep_per_key(df, ["k"], ["n"], last=False).collect()} == {"u": "old", "w": "only"}
    assert G.expand_grid(df, "k", [1, 2, 3, 4], "part").count() == 8


def test_mixed_aggregates_recodes_casts(spark):
    df = spark.createDataFrame([("k", "b", 1, 2.0), ("k", "a", 2, 3.0), ("k", "a", 3, None)], "g string, id string, o int, x double")
    r = G.aggregate_mixed(df, ["g"], join={"id": ","}, distinct_join=["id"], first={"o": "o"}, total=["x"]).first()
    assert (r.id, r.o, r.x) == ("a,b", 1, 5.0)
    items = spark.createDataFrame([("FLALDTB1002_x", None), ("other", "keep")], "itemId string, unit_id string")
    out = [r.unit_id for r in G.recode_by_pattern(items, "itemId", "unit_id", ["LDTB10", "zzz"], "FLALDTB1002").collect()]
    assert out == ["FLALDTB1002", "keep"]
    casts = spark.createDataFrame([("1.0", "x"), ("7", "2.5")], "a string, b string")
    assert [tuple(r) for r in G.cast_columns(casts, {"a": "int", "b": "double"}).collect()] == [(1, None), (7, 2.5)]


def test_time_slices(spark):
    row = spark.range(1).select(G.time_slices(F.lit(0), F.lit(3 * 3_600_000)).alias("s")).first()
    assert row.s == [0, 3_600_000, 7_200_000, 10_800_000]


def test_unpivot_paired(spark):
    paired = spark.createDataFrame([("s1", "c1", True, "c2", None)],
                                   "id string, `R.value` string, `R.correct` boolean, `R_1.value` string, `R_1.correct` boolean")
    rows = RS.unpivot_paired(paired, ["id"], ["R", "R_1"]).collect()
    assert [(r.slot, r.db_resp, r.db_correct) for r in rows] == [("R", "c1", True), ("R_1", "c2", None)]


def test_file_scans(spark, tmp_path):
    a, b = tmp_path / "p" / "x_AUT", tmp_path / "p" / "y_BEL"
    a.mkdir(parents=True)
    b.mkdir(parents=True)
    (a / "ids.txt").write_text(" e1 \ne2\n\n")
    (b / "ids.txt").write_text("e3\n")
    ids = sorted(tuple(r) for r in SF.scan_id_lists(spark, str(tmp_path / "p")).collect())
    assert ids == [("AUT", "e1"), ("AUT", "e2"), ("BEL", "e3")]
    cols = tmp_path / "cols.json"
    cols.write_text('{"login": {"0": "L1", "1": "L2"}, "score": {"0": "1", "1": "0"}}')
    got = sorted((r.login, r.score) for r in SF.scan_json_columns(spark, str(cols), ["login", "score"]).collect())
    assert got == [("L1", "1"), ("L2", "0")]
    listing = SF.scan_object_listing(spark, str(tmp_path / "p"))
    assert listing.count() == 2 and "content" not in listing.columns
    chosen = SF.scan_by_filename(spark, str(tmp_path), pattern=r"^IDS\.txt$", ignore_case=True)
    assert {r.file_name for r in chosen.collect()} == {"ids.txt"}
    assert SF.normalize_headers(["a ", "cq_key", "cq_key", "b "]) == ["a", "cq_key", "cq_key2", "b"]


def test_merge_statement():
    sql = jdbc.merge_statement("t", "t_staging", ["k", "row_id", "v"], ["k"], ["row_id"])
    assert sql.endswith("ON CONFLICT (k) DO UPDATE SET v = EXCLUDED.v")


def test_command_line_lists_and_runs_jobs(tmp_path, data_root, capsys):
    from examflow.__main__ import jobs, main

    assert "export_long_file" in jobs() and "country_status" in jobs()
    assert main(["list"]) == 0
    assert "score_responses" in capsys.readouterr().out
