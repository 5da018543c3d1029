"""Queries whose results SQL cannot state, checked against independent brute force on the data."""

import io
import json
import math
import os
import wave

import duckdb
import pytest

from examflow.plans import checks, nested, recordings, sessions


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(base, sql):
    con = duckdb.connect()
    for t in ("deliveries", "audio_objects", "speaking_ratings", "item_mapping"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _valid_docs(base):
    out = {}
    for deid, raw in _rows(base, "SELECT DISTINCT delivery_execution_id, raw_data FROM deliveries"):
        try:
            out[deid] = json.loads(raw, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                                   object_pairs_hook=lambda pairs: ("obj", pairs))
        except (ValueError, TypeError):
            pass
    return out


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, tuple) and v[0] == "num":
        return v[1]
    return v


def _walk(v, path, out, sep, exclude=()):
    if isinstance(v, tuple) and v[0] == "obj":
        for k, x in v[1]:
            if k not in exclude:
                _walk(x, path + [k], out, sep, exclude)
    elif isinstance(v, list):
        for i, x in enumerate(v):
            _walk(x, path + [str(i)], out, sep, exclude)
    else:
        out.append((sep.join(path), _text(v)))


def test_flatten_json_paths(spark, base):
    want = set()
    for deid, doc in _valid_docs(base).items():
        leaves = []
        _walk(doc, [], leaves, "_", exclude=("items",))
        want |= {(deid, k, v) for k, v in dict(leaves).items()}
    got = {tuple(r) for r in nested.run_flatten_json_paths(spark, base).collect()}
    assert got == want


def test_item_attributes_long(spark, base):
    want = set()
    for deid, doc in _valid_docs(base).items():
        items = dict(doc[1]).get("items") if isinstance(doc, tuple) and doc[0] == "obj" else None
        if not (isinstance(items, tuple) and items[0] == "obj"):
            continue
        for item_id, item in items[1]:
            if isinstance(item, tuple) and item[0] == "obj":
                leaves = []
                _walk(item, [], leaves, ".")
                want |= {(deid, item_id, k, v) for k, v in leaves}
    got = {tuple(r) for r in nested.run_item_attributes_long(spark, base).collect()}
    assert got == want


def test_media_durations_match_the_wave_module(spark, base):
    want = {}
    for key, content in _rows(base, "SELECT object_key, content FROM audio_objects"):
        if not content:
            want[key] = (0.0, "empty")
            continue
        try:
            with wave.open(io.BytesIO(content)) as w:
                want[key] = (w.getnframes() * w.getsampwidth() * w.getnchannels() / (w.getframerate() *
                             w.getsampwidth() * w.getnchannels()), "ok")
        except Exception:
            want[key] = (0.0, "unreadable")
    got = {r.object_key: (r.duration, r.status) for r in recordings.run_media_durations(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (d, s) in want.items():
        assert got[k][1] == s, k
        assert math.isclose(got[k][0], d, abs_tol=1e-6), k


def test_quantiles_within_rank_error(spark, base):
    rows = sessions.session_timings(sessions.session_items(sessions.with_document(sessions.distinct_sessions(
        spark.read.parquet(f"{base}/deliveries.parquet"))))).select("unit_id", "item_dur").collect()
    by_unit = {}
    for r in rows:
        if r.unit_id is not None and r.item_dur is not None:
            by_unit.setdefault(r.unit_id, []).append(r.item_dur)
    got = {r.unit_id: r for r in checks.run_item_duration_quantiles(spark, base).collect()}
    assert got.keys() == by_unit.keys()
    for unit, values in by_unit.items():
        n = len(values)
        assert got[unit].n == n
        for q, v in ((0.5, got[unit].p50), (0.9, got[unit].p90)):
            assert sum(x < v for x in values) <= math.ceil((q + 0.01) * n)
            assert sum(x <= v for x in values) >= math.floor((q - 0.01) * n)


def test_distinct_estimate_within_five_percent(spark, base):
    exact = {r.country: r.n_students for r in sessions.run_students_per_country(spark, base).collect()}
    est = {r.country: r.n_students_est for r in sessions.run_approx_students_per_country(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_review_sample_is_a_bounded_subset_of_candidates(spark, base):
    from examflow.sources.tables import Tables

    t = Tables(spark, base)
    keys = recordings.RecordingPlan(t).keys
    candidates = {tuple(r) for r in recordings.review_candidates(t.speaking_ratings, keys).collect()}
    sample = [tuple(r) for r in recordings.run_recording_review_sample(spark, base).collect()]
    assert len(sample) == min(100, len(candidates)) and len(set(sample)) == len(sample)
    assert set(sample) <= candidates


def test_session_time_outliers_lie_outside_their_fences(spark, base):
    from examflow.plans import reports

    out = reports.run_session_time_outliers(spark, base).collect()
    assert out, "expected some outliers in the sample data"
    for r in out:
        assert (r.side == "short" and r.session_dur < r.low) or (r.side == "long" and r.session_dur > r.high)


def test_item_time_outliers_lie_outside_their_fences(spark, base):
    from examflow.plans import reports

    out = reports.run_item_time_outliers(spark, base).collect()
    assert out
    for r in out:
        assert ((r.side == "negative" and r.item_dur < 0) or (r.side == "short" and r.item_dur < r.low)
                or (r.side == "long" and r.item_dur > r.high))


def _compact(v):
    if isinstance(v, tuple) and v[0] == "obj":
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v[1]) + "}"
    if isinstance(v, tuple) and v[0] == "num":
        return v[1]
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def test_flatten_leaves(spark, base):
    want = set()
    for deid, doc in _valid_docs(base).items():
        items = dict(doc[1]).get("items") if isinstance(doc, tuple) and doc[0] == "obj" else None
        if not (isinstance(items, tuple) and items[0] == "obj"):
            continue
        for item_id, item in items[1]:
            if not (isinstance(item, tuple) and item[0] == "obj"):
                continue
            named = {}

            def walk(members):
                for k, x in members:
                    if isinstance(x, tuple) and x[0] == "obj":
                        walk(x[1])
                    else:
                        named[k] = _compact(x) if isinstance(x, list) else _text(x)

            walk(item[1])
            want |= {(deid, item_id, k, v) for k, v in named.items()}
    got = {tuple(r) for r in nested.run_flatten_leaves(spark, base).collect()}
    assert got == want
