"""Jobs without expected-result SQL, checked against plain-Python versions written
from the same rules, over the stored test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from wattgrid.plans import batch

TOPIC = "grid/egn/facility-readings"
KEYS = ["facility_name", "facility_code", "unit_code", "timestamp", "power_mw", "emissions_t", "lat", "lon"]
NUMBERS = ["power_mw", "emissions_t", "lat", "lon"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_time(text):
    if not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    if len(t) == 10:
        t += "T00:00:00"
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def py_number(v):
    """(ok, value) for one number field: decimal text or numbers, NaN bare or quoted."""
    if v is None or isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str) and (DECIMAL.match(v) or v.lower() == "nan"):
        return True, float(v)
    return False, None


def py_decode(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(k not in obj for k in KEYS):
        return "missing_key", None
    values = {}
    for k in NUMBERS:
        ok, values[k] = py_number(obj[k])
        if not ok:
            return "bad_number", None
    ts = obj["timestamp"]
    when = None
    if ts is not None:
        when = py_time(ts) if isinstance(ts, str) else None
        if when is None:
            return "bad_time", None
    text_of = {k: (None if obj[k] is None else (obj[k] if isinstance(obj[k], str) else json.dumps(obj[k])))
               for k in ("facility_name", "facility_code", "unit_code")}
    return None, {**text_of, "event_time": when, **values}


def messages(data_root, scale):
    return pq.read_table(f"{data_root}/{scale}/reading_messages.parquet").to_pylist()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, scale):
    spark_rows = {r.message_id: r for r in batch.decode_messages(spark, f"{data_root}/{scale}").collect()}
    expected = {m["message_id"]: py_decode(m["payload"]) for m in messages(data_root, scale) if m["topic"] == TOPIC}
    assert set(spark_rows) == set(expected)
    for mid, (reason, fields) in expected.items():
        row = spark_rows[mid]
        assert row.reject_reason == reason, (mid, row.reject_reason, reason)
        if fields:
            got = {"facility_name": row.facility_name, "facility_code": row.facility_code,
                   "unit_code": row.unit_code, "event_time": row.event_time, "power_mw": row.power_mw,
                   "emissions_t": row.emissions_t, "lat": row.lat, "lon": row.lon}
            assert all(same(got[k], fields[k]) for k in fields), (mid, got, fields)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_messages_match_python(spark, data_root, scale):
    seen = defaultdict(lambda: None)
    expected = {}
    for m in sorted(messages(data_root, scale), key=lambda m: m["message_id"]):
        if m["topic"] != TOPIC:
            continue
        reason, f = py_decode(m["payload"])
        if reason or f["facility_code"] is None or f["event_time"] is None:
            continue
        prev = seen[f["facility_code"]]
        if prev is not None and prev > f["event_time"]:
            expected[m["message_id"]] = int((prev - f["event_time"]).total_seconds() // 1)
        seen[f["facility_code"]] = f["event_time"] if prev is None else max(prev, f["event_time"])
    got = {r.message_id: r.behind_seconds for r in batch.late_messages(spark, f"{data_root}/{scale}").collect()}
    assert got == expected


def test_replay_counts_match_python(spark, data_root):
    groups = defaultdict(list)
    for m in messages(data_root, "odd"):
        if m["topic"] != TOPIC:
            continue
        reason, f = py_decode(m["payload"])
        if reason is None:
            groups[(f["facility_code"], f["unit_code"], f["event_time"])].append(f)
    expected = {}
    for key, rows in groups.items():
        if len(rows) >= 2:
            versions = {json.dumps([r["power_mw"], r["emissions_t"], r["lat"], r["lon"], r["facility_name"]])
                        for r in rows}
            expected[key] = (len(rows), len(versions))
    got = {(r.facility_code, r.unit_code, r.event_time): (r.deliveries, r.versions)
           for r in batch.message_replay_counts(spark, f"{data_root}/odd").collect()}
    assert got == expected


DENIED = {400, 401, 403, 404, 416, 422, 500}


def py_first_series(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    try:
        first = doc["data"][0]["results"][0]
    except (TypeError, KeyError, IndexError):
        return None
    if not isinstance(first, dict):
        return None
    return (first.get("columns") or {}).get("unit_code"), first.get("data") or []


def py_ingest(data_root, scale, network):
    catalog = pq.read_table(f"{data_root}/{scale}/facility_catalog.parquet").to_pylist()
    responses = pq.read_table(f"{data_root}/{scale}/metric_responses.parquet").to_pylist()
    latest = {}
    for r in responses:
        key = (r["facility_code"], r["metric"])
        if key not in latest or r["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = r
    out = []
    for c in catalog:
        if c["status_id"] != "operating" or (network and c["network_id"] != network):
            continue
        code = c["code"].strip(" ")
        series = {}
        for metric in ("power", "emissions"):
            r = latest.get((code, metric))
            if r is None or r["status_code"] in DENIED or r["status_code"] != 200:
                break
            s = py_first_series(r["body"])
            if s is None:
                break
            series[metric] = s
        if len(series) < 2:
            continue
        unit, power = series["power"]
        _, emissions = series["emissions"]
        loc = c["location"] or {}
        for p, e in zip(power, emissions):
            out.append((c["name"], c["code"], unit, None if p[1] is None else float(p[1]),
                        None if e[1] is None else float(e[1]), p[0], loc.get("lat"), loc.get("lng")))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python(spark, data_root, scale):
    got = [tuple(r) for r in batch.attach_facility(spark, f"{data_root}/{scale}").collect()]
    expected = py_ingest(data_root, scale, None)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
