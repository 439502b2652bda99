"""Column functions: number text, time text and message decoding."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from wattgrid.functions.messages import decode_payload
from wattgrid.functions.text import fixed3, html_escape, point_geometry, shortest_decimal_text, value_text
from wattgrid.functions.time import format_iso_utc, local_date, parse_event_time


def test_shortest_decimal_text_matches_python(spark):
    values = [151.0, -32.5, 0.0001, 1e7, 2.82879384806159e17, 0.1 + 0.2, -0.0, 123456.789, 1e-12,
              -27.5, 5e-324, 1.7976931348623157e308, 145.383605, -37.646344]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text("x")).collect()]
    expected = [np.format_float_positional(v, unique=True, trim="0") for v in values]
    assert got == expected


def test_shortest_decimal_text_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(shortest_decimal_text("x")).collect()] == ["nan", "inf", None]


def test_point_geometry_longitude_first(spark):
    df = spark.createDataFrame([(151.0, -32.5)], "lon double, lat double")
    assert df.select(point_geometry("lon", "lat")).first()[0] == "POINT(151.0 -32.5)"


def test_three_decimals_round_half_even_on_binary_value(spark):
    values = [0.0625, 1.0005, -2.5, 2.675, 1234567.8915, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed3("x")).collect()]
    assert got == [format(v, ".3f") for v in values]


def test_value_text_waits_for_missing_values(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(value_text("x", F.lit("MW"))).collect()]
    assert got == ["Waiting for stream", "Waiting for stream", "-2.500 MW"]


def test_html_escape(spark):
    df = spark.createDataFrame([("<b>\"A&B\"</b> it's",), (None,)], "s string")
    got = [r[0] for r in df.select(html_escape("s")).collect()]
    assert got == ["&lt;b&gt;&quot;A&amp;B&quot;&lt;/b&gt; it&#x27;s", ""]


def test_parse_event_time_applies_offsets(spark):
    texts = ["2026-05-09T00:00:00+10:00", "2026-05-09T00:00:00", "2026-05-09T00:00:00Z",
             "2026-05-09T00:05:00+08:00", "soon", "2026-05-09", "2026-05-09T00:00:00.250+10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_event_time("t"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2026-05-08 14:00:00.000", "2026-05-09 00:00:00.000", "2026-05-09 00:00:00.000",
                   "2026-05-08 16:05:00.000", None, "2026-05-09 00:00:00.000", "2026-05-08 14:00:00.250"]


def test_format_iso_utc_round_trips(spark):
    df = spark.createDataFrame([("2026-05-09T00:00:00+10:00",), ("2026-05-09T00:00:00.123456Z",)], "t string")
    out = df.select(format_iso_utc(parse_event_time("t")).alias("iso"))
    assert [r[0] for r in out.collect()] == ["2026-05-08T14:00:00+00:00", "2026-05-09T00:00:00.123456+00:00"]
    back = out.select(parse_event_time("iso")).collect()
    assert back == df.select(parse_event_time("t")).collect()


def test_local_date_at_grid_offset(spark):
    df = spark.createDataFrame([("2026-08-02T14:00:00Z",), ("2026-08-02T13:59:59Z",)], "t string")
    got = [str(r[0]) for r in df.select(local_date(parse_event_time("t"), 600)).collect()]
    assert got == ["2026-08-03", "2026-08-02"]


# The payloads below are made up for the test; they follow the reading
# message layout with one defect each.
BASE = {"facility_name": "Alpha Coal", "facility_code": "ALPHA", "unit_code": "ALPHA1",
        "timestamp": "2026-05-09T00:00:00+10:00", "power_mw": 100.0, "emissions_t": 8.0,
        "lat": -32.5, "lon": 151.0}


def _payload(**changes) -> bytes:
    body = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


_DROP = object()


def test_decode_acceptance_rules(spark):
    cases = [
        ("plain", _payload(), None),
        ("extra key", _payload(qos=0), None),
        ("numeric text", _payload(power_mw="1.5"), None),
        ("bare NaN", _payload(power_mw=float("nan")), None),
        ("quoted NaN", _payload(power_mw="NaN"), None),
        ("null unit", _payload(unit_code=None), None),
        ("null code", _payload(facility_code=None), None),
        ("null time", _payload(timestamp=None), None),
        ("reordered", json.dumps(dict(reversed(list(BASE.items())))).encode(), None),
        ("no unit", _payload(unit_code=_DROP), "missing_key"),
        ("null power", _payload(power_mw=None), "bad_number"),
        ("text power", _payload(power_mw="abc"), "bad_number"),
        ("boolean power", _payload(power_mw=True), "bad_number"),
        ("soon", _payload(timestamp="soon"), "bad_time"),
        ("cut off", _payload()[:40], "not_json"),
        ("array", b'["Alpha Coal", "ALPHA"]', "not_json"),
        ("empty", b"", "not_json"),
        ("blank", b"   ", "not_json"),
        ("bad utf8", b'{"facility_name": "\xff\xfe"}', "bad_utf8"),
        ("repeated key", b'{"facility_name": "A", "facility_name": "B", "facility_code": "X", "unit_code": "U",'
                         b' "timestamp": null, "power_mw": 1, "emissions_t": 2, "lat": 3, "lon": 4}', None),
    ]
    df = spark.createDataFrame([(i, bytearray(p)) for i, (_, p, _) in enumerate(cases)], "id int, payload binary")
    rows = {r["id"]: r for r in decode_payload(df).collect()}
    for i, (label, _, reason) in enumerate(cases):
        assert rows[i]["reject_reason"] == reason, label
    assert rows[2]["power_mw"] == 1.5
    assert np.isnan(rows[3]["power_mw"]) and np.isnan(rows[4]["power_mw"])
    assert rows[5]["unit_code"] is None and rows[7]["event_time"] is None
    assert rows[19]["facility_name"] == "B"
    assert all(rows[i]["facility_code"] is None for i in range(9, 19))
