"""From catalogue and API responses to raw readings, on hand-made responses
(facilities, codes and bodies are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wattgrid.operators import ingest
from wattgrid.schemas import FACILITY_CATALOG, METRIC_RESPONSES
from wattgrid.sources import api

T0, T1, T2 = "2026-05-09T00:00:00+10:00", "2026-05-09T00:05:00+10:00", "2026-05-09T00:10:00+10:00"
FETCHED = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)


def body(*series):
    return json.dumps({"data": [{"results": [
        {"columns": {"unit_code": unit}, "data": [[t, v] for t, v in points]} for unit, points in series]}]})


def catalog(spark):
    rows = [
        (code, f"{code.title()} Station", "EGN", "operating", {"lat": -30.0, "lng": 150.0}, FETCHED)
        for code in ["ALPHA", "BRAVO", "CHARLIE", "DELTA", "ECHO"]
    ] + [(" ALPHA ", "Alpha Again", "EGN", "operating", None, FETCHED),
         ("GOLF", "Golf", "WGN", "operating", {"lat": -31.0, "lng": 116.0}, FETCHED),
         ("HOTEL", "Hotel", "EGN", "retired", {"lat": -31.0, "lng": 116.0}, FETCHED)]
    return spark.createDataFrame(rows, FACILITY_CATALOG)


def responses(spark):
    def row(rid, code, metric, status, text, minutes=0):
        return (rid, code, metric, "EGN", "5m", "2026-05-09T00:00:00", "2026-05-10T00:00:00", status,
                FETCHED + dt.timedelta(minutes=minutes), text)
    rows = [
        row(1, "ALPHA", "power", 200, body(("ALPHA1", [(T0, 100), (T1, 110), (T2, 120)]), ("ALPHA2", [(T0, 5)]))),
        row(2, "ALPHA", "emissions", 200, body(("ALPHA1", [(T0, 8), (T1, 9)]))),
        row(3, "BRAVO", "power", 200, body(("BRAVO1", [(T0, None), (T1, -2.5)]))),
        row(4, "BRAVO", "emissions", 200, body(("BRAVO1", [(T1, 0), (T2, 0.5)]))),
        row(5, "CHARLIE", "power", 200, body(("CHARLIE1", [(T0, 7)]))),
        row(6, "CHARLIE", "emissions", 404, '{"error": "not found"}'),
        row(7, "DELTA", "power", 429, "Too Many Requests"),
        row(8, "DELTA", "emissions", 200, body(("DELTA1", [(T0, 1)]))),
        row(9, "ECHO", "power", 200, json.dumps({"data": [{"results": []}]})),
        row(10, "ECHO", "emissions", 200, body(("ECHO1", [(T0, 1)]))),
        row(11, "GOLF", "power", 503, "<html>busy</html>"),
        row(12, "GOLF", "power", 200, body(("GOLF1", [(T0, 3)])), minutes=5),
        row(13, "GOLF", "emissions", 200, body(("GOLF1", [(T0, 0.25)]))),
    ]
    return spark.createDataFrame(rows, METRIC_RESPONSES)


def test_ingest_pairs_by_position_and_rejects_unusable(spark):
    out = ingest.ingest_readings(catalog(spark), responses(spark), "EGN").collect()
    got = sorted((r.facility_code, r.unit_code, r.timestamp, r.power_mw, r.emissions_t) for r in out
                 if r.facility_code.strip() in ("ALPHA", "BRAVO"))
    assert got == sorted([
        ("ALPHA", "ALPHA1", T0, 100.0, 8.0), ("ALPHA", "ALPHA1", T1, 110.0, 9.0),
        (" ALPHA ", "ALPHA1", T0, 100.0, 8.0), (" ALPHA ", "ALPHA1", T1, 110.0, 9.0),
        ("BRAVO", "BRAVO1", T0, None, 0.0), ("BRAVO", "BRAVO1", T1, -2.5, 0.5)])
    assert {r.facility_code.strip() for r in out} == {"ALPHA", "BRAVO"}
    padded = [r for r in out if r.facility_code == " ALPHA "]
    assert all(r.lat is None and r.facility_name == "Alpha Again" for r in padded)


def test_all_networks_use_latest_retry(spark):
    out = ingest.attach_facility(catalog(spark), responses(spark)).collect()
    golf = [(r.power_mw, r.emissions_t, r.lat) for r in out if r.facility_code == "GOLF"]
    assert golf == [(3.0, 0.25, -31.0)]


def test_a_busy_answer_with_a_usable_body_counts_outside_the_load(spark):
    late = responses(spark).withColumn("status_code", F.when(F.col("request_id") == 3, 503).otherwise(F.col("status_code")))
    attached = {r.facility_code for r in ingest.attach_facility(catalog(spark), late).collect()}
    loaded = {r.facility_code for r in ingest.ingest_readings(catalog(spark), late).collect()}
    assert attached == {" ALPHA ", "ALPHA", "BRAVO", "GOLF"} and loaded == {" ALPHA ", "ALPHA"}


def test_drop_failed_fetches_keeps_429(spark):
    kept = {(r.facility_code, r.metric) for r in ingest.drop_failed_fetches(responses(spark)).collect()}
    assert ("DELTA", "power") in kept and ("CHARLIE", "power") not in kept


def test_extract_and_explode(spark):
    series = {r.request_id: r for r in ingest.extract_series(responses(spark)).collect()}
    assert series[1].unit_code == "ALPHA1" and series[1].n_points == 3 and series[1].last_time == T2
    assert 9 not in series and 7 not in series and 6 not in series
    points = ingest.explode_points(responses(spark)).collect()
    assert len([p for p in points if p.request_id == 1]) == 4
    assert [p.value for p in points if p.request_id == 3] == [None, -2.5]


def test_pair_metrics_cut_to_shorter(spark):
    pairs = sorted((r.facility_code, r.pos, r.power_mw, r.emissions_t)
                   for r in ingest.pair_metrics(responses(spark)).collect())
    assert ("ALPHA", 2, 120.0, None) not in pairs
    assert [p for p in pairs if p[0] == "ALPHA"] == [("ALPHA", 0, 100.0, 8.0), ("ALPHA", 1, 110.0, 9.0)]


def test_facilities_without_readings(spark):
    reasons = {r.facility_code: r.reason
               for r in ingest.facilities_without_readings(catalog(spark), responses(spark)).collect()}
    assert reasons == {"CHARLIE": "denied", "DELTA": "unusable", "ECHO": "unusable"}


def test_fetch_outcomes(spark):
    out = {(r.metric, r.outcome): r.responses for r in ingest.fetch_outcome_summary(responses(spark)).collect()}
    assert out[("power", "empty")] == 1 and out[("power", "http_429")] == 1 and out[("emissions", "http_404")] == 1


def test_plan_and_fetch_in_parallel(spark):
    requests = api.plan_requests(catalog(spark), "EGN")
    assert requests.count() == 10

    def fake_fetch(request):
        # A stand-in for the metrics API, made up for the test.
        if request["facility_code"] == "ECHO":
            raise TimeoutError("no answer")
        return 200, json.dumps({"code": request["facility_code"], "metric": request["metric"]})

    fetched = {(r.facility_code, r.metric): r for r in api.fetch_responses(requests, fake_fetch, 3).collect()}
    assert len(fetched) == 10
    assert fetched[("ECHO", "power")].status_code == 0
    assert json.loads(fetched[("ALPHA", "emissions")].body)["metric"] == "emissions"


def test_catalog_documents_unwrap(spark):
    from wattgrid.operators.warehouse import scan_catalog_documents
    # A catalogue document made up for the test.
    doc = json.dumps({"data": [
        {"code": "ALPHA", "name": "Alpha Coal", "network_id": "EGN", "status_id": "operating",
         "location": {"lat": -32.5, "lng": 151.0}},
        {"code": "BRAVO", "name": None, "location": None}]})
    rows = scan_catalog_documents(spark.createDataFrame([(doc,)], "value string")).collect()
    assert [(r.code, r.name, r.location and r.location.lng) for r in rows] == [
        ("ALPHA", "Alpha Coal", 151.0), ("BRAVO", None, None)]


def test_window_coverage_uses_the_network_time_zone(spark):
    # Made-up responses: three of four steps have a value, one point lies before the window.
    body = json.dumps({"data": [{"results": [{"columns": {"unit_code": "U1"}, "data": [
        ["2026-08-03T00:00:00", 1.0], ["2026-08-02T14:05:00Z", 2.0], ["2026-08-03T00:10:00+10:00", None],
        ["2026-08-03T00:15:00", 3.0], ["2026-08-02T23:55:00", 4.0], ["soon", 5.0]]},
        {"columns": {"unit_code": "U2"}, "data": []}]}]})
    rows = [(1, "A", "power", "EGN", "2026-08-03T00:00:00", "2026-08-03T00:20:00", 200, body),
            (2, "A", "power", "EGN", "soon", "2026-08-03T00:20:00", 200, body),
            (3, "A", "power", "EGN", "2026-08-03", "2026-08-04", 500, body)]
    responses = spark.createDataFrame(rows, "request_id long, facility_code string, metric string, network_id string, "
                                            "date_start string, date_end string, status_code int, body string")
    found = {(r.request_id, r.unit_code): (r.expected, r.missing, r.outside)
             for r in ingest.response_window_coverage(responses).collect()}
    assert found == {(1, "U1"): (4, 1, 1), (1, "U2"): (4, 4, 0), (2, "U1"): (None,) * 3, (2, "U2"): (None,) * 3}


def test_series_stay_in_one_row(spark):
    # Made up: one unit's points in two blocks, one instant twice, and a text that is no time.
    blocks = [[["2026-08-03T00:00:00", 1], ["2026-08-03T00:05:00", None], ["soon", 2]], [["2026-08-03T00:00:00", 3]]]
    body = json.dumps({"data": [{"results": [{"columns": {"unit_code": "A1"}, "data": b}]} for b in blocks]})
    responses = spark.createDataFrame(
        [(1, "A", "power", "EGN", "2026-08-03T00:00:00", "2026-08-04T00:00:00", 200, body)],
        "request_id bigint, facility_code string, metric string, network_id string, date_start string, "
        "date_end string, status_code int, body string")
    [series] = ingest.series_values(responses).collect()
    assert len(series["valued"]) == 1 and len(series["seen"]) == 2
    [row] = ingest.response_window_coverage(responses).collect()
    assert (row["expected"], row["missing"], row["outside"]) == (288, 287, 0)


def test_bodies_stay_where_they_were_read(spark):
    responses = spark.createDataFrame(
        [(1, "A", "power", "2026-08-03", "{}")],
        "request_id bigint, facility_code string, metric string, fetched_at string, body string")
    plan = ingest.latest_responses(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
