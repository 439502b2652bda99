"""A load from the metrics service to live status, on the made-up answers of test_ingest."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from test_ingest import body, catalog, responses
from wattgrid.operators import readings
from wattgrid.plans import network_load
from wattgrid.plans.batch import CLEAN_CSV_TIME_FORMAT
from wattgrid.schemas import CLEAN_READINGS
from wattgrid.session import new_run_dir
from wattgrid.sources import api, store


def _report(df):
    return {r.facility_code: (r.power_status, r.emissions_status, r.readings) for r in df.collect()}


EXPECTED = {"ALPHA": (200, 200, 4), "BRAVO": (200, 200, 2), "CHARLIE": (200, 404, 0), "DELTA": (429, 200, 0),
            "ECHO": (200, 200, 0)}


def test_every_listed_facility_is_reported(spark):
    answers = responses(spark).where("NOT (facility_code = 'ECHO' AND metric = 'power')")
    found = network_load.load_readings(api.LandedApi(catalog(spark), answers), new_run_dir(spark, "load"))
    assert _report(found) == {**EXPECTED, "ECHO": (None, 200, 0)}


def test_the_service_is_asked_once_and_failures_cost_only_their_facility(spark):
    calls = spark.sparkContext.accumulator(0)
    series = {m: body((m, [("2026-08-03T00:00:00Z", 1.0)])) for m in ("power", "emissions")}

    def get(path, parameters):
        # Stands in for the service; made up for the test.
        calls.add(1)
        if path == "facilities/":
            listed = [{"code": c, "name": c, "network_id": "EGN", "status_id": "operating", "location": None}
                      for c in ("AA", "BB", "CC")]
            return 200, json.dumps({"data": listed if parameters["status_id"] == "operating" else []})
        if parameters["facility_code"] == "BB":
            raise TimeoutError("no answer")
        return (500, "down") if parameters["facility_code"] == "CC" else (200, series[parameters["metrics"]])

    root = new_run_dir(spark, "load")
    service = api.RestApi(spark, get)
    expected = {"AA": (200, 200, 1), "BB": (0, 0, 0), "CC": (500, 500, 0)}
    assert _report(network_load.load_readings(service, root)) == expected
    asked = calls.value
    assert asked == 7
    assert _report(network_load.load_readings(service, root)) == expected and calls.value == asked


def test_a_catalogue_that_cannot_be_read_gives_an_empty_load(spark):
    for answer in ((200, "<html>"), (503, "busy"), (200, json.dumps({"data": None}))):
        service = api.RestApi(spark, lambda path, parameters, answer=answer: answer)
        assert _report(network_load.load_readings(service, new_run_dir(spark, "load"))) == {}


def test_requests_carry_the_token_and_keep_error_bodies(monkeypatch):
    seen = []

    def urlopen(request, timeout):
        seen.append(request)
        raise urllib.error.HTTPError(request.full_url, 416, "range", {}, BytesIO(b"too long"))

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # A token made up for the test.
    assert api.http_get("http://service/v4/", "made-up")("facilities/", {"network_id": "EGN"}) == (416, "too long")
    assert seen[0].get_header("Authorization") == "Bearer made-up"
    assert seen[0].full_url == "http://service/v4/facilities/?network_id=EGN"


def _status(df):
    return sorted((r.facility_code, r.facility_name, r.unit_code, r.power_mw) for r in df.collect())


@pytest.fixture
def loaded(spark):
    root = new_run_dir(spark, "load")
    service = api.LandedApi(catalog(spark).withColumn("location", F.coalesce(
        "location", F.struct(F.lit(-30.0).alias("lat"), F.lit(150.0).alias("lng")))), responses(spark))
    network_load.load_readings(service, root)
    return root


# The last complete reading of each facility; a code listed with padding is another one.
LIVE = [(" ALPHA ", "Alpha Again", "ALPHA1", 110.0), ("ALPHA", "Alpha Station", "ALPHA1", 110.0),
        ("BRAVO", "Bravo Station", "BRAVO1", -2.5)]


def test_publishing_again_doubles_the_status(spark, loaded):
    assert _status(network_load.bring_live(spark, loaded)) == LIVE
    assert _status(network_load.bring_live(spark, loaded)) == LIVE
    assert _status(network_load.bring_live(spark, loaded, publication=1)) == sorted(LIVE * 2)


def test_readings_of_a_load_are_cleaned_once(spark, loaded, monkeypatch):
    cleaned, clean_rows = [], readings.clean_rows
    monkeypatch.setattr(readings, "clean_rows", lambda raw: cleaned.append(raw) or clean_rows(raw))
    assert _status(network_load.bring_live(spark, loaded)) == LIVE
    assert len(cleaned) == 1
    kept = store.scan_csv(spark, f"{loaded}/clean.csv", CLEAN_READINGS, {"timestampFormat": CLEAN_CSV_TIME_FORMAT})
    expected = clean_rows(store.scan_readings_csv(spark, f"{loaded}/readings.csv"))
    assert sorted(kept.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("step", ["build_warehouse", "publish_load", "run_available", "open_warehouse"])
def test_a_load_resumes_where_it_stopped(spark, loaded, monkeypatch, step):
    def stop(*_, **__):
        raise InterruptedError(step)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(network_load, step, stop)
        network_load.bring_live(spark, loaded)
    for query in spark.streams.active:
        query.stop()
    assert _status(network_load.bring_live(spark, loaded)) == LIVE
    assert store.latest_version(spark, f"{loaded}/warehouse/facilities").endswith("version=0")
