"""Generation by technology, region and margin, reload plans and forecasts,
on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wattgrid.operators import forecast, generation
from wattgrid.plans import batch
from wattgrid.schemas import CLEAN_READINGS, FACILITY_CATALOG, METRIC_RESPONSES, UNIT_REGISTRY
from wattgrid.sources import api

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 8, 3, 12, 0, tzinfo=UTC)


def _after(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def _catalog(spark, networks):
    return spark.createDataFrame([(c, c, n, "operating", None, NOON) for c, n in networks], FACILITY_CATALOG)


def _clean(spark, rows):
    """Rows of (facility, unit, power, emissions, minutes after noon)."""
    return spark.createDataFrame([(f, f, u, p, e, _after(m), -33.0, 150.0) for f, u, p, e, m in rows], CLEAN_READINGS)


def test_technology_follows_the_register(spark):
    registry = spark.createDataFrame([
        ("A1 ", "A", "gas", 120.0, _after(-60)), ("A1", "A", "gas", 120.0, _after(-60)), ("A1", "A", "gas", 240.0, _after(5)),
        ("A1", "A", None, 900.0, _after(5)), ("A1", "A", "coal", float("nan"), _after(5)),
        ("B1", "B", "wind", 60.0, _after(5)), ("B1", "B", "solar", 60.0, _after(5))], UNIT_REGISTRY)
    # A1 is delivered twice at noon: 60 and 180 MW count as one reading of 120.
    clean = _clean(spark, [("A", "A1", 60.0, 1.0, 0), ("A", " A1", 180.0, 3.0, 0), ("A", "A1", 120.0, 2.0, 5),
                           ("B", "B1", 60.0, 0.0, 0), ("B", "B1", -12.0, 0.0, 5)])
    found = generation.daily_technology_report(clean, _catalog(spark, [("A", "EGN")]), registry).collect()
    day = dt.date(2026, 8, 3)
    assert {tuple(r) for r in found} == {(day, "EGN", "gas", 1, 20.0, 4.0, 20 / 30), (day, None, None, 1, 5.0, 0.0, None),
                                         (day, None, "wind", 1, 0.0, 0.0, 0.0)}


def test_marginal_rate_is_the_slope_over_changes(spark):
    # Energy changes by 1, 2 and -1 MWh and emissions by half of that; the gap before minute 25 gives no change.
    a = [("A", "A1", p, e, m) for p, e, m in [(12.0, 1.0, 0), (24.0, 1.5, 5), (48.0, 2.5, 10), (36.0, 2.0, 15), (99.0, 9.0, 25)]]
    steady = [("W", "W1", 12.0, 1.0, 0), ("W", "W1", 12.0, 2.0, 5)]
    found = generation.marginal_emission_rate(_clean(spark, a + steady), _catalog(spark, [("A", "EGN"), ("W", "WGN")]))
    assert sorted(tuple(r) for r in found.collect()) == [("EGN", 22, 3, pytest.approx(0.5)), ("WGN", 20, 1, None)]


def test_places_meet_across_the_date_line_and_count_once(spark):
    places = [("A", 0.0, 179.9), ("B", 0.0, -179.9), ("C", 0.0, 179.9), ("C", 0.1, 179.9), ("D", 0.0, 170.0), ("N", 89.9, 0.0),
              ("S", 89.9, 180.0)]
    clean = spark.createDataFrame([(c, c, c + "1", 12.0, 1.0, NOON, lat, lon) for c, lat, lon in places], CLEAN_READINGS)
    found = {tuple(r) for r in generation.emissions_around_facilities(clean).collect()}
    assert found == {(c, lat, lon, *((1, 1.0, 1.0) if c == "D" else (2, 2.0, 2.0) if c in "NS" else (3, 4.0, 4.0)))
                     for c, lat, lon in places}
    assert {r.facilities for r in generation.emissions_around_facilities(clean, 30_000).collect()} == {6}
    alone = generation.emissions_around_facilities(clean, 0).where("facility_code = 'A'").first()
    assert (alone.facilities, alone.energy_mwh) == (2, 3.0)


def test_reload_asks_for_the_days_with_gaps(spark):
    def body(units):
        return json.dumps({"data": [{"results": [{"columns": {"unit_code": u}, "data": points} for u, points in units]}]})

    def day(date, skip=0):
        start = dt.datetime.fromisoformat(date)
        return [[(start + dt.timedelta(minutes=5 * i)).isoformat(), None if i < skip else 1.0] for i in range(288)]

    def answer(i, code, metric, status, text, minute=0):
        return (i, code, metric, "EGN", "5m", "2026-08-03T00:00:00", "2026-08-05T00:00:00", status, _after(minute), text)

    full = day("2026-08-03") + day("2026-08-04")
    responses = spark.createDataFrame([
        answer(1, "A", "power", 200, body([("A1", full), ("A2", day("2026-08-03", skip=3))])),
        answer(2, "A", "emissions", 200, body([("A1", full)])), answer(3, "B", "power", 200, body([("B1", full)])),
        answer(4, "B", "power", 416, "range too long", 5), answer(5, "B", "emissions", 200, body([(None, [])])),
    ], METRIC_RESPONSES)
    catalog = _catalog(spark, [("A", "EGN"), (" A", "EGN"), ("B", "EGN"), ("W", "WGN")])
    found = api.plan_reload_requests(catalog, responses, date_end="2026-08-05T00:00:00").collect()
    assert all((r.network, r.interval) == ("EGN", "5m") and r.date_end > r.date_start for r in found)
    first, second = "2026-08-03T00:00:00", "2026-08-04T00:00:00"
    assert {(r.facility_code, r.metric, r.date_start, r.missing) for r in found} == {
        ("A", "power", first, 3), ("A", "power", second, 288), ("B", "power", first, 288), ("B", "power", second, 288),
        ("B", "emissions", first, 288), ("B", "emissions", second, 288)}


def test_forecast_weighs_recent_days_and_ignores_later_readings(spark):
    day = 24 * 60
    rows = [("A", "A1", _after(-day), 10.0), ("A", "A1", _after(-2 * day), 19.0), ("A", "A1", _after(-day + 5), 40.0),
            ("A", "A1", _after(-day + 5), 60.0), ("A", "A1", _after(0), 999.0), ("A", "A1", _after(-5), float("nan")),
            ("B", "B1", _after(5), 7.0), ("C", "C1", _after(-1000 * day), -3.0)]
    readings = spark.createDataFrame(rows, "facility_code string, unit_code string, event_time timestamp, power_mw double")
    found = {(r.unit_code, r.minute): r.forecast_mw for r in forecast.forecast_unit_output(readings, NOON).withColumn(
        "minute", (F.unix_timestamp("event_time") - int(NOON.timestamp())) / 60).collect()}
    assert len(found) == 2 * 288 and {m for _, m in found} == {5.0 * i for i in range(288)}
    assert found["A1", 0] == pytest.approx(14.0) and found["A1", 5] == pytest.approx(50.0)
    assert found["A1", 10] == pytest.approx(32.0) and found["C1", 100] == pytest.approx(-3.0)


@pytest.mark.parametrize("days_back", [0, 1, 2])
def test_forecast_beats_repeating_the_day_before(spark, data_root, days_back):
    data_dir = f"{data_root}/sf0.01"
    cutoff = forecast.FORECAST_CUTOFF - dt.timedelta(days=days_back)
    keys = ["facility_code", "unit_code", "event_time"]
    read = batch.complete_unit_readings(spark, data_dir).where("power_mw IS NOT NULL").groupBy(*keys).agg(
        F.avg("power_mw").alias("mw"))
    before = read.select(*keys[:2], (F.col("event_time") + F.expr("INTERVAL 24 HOURS")).alias("event_time"),
                         F.col("mw").alias("before"))
    errors = (batch.forecast_unit_output(spark, data_dir, cutoff).join(read, keys).join(before, keys)
              .agg(F.sum(F.abs(F.col("forecast_mw") - F.col("mw"))), F.sum(F.abs(F.col("before") - F.col("mw")))).first())
    assert errors[0] < errors[1], errors
