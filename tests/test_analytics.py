"""Analytics on a small table with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wattgrid.operators import analytics
from wattgrid.schemas import CLEAN_READINGS

UTC = dt.timezone.utc


def _at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, minute, tzinfo=UTC)


@pytest.fixture(scope="module")
def clean(spark):
    # Two units of A (one with padding), and a battery B that charges; 14:00 UTC starts the grid's next day.
    rows = [("A", "A", "A1", 60.0, 6.0, _at(3, 13, 55)), ("A", " A", "A1 ", 120.0, 12.0, _at(3, 14)),
            ("A", "A", "A2", 24.0, 0.0, _at(3, 14)), ("B", "B", "B1", -12.0, 0.0, _at(3, 14)),
            ("B", "B", "B1", 12.0, 0.0, _at(3, 14, 5))]
    return spark.createDataFrame([(*r, -33.0, 150.0) for r in rows], CLEAN_READINGS)


def _rows(df):
    return sorted(tuple(v.astimezone(UTC).hour * 100 + v.minute if isinstance(v, dt.datetime)
                        else v.day if isinstance(v, dt.date) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job,expected", [
    (analytics.hourly_facility_energy, [("A", 1300, 1, 5.0, 6.0), ("A", 1400, 2, 12.0, 12.0), ("B", 1400, 2, 0.0, 0.0)]),
    (analytics.daily_facility_totals,
     [("A", 3, 1, 1, 5.0, 6.0, 60.0), ("A", 4, 2, 2, 12.0, 12.0, 120.0), ("B", 4, 2, 1, 0.0, 0.0, 12.0)]),
    (analytics.emissions_intensity, [("A", 17.0, 18.0, 18 / 17), ("B", 1.0, 0.0, 0.0)]),
    (analytics.top_emitters, [("A", 18.0, 1), ("B", 0.0, 2)]),
    (analytics.peak_power_per_unit, [("A1", "A", 1400, 120.0), ("A2", "A", 1400, 24.0), ("B1", "B", 1405, 12.0)]),
    (analytics.network_output_by_interval,
     [(1355, 1, 60.0, 60.0, 6.0), (1400, 3, 132.0, 144.0, 12.0), (1405, 1, 12.0, 12.0, 0.0)])])
def test_worked_results(clean, job, expected):
    found = _rows(job(clean))
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected):
        assert row == pytest.approx(wanted) if all(isinstance(v, (int, float)) for v in row) else all(
            a == (b if isinstance(b, str) else pytest.approx(b)) for a, b in zip(row, wanted, strict=True))


@pytest.fixture(scope="module")
def gappy(spark):
    # One unit, read twice at 1:05 (12 and 36 MW, under another name), silent at 1:10 and 1:15.
    rows = [("Old", 0.0, 0), ("Old", 12.0, 5), ("New", 36.0, 5), ("New", 0.0, 20), ("New", 0.0, 25)]
    return spark.createDataFrame([(n, "G", "G1", p, 0.0, _at(4, 1, m), -33.0, 150.0) for n, p, m in rows], CLEAN_READINGS)


@pytest.mark.parametrize("job,expected", [
    (analytics.missing_intervals, [("G1", 110, 115, 2)]),
    (analytics.unit_ramp_rates, [("G1", 2, 24.0, 0.0, 12.0)]),
    (analytics.conflicting_readings, [("G1", 105, 2, 2, 12.0, 36.0)]),
    (lambda clean: analytics.zero_output_runs(clean, 2), [("G1", 120, 125, 2)]),
    (analytics.rolling_hour_power,
     [("G1", 100, 0.0, 0.0, 1), ("G1", 105, 24.0, 12.0, 2), ("G1", 120, 0.0, 8.0, 3), ("G1", 125, 0.0, 6.0, 4)]),
    (analytics.fill_missing_intervals,
     [("G1", 100, 0.0, False), ("G1", 105, 24.0, False), ("G1", 110, 24.0, True), ("G1", 115, 24.0, True),
      ("G1", 120, 0.0, False), ("G1", 125, 0.0, False)]),
    (analytics.renamed_facilities, [("G", ["New", "Old"], 2, 5)])])
def test_worked_results_of_a_unit_with_gaps(gappy, job, expected):
    assert _rows(job(gappy)) == expected


def test_pairs_with_one_reading_are_dropped_before_comparing(spark):
    rows = [("A", "AA", " A1", 1.0), ("A", "AA", "A1", 2.0), ("A", "AA", "A2", 1.0), ("A", "AA", "A3", 1.0),
            ("A", "AA", "A3 ", 1.0)]
    clean = spark.createDataFrame(rows, "facility_name string, facility_code string, unit_code string, power_mw double"
                                  ).selectExpr("*", "0D AS emissions_t", "timestamp'2026-08-03' AS timestamp",
                                               "-33D AS lat", "150D AS lon")
    found = analytics.conflicting_readings(clean)
    assert [tuple(r)[2:] for r in found.select("unit_code", "timestamp", "rows", "versions", "min_power_mw", "max_power_mw"
                                               ).collect()] == [(2, 2, 1.0, 2.0)]
    assert "Window" in found._jdf.queryExecution().optimizedPlan().toString()
