"""The stored warehouse: names that last, facts that are added to and replaced by date."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from wattgrid.plans import warehouse_build as build
from wattgrid.schemas import RAW_READINGS, RECEIVED_LOG, SOURCED_MEASUREMENTS
from wattgrid.session import new_run_dir
from wattgrid.sources import dated, names, store

UTC = dt.timezone.utc


def _raw(spark, rows):
    return spark.createDataFrame([(f"{c} site", c, f"{c}1", p, 0.5, t, -33.0, 150.0) for c, t, p in rows], RAW_READINGS)


def _log(spark, rows):
    arrived = dt.datetime(2026, 8, 9, tzinfo=UTC)
    return spark.createDataFrame(
        [(arrived, t, "x", c, f"{c}1", p, 0.5, -33.0, 150.0, "POINT(150 -33)") for c, t, p in rows], RECEIVED_LOG)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, tzinfo=UTC)


def test_a_later_session_answers_from_names_alone(spark):
    root = new_run_dir(spark, "warehouse")
    build.build_warehouse(spark, _raw(spark, [("AA", "2026-08-03T00:00:00Z", 1.0), ("BB", "2026-08-03T00:00:00Z", 2.0)]), root)
    log = store.init_log(spark, f"{root}/{build.LOG_TABLE}")
    # The folder is all that a later session gets, even at another place.
    moved = new_run_dir(spark, "moved")
    shutil.copytree(root, moved)

    later = spark.newSession()
    assert not later.catalog.tableExists("facilities")
    assert set(names.open_warehouse(later, root)) >= {"facilities", "facility_units", build.FACT_TABLE, build.LATEST_VIEW}
    status = "SELECT facility_code, event_time FROM latest_facility_status"
    assert later.sql(status).count() == 0
    store.append_rows(_log(spark, [("AA", _at(3), 1.0), ("AA", _at(4), 1.0), ("AA", _at(4), 1.0)]), log)
    assert later.sql(status).count() == 2
    joined = later.sql("SELECT count(*) FROM facilities JOIN power_emissions_measurements USING (facility_code)")
    assert joined.first()[0] == 2

    names.open_warehouse(later, moved)
    assert later.sql(status).count() == 0 and later.table("facility_units").count() == 2


def test_rebuilding_keeps_the_log_unless_it_is_reset(spark):
    root, raw = new_run_dir(spark, "warehouse"), _raw(spark, [("AA", "2026-08-03T00:00:00Z", 1.0)])
    build.build_warehouse(spark, raw, root)
    store.append_rows(_log(spark, [("AA", _at(3), 1.0)]), store.init_log(spark, f"{root}/{build.LOG_TABLE}"))
    build.build_warehouse(spark, raw, root)
    assert spark.table(build.LATEST_VIEW).count() == 1 and spark.table(build.FACT_TABLE).count() == 1
    build.build_warehouse(spark, raw, root, reset_log=True)
    assert spark.table(build.LATEST_VIEW).count() == 0


@pytest.fixture
def facts(spark):
    """Two days of AA and one of BB."""
    location = new_run_dir(spark, "facts")
    rows = [(_at(3), "AA", "AA1", 1.0, 0.5), (_at(3), "AA", "AA1", 1.0, 0.5), (_at(4), "AA", "AA1", 2.0, 0.5),
            (_at(5), "BB", "BB1", 3.0, 0.5)]
    build.store_measurements(spark.createDataFrame(
        rows, "event_time timestamp, facility_code string, unit_code string, power_mw double, emissions_t double"), location)
    return location


def _held(df, last):
    return sorted((r["event_time"].astimezone(UTC).day, r["facility_code"], r["power_mw"], r[last]) for r in df.collect())


def test_backfill_adds_each_streamed_reading_once(spark, facts):
    stored = [(3, "AA", 1.0, "load"), (3, "AA", 1.0, "load"), (4, "AA", 2.0, "load"), (5, "BB", 3.0, "load")]
    log = _log(spark, [("AA", _at(3), 9.0),                                     # stored already, disagrees
                       (" AA ", _at(6), 4.0), ("AA", _at(6), 4.0),              # a replay with padding
                       ("AA", _at(6), 5.0), ("BB", _at(6), float("nan")), ("BB", None, 1.0)])
    expected = sorted(stored + [(6, "AA", 4.0, "stream"), (6, "AA", 5.0, "stream")])
    # The padded unit code differs from the stored one only by its padding.
    log = log.withColumn("unit_code", F.concat(F.trim("facility_code"), F.lit("1 ")))
    assert _held(build.backfill_measurements(log.where("power_mw <> 5"), facts), "source") == expected[:-1]
    assert _held(build.backfill_measurements(log, facts), "source") == expected
    assert _held(build.backfill_measurements(log, facts), "source") == expected


def test_an_update_rewrites_only_the_dates_it_touches(spark, facts):
    load = spark.createDataFrame(
        [(_at(3), "AA", "AA1", 1.0, 0.5), (_at(3, 1), "AA", "AA1", 7.0, 0.5), (_at(4), "AA", "AA1", 8.0, 0.5),
         (_at(4), "AA", "AA1", 2.0, 0.5)], "event_time timestamp, facility_code string, unit_code string, "
                                           "power_mw double, emissions_t double")
    before = set(dated.read(spark, facts, SOURCED_MEASUREMENTS).inputFiles())
    found = _held(build.update_measurements(load, facts), "change")
    assert found == [(3, "AA", 1.0, "same"), (3, "AA", 7.0, "added"), (4, "AA", 2.0, "revised"), (4, "AA", 8.0, "revised"),
                     (5, "BB", 3.0, "kept")]
    after = dated.read(spark, facts, SOURCED_MEASUREMENTS)
    assert {f for f in after.inputFiles() if "2026-08-05" in f} == {f for f in before if "2026-08-05" in f}
    assert {c for *_, c in _held(build.update_measurements(load, facts), "change")} == {"same", "kept"}
    assert sorted(after.select("power_mw").collect()) == sorted(
        dated.read(spark, facts, SOURCED_MEASUREMENTS).select("power_mw").collect())


def test_dates_are_opened_alone(spark, facts):
    one = dated.read(spark, facts, SOURCED_MEASUREMENTS, ["2026-08-04"])
    assert one.count() == 1 and all("2026-08-04" in f for f in one.inputFiles())
    assert dated.read(spark, facts, SOURCED_MEASUREMENTS, ["2026-08-04"], other=True).count() == 3
    assert dated.read(spark, facts, SOURCED_MEASUREMENTS, []).count() == 0
