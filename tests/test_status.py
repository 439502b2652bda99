"""Latest status, fallback, markers and viewport over a small hand-made log
that grows batch by batch (facilities and codes are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattgrid.operators import status as st
from wattgrid.plans.warehouse_build import register_latest_view
from wattgrid.schemas import FACILITIES, RECEIVED_LOG
from wattgrid.session import new_run_dir
from wattgrid.sources import store

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 8, 14, 0, tzinfo=UTC)
T1, T2 = T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10)
POS = {"ALPHA": (-32.5, 151.0), "BRAVO": (-34.0, 139.0), "CHARLIE": (None, None), None: (-30.0, 150.0)}
NAMES = {"ALPHA": "Alpha Coal", "BRAVO": 'Bravo "B", Battery', "CHARLIE": "Charlie Wind", None: "Nobody"}
BATCHES = [
    [],
    [("ALPHA", "ALPHA1", T1, 110.0), ("BRAVO", "BRAVO1", T0, 1.0)],
    [("ALPHA", "ALPHA2", T1, 50.0), ("ALPHA", "ALPHA1", T0, 100.0), ("ALPHA", "ALPHA1", T1, 110.0)],
    [("BRAVO", "BRAVO1", T2, -2.5), (None, "X1", T2, 1.0), ("CHARLIE", "CHARLIE1", None, 7.0)],
]


def log_rows(batches):
    rows = []
    for i, batch in enumerate(batches):
        for code, unit, t, power in batch:
            lat, lon = POS[code]
            rows.append((T2 + dt.timedelta(hours=i), t, NAMES[code], code, unit, power, 0.0, lat, lon, None))
    return rows


def facilities(spark):
    return spark.createDataFrame([
        ("ALPHA", "Alpha Coal", -32.5, 151.0, "POINT(151.0 -32.5)"),
        ("BRAVO", 'Bravo "B", Battery', -34.0, 139.0, "POINT(139.0 -34.0)"),
    ], FACILITIES)


@pytest.mark.parametrize("upto,expected", [
    (1, 0),
    (2, 2),
    (3, 4),
    (4, 4),
])
def test_status_after_each_batch(spark, upto, expected):
    log = spark.createDataFrame(log_rows(BATCHES[:upto]), RECEIVED_LOG)
    rows = st.latest_status(log).collect()
    assert len(rows) == expected
    if upto >= 3:
        alpha = sorted((r.unit_code, r.power_mw) for r in rows if r.facility_code == "ALPHA")
        assert alpha == [("ALPHA1", 110.0), ("ALPHA1", 110.0), ("ALPHA2", 50.0)]
    if upto == 4:
        assert [r.event_time for r in rows if r.facility_code == "BRAVO"] == [T2.replace(tzinfo=None)]


def test_fallback_until_first_status(spark):
    empty = spark.createDataFrame([], RECEIVED_LOG)
    fb = st.fallback_facilities(facilities(spark))
    shown = st.status_or_fallback(st.latest_status(empty), fb).collect()
    assert sorted(r.facility_code for r in shown) == ["ALPHA", "BRAVO"]
    assert all(r.unit_code is None and r.power_mw is None for r in shown)
    count = st.status_table_facility_count(st.latest_status(empty), fb).first()
    assert (count.shown_rows, count.facilities, count.source) == (2, 2, "fallback")
    view = st.map_viewport(st.status_or_fallback(st.latest_status(empty), st.fallback_facilities(
        facilities(spark).filter(F.lit(False))))).first()
    assert (view.centre_lat, view.centre_lon, view.zoom) == (-25.0, 134.0, 4)


def test_markers_and_viewport_after_last_batch(spark):
    log = spark.createDataFrame(log_rows(BATCHES), RECEIVED_LOG)
    shown = st.status_or_fallback(st.latest_status(log), st.fallback_facilities(facilities(spark)))
    view = st.map_viewport(shown).first()
    assert (view.centre_lat, view.centre_lon, view.zoom) == (-32.875, 148.0, 5)
    markers = st.facility_markers(shown, "power").collect()
    assert len(markers) == 4
    bravo = [m for m in markers if m.facility_code == "BRAVO"][0]
    assert bravo.value_text == "-2.500 MW"
    assert "Bravo &quot;B&quot;, Battery" in bravo.popup_html and "&quot;" in bravo.tooltip
    emissions = st.facility_markers(shown, "emissions").collect()
    assert {m.value_text for m in emissions} == {"0.000 t"}
    with pytest.raises(ValueError):
        st.facility_markers(shown, "voltage")


def test_status_table_orders_by_name(spark):
    log = spark.createDataFrame(log_rows(BATCHES), RECEIVED_LOG)
    table = st.status_table(st.latest_status(log), n=3).collect()
    assert [r.pos for r in table] == [1, 2, 3]
    assert [r.facility_name for r in table] == ["Alpha Coal"] * 3


def test_tie_report_and_staleness(spark):
    log = spark.createDataFrame(log_rows(BATCHES), RECEIVED_LOG)
    ties = st.status_tie_report(st.latest_status(log)).collect()
    assert [(r.facility_code, r.status_rows, r.units, r.repeats) for r in ties] == [("ALPHA", 3, 2, 1)]
    stale = {r.facility_code: r.lag_minutes for r in st.facility_staleness(log).collect()}
    assert stale == {"ALPHA": 5, "BRAVO": 0}


def test_view_sees_rows_appended_later(spark):
    location = new_run_dir(spark, "log-view")
    log_path = store.init_log(spark, location)
    view = register_latest_view(spark, log_path, "latest_test_status")
    assert view.count() == 0
    store.append_rows(spark.createDataFrame(log_rows(BATCHES[:2]), RECEIVED_LOG), log_path)
    assert spark.table("latest_test_status").count() == 2
    store.append_rows(spark.createDataFrame(log_rows(BATCHES[2:3]), RECEIVED_LOG), log_path)
    assert spark.table("latest_test_status").count() == 4
    assert store.init_log(spark, location) == log_path
    fresh = store.init_log(spark, location, reset=True)
    assert fresh != log_path
    assert register_latest_view(spark, fresh, "latest_test_status").count() == 0
    assert spark.read.parquet(log_path).count() == 5


def test_replacing_a_table_keeps_earlier_versions(spark):
    location = new_run_dir(spark, "versioned")
    first = store.replace_table(spark.range(3), location)
    second = store.replace_table(spark.range(5), location)
    assert (first.count(), second.count()) == (3, 5)
    assert store.read_stored_table(spark, location).count() == 5
