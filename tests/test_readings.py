"""Cleaning, ordering, quarantine and summaries of raw readings, on small
hand-made rows (names and codes are made up for the test)."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wattgrid.operators import readings
from wattgrid.plans import batch
from wattgrid.schemas import RAW_READINGS
from wattgrid.session import new_run_dir
from wattgrid.sources import store

T0, T1, T2 = "2026-05-09T00:00:00+10:00", "2026-05-09T00:05:00+10:00", "2026-05-09T00:10:00+10:00"
ROWS = [
    ("Alpha Coal", "ALPHA", "ALPHA1", 100.0, 8.0, T0, -32.5, 151.0),
    ("Alpha Coal", "ALPHA", "ALPHA1", 100.0, 8.0, T0, -32.5, 151.0),
    ("Alpha Coal", " ALPHA ", "ALPHA1", 100.0, 8.0, T0, -32.5, 151.0),
    ("Alpha Coal", "ALPHA", "ALPHA2", 50.0, 4.0, T1, -32.5, 151.0),
    ('Bravo "B", Battery', "BRAVO", "BRAVO1", -2.5, 0.0, T1, -34.0, 139.0),
    ('Bravo "B", Battery', "BRAVO", "BRAVO1", None, 0.0, T0, -34.0, 139.0),
    ("Charlie Wind", "CHARLIE", "CHARLIE1", 7.0, 0.0, T0, None, None),
    ("Alpha Power", "ALPHA", "ALPHA1", 110.0, 10.0, T1, -32.5, 151.0),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_READINGS)


def test_clean_keeps_complete_distinct_rows_numbered_by_time(spark):
    out = readings.clean_readings(raw(spark)).collect()
    assert len(out) == 5
    assert sorted(r.row_index for r in out) == [0, 1, 2, 3, 4]
    by_index = sorted(out, key=lambda r: r.row_index)
    assert [r.timestamp for r in by_index] == sorted(r.timestamp for r in out)
    assert {r.facility_code for r in out} == {"ALPHA", " ALPHA ", "BRAVO"}


def test_cleaning_twice_changes_nothing(spark):
    once = readings.clean_rows(raw(spark))
    as_text = once.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ssXXX"))
    twice = readings.clean_rows(as_text)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_prepare_keeps_repeats_and_numbers_from_one(spark):
    out = readings.prepare_stream(raw(spark)).collect()
    assert len(out) == 6
    ordered = sorted(out, key=lambda r: r.seq)
    assert [r.seq for r in ordered] == [1, 2, 3, 4, 5, 6]
    keys = [(r.timestamp, r.facility_code, r.unit_code) for r in ordered]
    assert keys == sorted(keys)


def test_describe_emissions_of_raw_rows(spark):
    d = readings.describe_emissions(raw(spark)).first()
    assert d["count"] == 8 and d["mean"] == 4.75 and d["min"] == 0 and d["max"] == 10
    assert abs(d["std"] - 4.2678) < 1e-4
    assert (d["p25"], d["p50"], d["p75"]) == (0.0, 6.0, 8.0)


def test_describe_on_no_values_is_null(spark):
    empty = raw(spark).filter(F.lit(False))
    d = readings.describe_emissions(empty).first()
    assert d["count"] == 0 and d["mean"] is None and d["p50"] is None


def test_quarantine_reasons(spark):
    rows = ROWS + [
        ("Delta", None, "D1", 1.0, 1.0, T0, -30.0, 150.0),
        ("Echo", "ECHO", "E1", 1.0, 1.0, "soon", -30.0, 150.0),
        ("Fox", "FOX", "F1", float("nan"), 1.0, T0, -30.0, 150.0),
    ]
    out = readings.quarantine_raw_readings(spark.createDataFrame(rows, RAW_READINGS)).collect()
    assert len(out) == len(rows)
    reasons = sorted((r.reason or "") for r in out)
    assert reasons == sorted(["", "repeat", "padded_code", "", "", "missing_value", "missing_position", "",
                              "missing_code", "bad_time", "missing_value"])


def test_quality_report_counts_sum_up(spark):
    report = {r.facility_code: r for r in readings.readings_quality_report(raw(spark)).collect()}
    alpha = report["ALPHA"]
    assert (alpha.rows, alpha.ok, alpha.repeat, alpha.padded_code) == (5, 3, 1, 1)
    for r in report.values():
        assert r.rows == r.ok + r.missing_value + r.missing_position + r.padded_code + r.repeat + r.bad_time


def test_csv_round_trip_keeps_text_exactly(spark):
    rows = ROWS + [("  padded, \"quoted\" näme  ", " X ", "X1", float("nan"), 1.0, T2, 1.0, 2.0)]
    df = spark.createDataFrame(rows, RAW_READINGS)
    path = new_run_dir(spark, "csv-test") + "/readings.csv"
    assert store.write_csv_if_absent(df, path)
    back = store.scan_readings_csv(spark, path)
    expected = [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)
    assert not store.write_csv_if_absent(df.limit(1), path)
    assert store.scan_readings_csv(spark, path).count() == len(rows)


def test_last_n_readings(spark):
    out = readings.last_n_readings(raw(spark), n=2).collect()
    assert [r.pos for r in out] == [1, 2]
    assert all(r.timestamp == max(x.timestamp for x in out) for r in out)


def test_clean_readings_job_caches_file_once(spark, data_root):
    path = new_run_dir(spark, "clean-cache") + "/clean.csv"
    first = batch.clean_readings(spark, f"{data_root}/sf0.001", cache_path=path)
    n = first.count()
    again = batch.clean_readings(spark, f"{data_root}/odd", cache_path=path)
    assert again.count() == n
