"""Interrupted writes, batches without new rows, strict JSON and stable numbering."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wattgrid.functions.messages import decode_payload
from wattgrid.functions.time import parse_event_time
from wattgrid.operators.ingest import is_json_text
from wattgrid.session import new_run_dir
from wattgrid.sources import store
from wattgrid.streaming import dedup

# Made up for the test.
READING = {"facility_name": "A", "facility_code": "AA", "unit_code": "AA1", "timestamp": "2026-08-03T00:00:00Z",
           "power_mw": 1.0, "emissions_t": 0.5, "lat": -33.0, "lon": 150.0}


def test_batches_of_rejects_and_of_replays_keep_the_stream_going(spark):
    good, bad = json.dumps(READING), "soon"
    location, hourly = new_run_dir(spark, "store"), new_run_dir(spark, "hourly")
    for batch_id, text in enumerate([bad, good, good]):
        rows = spark.createDataFrame([(batch_id, dt.datetime(2026, 8, 3), text)],
                                     "message_id bigint, received_at timestamp, payload string")
        dedup.process_batch(decode_payload(rows), batch_id, location, hourly)
    assert dedup.read_deduplicated(spark, location).count() == 1
    assert [r["readings"] for r in dedup.read_hourly(spark, hourly).collect()] == [1]


def test_unfinished_csv_is_no_finished_file(spark):
    path = new_run_dir(spark, "csv")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
    with pytest.raises(FileExistsError):
        store.write_csv_if_absent(spark.range(3), path)


def test_csv_keeps_empty_text_apart_from_null(spark):
    path = new_run_dir(spark, "csv")
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "x")], "k string, v string")
    store.write_csv_if_absent(rows, path)
    assert {r["k"]: r["v"] for r in store.scan_csv(spark, path, rows.schema).collect()} == {"a": "", "b": None, "c": "x"}


def test_empty_partitioned_table_can_be_replaced(spark):
    rows = spark.createDataFrame([], "day date, value double")
    assert store.replace_table(rows, new_run_dir(spark, "table"), ["day"]).count() == 0


@pytest.mark.parametrize("change,accepted", [
    (lambda t: t, True), (lambda t: t + "\n", True), (lambda t: "\t" + t, True),
    (lambda t: t + t, False), (lambda t: t + "," + t, False), (lambda t: t + " end", False),
    (lambda t: t + "}", False), (lambda t: t.replace('"', "'"), False), (lambda t: f"[{t}]", False)])
def test_only_one_json_object_is_a_message_or_a_body(spark, change, accepted):
    rows = spark.createDataFrame([(change(json.dumps(READING)),)], "payload string")
    assert decode_payload(rows).first()["reject_reason"] == (None if accepted else "not_json")
    if not change("x").startswith("["):
        assert rows.select(is_json_text("payload")).first()[0] is accepted


def test_date_alone_is_midnight_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        row = spark.range(1).select(F.unix_seconds(parse_event_time(F.lit("2026-08-03")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.datetime(2026, 8, 3, tzinfo=dt.timezone.utc).timestamp()


def test_long_csv_is_cut_into_files(spark, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_CSV_FILE", 10)
    path = f"{new_run_dir(spark, 'csv')}/rows.csv"
    store.write_csv_if_absent(spark.range(25, numPartitions=1), path)
    read = store.scan_csv(spark, path, "id long")
    assert len(read.inputFiles()) == 3 and sorted(r.id for r in read.collect()) == list(range(25))
