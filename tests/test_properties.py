"""Jobs without expected-result SQL whose results are not fixed row for row
(ties, sketches, numbering): checked against exact plain-Python answers
with the freedom their rules allow."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import duck_rows
from test_bruteforce import TOPIC, py_decode, py_time
from wattgrid.operators import readings
from wattgrid.plans import batch

COLS = ["facility_name", "facility_code", "unit_code", "power_mw", "emissions_t", "timestamp", "lat", "lon"]


def raw_rows(data_root, scale):
    return pq.read_table(f"{data_root}/{scale}/raw_readings.parquet").to_pylist()


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, data_root, scale):
    seen = set()
    expected = Counter()
    for r in raw_rows(data_root, scale):
        row = tuple(r[c] for c in COLS)
        if r["facility_code"] is None or r["unit_code"] is None:
            reason = "missing_code"
        elif r["timestamp"] is None or py_time(r["timestamp"]) is None:
            reason = "bad_time"
        elif missing(r["power_mw"]) or missing(r["emissions_t"]):
            reason = "missing_value"
        elif missing(r["lat"]) or missing(r["lon"]):
            reason = "missing_position"
        elif r["facility_code"] != r["facility_code"].strip(" ") or r["unit_code"] != r["unit_code"].strip(" "):
            reason = "padded_code"
        elif key(row) in seen:
            reason = "repeat"
        else:
            reason = None
        seen.add(key(row))
        expected[key(row) + (reason,)] += 1
    got = Counter(key(tuple(r)) for r in batch.quarantine_raw_readings(spark, f"{data_root}/{scale}").collect())
    assert got == expected


def _rank_ok(values, q, value, fraction):
    ordered = np.sort(np.array(values))
    n = len(ordered)
    lo, hi = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right")
    target = fraction * n
    return value in ordered and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_describe_emissions_approx_within_rank_error(spark, data_root, scale):
    groups = defaultdict(list)
    for r in raw_rows(data_root, scale):
        if not missing(r["emissions_t"]):
            groups[r["facility_code"]].append(r["emissions_t"])
    got = {r.facility_code: r for r in batch.describe_emissions_approx(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        row = got[code]
        assert (row["count"], row["min"], row["max"]) == (len(values), min(values), max(values))
        for f, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, f, row[name], f), (code, name)


def test_message_delay_quantiles_within_rank_error(spark, data_root):
    delays = defaultdict(list)
    for m in pq.read_table(f"{data_root}/odd/reading_messages.parquet").to_pylist():
        if m["topic"] != TOPIC:
            continue
        reason, f = py_decode(m["payload"])
        if reason is None and f["facility_code"] is not None and f["event_time"] is not None:
            arrived = m["received_at"].replace(tzinfo=None)
            delays[f["facility_code"]].append((arrived - f["event_time"]).total_seconds())
    got = {r.facility_code: r for r in batch.message_delay_quantiles(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(delays)
    for code, values in delays.items():
        row = got[code]
        assert row.messages == len(values) and abs(row.max_delay - max(values)) < 1e-6
        for f, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, f, row[name], f), (code, name)


def test_approx_distinct_units_within_five_percent(spark, data_root):
    cols, exact = duck_rows(f"{data_root}/sf0.01", """
        SELECT CAST(timezone('UTC', event_time) + INTERVAL 10 HOUR AS DATE) AS day, count(*) AS rows,
               count(DISTINCT unit_code) AS units
        FROM received_log WHERE event_time IS NOT NULL AND unit_code IS NOT NULL GROUP BY 1""")
    got = {r.day: r for r in batch.approx_distinct_units_per_day(spark, f"{data_root}/sf0.01").collect()}
    for day, rows, units in exact:
        assert got[day].rows == rows and abs(got[day].units - units) <= 0.05 * units


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_and_prepare_numbering(spark, data_root, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/raw_readings.parquet")
    clean = readings.clean_readings(raw).collect()
    assert sorted(r.row_index for r in clean) == list(range(len(clean)))
    by_index = sorted(clean, key=lambda r: r.row_index)
    assert all(a.timestamp <= b.timestamp for a, b in zip(by_index, by_index[1:]))
    complete = [r for r in raw_rows(data_root, scale) if not any(missing(r[c]) for c in COLS)]
    assert len(clean) == len({key(tuple(r[c] for c in COLS)) for r in complete})

    prepared = sorted(readings.prepare_stream(raw).collect(), key=lambda r: r.seq)
    assert [r.seq for r in prepared] == list(range(1, len(prepared) + 1))
    assert len(prepared) == sum(1 for r in complete if py_time(r["timestamp"]) is not None)
    order = [(r.timestamp, r.facility_code.encode(), r.unit_code.encode()) for r in prepared]
    assert order == sorted(order)


def test_publish_numbers_clean_rows_in_event_order(spark, data_root):
    published = sorted(batch.publish_messages(spark, f"{data_root}/odd").collect(), key=lambda r: r.seq)
    assert [r.seq for r in published] == list(range(1, len(published) + 1))
    clean_count = readings.clean_rows(spark.read.parquet(f"{data_root}/odd/raw_readings.parquet")).count()
    assert len(published) == clean_count
    decoded = [py_decode(r.value.encode())[1] for r in published]
    order = [(d["event_time"], d["facility_code"].encode(), d["unit_code"].encode()) for d in decoded]
    assert order == sorted(order)
    assert all(r.key == d["facility_code"] for r, d in zip(published, decoded))
    first = batch.publish_messages(spark, f"{data_root}/odd", max_messages=7).collect()
    assert sorted(r.seq for r in first) == list(range(1, 8))


def test_status_table_and_last_n_ties(spark, data_root):
    d = f"{data_root}/sf0.01"
    status = batch.latest_status(spark, d).collect()
    table = batch.status_table(spark, d, n=5).collect()
    names = sorted((r.facility_name is None, r.facility_name or "") for r in status)
    assert [r.pos for r in sorted(table, key=lambda r: r.pos)] == [1, 2, 3, 4, 5]
    got_names = sorted((r.facility_name is None, r.facility_name or "") for r in table)
    assert got_names == names[:5]
    last = batch.last_n_readings(spark, d, n=7).collect()
    times = sorted(r.timestamp for r in readings.clean_rows(spark.read.parquet(f"{d}/raw_readings.parquet"))
                   .select("timestamp").collect())
    assert sorted(r.timestamp for r in last) == times[-7:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_undoes_encoding(spark, data_root, scale):
    from wattgrid.operators import messages as m
    raw = spark.read.parquet(f"{data_root}/{scale}/raw_readings.parquet")
    trip = m.messages_round_trip(raw)
    assert trip.filter("reject_reason IS NOT NULL").count() == 0
    source = m.number_for_publishing(readings.clean_rows(raw)).withColumnRenamed("timestamp", "event_time")
    fields = ["facility_name", "facility_code", "unit_code", "event_time", "power_mw", "emissions_t", "lat", "lon"]
    left = trip.select("seq", *fields)
    right = source.select("seq", *fields)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_publishing_twice_doubles_status_rows(spark, data_root):
    from wattgrid.operators import messages as m
    from wattgrid.operators import status as st
    msgs = spark.read.parquet(f"{data_root}/odd/reading_messages.parquet")
    once = m.append_log_batch(msgs)
    twice = once.unionByName(m.append_log_batch(msgs))
    assert st.latest_status(twice).count() == 2 * st.latest_status(once).count()
