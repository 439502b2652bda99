"""Randomised round trip: any reading encoded as a message decodes back to
exactly the same fields (text byte for byte, doubles bit for bit, instants
to the microsecond)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattgrid.functions.messages import decode_payload, encode_message

UTC = dt.timezone.utc
text = st.one_of(st.none(), st.text(max_size=40))
number = st.floats(allow_nan=True, allow_infinity=False, width=64)
instant = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
    lambda d: d.replace(tzinfo=UTC))
row = st.tuples(text, text, text, instant, number, number, number, number)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_encode_then_decode_is_identity(spark, rows):
    schema = ("facility_name string, facility_code string, unit_code string, timestamp timestamp, "
              "power_mw double, emissions_t double, lat double, lon double")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, " + schema)
    cols = [F.col(c) for c in ("facility_name", "facility_code", "unit_code", "timestamp",
                               "power_mw", "emissions_t", "lat", "lon")]
    msgs = df.select("id", encode_message(*cols).cast("binary").alias("payload"))
    back = {r.id: r for r in decode_payload(msgs).collect()}
    for i, (name, code, unit, when, *numbers) in enumerate(rows):
        got = back[i]
        assert got.reject_reason is None, (rows[i], got)
        assert (got.facility_name, got.facility_code, got.unit_code) == (name, code, unit)
        have = got.event_time if got.event_time.tzinfo else got.event_time.replace(tzinfo=UTC)
        assert have == when
        for want, value in zip(numbers, (got.power_mw, got.emissions_t, got.lat, got.lon)):
            same_bits = want == value and math.copysign(1, want) == math.copysign(1, value)
            assert (math.isnan(want) and math.isnan(value)) or same_bits
