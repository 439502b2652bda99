"""Declared schemas of the stored tables and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, L, I = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Facility listing as returned by the catalogue endpoint.
FACILITY_CATALOG = _struct(
    ("code", S), ("name", S), ("network_id", S), ("status_id", S),
    ("location", _struct(("lat", D), ("lng", D))),
    ("fetched_at", TS),
)

# One row per data request made to the metrics API, with the landed body.
METRIC_RESPONSES = _struct(
    ("request_id", L), ("facility_code", S), ("metric", S), ("network_id", S),
    ("interval", S), ("date_start", S), ("date_end", S), ("status_code", I),
    ("fetched_at", TS), ("body", S),
)

# The raw readings file: one row per unit and interval, time kept as text.
RAW_READINGS = _struct(
    ("facility_name", S), ("facility_code", S), ("unit_code", S),
    ("power_mw", D), ("emissions_t", D), ("timestamp", S), ("lat", D), ("lon", D),
)
READING_COLUMNS = [f.name for f in RAW_READINGS.fields]
# The same with the time parsed, as cleaning leaves it.
CLEAN_READINGS = _struct(*[(f.name, TS if f.name == "timestamp" else f.dataType) for f in RAW_READINGS.fields])

# The grid operator's register of generating units.
UNIT_REGISTRY = _struct(("unit_code", S), ("facility_code", S), ("technology", S), ("capacity_mw", D), ("valid_from", TS))

# Messages as delivered on the broker.
READING_MESSAGES = _struct(
    ("message_id", L), ("topic", S), ("key", S), ("payload", T.BinaryType()),
    ("received_at", TS),
)

# The subscriber's stored log of decoded readings.
RECEIVED_LOG = _struct(
    ("received_at", TS), ("event_time", TS), ("facility_name", S),
    ("facility_code", S), ("unit_code", S), ("power_mw", D), ("emissions_t", D),
    ("latitude", D), ("longitude", D), ("geometry", S),
)
LOG_COLUMNS = [f.name for f in RECEIVED_LOG.fields]

# Latest-status rows as the dashboard shows them (the view adds geometry).
STATUS_COLUMNS = ["facility_name", "facility_code", "unit_code", "event_time",
                  "power_mw", "emissions_t", "latitude", "longitude"]

# Warehouse dimensions and facts.
FACILITIES = _struct(("facility_code", S), ("facility_name", S), ("latitude", D),
                     ("longitude", D), ("geometry", S))
FACILITY_UNITS = _struct(("unit_code", S), ("facility_code", S))
MEASUREMENTS = _struct(("event_time", TS), ("facility_code", S), ("unit_code", S),
                       ("power_mw", D), ("emissions_t", D))
# Facts with where they came from: ``load`` or ``stream``.
SOURCED_MEASUREMENTS = _struct(*[(f.name, f.dataType) for f in MEASUREMENTS], ("source", S))

# The body of a metrics response; point pairs mix text and numbers, so they
# are read as text and cast afterwards.
RESPONSE_BODY = _struct(
    ("data", T.ArrayType(_struct(
        ("results", T.ArrayType(_struct(
            ("columns", _struct(("unit_code", S))),
            ("data", T.ArrayType(T.ArrayType(S))),
        ))),
    ))),
)

# The catalogue document: a ``data`` list of facilities.
CATALOG_DOCUMENT = _struct(
    ("data", T.ArrayType(_struct(
        ("code", S), ("name", S), ("network_id", S), ("status_id", S),
        ("location", _struct(("lat", D), ("lng", D))),
    ))),
)

TABLE_SCHEMAS = {
    "facility_catalog": FACILITY_CATALOG,
    "metric_responses": METRIC_RESPONSES,
    "raw_readings": RAW_READINGS,
    "reading_messages": READING_MESSAGES,
    "received_log": RECEIVED_LOG,
    "unit_registry": UNIT_REGISTRY,
}
