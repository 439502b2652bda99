"""Latest facility status and the dashboard's tables: status table, fallback
rows, markers and viewport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.text import html_escape, is_missing_number, value_text
from wattgrid.functions.time import format_iso_utc, micros_between
from wattgrid.operators.readings import CLEAN_READINGS_CTE
from wattgrid.schemas import STATUS_COLUMNS

# The map's default view when there is nothing to show.
DEFAULT_CENTRE = (-25.0, 134.0)
DEFAULT_ZOOM, DATA_ZOOM = 4, 5
FALLBACK_LIMIT = 300
STATUS_TABLE_ROWS = 30
# Metric choices for the map: column shown, label and unit.
METRIC_CHOICES = {"power": ("power_mw", "Power", "MW"), "emissions": ("emissions_t", "Emissions", "t")}


def latest_event_time(log: DataFrame) -> DataFrame:
    """Greatest non-NULL event time per facility code (NULL code is a group)."""
    return log.groupBy("facility_code").agg(F.max("event_time").alias("latest_time"))


def latest_status(log: DataFrame) -> DataFrame:
    """Every log row at its facility's greatest event time; ties between
    units and repeated deliveries are all kept.

    Planned as a per-facility maximum (aggregated map-side, so a facility
    holding a third of the log is never gathered into one task) and a
    semi-join on (facility_code, event_time).
    """
    keyed = log.filter(F.col("facility_code").isNotNull() & F.col("event_time").isNotNull())
    latest = keyed.groupBy("facility_code").agg(F.max("event_time").alias("event_time"))
    rows = keyed.join(latest, ["facility_code", "event_time"], "left_semi")
    cols = STATUS_COLUMNS + (["geometry"] if "geometry" in log.columns else [])
    return rows.select(*cols)


def latest_status_as_of(log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """What the latest-status view showed at ``as_of``: the same rule over
    the log rows received by then (the filter reaches the Parquet scan)."""
    t = as_of if isinstance(as_of, str) else as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return latest_status(log.filter(F.col("received_at") <= F.lit(t).cast("timestamp"))).select(*STATUS_COLUMNS)


def status_table(status: DataFrame, n: int = STATUS_TABLE_ROWS) -> DataFrame:
    """The first ``n`` status rows by facility name (NULL names last), with
    ``pos``.  Planned as a top-k; only ``n`` rows reach the final window."""
    order = [F.col("facility_name").asc_nulls_last(), F.col("facility_code").asc_nulls_last(),
             F.col("unit_code").asc_nulls_last()]
    head = status.select(*STATUS_COLUMNS).orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(pos.alias("pos"), *STATUS_COLUMNS)


def fallback_facilities(facilities: DataFrame, n: int = FALLBACK_LIMIT) -> DataFrame:
    """Up to ``n`` stored facilities, by code then name, shaped like status
    rows with empty readings."""
    head = facilities.orderBy(F.col("facility_code").asc_nulls_last(), F.col("facility_name").asc_nulls_last(),
                              "latitude", "longitude").limit(n)
    return head.select(
        "facility_name", "facility_code", F.lit(None).cast("string").alias("unit_code"),
        F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("double").alias("power_mw"),
        F.lit(None).cast("double").alias("emissions_t"), "latitude", "longitude")


def status_or_fallback(status: DataFrame, fallback: DataFrame) -> DataFrame:
    """The status rows if there are any, otherwise the fallback rows.

    All or nothing: a single status row hides every fallback row.  The test
    is an uncorrelated EXISTS, so no row passes through the driver.
    """
    s = status.select(*STATUS_COLUMNS)
    return s.unionByName(fallback.select(*STATUS_COLUMNS).where(~s.exists()))


def status_source(status: DataFrame) -> Column:
    return F.when(status.exists(), F.lit("status")).otherwise(F.lit("fallback"))


def status_table_facility_count(status: DataFrame, fallback: DataFrame) -> DataFrame:
    """Headline figures: rows shown (repeats count), distinct facilities and
    whether they come from the status or the fallback."""
    rows = status_or_fallback(status, fallback)
    return rows.agg(F.count(F.lit(1)).alias("shown_rows"),
                    F.count_distinct("facility_code").alias("facilities")).withColumn(
        "source", status_source(status.select(*STATUS_COLUMNS)))


def status_tie_report(status: DataFrame) -> DataFrame:
    """Facilities whose latest status holds several rows: tied units or
    repeated deliveries."""
    version = F.struct("unit_code", "power_mw", "emissions_t")
    agg = status.groupBy("facility_code").agg(
        F.max("event_time").alias("latest_time"), F.count(F.lit(1)).alias("status_rows"),
        F.count_distinct("unit_code").alias("units"), F.count_distinct(version).alias("_versions"))
    return agg.filter(F.col("status_rows") >= 2).select(
        "facility_code", "latest_time", "status_rows", "units",
        (F.col("status_rows") - F.col("_versions")).alias("repeats"))


def facility_staleness(log: DataFrame) -> DataFrame:
    """How far each facility's latest reading lags the newest reading of the
    whole log (a scalar subquery), and when it last arrived."""
    keyed = log.filter(F.col("facility_code").isNotNull() & F.col("event_time").isNotNull())
    newest = keyed.agg(F.max("event_time")).scalar()
    agg = keyed.groupBy("facility_code").agg(
        F.max("event_time").alias("latest_time"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("rows"))
    lag = F.floor(micros_between(F.col("latest_time"), newest) / F.lit(60_000_000)).cast("long")
    return agg.select("facility_code", "latest_time", "last_received_at", lag.alias("lag_minutes"), "rows")


def select_metric(rows: DataFrame, metric: str) -> DataFrame:
    """Add the chosen metric's ``value``, ``label`` and ``unit``."""
    if metric not in METRIC_CHOICES:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(METRIC_CHOICES)}")
    column, label, unit = METRIC_CHOICES[metric]
    return rows.withColumn("value", F.col(column)).withColumn("label", F.lit(label)).withColumn("unit", F.lit(unit))


def drop_unlocated(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_missing_number("latitude") & ~is_missing_number("longitude"))


def marker_text(name: Column, facility_code: Column, unit_code: Column, event_time: Column,
                label: Column, text: Column) -> tuple[Column, Column]:
    """Tooltip (name and value text) and popup markup (name, both codes,
    event time and the chosen metric), with all text HTML-escaped."""
    escaped_name = html_escape(name)
    when_text = F.coalesce(format_iso_utc(event_time), F.lit(""))
    tooltip = F.concat(escaped_name, F.lit(": "), html_escape(text))
    popup = F.concat(
        F.lit("<b>"), escaped_name, F.lit("</b><br>"),
        F.lit("Facility: "), html_escape(facility_code), F.lit("<br>"),
        F.lit("Unit: "), html_escape(unit_code), F.lit("<br>"),
        F.lit("Time: "), html_escape(when_text), F.lit("<br>"),
        label, F.lit(": "), html_escape(text))
    return tooltip, popup


def facility_markers(rows: DataFrame, metric: str = "power") -> DataFrame:
    """One map marker per located row: value, its text, tooltip and popup.

    Text from messages is HTML-escaped before it enters the markup.
    """
    chosen = select_metric(drop_unlocated(rows), metric)
    vt = value_text(F.col("value"), F.col("unit"))
    tooltip, popup = marker_text(F.col("facility_name"), F.col("facility_code"), F.col("unit_code"),
                                 F.col("event_time"), F.col("label"), vt)
    return chosen.select("facility_code", "latitude", "longitude", "value", vt.alias("value_text"),
                         tooltip.alias("tooltip"), popup.alias("popup_html"))


def map_viewport(rows: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the shown rows (each over its own
    usable values, repeats included) at zoom 5, or the default view when no
    row has both coordinates.  One global aggregate with a map-side step."""
    lat_ok, lon_ok = ~is_missing_number("latitude"), ~is_missing_number("longitude")
    agg = rows.agg(
        F.avg(F.when(lat_ok, F.col("latitude"))).alias("_lat"),
        F.avg(F.when(lon_ok, F.col("longitude"))).alias("_lon"),
        F.max(F.when(lat_ok & lon_ok, F.lit(True))).alias("_any"))
    located = F.coalesce(F.col("_any"), F.lit(False))
    return agg.select(
        F.when(located, F.col("_lat")).otherwise(F.lit(DEFAULT_CENTRE[0])).alias("centre_lat"),
        F.when(located, F.col("_lon")).otherwise(F.lit(DEFAULT_CENTRE[1])).alias("centre_lon"),
        F.when(located, F.lit(DATA_ZOOM)).otherwise(F.lit(DEFAULT_ZOOM)).cast("int").alias("zoom"))


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
LATEST_EVENT_TIME_SQL = """
SELECT facility_code, max(event_time) AS latest_time FROM received_log GROUP BY facility_code
"""

LATEST_STATUS_SQL = """
WITH latest AS (
    SELECT facility_code, max(event_time) AS event_time
    FROM received_log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL GROUP BY facility_code)
SELECT l.facility_name, l.facility_code, l.unit_code, l.event_time, l.power_mw, l.emissions_t,
       l.latitude, l.longitude, l.geometry
FROM received_log l JOIN latest t ON l.facility_code = t.facility_code AND l.event_time = t.event_time
"""

LATEST_STATUS_AS_OF_SQL = """
WITH log AS (SELECT * FROM received_log WHERE received_at <= TIMESTAMPTZ '2026-08-06 02:00:00+00'),
latest AS (
    SELECT facility_code, max(event_time) AS event_time
    FROM log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL GROUP BY facility_code)
SELECT l.facility_name, l.facility_code, l.unit_code, l.event_time, l.power_mw, l.emissions_t,
       l.latitude, l.longitude
FROM log l JOIN latest t ON l.facility_code = t.facility_code AND l.event_time = t.event_time
"""

STATUS_TIE_REPORT_SQL = """
WITH latest AS (
    SELECT facility_code, max(event_time) AS event_time
    FROM received_log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL GROUP BY facility_code),
s AS (SELECT l.* FROM received_log l JOIN latest t
      ON l.facility_code = t.facility_code AND l.event_time = t.event_time)
SELECT facility_code, max(event_time) AS latest_time, count(*) AS status_rows, count(DISTINCT unit_code) AS units,
       count(*) - count(DISTINCT (unit_code, power_mw, emissions_t)) AS repeats
FROM s GROUP BY facility_code HAVING count(*) >= 2
"""

FACILITY_STALENESS_SQL = """
WITH k AS (SELECT * FROM received_log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT max(event_time) AS newest FROM k)
SELECT facility_code, max(event_time) AS latest_time, max(received_at) AS last_received_at,
       CAST(floor(epoch(any_value(t.newest) - max(event_time)) / 60) AS BIGINT) AS lag_minutes, count(*) AS rows
FROM k, t GROUP BY facility_code
"""

# The rows the dashboard shows: the latest status, or (only when there is
# none) up to 300 stored facilities shaped like status rows.
_SHOWN_ROWS_CTE = f"""{CLEAN_READINGS_CTE},
facilities AS (
    SELECT DISTINCT fc AS facility_code, trim(facility_name, ' ') AS facility_name, lat AS latitude,
           lon AS longitude
    FROM r),
fallback AS (
    SELECT facility_name, facility_code, CAST(NULL AS VARCHAR) AS unit_code, CAST(NULL AS TIMESTAMPTZ) AS event_time,
           CAST(NULL AS DOUBLE) AS power_mw, CAST(NULL AS DOUBLE) AS emissions_t, latitude, longitude
    FROM facilities ORDER BY facility_code, facility_name LIMIT 300),
latest AS (
    SELECT facility_code, max(event_time) AS event_time
    FROM received_log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL GROUP BY facility_code),
status AS (
    SELECT l.facility_name, l.facility_code, l.unit_code, l.event_time, l.power_mw, l.emissions_t,
           l.latitude, l.longitude
    FROM received_log l JOIN latest t ON l.facility_code = t.facility_code AND l.event_time = t.event_time),
shown AS (
    SELECT * FROM status
    UNION ALL
    SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM status))"""

FALLBACK_FACILITIES_SQL = f"""
WITH {_SHOWN_ROWS_CTE}
SELECT * FROM fallback
"""

STATUS_OR_FALLBACK_SQL = f"""
WITH {_SHOWN_ROWS_CTE}
SELECT * FROM shown
"""

STATUS_TABLE_FACILITY_COUNT_SQL = f"""
WITH {_SHOWN_ROWS_CTE}
SELECT count(*) AS shown_rows, count(DISTINCT facility_code) AS facilities,
       CASE WHEN EXISTS (SELECT 1 FROM status) THEN 'status' ELSE 'fallback' END AS source
FROM shown
"""

MAP_VIEWPORT_SQL = f"""
WITH {_SHOWN_ROWS_CTE},
v AS (
    SELECT avg(CASE WHEN NOT isnan(latitude) THEN latitude END) AS lat,
           avg(CASE WHEN NOT isnan(longitude) THEN longitude END) AS lon,
           count(CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL
                           AND NOT isnan(longitude) THEN 1 END) AS located
    FROM shown)
SELECT CASE WHEN located > 0 THEN lat ELSE -25.0 END AS centre_lat,
       CASE WHEN located > 0 THEN lon ELSE 134.0 END AS centre_lon,
       CASE WHEN located > 0 THEN 5 ELSE 4 END AS zoom
FROM v
"""

