"""Warehouse tables derived from cleaned readings, and the catalogue dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.text import is_missing_number, point_geometry, trim_text
from wattgrid.functions.time import local_date
from wattgrid.operators.analytics import GRID_OFFSET_MINUTES, energy_mwh
from wattgrid.operators.ingest import COMPLETE_UNIT_READINGS_SQL
from wattgrid.operators.readings import CLEAN_READINGS_CTE, require_not_null
from wattgrid.schemas import CATALOG_DOCUMENT

EARTH_RADIUS_KM = 6371.0


def build_facilities(clean: DataFrame) -> DataFrame:
    """Facility dimension: distinct trimmed code and name with position and
    point geometry.  Rows are distinct, not keyed: a renamed facility gives
    two rows."""
    located = require_not_null(clean, ["facility_code", "facility_name", "lat", "lon"])
    distinct = located.select(
        trim_text("facility_code").alias("facility_code"), trim_text("facility_name").alias("facility_name"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).distinct()
    return distinct.withColumn("geometry", point_geometry("longitude", "latitude"))


def build_units(clean: DataFrame) -> DataFrame:
    """Unit dimension: distinct trimmed (unit_code, facility_code) pairs."""
    kept = require_not_null(clean, ["unit_code", "facility_code"])
    return kept.select(trim_text("unit_code").alias("unit_code"),
                       trim_text("facility_code").alias("facility_code")).distinct()


def build_measurements(clean: DataFrame) -> DataFrame:
    """Fact rows: event time, trimmed codes and both metrics for every
    cleaned reading with a time and both codes; repeats and NULL metrics
    are kept."""
    kept = require_not_null(clean, ["timestamp", "facility_code", "unit_code"])
    return kept.select(
        F.col("timestamp").alias("event_time"), trim_text("facility_code").alias("facility_code"),
        trim_text("unit_code").alias("unit_code"), F.col("power_mw").cast("double").alias("power_mw"),
        F.col("emissions_t").cast("double").alias("emissions_t"))


FACT_KEYS = ["facility_code", "unit_code", "event_time"]


def distinct_facts(readings: DataFrame) -> DataFrame:
    """The distinct complete readings among ``readings`` as facts; replays give
    one, deliveries that disagree one each."""
    kept = require_not_null(readings, FACT_KEYS).where(~is_missing_number("power_mw") & ~is_missing_number("emissions_t"))
    return kept.select("event_time", trim_text("facility_code").alias("facility_code"),
                       trim_text("unit_code").alias("unit_code"), "power_mw", "emissions_t").distinct()


def missing_measurements(streamed: DataFrame, loaded: DataFrame, added: DataFrame) -> DataFrame:
    """Streamed facts of units and times that no load gave, without those
    ``added`` before.  Dates join too, so that folders of other dates are skipped."""
    keys = ["event_date", *FACT_KEYS]
    return (streamed.join(loaded.select(*keys).distinct(), keys, "left_anti")
            .join(added.select(*streamed.columns).distinct(), streamed.columns, "left_anti"))


def merge_measurements(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored facts with those of units and times in ``fresh`` replaced by it.

    ``change`` is the same for all rows of a unit and time: ``kept`` if only
    the table had it, ``added`` if only ``fresh`` has it, ``same`` if both hold
    the same distinct values, else ``revised``.  Both sides are reduced to
    distinct values and compared by grouping their union, so repeats never
    multiply in a join.
    """
    def values(rows: DataFrame, old: bool) -> DataFrame:
        return rows.select(*FACT_KEYS, "power_mw", "emissions_t").distinct().select(
            "*", F.lit(old).alias("old"), F.lit(not old).alias("new"))

    either = values(stored, True).unionByName(values(fresh, False))
    per_value = either.groupBy(*FACT_KEYS, "power_mw", "emissions_t").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(~F.max("old"), "added").when(F.min(F.col("old") & F.col("new")), "same").otherwise("revised")
    fate = per_value.groupBy(*FACT_KEYS).agg(change.alias("change"))
    kept = stored.join(fresh, FACT_KEYS, "left_anti").withColumn("change", F.lit("kept"))
    return kept.unionByName(fresh.join(fate, FACT_KEYS).select(*kept.columns))


def facility_overview(facilities: DataFrame, units: DataFrame, measurements: DataFrame, live: DataFrame) -> DataFrame:
    """Every facility row with the units, measurements and live status of its code.

    Each side is counted by code before it is joined; a code stored under
    several names or positions gives several rows, each with all figures.
    """
    def per_code(rows: DataFrame, count: str, *more) -> DataFrame:
        return rows.groupBy("facility_code").agg(F.count(F.lit(1)).alias(count), *more)

    found = (facilities.select("facility_code", "facility_name", "latitude", "longitude")
             .join(per_code(units, "units"), "facility_code", "left")
             .join(per_code(measurements, "measurements", F.max("event_time").alias("last_measured")),
                   "facility_code", "left")
             .join(per_code(live, "status_rows", F.max("event_time").alias("live_time")), "facility_code", "left"))
    return found.fillna(0, ["units", "measurements", "status_rows"])


def row_counts(tables: dict[str, DataFrame], name_column: str = "name",
               count_column: str = "row_count") -> DataFrame:
    """One row per named table with its row count (each a global count with
    a map-side step)."""
    counts = [df.agg(F.count(F.lit(1)).alias(count_column)).select(F.lit(name).alias(name_column), count_column)
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def scan_catalog(catalog: DataFrame) -> DataFrame:
    """Flat facility rows from catalogue entries, repeats kept."""
    return catalog.select("code", "name", "network_id", "status_id",
                          F.col("location.lat").alias("latitude"), F.col("location.lng").alias("longitude"))


def scan_catalog_documents(documents: DataFrame, column: str = "value") -> DataFrame:
    """Unwrap catalogue JSON documents (a ``data`` list of facilities) into
    the stored catalogue layout, without ``fetched_at``."""
    doc = F.from_json(F.col(column), CATALOG_DOCUMENT)
    return documents.select(F.explode(doc.getField("data")).alias("_f")).select("_f.*")


def latest_catalog_rows(catalog: DataFrame) -> DataFrame:
    """One row per trimmed code: the values of its latest listing.

    An aggregate with a map-side step, so a code listed many times keeps one
    candidate per task before the shuffle.
    """
    best = F.max_by(F.struct(
        F.col("name"), F.col("network_id"), F.col("status_id"),
        F.col("location.lat").alias("latitude"), F.col("location.lng").alias("longitude"),
        F.col("fetched_at").alias("updated_at")), F.col("fetched_at"))
    return catalog.groupBy(trim_text("code").alias("facility_code")).agg(best.alias("_b")).select(
        "facility_code", "_b.name", "_b.network_id", "_b.status_id", "_b.latitude", "_b.longitude",
        "_b.updated_at")


def merge_facility_catalog(catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert catalogue listings into a facility dimension keyed by code.

    Matched keys take the newer listing, new keys are inserted.  Merging the
    same listings again, in any order or batches, gives the same table.
    """
    updates = latest_catalog_rows(catalog)
    if existing is None:
        return updates
    both = existing.select(*updates.columns).unionByName(updates)
    best = F.max_by(F.struct(*[c for c in updates.columns if c != "facility_code"]), F.col("updated_at"))
    return both.groupBy("facility_code").agg(best.alias("_b")).select("facility_code", "_b.*")


def great_circle_km(lat1, lon1, lat2, lon2):
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def catalog_position_drift(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Reading positions that differ from the catalogue's latest position
    for the same code, with the distance between them."""
    cat = merge_facility_catalog(catalog).select(
        "facility_code", F.col("latitude").alias("catalog_lat"), F.col("longitude").alias("catalog_lon"))
    usable = raw.filter(F.col("facility_code").isNotNull() & ~is_missing_number("lat") & ~is_missing_number("lon"))
    positions = usable.select(trim_text("facility_code").alias("facility_code"),
                              F.col("lat").alias("reading_lat"), F.col("lon").alias("reading_lon")).distinct()
    joined = positions.join(cat, "facility_code")
    differs = (F.col("catalog_lat").isNull() | F.col("catalog_lon").isNull()
               | (F.col("reading_lat") != F.col("catalog_lat")) | (F.col("reading_lon") != F.col("catalog_lon")))
    distance = F.when(F.col("catalog_lat").isNotNull() & F.col("catalog_lon").isNotNull(), great_circle_km(
        F.col("reading_lat"), F.col("reading_lon"), F.col("catalog_lat"), F.col("catalog_lon")))
    return joined.filter(differs).select("facility_code", "reading_lat", "reading_lon", "catalog_lat",
                                         "catalog_lon", distance.alias("distance_km"))


def network_daily_emissions(catalog: DataFrame, measurements: DataFrame) -> DataFrame:
    """Daily emissions and generation per network and facility status.

    Measurements join the catalogue dimension (one row per code, so the join
    never multiplies rows); unmatched measurements still count, under NULL
    network and status.
    """
    dim = merge_facility_catalog(catalog).select("facility_code", "network_id", "status_id")
    joined = measurements.join(dim, "facility_code", "left")
    power = F.when(~is_missing_number("power_mw"), energy_mwh(F.col("power_mw")))
    emissions = F.when(~is_missing_number("emissions_t"), F.col("emissions_t"))
    return joined.groupBy(local_date("event_time", GRID_OFFSET_MINUTES).alias("day"), "network_id", "status_id").agg(
        F.count_distinct("facility_code").alias("facilities"),
        F.sum(power).alias("energy_mwh"), F.sum(emissions).alias("emissions_t"))


def facility_generation_mix(catalog: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of each network's daily generation from facilities without emissions.

    A facility counts as such when it has no emissions in the whole load.
    Readings are summed per facility and day first, so a busy facility is
    combined map-side; the window then sees one row per day of a facility.
    """
    daily = clean.groupBy(trim_text("facility_code").alias("facility_code"),
                          local_date("timestamp", GRID_OFFSET_MINUTES).alias("day")).agg(
        F.sum(F.when(F.col("power_mw") > 0, energy_mwh(F.col("power_mw"))).otherwise(0.0)).alias("mwh"),
        F.max(F.col("emissions_t") != 0).alias("emits"))
    daily = daily.withColumn("emits", F.max("emits").over(Window.partitionBy("facility_code")))
    networks = merge_facility_catalog(catalog).select("facility_code", "network_id")
    totals = daily.join(networks, "facility_code", "left").groupBy("day", "network_id").agg(
        F.sum("mwh").alias("generation_mwh"),
        F.sum(F.when(F.col("emits"), 0.0).otherwise(F.col("mwh"))).alias("zero_emission_mwh"))
    share = F.when(F.col("generation_mwh") > 0, F.col("zero_emission_mwh") / F.col("generation_mwh"))
    return totals.withColumn("zero_emission_share", share)


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
# ``r`` and ``clean`` are the cleaned-readings CTEs defined with the
# readings jobs.
BUILD_UNITS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT DISTINCT trim(unit_code, ' ') AS unit_code, trim(facility_code, ' ') AS facility_code FROM clean
"""

BUILD_MEASUREMENTS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT ts AS event_time, fc AS facility_code, uc AS unit_code, power_mw, emissions_t FROM r
"""

SCAN_CATALOG_SQL = """
SELECT code, name, network_id, status_id, location.lat AS latitude, location.lng AS longitude
FROM facility_catalog
"""

MERGE_FACILITY_CATALOG_SQL = """
WITH latest AS (
    SELECT trim(code, ' ') AS facility_code,
           arg_max({'name': name, 'network_id': network_id, 'status_id': status_id,
                    'latitude': location.lat, 'longitude': location.lng}, fetched_at) AS v,
           max(fetched_at) AS updated_at
    FROM facility_catalog GROUP BY 1)
SELECT facility_code, v.name AS name, v.network_id AS network_id, v.status_id AS status_id,
       v.latitude AS latitude, v.longitude AS longitude, updated_at
FROM latest
"""

BUILD_FACILITIES_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT DISTINCT fc AS facility_code, trim(facility_name, ' ') AS facility_name, lat AS latitude, lon AS longitude,
       'POINT(' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' AS geometry
FROM r
"""

CATALOG_POSITION_DRIFT_SQL = """
WITH cat AS (
    SELECT trim(code, ' ') AS facility_code,
           arg_max({'lat': location.lat, 'lng': location.lng}, fetched_at) AS v
    FROM facility_catalog GROUP BY 1),
pos AS (
    SELECT DISTINCT trim(facility_code, ' ') AS facility_code, lat AS reading_lat, lon AS reading_lon
    FROM raw_readings
    WHERE facility_code IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon))
SELECT p.facility_code, reading_lat, reading_lon, c.v.lat AS catalog_lat, c.v.lng AS catalog_lon,
       CASE WHEN c.v.lat IS NOT NULL AND c.v.lng IS NOT NULL THEN
         2 * 6371.0 * asin(sqrt(pow(sin(radians(c.v.lat - reading_lat) / 2), 2)
           + cos(radians(reading_lat)) * cos(radians(c.v.lat)) * pow(sin(radians(c.v.lng - reading_lon) / 2), 2)))
       END AS distance_km
FROM pos p JOIN cat c ON p.facility_code = c.facility_code
WHERE c.v.lat IS NULL OR c.v.lng IS NULL OR reading_lat <> c.v.lat OR reading_lon <> c.v.lng
"""

LOG_MEASUREMENT_RECONCILIATION_SQL = f"""
WITH {CLEAN_READINGS_CTE},
l AS (SELECT DISTINCT facility_code, unit_code, event_time, power_mw, emissions_t FROM received_log
      WHERE facility_code IS NOT NULL AND unit_code IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT DISTINCT fc AS facility_code, uc AS unit_code, ts AS event_time, power_mw, emissions_t FROM r),
u AS (SELECT *, 1 AS in_l, 0 AS in_w FROM l UNION ALL SELECT *, 0 AS in_l, 1 AS in_w FROM w),
v AS (SELECT facility_code, unit_code, event_time, power_mw, emissions_t, max(in_l) AS ll, max(in_w) AS ww
      FROM u GROUP BY facility_code, unit_code, event_time, power_mw, emissions_t)
SELECT facility_code, unit_code, event_time, max(ll) = 1 AS in_log, max(ww) = 1 AS in_warehouse,
       CAST(sum(ll) AS BIGINT) AS log_versions, CAST(sum(ww) AS BIGINT) AS warehouse_versions
FROM v GROUP BY facility_code, unit_code, event_time HAVING max(CASE WHEN ll <> ww THEN 1 ELSE 0 END) = 1
"""

NETWORK_DAILY_EMISSIONS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, cat AS (
    SELECT trim(code, ' ') AS facility_code, arg_max(network_id, fetched_at) AS network_id,
           arg_max(status_id, fetched_at) AS status_id
    FROM facility_catalog GROUP BY 1)
SELECT CAST(timezone('UTC', r.ts) + INTERVAL 10 HOUR AS DATE) AS day, cat.network_id, cat.status_id,
       count(DISTINCT r.fc) AS facilities, sum(r.power_mw * 5 / 60) AS energy_mwh, sum(r.emissions_t) AS emissions_t
FROM r LEFT JOIN cat ON r.fc = cat.facility_code GROUP BY 1, 2, 3
"""

FACILITY_GENERATION_MIX_SQL = f"""
WITH {CLEAN_READINGS_CTE}, cat AS (
    SELECT trim(code, ' ') AS facility_code, arg_max(network_id, fetched_at) AS network_id
    FROM facility_catalog GROUP BY 1),
zero AS (SELECT fc FROM r GROUP BY fc HAVING bool_and(emissions_t = 0)),
s AS (
    SELECT CAST(timezone('UTC', r.ts) + INTERVAL 10 HOUR AS DATE) AS day, cat.network_id,
           sum(greatest(r.power_mw, 0) * 5 / 60) AS generation_mwh,
           sum(CASE WHEN r.fc IN (SELECT fc FROM zero) THEN greatest(r.power_mw, 0) * 5 / 60 ELSE 0 END)
               AS zero_emission_mwh
    FROM r LEFT JOIN cat ON r.fc = cat.facility_code GROUP BY 1, 2)
SELECT *, zero_emission_mwh / nullif(generation_mwh, 0) AS zero_emission_share FROM s
"""

DATASET_ROW_COUNTS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
prepared AS (SELECT * FROM complete WHERE TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL),
latest AS (
    SELECT facility_code, max(event_time) AS event_time
    FROM received_log WHERE facility_code IS NOT NULL AND event_time IS NOT NULL GROUP BY facility_code)
SELECT 'catalogue' AS name, (SELECT count(*) FROM facility_catalog) AS row_count
UNION ALL SELECT 'raw_readings', (SELECT count(*) FROM raw_readings)
UNION ALL SELECT 'clean_readings', (SELECT count(*) FROM clean)
UNION ALL SELECT 'prepared', (SELECT count(*) FROM prepared)
UNION ALL SELECT 'facilities', (SELECT count(*) FROM (SELECT DISTINCT fc, trim(facility_name, ' '), lat, lon FROM r))
UNION ALL SELECT 'facility_units', (SELECT count(*) FROM (SELECT DISTINCT uc, fc FROM r))
UNION ALL SELECT 'power_emissions_measurements', (SELECT count(*) FROM r WHERE ts IS NOT NULL)
UNION ALL SELECT 'received_log', (SELECT count(*) FROM received_log)
UNION ALL SELECT 'latest_status', (SELECT count(*) FROM received_log l JOIN latest t
                                   ON l.facility_code = t.facility_code AND l.event_time = t.event_time)
"""

# Compared as text: file statistics leave NaN out, so DuckDB may take isnan() for false.
_COMPLETE = "CAST(power_mw + emissions_t AS VARCHAR) <> 'nan'"
_STORED_CTE = f"""{CLEAN_READINGS_CTE},
stored AS (SELECT ts AS event_time, fc AS facility_code, uc AS unit_code, power_mw, emissions_t
           FROM r WHERE ts IS NOT NULL)"""

WAREHOUSE_FACILITY_OVERVIEW_SQL = f"""
WITH {_STORED_CTE},
f AS (SELECT DISTINCT fc AS facility_code, trim(facility_name, ' ') AS facility_name, lat AS latitude, lon AS longitude
      FROM r WHERE ts IS NOT NULL),
u AS (SELECT facility_code, count(DISTINCT unit_code) AS units FROM stored GROUP BY 1),
m AS (SELECT facility_code, count(*) AS measurements, max(event_time) AS last_measured FROM stored GROUP BY 1),
s AS (SELECT facility_code, count(*) AS status_rows, max(event_time) AS live_time
      FROM received_log l WHERE event_time = (SELECT max(event_time) FROM received_log k
                                              WHERE k.facility_code = l.facility_code) GROUP BY 1)
SELECT facility_code, facility_name, latitude, longitude, units, measurements, last_measured,
       coalesce(status_rows, 0) AS status_rows, live_time
FROM f JOIN u USING (facility_code) JOIN m USING (facility_code) LEFT JOIN s USING (facility_code)
"""

BACKFILL_MEASUREMENTS_SQL = f"""
WITH {_STORED_CTE},
streamed AS (
    SELECT DISTINCT event_time, trim(facility_code, ' ') AS facility_code, trim(unit_code, ' ') AS unit_code,
           power_mw, emissions_t
    FROM received_log
    WHERE event_time IS NOT NULL AND facility_code IS NOT NULL AND unit_code IS NOT NULL
      AND {_COMPLETE})
SELECT *, 'load' AS source FROM stored
UNION ALL
SELECT *, 'stream' AS source FROM streamed ANTI JOIN stored USING (facility_code, unit_code, event_time)
"""

UPDATE_MEASUREMENTS_SQL = f"""
WITH {_STORED_CTE},
load AS (
    SELECT DISTINCT event_time, trim(facility_code, ' ') AS facility_code, trim(unit_code, ' ') AS unit_code,
           power_mw, emissions_t
    FROM ({COMPLETE_UNIT_READINGS_SQL}) WHERE {_COMPLETE}),
s AS (SELECT facility_code, unit_code, event_time, list_sort(list(DISTINCT (power_mw, emissions_t))) AS held
      FROM stored GROUP BY ALL),
l AS (SELECT facility_code, unit_code, event_time, list_sort(list(DISTINCT (power_mw, emissions_t))) AS given
      FROM load GROUP BY ALL)
SELECT event_time, facility_code, unit_code, power_mw, emissions_t, 'kept' AS change
FROM stored ANTI JOIN l USING (facility_code, unit_code, event_time)
UNION ALL
SELECT event_time, facility_code, unit_code, power_mw, emissions_t,
       CASE WHEN held IS NULL THEN 'added' WHEN held = given THEN 'same' ELSE 'revised' END AS change
FROM load JOIN l USING (facility_code, unit_code, event_time) LEFT JOIN s USING (facility_code, unit_code, event_time)
"""
