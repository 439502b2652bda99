"""Time-series analytics over cleaned readings.

Every job takes cleaned readings (``clean_rows``, or the staged table of the
warehouse), so a load is cleaned once and analysed many times; codes are
stripped of padding where a job groups by them.
Per-unit series are first reduced to one row per unit and timestamp (an
aggregate with a map-side step), so window functions only ever see a unit's
distinct timestamps, whose number is bounded by the time span rather than by
how many copies of a reading were delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import floor_time, local_date, micros_between
from wattgrid.operators.readings import CLEAN_READINGS_CTE, trim_codes

INTERVAL_MINUTES = 5
INTERVAL_US = INTERVAL_MINUTES * 60 * 1_000_000
# The grid's local day is taken at UTC+10:00.
GRID_OFFSET_MINUTES = 600
# Default load window: one week of 5-minute intervals, end exclusive.
LOAD_START = dt.datetime(2026, 8, 2, 14, 0, tzinfo=dt.timezone.utc)
LOAD_END = dt.datetime(2026, 8, 9, 14, 0, tzinfo=dt.timezone.utc)


def energy_mwh(power: Column) -> Column:
    """Energy of one 5-minute interval at ``power`` MW."""
    return power * F.lit(5) / F.lit(60)


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def unit_series(clean: DataFrame, how: str = "mean") -> DataFrame:
    """One row per trimmed unit code and timestamp with its ``power``: the
    mean (or greatest, for ``how='max'``) of the rows' power."""
    r = trim_codes(clean, ("unit_code",))
    agg = F.avg("power_mw") if how == "mean" else F.max("power_mw")
    return r.groupBy("unit_code", "timestamp").agg(agg.alias("power"))


def hourly_facility_energy(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean, ("facility_code",))
    return r.groupBy("facility_code", floor_time("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(energy_mwh(F.col("power_mw"))).alias("energy_mwh"),
        F.sum("emissions_t").alias("emissions_t"))


def daily_facility_totals(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean, ("facility_code",))
    return r.groupBy("facility_code", local_date("timestamp", GRID_OFFSET_MINUTES).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("unit_code").alias("units"),
        F.sum(energy_mwh(F.col("power_mw"))).alias("energy_mwh"),
        F.sum("emissions_t").alias("emissions_t"),
        F.max("power_mw").alias("peak_power_mw"))


def emissions_intensity(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean, ("facility_code",))
    generated = F.when(F.col("power_mw") > 0, energy_mwh(F.col("power_mw"))).otherwise(F.lit(0.0))
    agg = r.groupBy("facility_code").agg(F.sum(generated).alias("energy_mwh"),
                                         F.sum("emissions_t").alias("emissions_t"))
    return agg.withColumn("intensity_t_per_mwh", F.when(
        F.col("energy_mwh") != 0, F.col("emissions_t") / F.col("energy_mwh")))


def top_emitters(clean: DataFrame, k: int = 10) -> DataFrame:
    """Facilities ranked by total emissions; every facility with rank <= k,
    so ties at the cut may give more than k rows.

    Every task passes on only its own rows with rank <= k.
    """
    r = trim_codes(clean, ("facility_code",))
    totals = r.groupBy("facility_code").agg(F.sum("emissions_t").alias("emissions_t"))
    rank = F.rank().over(Window.orderBy(F.col("emissions_t").desc()))
    return totals.select("facility_code", "emissions_t", rank.alias("rank")).filter(F.col("rank") <= k)


def peak_power_per_unit(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean)
    peaks = r.groupBy("unit_code").agg(F.max("power_mw").alias("peak_power_mw"))
    at_peak = r.join(peaks, "unit_code").filter(F.col("power_mw") == F.col("peak_power_mw"))
    return at_peak.select("unit_code", "facility_code", F.col("timestamp").alias("peak_time"),
                          "peak_power_mw").dropDuplicates()


def network_output_by_interval(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean, ("unit_code",))
    positive = F.when(F.col("power_mw") > 0, F.col("power_mw")).otherwise(F.lit(0.0))
    return r.groupBy("timestamp").agg(
        F.count_distinct("unit_code").alias("units"),
        F.sum("power_mw").alias("total_power_mw"),
        F.sum(positive).alias("generation_mw"),
        F.sum("emissions_t").alias("emissions_t"))


def unit_coverage(clean: DataFrame, start: dt.datetime = LOAD_START, end: dt.datetime = LOAD_END) -> DataFrame:
    """Share of the load window's 5-minute intervals each unit reports, and
    share of the steps between its own first and last reading."""
    r = trim_codes(clean)
    lo, hi = _ts_literal(start), _ts_literal(end)
    total_steps = int((end - start).total_seconds() // (INTERVAL_MINUTES * 60))
    inside = F.when((F.col("timestamp") >= lo) & (F.col("timestamp") < hi), F.col("timestamp"))
    agg = r.groupBy("unit_code").agg(F.count_distinct(inside).alias("intervals"),
                                     F.min("timestamp").alias("first_time"),
                                     F.max("timestamp").alias("last_time"))
    span_steps = F.floor(micros_between("first_time", "last_time") / F.lit(INTERVAL_US)) + 1
    return agg.select("unit_code", "intervals", "first_time", "last_time",
                      (F.col("intervals") / F.lit(float(total_steps))).alias("coverage"),
                      (F.col("intervals") / span_steps).alias("span_coverage"))


def missing_intervals(clean: DataFrame) -> DataFrame:
    """Runs of missing 5-minute intervals between a unit's consecutive
    distinct timestamps."""
    r = trim_codes(clean, ("unit_code",))
    distinct = r.select("unit_code", "timestamp").distinct()
    w = Window.partitionBy("unit_code").orderBy("timestamp")
    nxt = distinct.withColumn("next_time", F.lead("timestamp").over(w))
    gaps = nxt.filter(micros_between("timestamp", "next_time") > F.lit(INTERVAL_US))
    gap_start = F.timestamp_micros(F.unix_micros("timestamp") + F.lit(INTERVAL_US))
    gap_end = F.timestamp_micros(F.unix_micros("next_time") - F.lit(INTERVAL_US))
    out = gaps.select("unit_code", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
    return out.withColumn("missing", (F.floor(micros_between("gap_start", "gap_end") / F.lit(INTERVAL_US)) + 1)
                          .cast("long"))


def unit_ramp_rates(clean: DataFrame) -> DataFrame:
    s = unit_series(clean, "mean")
    w = Window.partitionBy("unit_code").orderBy("timestamp")
    paired = s.withColumn("prev_time", F.lag("timestamp").over(w)).withColumn("prev_power", F.lag("power").over(w))
    ramps = paired.filter(micros_between("prev_time", "timestamp") == F.lit(INTERVAL_US)).withColumn(
        "ramp", F.col("power") - F.col("prev_power"))
    return ramps.groupBy("unit_code").agg(
        F.count(F.lit(1)).alias("pairs"), F.max("ramp").alias("max_up"),
        F.min("ramp").alias("max_down"), F.avg(F.abs("ramp")).alias("mean_abs"))


def conflicting_readings(clean: DataFrame) -> DataFrame:
    """Unit and time pairs with more than one different reading.

    Most pairs have one row, which cannot differ, so only the others are kept
    for comparing whole readings.
    """
    pair = Window.partitionBy("unit_code", "timestamp")
    r = trim_codes(clean).withColumn("_n", F.count(F.lit(1)).over(pair)).where("_n > 1")
    version = F.struct("facility_name", "facility_code", "power_mw", "emissions_t", "lat", "lon")
    agg = r.groupBy("unit_code", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"),
        F.min("power_mw").alias("min_power_mw"), F.max("power_mw").alias("max_power_mw"))
    return agg.filter(F.col("versions") > 1)


def zero_output_runs(clean: DataFrame, min_intervals: int = 12) -> DataFrame:
    """Maximal runs of consecutive 5-minute timestamps with no positive
    output, at least ``min_intervals`` long (an hour by default)."""
    s = unit_series(clean, "max").filter(F.col("power") <= 0)
    w = Window.partitionBy("unit_code").orderBy("timestamp")
    step = micros_between(F.lag("timestamp").over(w), F.col("timestamp"))
    starts = s.withColumn("_new", F.when(step == F.lit(INTERVAL_US), F.lit(0)).otherwise(F.lit(1)))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = runs.groupBy("unit_code", "_run").agg(
        F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("intervals"))
    return agg.filter(F.col("intervals") >= min_intervals).select("unit_code", "run_start", "run_end", "intervals")


def rolling_hour_power(clean: DataFrame) -> DataFrame:
    """Trailing one-hour mean of each unit's output: the timestamps from 55
    minutes before up to each reading (twelve 5-minute intervals)."""
    s = unit_series(clean, "mean")
    w = Window.partitionBy("unit_code").orderBy(F.unix_micros("timestamp")).rangeBetween(-55 * 60 * 1_000_000, 0)
    return s.select("unit_code", "timestamp", F.col("power").alias("power_mw"),
                    F.avg("power").over(w).alias("rolling_mean_mw"),
                    F.count(F.lit(1)).over(w).cast("int").alias("points"))


def fill_missing_intervals(clean: DataFrame) -> DataFrame:
    """A regular 5-minute series per unit from its first to its last
    reading, gaps filled with the latest earlier reading's output."""
    s = unit_series(clean, "mean")
    bounds = s.groupBy("unit_code").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    steps = bounds.select("unit_code", F.explode(
        F.sequence("t0", "t1", F.expr(f"INTERVAL {INTERVAL_MINUTES} MINUTES"))).alias("timestamp"))
    grid = steps.withColumn("_step", F.lit(True))
    merged = grid.join(s, ["unit_code", "timestamp"], "full_outer")
    w = Window.partitionBy("unit_code").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.withColumn("_last", F.last("power", ignorenulls=True).over(w))
    return filled.filter(F.col("_step")).select(
        "unit_code", F.col("timestamp").alias("step_time"), F.col("_last").alias("power_mw"),
        F.col("power").isNull().alias("filled"))


def approx_distinct_units_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct units per grid-local day of the log,
    from a mergeable cardinality sketch (relative error about ``rsd``)."""
    rows = log.filter(F.col("event_time").isNotNull() & F.col("unit_code").isNotNull())
    return rows.groupBy(local_date("event_time", GRID_OFFSET_MINUTES).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unit_code", rsd).alias("units"))


def renamed_facilities(clean: DataFrame) -> DataFrame:
    r = trim_codes(clean, ("facility_code",)).withColumn("facility_name", F.trim("facility_name"))
    agg = r.groupBy("facility_code").agg(F.array_sort(F.collect_set("facility_name")).alias("names"),
                                         F.count(F.lit(1)).alias("n_rows"))
    return agg.select("facility_code", "names", F.size("names").cast("int").alias("n_names"),
                      "n_rows").filter(F.col("n_names") >= 2)


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
# ``r`` is the cleaned-readings CTE defined with the readings jobs.
HOURLY_FACILITY_ENERGY_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT fc AS facility_code, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       count(*) AS readings, sum(power_mw * 5 / 60) AS energy_mwh, sum(emissions_t) AS emissions_t
FROM r GROUP BY 1, 2
"""

DAILY_FACILITY_TOTALS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT fc AS facility_code, CAST(timezone('UTC', ts) + INTERVAL 10 HOUR AS DATE) AS day,
       count(*) AS readings, count(DISTINCT unit_code) AS units, sum(power_mw * 5 / 60) AS energy_mwh,
       sum(emissions_t) AS emissions_t, max(power_mw) AS peak_power_mw
FROM r GROUP BY 1, 2
"""

EMISSIONS_INTENSITY_SQL = f"""
WITH {CLEAN_READINGS_CTE}, t AS (
    SELECT fc AS facility_code, sum(CASE WHEN power_mw > 0 THEN power_mw * 5 / 60 ELSE 0 END) AS energy_mwh,
           sum(emissions_t) AS emissions_t
    FROM r GROUP BY 1)
SELECT facility_code, energy_mwh, emissions_t,
       CASE WHEN energy_mwh <> 0 THEN emissions_t / energy_mwh END AS intensity_t_per_mwh
FROM t
"""

TOP_EMITTERS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, t AS (SELECT fc AS facility_code, sum(emissions_t) AS emissions_t FROM r GROUP BY 1),
ranked AS (SELECT facility_code, emissions_t, CAST(rank() OVER (ORDER BY emissions_t DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM ranked WHERE rank <= 10
"""

PEAK_POWER_PER_UNIT_SQL = f"""
WITH {CLEAN_READINGS_CTE}, p AS (SELECT uc, max(power_mw) AS peak FROM r GROUP BY 1)
SELECT DISTINCT r.uc AS unit_code, r.fc AS facility_code, r.ts AS peak_time, p.peak AS peak_power_mw
FROM r JOIN p ON r.uc = p.uc AND r.power_mw = p.peak
"""

NETWORK_OUTPUT_BY_INTERVAL_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT ts AS timestamp, count(DISTINCT uc) AS units, sum(power_mw) AS total_power_mw,
       sum(CASE WHEN power_mw > 0 THEN power_mw ELSE 0 END) AS generation_mw, sum(emissions_t) AS emissions_t
FROM r GROUP BY 1
"""

UNIT_COVERAGE_SQL = f"""
WITH {CLEAN_READINGS_CTE}, u AS (
    SELECT uc AS unit_code,
           count(DISTINCT CASE WHEN ts >= TIMESTAMPTZ '2026-08-02 14:00:00+00'
                                AND ts < TIMESTAMPTZ '2026-08-09 14:00:00+00' THEN ts END) AS intervals,
           min(ts) AS first_time, max(ts) AS last_time
    FROM r GROUP BY 1)
SELECT unit_code, intervals, first_time, last_time, intervals / 2016.0 AS coverage,
       intervals / (floor(epoch(last_time - first_time) / 300) + 1) AS span_coverage
FROM u
"""

MISSING_INTERVALS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, d AS (SELECT DISTINCT uc, ts FROM r),
n AS (SELECT uc, ts, lead(ts) OVER (PARTITION BY uc ORDER BY ts) AS nxt FROM d)
SELECT uc AS unit_code, ts + INTERVAL 5 MINUTE AS gap_start, nxt - INTERVAL 5 MINUTE AS gap_end,
       CAST(floor(epoch((nxt - INTERVAL 5 MINUTE) - (ts + INTERVAL 5 MINUTE)) / 300) + 1 AS BIGINT) AS missing
FROM n WHERE nxt IS NOT NULL AND epoch(nxt - ts) > 300
"""

UNIT_RAMP_RATES_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT uc, ts, avg(power_mw) AS p FROM r GROUP BY 1, 2),
l AS (SELECT uc, ts, p, lag(ts) OVER w AS pts, lag(p) OVER w AS pp FROM s WINDOW w AS (PARTITION BY uc ORDER BY ts))
SELECT uc AS unit_code, count(*) AS pairs, max(p - pp) AS max_up, min(p - pp) AS max_down, avg(abs(p - pp)) AS mean_abs
FROM l WHERE epoch(ts - pts) = 300 GROUP BY 1
"""

CONFLICTING_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, g AS (
    SELECT uc AS unit_code, ts AS timestamp, count(*) AS rows,
           count(DISTINCT (facility_name, fc, power_mw, emissions_t, lat, lon)) AS versions,
           min(power_mw) AS min_power_mw, max(power_mw) AS max_power_mw
    FROM r GROUP BY 1, 2)
SELECT * FROM g WHERE versions > 1
"""

ZERO_OUTPUT_RUNS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT uc, ts, max(power_mw) AS p FROM r GROUP BY 1, 2),
z AS (SELECT uc, ts FROM s WHERE p <= 0),
m AS (SELECT uc, ts, CASE WHEN epoch(ts - lag(ts) OVER (PARTITION BY uc ORDER BY ts)) = 300 THEN 0 ELSE 1 END AS new_run FROM z),
k AS (SELECT uc, ts, sum(new_run) OVER (PARTITION BY uc ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT uc AS unit_code, min(ts) AS run_start, max(ts) AS run_end, count(*) AS intervals
FROM k GROUP BY uc, run HAVING count(*) >= 12
"""

ROLLING_HOUR_POWER_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT uc, ts, avg(power_mw) AS p FROM r GROUP BY 1, 2)
SELECT uc AS unit_code, ts AS timestamp, p AS power_mw,
       avg(p) OVER w AS rolling_mean_mw, CAST(count(*) OVER w AS INTEGER) AS points
FROM s WINDOW w AS (PARTITION BY uc ORDER BY ts RANGE BETWEEN INTERVAL 55 MINUTE PRECEDING AND CURRENT ROW)
"""

FILL_MISSING_INTERVALS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT uc, ts, avg(power_mw) AS p FROM r GROUP BY 1, 2),
b AS (SELECT uc, min(ts) AS t0, max(ts) AS t1 FROM s GROUP BY 1),
g AS (SELECT uc, unnest(generate_series(t0, t1, INTERVAL 5 MINUTE)) AS ts FROM b)
SELECT g.uc AS unit_code, g.ts AS step_time,
       (SELECT s2.p FROM s s2 WHERE s2.uc = g.uc AND s2.ts <= g.ts ORDER BY s2.ts DESC LIMIT 1) AS power_mw,
       s.p IS NULL AS filled
FROM g LEFT JOIN s ON s.uc = g.uc AND s.ts = g.ts
"""

RENAMED_FACILITIES_SQL = f"""
WITH {CLEAN_READINGS_CTE}, n AS (SELECT fc, trim(facility_name, ' ') AS name FROM r)
SELECT fc AS facility_code, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS n_names,
       count(*) AS n_rows
FROM n GROUP BY fc HAVING count(DISTINCT name) >= 2
"""

APPROX_DISTINCT_UNITS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) + INTERVAL 10 HOUR AS DATE) AS day, count(*) AS rows,
       count(DISTINCT unit_code) AS units
FROM received_log WHERE event_time IS NOT NULL AND unit_code IS NOT NULL GROUP BY 1
"""


def battery_energy_balance(clean: DataFrame) -> DataFrame:
    """Charge and discharge energy per storage unit and grid-local day.

    A storage unit is one that reports negative output (charging) at least
    once.  Per unit and day: charge_mwh from negative output, discharge_mwh
    from positive output, and their ratio (NULL when nothing was charged).
    The per-unit test is an aggregate joined back on the unit, so no unit's
    readings are gathered into one task.
    """
    r = trim_codes(clean, ("unit_code",))
    storage = r.filter(F.col("power_mw") < 0).select("unit_code").distinct()
    rows = r.join(storage, "unit_code", "left_semi")
    charge = F.when(F.col("power_mw") < 0, -energy_mwh(F.col("power_mw"))).otherwise(F.lit(0.0))
    discharge = F.when(F.col("power_mw") > 0, energy_mwh(F.col("power_mw"))).otherwise(F.lit(0.0))
    agg = rows.groupBy("unit_code", local_date("timestamp", GRID_OFFSET_MINUTES).alias("day")).agg(
        F.sum(charge).alias("charge_mwh"), F.sum(discharge).alias("discharge_mwh"),
        F.count(F.lit(1)).alias("readings"))
    return agg.withColumn("round_trip_ratio", F.when(
        F.col("charge_mwh") > 0, F.col("discharge_mwh") / F.col("charge_mwh")))


def unit_capacity_factor(clean: DataFrame) -> DataFrame:
    """How hard each unit ran: its mean output over the intervals it
    reported, as a share of its own peak output (the stand-in for capacity
    when no registered capacity is known)."""
    s = unit_series(clean, "mean")
    agg = s.groupBy("unit_code").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum(energy_mwh(F.col("power"))).alias("energy_mwh"),
        F.avg("power").alias("mean_power_mw"), F.max("power").alias("peak_power_mw"))
    return agg.withColumn("capacity_factor", F.when(
        F.col("peak_power_mw") > 0, F.col("mean_power_mw") / F.col("peak_power_mw")))


BATTERY_ENERGY_BALANCE_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT DISTINCT uc FROM r WHERE power_mw < 0),
d AS (
    SELECT r.uc AS unit_code, CAST(timezone('UTC', ts) + INTERVAL 10 HOUR AS DATE) AS day,
           sum(CASE WHEN power_mw < 0 THEN -(power_mw * 5 / 60) ELSE 0 END) AS charge_mwh,
           sum(CASE WHEN power_mw > 0 THEN power_mw * 5 / 60 ELSE 0 END) AS discharge_mwh,
           count(*) AS readings
    FROM r JOIN s ON r.uc = s.uc GROUP BY 1, 2)
SELECT *, CASE WHEN charge_mwh > 0 THEN discharge_mwh / charge_mwh END AS round_trip_ratio FROM d
"""

UNIT_CAPACITY_FACTOR_SQL = f"""
WITH {CLEAN_READINGS_CTE}, s AS (SELECT uc, ts, avg(power_mw) AS p FROM r GROUP BY 1, 2),
u AS (SELECT uc AS unit_code, count(*) AS intervals, sum(p * 5 / 60) AS energy_mwh, avg(p) AS mean_power_mw,
             max(p) AS peak_power_mw FROM s GROUP BY 1)
SELECT *, CASE WHEN peak_power_mw > 0 THEN mean_power_mw / peak_power_mw END AS capacity_factor FROM u
"""
