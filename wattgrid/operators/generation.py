"""What generation costs in emissions: by technology, by region and at the margin.

Jobs take cleaned readings.  A unit read several times at one instant counts
once, with the mean of the values, so replays and corrections never add energy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.text import is_missing_number, trim_text
from wattgrid.functions.time import FIVE_MINUTES_US, MICROS_PER_SECOND, local_date, micros_between
from wattgrid.operators.analytics import GRID_OFFSET_MINUTES, energy_mwh
from wattgrid.operators.readings import CLEAN_READINGS_CTE, trim_codes
from wattgrid.operators.warehouse import EARTH_RADIUS_KM, merge_facility_catalog

# Local time of network WGN; every other network keeps the grid's own.
WESTERN_OFFSET_MINUTES = 480
# Energy changes closer than this differ by rounding alone.
SAME_ENERGY_MWH = 1e-9
# Positions this far beyond a radius still count as on it.
POSITION_TOLERANCE_KM = 0.0005


def unit_readings(clean: DataFrame) -> DataFrame:
    """One reading per unit and instant: the mean power and emissions."""
    return trim_codes(clean).groupBy("facility_code", "unit_code", "timestamp").agg(
        F.avg("power_mw").alias("power_mw"), F.avg("emissions_t").alias("emissions_t"))


def _generated(power: str = "power_mw") -> Column:
    return F.when(F.col(power) > 0, energy_mwh(F.col(power))).otherwise(F.lit(0.0))


def registered_capacity(registry: DataFrame) -> DataFrame:
    """Technology and capacity of every unit from ``valid_from`` to before
    ``valid_to`` (NULL: still valid).

    Entries without a technology or a usable capacity are ignored.  Of entries
    that start together the one with more capacity holds, then the greater name.
    """
    usable = (F.col("technology").isNotNull() & F.col("valid_from").isNotNull() & ~is_missing_number("capacity_mw")
              & (F.col("capacity_mw") > 0) & (F.col("capacity_mw") < math.inf))
    entries = registry.where(usable).groupBy(trim_text("unit_code").alias("unit_code"), "valid_from").agg(
        F.max(F.struct("capacity_mw", "technology")).alias("entry"))
    following = F.lead("valid_from").over(Window.partitionBy("unit_code").orderBy("valid_from"))
    return entries.select("unit_code", "valid_from", following.alias("valid_to"), "entry.technology", "entry.capacity_mw")


def daily_technology_report(clean: DataFrame, catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Generation, emissions and use of registered capacity per day, network
    and technology.

    Each reading takes the entry of the register that held at its time;
    readings without one are reported under a NULL technology.  Readings are
    summed per unit and day before they meet the catalogue.
    """
    entry = registered_capacity(registry).withColumnRenamed("unit_code", "registered")
    holds = ((F.col("unit_code") == F.col("registered")) & (F.col("timestamp") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))))
    per_unit = unit_readings(clean).join(entry, holds, "left").groupBy(
        local_date("timestamp", GRID_OFFSET_MINUTES).alias("day"), "facility_code", "unit_code", "technology").agg(
        F.sum(_generated()).alias("generated"), F.sum("emissions_t").alias("emitted"),
        F.sum(energy_mwh(F.col("capacity_mw"))).alias("possible"))
    networks = merge_facility_catalog(catalog).select("facility_code", "network_id")
    return per_unit.join(networks, "facility_code", "left").groupBy("day", "network_id", "technology").agg(
        F.count_distinct("unit_code").alias("units"), F.sum("generated").alias("generation_mwh"),
        F.sum("emitted").alias("emissions_t"), (F.sum("generated") / F.sum("possible")).alias("capacity_factor"))


def marginal_emission_rate(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tonnes emitted for each further megawatt-hour, per network and local hour.

    The slope of the network's change of emissions on its change of energy from
    one interval to the next, over units that report both.  NULL where energy
    always changed alike.
    """
    energy = unit_readings(clean).withColumn("energy", _generated())
    unit = Window.partitionBy("facility_code", "unit_code").orderBy("timestamp")
    before = F.lag(F.struct("timestamp", "energy", "emissions_t")).over(unit)
    changes = energy.withColumn("before", before).where(
        micros_between("before.timestamp", "timestamp") == FIVE_MINUTES_US)
    per_facility = changes.groupBy("facility_code", "timestamp").agg(
        F.sum(F.col("energy") - F.col("before.energy")).alias("energy"),
        F.sum(F.col("emissions_t") - F.col("before.emissions_t")).alias("emissions"))
    networks = merge_facility_catalog(catalog).select("facility_code", "network_id")
    per_network = per_facility.join(networks, "facility_code", "left").groupBy("network_id", "timestamp").agg(
        F.sum("energy").alias("energy"), F.sum("emissions").alias("emissions"))
    offset = F.when(F.col("network_id") == "WGN", WESTERN_OFFSET_MINUTES).otherwise(GRID_OFFSET_MINUTES)
    local_minutes = F.floor(F.unix_micros("timestamp") / (60 * MICROS_PER_SECOND)) + offset
    hour = F.pmod(F.floor(local_minutes / 60), F.lit(24)).cast("int")
    varies = F.max("energy") - F.min("energy") > SAME_ENERGY_MWH
    return per_network.groupBy("network_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.when(varies, F.regr_slope("emissions", "energy")).alias("rate_t_per_mwh"))


def _on_sphere(places: DataFrame) -> DataFrame:
    """Add the position as a point ``x, y, z`` in km from the Earth's centre."""
    lat, lon, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    return places.select("*", (r * F.cos(lat) * F.cos(lon)).alias("x"), (r * F.cos(lat) * F.sin(lon)).alias("y"),
                         (r * F.sin(lat)).alias("z"))


def emissions_around_facilities(clean: DataFrame, radius_km: float = 150.0) -> DataFrame:
    """Facilities, energy and emissions within ``radius_km`` of every place of
    a facility, its own included.

    Places meet through cubes as wide as the radius, laid through the globe, so
    each is compared with those of 27 cubes only, and neither the 180th
    meridian nor the poles are special.  Facilities that stay at one position
    are summed there first; one with several is counted once by its code.
    """
    # Straight through the globe, two points on the radius are this far apart.
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) + POSITION_TOLERANCE_KM
    places = trim_codes(clean, ("facility_code",)).groupBy(
        "facility_code", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).agg(
        F.sum(_generated()).alias("energy_mwh"), F.sum("emissions_t").alias("emissions_t"))
    code = Window.partitionBy("facility_code")
    totals = places.select(
        "latitude", "longitude", F.when(F.count(F.lit(1)).over(code) > 1, F.col("facility_code")).alias("moving"),
        F.sum("energy_mwh").over(code).alias("energy_mwh"), F.sum("emissions_t").over(code).alias("emissions_t"))
    sources = _on_sphere(totals.groupBy("latitude", "longitude", "moving").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("energy_mwh").alias("energy_mwh"),
        F.sum("emissions_t").alias("emissions_t")))

    def cube(axis: str) -> Column:
        return F.floor(F.col(axis) / reach)

    near_cubes = sources.drop("latitude", "longitude")
    for axis in "xyz":
        near_cubes = near_cubes.withColumn(f"c{axis}", F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1)))
    near_cubes = near_cubes.withColumnsRenamed({axis: f"{axis}2" for axis in "xyz"})
    centres = _on_sphere(places.select("latitude", "longitude").distinct()).select(
        "*", *[cube(axis).alias(f"c{axis}") for axis in "xyz"])
    apart = sum((F.col(axis) - F.col(f"{axis}2")) * (F.col(axis) - F.col(f"{axis}2")) for axis in "xyz")
    figures = ["facilities", "energy_mwh", "emissions_t"]
    # A moving facility has the same totals at each of its places: any one of them counts.
    once = [F.when(F.col("moving").isNull(), F.sum(c)).otherwise(F.max(c)).alias(c) for c in figures]
    around = (centres.join(near_cubes, ["cx", "cy", "cz"]).where(apart <= reach * reach)
              .groupBy("latitude", "longitude", "moving").agg(*once)
              .groupBy("latitude", "longitude").agg(*[F.sum(c).alias(c) for c in figures]))
    return places.select("facility_code", "latitude", "longitude").join(around, ["latitude", "longitude"]).select(
        "facility_code", "latitude", "longitude", *figures)


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
_UNIT_READINGS_CTE = f"""{CLEAN_READINGS_CTE},
u AS (SELECT fc, uc, ts, avg(power_mw) AS p, avg(emissions_t) AS e FROM r WHERE ts IS NOT NULL GROUP BY ALL),
network AS (
    SELECT trim(code, ' ') AS fc, arg_max(struct_pack(n := network_id), fetched_at).n AS network_id
    FROM facility_catalog GROUP BY 1)"""

DAILY_TECHNOLOGY_REPORT_SQL = f"""
WITH {_UNIT_READINGS_CTE},
entry AS (
    SELECT trim(unit_code, ' ') AS uc, * EXCLUDE (unit_code, facility_code) FROM unit_registry
    WHERE technology IS NOT NULL AND isfinite(capacity_mw) AND capacity_mw > 0),
matched AS (
    SELECT u.*, technology, capacity_mw FROM u LEFT JOIN entry ON entry.uc = u.uc AND valid_from <= ts
    QUALIFY row_number() OVER (PARTITION BY u.fc, u.uc, ts
                               ORDER BY valid_from DESC, capacity_mw DESC, technology DESC) = 1)
SELECT CAST(ts AT TIME ZONE 'UTC' + INTERVAL 10 HOUR AS DATE) AS day, network_id, technology,
       count(DISTINCT uc) AS units, sum(greatest(p, 0) * 5 / 60) AS generation_mwh, sum(e) AS emissions_t,
       sum(greatest(p, 0) * 5 / 60) / sum(capacity_mw * 5 / 60) AS capacity_factor
FROM matched LEFT JOIN network USING (fc) GROUP BY ALL
"""

MARGINAL_EMISSION_RATE_SQL = f"""
WITH {_UNIT_READINGS_CTE},
change AS (
    SELECT b.fc, b.ts, (greatest(b.p, 0) - greatest(a.p, 0)) * 5 / 60 AS x, b.e - a.e AS y
    FROM u a JOIN u b ON a.fc = b.fc AND a.uc = b.uc AND b.ts = a.ts + INTERVAL 5 MINUTE),
total AS (SELECT network_id, ts, sum(x) AS x, sum(y) AS y FROM change LEFT JOIN network USING (fc) GROUP BY ALL)
SELECT network_id,
       CAST(hour(ts AT TIME ZONE 'UTC' + CASE WHEN network_id = 'WGN' THEN INTERVAL 8 HOUR ELSE INTERVAL 10 HOUR END)
            AS INTEGER) AS hour,
       count(*) AS intervals, CASE WHEN max(x) - min(x) > 1e-9 THEN regr_slope(y, x) END AS rate_t_per_mwh
FROM total GROUP BY ALL
"""

EMISSIONS_AROUND_FACILITIES_SQL = f"""
WITH {CLEAN_READINGS_CTE},
place AS (SELECT DISTINCT fc, lat, lon FROM r WHERE ts IS NOT NULL),
total AS (SELECT fc, sum(greatest(power_mw, 0) * 5 / 60) AS energy, sum(emissions_t) AS emissions
          FROM r WHERE ts IS NOT NULL GROUP BY fc),
near AS (
    SELECT DISTINCT a.fc AS facility_code, a.lat AS latitude, a.lon AS longitude, b.fc
    FROM place a, place b
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 150)
SELECT facility_code, latitude, longitude, count(*) AS facilities, sum(energy) AS energy_mwh,
       sum(emissions) AS emissions_t
FROM near JOIN total USING (fc) GROUP BY ALL
"""
