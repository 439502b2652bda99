"""Forecast of every unit's output for the day after a cutoff."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import is_missing_number
from wattgrid.functions.time import FIVE_MINUTES_US

STEPS_A_DAY = 288
# The start of the load's last grid-local day.
FORECAST_CUTOFF = dt.datetime(2026, 8, 8, 14, 0, tzinfo=dt.timezone.utc)
# A reading counts this much less for each day of its age.
DAILY_WEIGHT = 0.8
# Older readings weigh nothing next to these, unless a unit has no others.
OLDEST_DAYS = 60


def forecast_unit_output(readings: DataFrame, cutoff: dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Output of every unit for each 5-minute step of the day from ``cutoff``.

    A step's forecast is the mean of the unit's readings at that time of day on
    the days before, recent days weighing more.  A time of day never read takes
    the unit's mean over the others.  Only readings before ``cutoff`` count,
    and units without any get no forecast.
    """
    cutoff_us = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    unit = ["facility_code", "unit_code"]
    usable = ~is_missing_number("power_mw") & (F.abs("power_mw") < math.inf)
    means = (readings.where(usable & (F.unix_micros("event_time") < cutoff_us))
             .groupBy(*unit, "event_time").agg(F.avg("power_mw").alias("power_mw")))
    steps_back = F.ceil((F.lit(cutoff_us) - F.unix_micros("event_time")) / FIVE_MINUTES_US)
    step = F.pmod(-steps_back, F.lit(STEPS_A_DAY))
    days_back = F.least(F.floor((steps_back - 1) / STEPS_A_DAY), F.lit(OLDEST_DAYS))
    weight = F.pow(F.lit(DAILY_WEIGHT), days_back)
    profile = means.groupBy(*unit, step.alias("step")).agg(
        (F.sum(F.col("power_mw") * weight) / F.sum(weight)).alias("mw"))
    by_step = profile.groupBy(*unit).agg(
        F.avg("mw").alias("level"), F.map_from_entries(F.collect_list(F.struct("step", "mw"))).alias("by_step"))
    steps = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STEPS_A_DAY - 1).cast("long"))).alias("step")
    return by_step.select(*unit, "level", "by_step", steps).select(
        *unit, F.timestamp_micros(F.lit(cutoff_us) + F.col("step") * FIVE_MINUTES_US).alias("event_time"),
        F.coalesce(F.try_element_at("by_step", F.col("step")), "level").alias("forecast_mw"))
