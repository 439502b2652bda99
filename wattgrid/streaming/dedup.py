"""Streaming removal of replayed readings, and hourly totals over the
deduplicated readings.

A reading is identified by (facility_code, unit_code, event_time), NULLs
equal.  Its first delivery (smallest message id) is kept; later deliveries,
however late, never add or replace a row.

Each micro-batch reduces its accepted readings to the first delivery per
reading, drops readings already stored (an anti-join restricted to the
event dates the batch touches, so only those partitions are read), and
appends the rest to a store partitioned by event date.  The hourly totals
of every hour that gained readings are then recomputed from the store and
appended as a new version of those hours; the newest version of each hour
is current.  Batch writes are skipped when already committed, so a restart
from the checkpoint never duplicates rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.messages import READINGS_TOPIC
from wattgrid.functions.text import is_missing_number
from wattgrid.functions.time import floor_time, utc_wall_clock
from wattgrid.streaming.common import decoded_topic, path_exists, write_batch_once

READING_KEY = ["facility_code", "unit_code", "event_time"]
DEDUP_COLUMNS = ["message_id", "received_at", "facility_name", "facility_code", "unit_code", "event_time",
                 "power_mw", "emissions_t", "lat", "lon"]
# Declared, so that batches without any accepted reading can be read back.
STORE_SCHEMA = ("message_id bigint, received_at timestamp, facility_name string, facility_code string, "
                "unit_code string, event_time timestamp, power_mw double, emissions_t double, lat double, lon double, "
                "batch_id int, event_date date")
HOURLY_SCHEMA = ("hour_start timestamp, readings bigint, facilities bigint, avg_power_mw double, "
                 "emissions_t double, batch_id int")
HOURLY_COLUMNS = ["hour_start", "readings", "facilities", "avg_power_mw", "emissions_t"]
INTERVALS_PER_HOUR = 12


def first_deliveries(accepted: DataFrame) -> DataFrame:
    """One row per reading: the fields of its smallest message id.  An
    aggregate with a map-side step, so a hot reading replayed many times
    shrinks before the shuffle."""
    rest = [c for c in DEDUP_COLUMNS if c not in READING_KEY]
    first = F.min(F.struct(*rest)).alias("_first")
    return accepted.groupBy(*READING_KEY).agg(first).select(
        *READING_KEY, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*DEDUP_COLUMNS)


def _event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date(utc_wall_clock("event_time")))


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Totals per UTC event-time hour; NaN values are left out of the sums."""
    timed = readings.filter(F.col("event_time").isNotNull())
    power = F.when(~is_missing_number("power_mw"), F.col("power_mw"))
    emissions = F.when(~is_missing_number("emissions_t"), F.col("emissions_t"))
    return timed.groupBy(floor_time("event_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("facility_code").alias("facilities"),
        (F.coalesce(F.sum(power), F.lit(0.0)) / F.lit(float(INTERVALS_PER_HOUR))).alias("avg_power_mw"),
        F.coalesce(F.sum(emissions), F.lit(0.0)).alias("emissions_t"))


def _null_safe_key(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in READING_KEY + ["event_date"]])


def process_batch(batch: DataFrame, batch_id: int, store_location: str, hourly_location: str | None) -> None:
    spark: SparkSession = batch.sparkSession
    accepted = batch.filter(F.col("reject_reason").isNull()).select(*DEDUP_COLUMNS)
    candidates = _event_date(first_deliveries(accepted))
    if path_exists(spark, store_location):
        # Rows of this very batch, left by an unfinished attempt, do not count as stored.
        stored = (spark.read.schema(STORE_SCHEMA).parquet(store_location)
                  .filter(F.col("batch_id") != batch_id).select(*READING_KEY, "event_date"))
        touched = candidates.select("event_date").distinct()
        stored = stored.join(touched, stored["event_date"].eqNullSafe(touched["event_date"]), "left_semi")
        candidates = candidates.join(stored, _null_safe_key(candidates, stored), "left_anti")
    write_batch_once(candidates, store_location, batch_id, partition_by=["event_date"])
    if hourly_location is None:
        return
    new_rows = spark.read.schema(STORE_SCHEMA).parquet(f"{store_location}/batch_id={batch_id}")
    hours = new_rows.filter(F.col("event_time").isNotNull()).select(
        "event_date", floor_time("event_time", 3600).alias("hour_start")).distinct()
    everything = spark.read.schema(STORE_SCHEMA).parquet(store_location)
    in_dates = everything.join(hours.select("event_date").distinct(), "event_date", "left_semi")
    in_hours = in_dates.withColumn("hour_start", floor_time("event_time", 3600)).join(
        hours.select("hour_start").distinct(), "hour_start", "left_semi")
    write_batch_once(hourly_totals(in_hours), hourly_location, batch_id)


def start_dedup_stream(messages: DataFrame, store_location: str, checkpoint: str,
                       hourly_location: str | None = None, topic: str = READINGS_TOPIC,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the deduplicating stream (and, with ``hourly_location``, the
    hourly totals over it)."""
    decoded = decoded_topic(messages, topic)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, store_location, hourly_location)

    writer = decoded.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def read_deduplicated(spark: SparkSession, store_location: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_location).select(*DEDUP_COLUMNS)


def read_hourly(spark: SparkSession, hourly_location: str) -> DataFrame:
    """The newest version of every hour's totals."""
    versions = spark.read.schema(HOURLY_SCHEMA).parquet(hourly_location)
    newest = versions.groupBy("hour_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, ["hour_start", "batch_id"], "left_semi").select(*HOURLY_COLUMNS)
