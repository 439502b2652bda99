"""Ready-made batch jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns one result DataFrame.  Jobs that store output
(cached files, warehouse tables, message sinks) write below the session's
shared checkpoint root, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import analytics, forecast, generation, ingest, messages, readings, status, warehouse
from wattgrid.functions.time import parse_event_time
from wattgrid.plans.warehouse_build import (FACT_TABLE, LATEST_VIEW, LOG_TABLE, store_measurements,
                                            update_measurements, upsert_facility_dimension)
from wattgrid.plans.warehouse_build import backfill_measurements as backfill_stored
from wattgrid.plans.warehouse_build import build_warehouse as store_warehouse
from wattgrid.schemas import READING_COLUMNS, RECEIVED_LOG
from wattgrid.session import new_run_dir
from wattgrid.sources import api, sorted_files, store
from wattgrid.sources.messages import write_messages
from wattgrid.sources.names import open_warehouse
from wattgrid.sources.tables import read_facility_catalog, read_received_log, read_unit_registry
from wattgrid.sources.tables import read_raw_readings as _read_raw_readings
from wattgrid.sources.tables import read_metric_responses as _read_metric_responses
from wattgrid.sources.tables import read_reading_messages as _read_reading_messages
from wattgrid.sources.tables import spread_small_input

AS_OF_DEFAULT = dt.datetime(2026, 8, 6, 2, 0, tzinfo=dt.timezone.utc)


def read_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages, spread over all cores for JSON decoding."""
    return spread_small_input(_read_reading_messages(spark, data_dir))


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw readings, spread over all cores for time parsing."""
    return spread_small_input(_read_raw_readings(spark, data_dir))


def read_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored API responses, spread over all cores for JSON parsing."""
    return spread_small_input(_read_metric_responses(spark, data_dir))


# --- ingest -----------------------------------------------------------------

def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.scan_catalog(read_facility_catalog(spark, data_dir))


def plan_requests(spark: SparkSession, data_dir: str, network: str = api.DEFAULT_NETWORK) -> DataFrame:
    return api.plan_requests(read_facility_catalog(spark, data_dir), network)


def plan_reload_requests(spark: SparkSession, data_dir: str, network: str = api.DEFAULT_NETWORK) -> DataFrame:
    return api.plan_reload_requests(read_facility_catalog(spark, data_dir), read_metric_responses(spark, data_dir),
                                    network)


def fetch_responses(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every planned request answered from the landed responses, and stored once."""
    catalog = read_facility_catalog(spark, data_dir)
    answers = api.LandedApi(catalog, _read_metric_responses(spark, data_dir)).answers(api.plan_requests(catalog))
    return api.land_responses(answers, location or new_run_dir(spark, "responses"))


def drop_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.drop_failed_fetches(read_metric_responses(spark, data_dir))


def extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_series(read_metric_responses(spark, data_dir))


def explode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.explode_points(read_metric_responses(spark, data_dir))


def pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.pair_metrics(read_metric_responses(spark, data_dir))


def attach_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.attach_facility(read_facility_catalog(spark, data_dir), read_metric_responses(spark, data_dir))


def ingest_readings(spark: SparkSession, data_dir: str, network: str = api.DEFAULT_NETWORK,
                    readings_path: str | None = None) -> DataFrame:
    """Raw readings of one network, cached as a CSV file that an existing
    file wins over; the result is read back from that file."""
    raw = ingest.ingest_readings(read_facility_catalog(spark, data_dir), read_metric_responses(spark, data_dir),
                                 network)
    path = readings_path or new_run_dir(spark, "raw-readings") + "/readings.csv"
    store.write_csv_if_absent(raw, path)
    return store.scan_readings_csv(spark, path)


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fetch_outcome_summary(read_metric_responses(spark, data_dir))


def facilities_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.facilities_without_readings(read_facility_catalog(spark, data_dir),
                                              read_metric_responses(spark, data_dir))


def complete_unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.complete_unit_readings(read_metric_responses(spark, data_dir))


def response_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.response_window_coverage(read_metric_responses(spark, data_dir))


# --- cleaning ---------------------------------------------------------------

CLEAN_CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def clean_readings(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Cleaned, numbered readings, cached as a CSV file written only when
    none exists; the result is read back from the cache."""
    clean = readings.clean_readings(read_raw_readings(spark, data_dir))
    path = cache_path or new_run_dir(spark, "clean-readings") + "/clean.csv"
    times = {"timestampFormat": CLEAN_CSV_TIME_FORMAT}
    store.write_csv_if_absent(clean, path, times)
    return store.scan_csv(spark, path, clean.schema, times)


def prepare_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.prepare_stream(read_raw_readings(spark, data_dir))


def last_n_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return readings.last_n_readings(read_raw_readings(spark, data_dir), n)


def export_sorted_readings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Cleaned readings in files that follow one another in event order, read
    back from them with their place."""
    path = location or new_run_dir(spark, "sorted-readings")
    sorted_files.write_sorted(_clean(spark, data_dir).select(*READING_COLUMNS), readings.EVENT_ORDER, path)
    return sorted_files.read_sorted(spark, path).withColumn("file_no", F.col("file_no").cast("int"))


def describe_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.describe_emissions(read_raw_readings(spark, data_dir))


def describe_emissions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.describe_emissions_approx(read_raw_readings(spark, data_dir))


def quarantine_raw_readings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every raw row with its first failing check; usable and quarantined
    rows are stored apart (``outcome=usable`` / ``outcome=quarantined``)."""
    classified = readings.quarantine_raw_readings(read_raw_readings(spark, data_dir))
    path = location or new_run_dir(spark, "quarantine")
    outcome = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined"))
    classified.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(classified.schema).parquet(path).select(*READING_COLUMNS, "reason")


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.readings_quality_report(read_raw_readings(spark, data_dir))


def readings_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw readings as CSV (only if the target is absent) and read
    them back with the declared schema."""
    target = path or new_run_dir(spark, "readings-csv") + "/raw.csv"
    store.write_csv_if_absent(read_raw_readings(spark, data_dir), target)
    return store.scan_readings_csv(spark, target)


# --- analytics --------------------------------------------------------------

def hourly_facility_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_facility_energy(_clean(spark, data_dir))


def daily_facility_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_facility_totals(_clean(spark, data_dir))


def emissions_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.emissions_intensity(_clean(spark, data_dir))


def top_emitters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_emitters(_clean(spark, data_dir), k)


def peak_power_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.peak_power_per_unit(_clean(spark, data_dir))


def network_output_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.network_output_by_interval(_clean(spark, data_dir))


def unit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unit_coverage(_clean(spark, data_dir))


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.missing_intervals(_clean(spark, data_dir))


def unit_ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unit_ramp_rates(_clean(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.conflicting_readings(_clean(spark, data_dir))


def zero_output_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.zero_output_runs(_clean(spark, data_dir))


def rolling_hour_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_hour_power(_clean(spark, data_dir))


def fill_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fill_missing_intervals(_clean(spark, data_dir))


def approx_distinct_units_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_units_per_day(read_received_log(spark, data_dir))


def battery_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.battery_energy_balance(_clean(spark, data_dir))


def unit_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unit_capacity_factor(_clean(spark, data_dir))


def renamed_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.renamed_facilities(_clean(spark, data_dir))


def daily_technology_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.daily_technology_report(_clean(spark, data_dir), read_facility_catalog(spark, data_dir),
                                              read_unit_registry(spark, data_dir))


def marginal_emission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.marginal_emission_rate(_clean(spark, data_dir), read_facility_catalog(spark, data_dir))


def emissions_around_facilities(spark: SparkSession, data_dir: str, radius_km: float = 150.0) -> DataFrame:
    return generation.emissions_around_facilities(_clean(spark, data_dir), radius_km)


def forecast_unit_output(spark: SparkSession, data_dir: str,
                         cutoff: dt.datetime = forecast.FORECAST_CUTOFF) -> DataFrame:
    """Output of every unit for the day from ``cutoff``, from the landed responses."""
    return forecast.forecast_unit_output(complete_unit_readings(spark, data_dir), cutoff)


# --- warehouse --------------------------------------------------------------

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.clean_rows(read_raw_readings(spark, data_dir))


def build_facilities(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The facility dimension, stored (replacing any earlier one) and read back."""
    path = location or new_run_dir(spark, "facilities")
    return store.replace_table(warehouse.build_facilities(_clean(spark, data_dir)), path)


def build_units(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    path = location or new_run_dir(spark, "facility-units")
    return store.replace_table(warehouse.build_units(_clean(spark, data_dir)), path)


def build_measurements(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The fact table, stored partitioned by UTC event date and read back."""
    path = location or new_run_dir(spark, "measurements")
    return store_measurements(warehouse.build_measurements(_clean(spark, data_dir)), path)


def build_warehouse(spark: SparkSession, data_dir: str, location: str | None = None,
                    reset_log: bool = False) -> DataFrame:
    return store_warehouse(spark, read_raw_readings(spark, data_dir), location or new_run_dir(spark, "warehouse"),
                 reset_log=reset_log)


def warehouse_facility_overview(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Facilities with their units, measurements and live status, answered
    from the names of a stored warehouse alone."""
    root = location or new_run_dir(spark, "warehouse")
    store_warehouse(spark, read_raw_readings(spark, data_dir), root)
    store.append_rows(read_received_log(spark, data_dir), store.init_log(spark, f"{root}/{LOG_TABLE}"))
    open_warehouse(spark, root)
    return warehouse.facility_overview(*[spark.table(name) for name in (
        "facilities", "facility_units", FACT_TABLE, LATEST_VIEW)])


def backfill_measurements(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stored facts of one load, completed from the received log."""
    path = location or new_run_dir(spark, "measurements")
    store_measurements(warehouse.build_measurements(_clean(spark, data_dir)), path)
    return backfill_stored(read_received_log(spark, data_dir), path)


def update_measurements_from_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stored facts of one load, brought up to date by the landed API responses."""
    path = location or new_run_dir(spark, "measurements")
    store_measurements(warehouse.build_measurements(_clean(spark, data_dir)), path)
    load = warehouse.distinct_facts(ingest.complete_unit_readings(read_metric_responses(spark, data_dir)))
    return update_measurements(load, path)


def merge_facility_catalog(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Upsert the catalogue into a stored facility dimension keyed by code."""
    return upsert_facility_dimension(read_facility_catalog(spark, data_dir),
                                     location or new_run_dir(spark, "facility-dimension"))


def catalog_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.catalog_position_drift(read_facility_catalog(spark, data_dir), read_raw_readings(spark, data_dir))


def network_daily_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    measurements = warehouse.build_measurements(_clean(spark, data_dir))
    return warehouse.network_daily_emissions(read_facility_catalog(spark, data_dir), measurements)


def facility_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.facility_generation_mix(read_facility_catalog(spark, data_dir), _clean(spark, data_dir))


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage and table of one load."""
    catalog = read_facility_catalog(spark, data_dir)
    raw = read_raw_readings(spark, data_dir)
    log = read_received_log(spark, data_dir)
    clean = readings.clean_rows(raw)
    prepared = readings.drop_incomplete(
        raw.select(*READING_COLUMNS).withColumn("timestamp", parse_event_time("timestamp")),
        READING_COLUMNS)
    parts = {
        "catalogue": catalog, "raw_readings": raw, "clean_readings": clean, "prepared": prepared,
        "facilities": warehouse.build_facilities(clean), "facility_units": warehouse.build_units(clean),
        "power_emissions_measurements": warehouse.build_measurements(clean), "received_log": log,
        "latest_status": status.latest_status(log),
    }
    return warehouse.row_counts(parts)


def log_measurement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    measurements = warehouse.build_measurements(_clean(spark, data_dir))
    return messages.log_measurement_reconciliation(read_received_log(spark, data_dir), measurements)


# --- status and dashboard ---------------------------------------------------

def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.latest_event_time(read_received_log(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.latest_status(read_received_log(spark, data_dir))


def latest_status_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    return status.latest_status_as_of(read_received_log(spark, data_dir), as_of)


def status_table(spark: SparkSession, data_dir: str, n: int = status.STATUS_TABLE_ROWS) -> DataFrame:
    return status.status_table(status.latest_status(read_received_log(spark, data_dir)), n)


def fallback_facilities(spark: SparkSession, data_dir: str, n: int = status.FALLBACK_LIMIT) -> DataFrame:
    return status.fallback_facilities(warehouse.build_facilities(_clean(spark, data_dir)), n)


def _shown_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    current = status.latest_status(read_received_log(spark, data_dir))
    fallback = status.fallback_facilities(warehouse.build_facilities(_clean(spark, data_dir)))
    return current, fallback


def status_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.status_or_fallback(*_shown_rows(spark, data_dir))


def status_table_facility_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.status_table_facility_count(*_shown_rows(spark, data_dir))


def status_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.status_tie_report(status.latest_status(read_received_log(spark, data_dir)))


def facility_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.facility_staleness(read_received_log(spark, data_dir))


def facility_markers(spark: SparkSession, data_dir: str, metric: str = "power") -> DataFrame:
    return status.facility_markers(status_or_fallback(spark, data_dir), metric)


def map_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.map_viewport(status_or_fallback(spark, data_dir))


# --- messages and the received log -------------------------------------------

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(read_reading_messages(spark, data_dir))


def message_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_outcome_counts(read_reading_messages(spark, data_dir))


def message_replay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_replay_counts(read_reading_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.late_messages(read_reading_messages(spark, data_dir))


def message_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_delay_quantiles(read_reading_messages(spark, data_dir))


def append_log_batch(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Create the log empty if absent, append one batch of delivered
    messages, and return the stored log."""
    log_path = store.init_log(spark, location or new_run_dir(spark, "received-log"))
    store.append_rows(messages.append_log_batch(read_reading_messages(spark, data_dir)), log_path)
    return spark.read.schema(RECEIVED_LOG).parquet(log_path)


def publish_messages(spark: SparkSession, data_dir: str, max_messages: int | None = None,
                     location: str | None = None) -> DataFrame:
    """Publish cleaned readings to a partitioned message sink and return
    what was written."""
    msgs = messages.publish_messages(read_raw_readings(spark, data_dir), max_messages=max_messages)
    path = location or new_run_dir(spark, "published")
    write_messages(msgs, path)
    return spark.read.parquet(path).select("seq", "topic", "key", "value")


def messages_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.messages_round_trip(read_raw_readings(spark, data_dir))


def log_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.log_geometry_check(read_received_log(spark, data_dir))


def log_arrivals_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.log_arrivals_per_minute(read_received_log(spark, data_dir))
