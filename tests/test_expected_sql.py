"""Jobs whose result SQL can state: Spark against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows
from wattgrid.operators import analytics, generation, ingest, messages, readings, status, warehouse
from wattgrid.plans import batch, network_load
from wattgrid.sources import api

CASES = {
    "hourly_facility_energy": (batch.hourly_facility_energy, analytics.HOURLY_FACILITY_ENERGY_SQL),
    "daily_facility_totals": (batch.daily_facility_totals, analytics.DAILY_FACILITY_TOTALS_SQL),
    "emissions_intensity": (batch.emissions_intensity, analytics.EMISSIONS_INTENSITY_SQL),
    "top_emitters": (batch.top_emitters, analytics.TOP_EMITTERS_SQL),
    "peak_power_per_unit": (batch.peak_power_per_unit, analytics.PEAK_POWER_PER_UNIT_SQL),
    "network_output_by_interval": (batch.network_output_by_interval, analytics.NETWORK_OUTPUT_BY_INTERVAL_SQL),
    "unit_coverage": (batch.unit_coverage, analytics.UNIT_COVERAGE_SQL),
    "missing_intervals": (batch.missing_intervals, analytics.MISSING_INTERVALS_SQL),
    "unit_ramp_rates": (batch.unit_ramp_rates, analytics.UNIT_RAMP_RATES_SQL),
    "conflicting_readings": (batch.conflicting_readings, analytics.CONFLICTING_READINGS_SQL),
    "zero_output_runs": (batch.zero_output_runs, analytics.ZERO_OUTPUT_RUNS_SQL),
    "rolling_hour_power": (batch.rolling_hour_power, analytics.ROLLING_HOUR_POWER_SQL),
    "fill_missing_intervals": (batch.fill_missing_intervals, analytics.FILL_MISSING_INTERVALS_SQL),
    "renamed_facilities": (batch.renamed_facilities, analytics.RENAMED_FACILITIES_SQL),
    "battery_energy_balance": (batch.battery_energy_balance, analytics.BATTERY_ENERGY_BALANCE_SQL),
    "unit_capacity_factor": (batch.unit_capacity_factor, analytics.UNIT_CAPACITY_FACTOR_SQL),
    "describe_emissions": (batch.describe_emissions, readings.DESCRIBE_EMISSIONS_SQL),
    "readings_quality_report": (batch.readings_quality_report, readings.READINGS_QUALITY_REPORT_SQL),
    "latest_event_time": (batch.latest_event_time, status.LATEST_EVENT_TIME_SQL),
    "latest_status": (batch.latest_status, status.LATEST_STATUS_SQL),
    "latest_status_as_of": (batch.latest_status_as_of, status.LATEST_STATUS_AS_OF_SQL),
    "status_tie_report": (batch.status_tie_report, status.STATUS_TIE_REPORT_SQL),
    "facility_staleness": (batch.facility_staleness, status.FACILITY_STALENESS_SQL),
    "log_arrivals_per_minute": (batch.log_arrivals_per_minute, messages.LOG_ARRIVALS_PER_MINUTE_SQL),
    "log_geometry_check": (batch.log_geometry_check, messages.LOG_GEOMETRY_CHECK_SQL),
    "build_units": (batch.build_units, warehouse.BUILD_UNITS_SQL),
    "build_measurements": (batch.build_measurements, warehouse.BUILD_MEASUREMENTS_SQL),
    "warehouse_facility_overview": (batch.warehouse_facility_overview, warehouse.WAREHOUSE_FACILITY_OVERVIEW_SQL),
    "backfill_measurements": (batch.backfill_measurements, warehouse.BACKFILL_MEASUREMENTS_SQL),
    "update_measurements_from_load": (batch.update_measurements_from_load, warehouse.UPDATE_MEASUREMENTS_SQL),
    "load_network_from_api": (network_load.load_network_from_api, network_load.LOAD_NETWORK_SQL),
    "load_to_live_status": (lambda *a: network_load.load_to_live_status(*a).drop("geometry"),
                            network_load.LIVE_STATUS_SQL),
    "scan_catalog": (batch.scan_catalog, warehouse.SCAN_CATALOG_SQL),
    "merge_facility_catalog": (batch.merge_facility_catalog, warehouse.MERGE_FACILITY_CATALOG_SQL),
    "network_daily_emissions": (batch.network_daily_emissions, warehouse.NETWORK_DAILY_EMISSIONS_SQL),
    "build_facilities": (batch.build_facilities, warehouse.BUILD_FACILITIES_SQL),
    "catalog_position_drift": (batch.catalog_position_drift, warehouse.CATALOG_POSITION_DRIFT_SQL),
    "log_measurement_reconciliation": (batch.log_measurement_reconciliation,
                                       warehouse.LOG_MEASUREMENT_RECONCILIATION_SQL),
    "drop_failed_fetches": (batch.drop_failed_fetches, ingest.DROP_FAILED_FETCHES_SQL),
    "extract_series": (batch.extract_series, ingest.EXTRACT_SERIES_SQL),
    "fetch_outcome_summary": (batch.fetch_outcome_summary, ingest.FETCH_OUTCOME_SUMMARY_SQL),
    "plan_requests": (batch.plan_requests, api.PLAN_REQUESTS_SQL),
    "plan_reload_requests": (batch.plan_reload_requests, api.PLAN_RELOAD_REQUESTS_SQL),
    "daily_technology_report": (batch.daily_technology_report, generation.DAILY_TECHNOLOGY_REPORT_SQL),
    "marginal_emission_rate": (batch.marginal_emission_rate, generation.MARGINAL_EMISSION_RATE_SQL),
    "emissions_around_facilities": (batch.emissions_around_facilities,
                                    generation.EMISSIONS_AROUND_FACILITIES_SQL),
    "explode_points": (batch.explode_points, ingest.EXPLODE_POINTS_SQL),
    "complete_unit_readings": (batch.complete_unit_readings, ingest.COMPLETE_UNIT_READINGS_SQL),
    "facility_generation_mix": (batch.facility_generation_mix, warehouse.FACILITY_GENERATION_MIX_SQL),
    "pair_metrics": (batch.pair_metrics, ingest.PAIR_METRICS_SQL),
    "attach_facility": (batch.attach_facility, ingest.ATTACH_FACILITY_SQL),
    "ingest_readings": (batch.ingest_readings, ingest.INGEST_READINGS_SQL),
    "facilities_without_readings": (batch.facilities_without_readings, ingest.FACILITIES_WITHOUT_READINGS_SQL),
    "fallback_facilities": (batch.fallback_facilities, status.FALLBACK_FACILITIES_SQL),
    "status_or_fallback": (batch.status_or_fallback, status.STATUS_OR_FALLBACK_SQL),
    "status_table_facility_count": (batch.status_table_facility_count, status.STATUS_TABLE_FACILITY_COUNT_SQL),
    "map_viewport": (batch.map_viewport, status.MAP_VIEWPORT_SQL),
    "dataset_row_counts": (batch.dataset_row_counts, warehouse.DATASET_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    df = job(spark, data_dir)
    cols, expected = duck_rows(data_dir, sql)
    assert_same_rows(df.columns, df.collect(), cols, expected)
