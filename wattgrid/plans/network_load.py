"""One network's load from the metrics service to the live status of every facility.

Everything is kept below one folder:

* ``catalogue``, ``responses`` - what the service answered,
* ``readings.csv``, ``clean.csv`` - raw and cleaned readings,
* ``warehouse`` - facility, unit and measurement tables, received log and view,
* ``messages`` - publications, ``quarantine`` - rejected messages.

Each step stores its result whole or not at all and is skipped where the result
exists, so a load that stopped anywhere is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.text import trim_text
from wattgrid.operators import ingest, messages
from wattgrid.plans.batch import CLEAN_CSV_TIME_FORMAT
from wattgrid.plans.warehouse_build import LATEST_VIEW, LOG_TABLE, STAGED_TABLE, build_warehouse
from wattgrid.session import new_run_dir
from wattgrid.sources import api, store
from wattgrid.sources.messages import stream_messages
from wattgrid.sources.names import open_warehouse
from wattgrid.sources.tables import read_facility_catalog, read_metric_responses
from wattgrid.streaming.common import run_available, write_folder_once
from wattgrid.streaming.ingest import start_ingest


def load_readings(service: api.RestApi | api.LandedApi, root: str, network: str = api.DEFAULT_NETWORK,
                  **request: str) -> DataFrame:
    """Load one network: ask for its catalogue, request the metrics of every
    operating facility in it, store all answers once and write the raw readings.

    ``request`` may set ``interval``, ``date_start`` and ``date_end``.  Returns
    a row for each facility: the status of both answers and how many readings
    they gave.  An answer that fails or cannot be read costs its facility's
    readings, never the load.
    """
    listed = service.catalog(network, "operating")
    spark = listed.sparkSession
    if store.latest_version(spark, f"{root}/catalogue") is None:
        store.replace_table(listed, f"{root}/catalogue")
    catalog = store.read_stored_table(spark, f"{root}/catalogue")
    requests = api.plan_requests(catalog, network, **request)
    responses = api.land_responses(service.answers(requests), f"{root}/responses")
    store.write_csv_if_absent(ingest.ingest_readings(catalog, responses, network), f"{root}/readings.csv")

    status = [F.max(F.when(F.col("metric") == m, F.col("status_code"))).alias(f"{m}_status") for m in ingest.METRICS]
    given = store.scan_readings_csv(spark, f"{root}/readings.csv").groupBy(
        trim_text("facility_code").alias("facility_code")).agg(F.count(F.lit(1)).alias("readings"))
    return (requests.select("facility_code").distinct()
            .join(responses.groupBy("facility_code").agg(*status), "facility_code", "left")
            .join(given, "facility_code", "left").fillna(0, ["readings"]))


def publish_load(spark: SparkSession, root: str, publication: int = 0) -> None:
    """Publish the cleaned readings of a load, as its warehouse keeps them, in event order.

    Each number is published once; another number delivers them all again.
    """
    clean = store.read_stored_table(spark, f"{root}/warehouse/{STAGED_TABLE}")
    encoded = messages.encode_readings(messages.number_for_publishing(clean))
    write_folder_once(messages.delivered(encoded), f"{root}/messages", f"publication-{publication}")


def subscribe(spark: SparkSession, root: str, trigger: dict | None = None):
    """Start reading all publications into the warehouse's log and the quarantine."""
    log = store.init_log(spark, f"{root}/warehouse/{LOG_TABLE}")
    return start_ingest(stream_messages(spark, f"{root}/messages/*"), log, f"{root}/quarantine",
                        f"{root}/checkpoint", trigger=trigger)


def bring_live(spark: SparkSession, root: str, publication: int = 0) -> DataFrame:
    """Take the raw readings in ``root`` through cleaning, warehouse, messages
    and log, and return the latest status of every facility."""
    if store.latest_version(spark, f"{root}/warehouse/names") is None:
        build_warehouse(spark, store.scan_readings_csv(spark, f"{root}/readings.csv"), f"{root}/warehouse")
    # Readings are cleaned once, for the warehouse; the file and the messages take its rows.
    store.write_csv_if_absent(store.read_stored_table(spark, f"{root}/warehouse/{STAGED_TABLE}"), f"{root}/clean.csv",
                              {"timestampFormat": CLEAN_CSV_TIME_FORMAT})
    publish_load(spark, root, publication)
    run_available(subscribe(spark, root, {"availableNow": True}))
    open_warehouse(spark, f"{root}/warehouse")
    return spark.table(LATEST_VIEW)


def _landed(spark: SparkSession, data_dir: str) -> api.LandedApi:
    return api.LandedApi(read_facility_catalog(spark, data_dir), read_metric_responses(spark, data_dir))


def load_network_from_api(spark: SparkSession, data_dir: str, network: str = api.DEFAULT_NETWORK) -> DataFrame:
    """Load one network from the stored answers of the metrics service."""
    return load_readings(_landed(spark, data_dir), new_run_dir(spark, "load"), network)


def load_to_live_status(spark: SparkSession, data_dir: str, network: str = api.DEFAULT_NETWORK) -> DataFrame:
    """One load from the stored answers to the live status of every facility."""
    root = new_run_dir(spark, "load")
    load_readings(_landed(spark, data_dir), root, network)
    return bring_live(spark, root)


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
LOAD_NETWORK_SQL = f"""
WITH listed AS (SELECT DISTINCT trim(code, ' ') AS facility_code FROM facility_catalog
                WHERE network_id = 'EGN' AND status_id = 'operating'),
answers AS (SELECT facility_code, metric, arg_max(status_code, fetched_at) AS status FROM metric_responses GROUP BY ALL),
given AS (SELECT trim(facility_code, ' ') AS facility_code, count(*) AS readings
          FROM ({ingest.INGEST_READINGS_SQL}) GROUP BY 1)
SELECT facility_code, p.status AS power_status, e.status AS emissions_status, coalesce(readings, 0) AS readings
FROM listed
LEFT JOIN (SELECT * FROM answers WHERE metric = 'power') p USING (facility_code)
LEFT JOIN (SELECT * FROM answers WHERE metric = 'emissions') e USING (facility_code)
LEFT JOIN given USING (facility_code)
"""

# Geometry is left out: shortest decimal text differs between engines.
LIVE_STATUS_SQL = f"""
WITH clean AS (
    SELECT DISTINCT * FROM ({ingest.INGEST_READINGS_SQL})
    WHERE facility_name IS NOT NULL AND unit_code IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL
      AND lon IS NOT NULL AND CAST(power_mw + emissions_t + lat + lon AS VARCHAR) <> 'nan'),
timed AS (SELECT *, TRY_CAST(timestamp AS TIMESTAMPTZ) AS event_time FROM clean),
newest AS (SELECT facility_code, max(event_time) AS event_time FROM timed GROUP BY 1)
SELECT facility_name, facility_code, unit_code, event_time, power_mw, emissions_t, lat AS latitude, lon AS longitude
FROM timed JOIN newest USING (facility_code, event_time)
"""
