"""Building and maintaining the stored warehouse.

Layout below one warehouse folder:

* ``raw_power_emissions`` - the staged cleaned readings,
* ``facilities``, ``facility_units`` - the two dimensions,
* ``power_emissions_measurements`` - the facts, partitioned by UTC event date,
* ``mqtt_received_measurements`` - the received log (created empty if absent),

plus the ``latest_facility_status`` view over the log and ``names``, the list
from which ``wattgrid.sources.names.open_warehouse`` makes all of these usable
in a later session.  Tables are kept in numbered version folders (the log in
generations), the newest one current; the facts are kept by date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import readings, warehouse
from wattgrid.schemas import MEASUREMENTS, RECEIVED_LOG, SOURCED_MEASUREMENTS, STATUS_COLUMNS
from wattgrid.sources import dated, names, store

LATEST_VIEW = "latest_facility_status"
STAGED_TABLE = "raw_power_emissions"
LOG_TABLE = "mqtt_received_measurements"
FACT_TABLE = "power_emissions_measurements"
# Where stored facts came from.
LOADED, STREAMED = "load", "stream"


def store_measurements(measurements: DataFrame, location: str, source: str = LOADED) -> DataFrame:
    """Replace the fact table, stored by UTC event date so that date filters
    prune whole folders; returns the stored facts.  Rows are not shuffled by
    date first: every task writes its own rows into their date folders, so a
    busy day is written by many tasks."""
    dated.create(dated.with_date(measurements.withColumn("source", F.lit(source))), location)
    return dated.read(measurements.sparkSession, location, MEASUREMENTS).drop(dated.EVENT_DATE)


def latest_view_text(log: str) -> str:
    """SQL of the latest status over the log named or described by ``log``."""
    cols = ", ".join(f"l.{c}" for c in STATUS_COLUMNS + ["geometry"])
    return f"""
        WITH latest AS (
            SELECT facility_code, max(event_time) AS event_time
            FROM {log}
            WHERE facility_code IS NOT NULL AND event_time IS NOT NULL
            GROUP BY facility_code)
        SELECT {cols}
        FROM {log} l
        LEFT SEMI JOIN latest t ON l.facility_code = t.facility_code AND l.event_time = t.event_time
    """


def register_latest_view(spark: SparkSession, log_location: str, name: str = LATEST_VIEW) -> DataFrame:
    """Define the latest-status view over the stored log.

    The view is SQL text over the log's folder, so every query lists the
    folder again and sees rows appended after the view was made.
    """
    path = log_location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {latest_view_text(f'parquet.`{path}`')}")
    return spark.table(name)


def build_warehouse(spark: SparkSession, raw: DataFrame, location: str, reset_log: bool = False) -> DataFrame:
    """Stage cleaned readings, replace both dimensions and the facts, create
    the log if absent (emptied only on ``reset_log``), define the view, make
    all names last and return the three table counts read from what was stored."""
    root = location.rstrip("/")
    staged = store.replace_table(readings.clean_rows(raw), f"{root}/{STAGED_TABLE}")
    # The three tables only read the staged rows, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        facilities = pool.submit(store.replace_table, warehouse.build_facilities(staged), f"{root}/facilities")
        units = pool.submit(store.replace_table, warehouse.build_units(staged), f"{root}/facility_units")
        facts = pool.submit(store_measurements, warehouse.build_measurements(staged),
                            f"{root}/{FACT_TABLE}")
        facilities, units, facts = facilities.result(), units.result(), facts.result()
    store.init_log(spark, f"{root}/{LOG_TABLE}", reset=reset_log)
    names.save_names(spark, root, [
        names.table(STAGED_TABLE, names.VERSIONS, staged.schema),
        names.table("facilities", names.VERSIONS, facilities.schema),
        names.table("facility_units", names.VERSIONS, units.schema),
        names.table(FACT_TABLE, names.BY_DATE, SOURCED_MEASUREMENTS),
        names.table(LOG_TABLE, names.LOG, RECEIVED_LOG),
        names.view(LATEST_VIEW, latest_view_text(LOG_TABLE))])
    names.open_warehouse(spark, root)
    return warehouse.row_counts({"facilities": facilities, "facility_units": units,
                                 FACT_TABLE: facts}, name_column="table_name")


def upsert_facility_dimension(catalog: DataFrame, location: str) -> DataFrame:
    """Merge catalogue listings into the stored facility dimension.

    Each merge writes a new version folder (``version=<n>``) from the newest
    stored version plus the listings; readers take the newest version, so a
    failed merge leaves the last good one in place.
    """
    spark = catalog.sparkSession
    current = store.latest_version(spark, location)
    existing = spark.read.parquet(current) if current else None
    return store.replace_table(warehouse.merge_facility_catalog(catalog, existing), location)


def backfill_measurements(log: DataFrame, location: str) -> DataFrame:
    """Add to the stored facts what only the stream delivered; returns them
    with their ``source``.

    Only the dates that the log touches are compared, and no stored row is
    read into the new files or changed.  Running it again with the same log,
    whole or in parts, adds nothing.
    """
    spark = log.sparkSession
    streamed = store.materialize(dated.with_date(warehouse.distinct_facts(log)), "streamed")
    stored = dated.read(spark, location, SOURCED_MEASUREMENTS, dated.dates_of(streamed))
    new = warehouse.missing_measurements(streamed, stored.where(F.col("source") == LOADED),
                                         stored.where(F.col("source") == STREAMED))
    new = store.materialize(new.withColumn("source", F.lit(STREAMED)), "backfill")
    if not new.isEmpty():
        dated.add(new, location)
    return dated.read(spark, location, SOURCED_MEASUREMENTS).drop(dated.EVENT_DATE)


def update_measurements(load: DataFrame, location: str) -> DataFrame:
    """Let the complete readings of a later load replace the stored ones;
    returns all facts with what became of them (``change``).

    Only dates that the load touches are rewritten.
    """
    spark = load.sparkSession
    fresh = store.materialize(dated.with_date(load), "update")
    dates = dated.dates_of(fresh)
    stored = dated.read(spark, location, SOURCED_MEASUREMENTS, dates)
    changed = store.materialize(warehouse.merge_measurements(stored, fresh.withColumn("source", F.lit(LOADED))),
                                "merged")
    untouched = dated.read(spark, location, SOURCED_MEASUREMENTS, dates, other=True)
    if dates:
        dated.replace_dates(changed.drop("change"), location, dates)
    columns = [*MEASUREMENTS.names, "change"]
    return changed.select(*columns).unionByName(untouched.withColumn("change", F.lit("kept")).select(*columns))
