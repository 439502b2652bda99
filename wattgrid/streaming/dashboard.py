"""Rebuild the dashboard's serving tables on every trigger (3 seconds by
default): facility count, status table, map markers and viewport.

Each micro-batch appends its accepted readings to the log, updates the
latest status from the previous status plus the batch's log rows (the
latest-status rule only ever keeps rows at a facility's greatest time, so
the previous status carries everything older rows could contribute), and
writes one snapshot of every serving table under its batch id.  Before the
first batch a fallback snapshot (batch -1) shows the stored facilities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.messages import READINGS_TOPIC
from wattgrid.operators import status as st
from wattgrid.operators.messages import log_rows
from wattgrid.schemas import LOG_COLUMNS, RECEIVED_LOG
from wattgrid.streaming.common import batch_path, decoded_topic, path_exists, write_batch_once

SUMMARY_COLUMNS = ["shown_rows", "facilities", "source", "centre_lat", "centre_lon", "zoom"]
STATUS_SCHEMA = RECEIVED_LOG


def committed_batches(spark: SparkSession, location: str) -> list[int]:
    """Batch ids committed below ``location`` (folder metadata only)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    ids = []
    for entry in fs.listStatus(jvm_path):
        name = entry.getPath().getName()
        if name.startswith("batch_id=") and path_exists(spark, f"{location}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def snapshot_summary_row(status: DataFrame, shown: DataFrame) -> DataFrame:
    """Rows and facilities shown, their source and the map viewport, in one
    aggregate over the shown rows."""
    lat_ok = ~F.isnan("latitude") & F.col("latitude").isNotNull()
    lon_ok = ~F.isnan("longitude") & F.col("longitude").isNotNull()
    agg = shown.agg(
        F.count(F.lit(1)).alias("shown_rows"), F.count_distinct("facility_code").alias("facilities"),
        F.avg(F.when(lat_ok, F.col("latitude"))).alias("_lat"), F.avg(F.when(lon_ok, F.col("longitude"))).alias("_lon"),
        F.max(F.when(lat_ok & lon_ok, F.lit(True))).alias("_any"))
    located = F.coalesce(F.col("_any"), F.lit(False))
    return agg.select(
        "shown_rows", "facilities", st.status_source(status).alias("source"),
        F.when(located, F.col("_lat")).otherwise(F.lit(st.DEFAULT_CENTRE[0])).alias("centre_lat"),
        F.when(located, F.col("_lon")).otherwise(F.lit(st.DEFAULT_CENTRE[1])).alias("centre_lon"),
        F.when(located, F.lit(st.DATA_ZOOM)).otherwise(F.lit(st.DEFAULT_ZOOM)).cast("int").alias("zoom"))


def write_snapshot(status: DataFrame, facilities: DataFrame, root: str, batch_id: int, metric: str) -> None:
    """Write the serving tables computed from one status table."""
    shown = st.status_or_fallback(status, st.fallback_facilities(facilities))
    tables = {
        "summary": snapshot_summary_row(status, shown),
        "status_table": st.status_table(status),
        "markers": st.facility_markers(shown, metric),
    }
    # The tables are independent, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        done = [pool.submit(write_batch_once, df, f"{root}/{name}", batch_id) for name, df in tables.items()]
        for future in done:
            future.result()


def process_batch(batch: DataFrame, batch_id: int, root: str, facilities: DataFrame, metric: str,
                  last_status: list[int]) -> None:
    """Fold one micro-batch into the log, the status and the serving tables.

    ``last_status`` remembers the newest committed status batch between
    calls; after a restart it is found once from the folder.
    """
    spark = batch.sparkSession
    write_batch_once(log_rows(batch.filter(F.col("reject_reason").isNull())), f"{root}/log", batch_id)
    if not last_status:
        last_status.extend([b for b in committed_batches(spark, f"{root}/status") if b < batch_id][-1:] or [-1])
    new_rows = spark.read.schema(RECEIVED_LOG).parquet(batch_path(f"{root}/log", batch_id)).select(*LOG_COLUMNS)
    candidates = new_rows
    if last_status[0] >= 0 and last_status[0] < batch_id:
        previous = spark.read.schema(STATUS_SCHEMA).parquet(batch_path(f"{root}/status", last_status[0]))
        candidates = previous.select(*LOG_COLUMNS).unionByName(new_rows)
    current = st.latest_status(candidates).withColumn("received_at", F.lit(None).cast("timestamp"))
    write_batch_once(current.select(*LOG_COLUMNS), f"{root}/status", batch_id)
    last_status[0] = batch_id
    status_now = spark.read.schema(STATUS_SCHEMA).parquet(batch_path(f"{root}/status", batch_id)).select(
        *st.STATUS_COLUMNS)
    write_snapshot(status_now, facilities, root, batch_id, metric)


def start_dashboard_stream(messages: DataFrame, facilities: DataFrame, root: str, checkpoint: str,
                           metric: str = "power", topic: str = READINGS_TOPIC,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write the fallback snapshot, then refresh the serving tables on every
    trigger."""
    spark = messages.sparkSession
    if metric not in st.METRIC_CHOICES:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(st.METRIC_CHOICES)}")
    empty_status = spark.createDataFrame([], RECEIVED_LOG).select(*st.STATUS_COLUMNS)
    write_snapshot(empty_status, facilities, root, -1, metric)
    last_status: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, root, facilities, metric, last_status)

    writer = decoded_topic(messages, topic).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def read_serving_table(spark: SparkSession, root: str, name: str, batch_id: int | None = None) -> DataFrame:
    """One serving table as of a batch (the newest committed by default)."""
    location = f"{root}/{name}"
    ids = committed_batches(spark, location)
    chosen = ids[-1] if batch_id is None else batch_id
    return spark.read.parquet(batch_path(location, chosen))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot: rows and facilities shown, their source and
    the map viewport."""
    return spark.read.parquet(f"{root}/summary").select("batch_id", *SUMMARY_COLUMNS)
