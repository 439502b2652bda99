"""Subscribe to the readings topic and append accepted readings to the
received log, rejected messages to a quarantine.

``start_ingest`` runs both in one checkpointed query, writing each
micro-batch's log rows and rejects under its batch id.  ``start_log_ingest``
and ``start_quarantine`` are the separate alternatives: Structured Streaming
Parquet file sinks, each with a metadata log of committed files next to its
checkpoint.  Either way a stopped or failed query restarts from its
checkpoint without losing or repeating messages.  The log is append-only and
never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.messages import READINGS_TOPIC
from wattgrid.operators.messages import log_rows
from wattgrid.schemas import LOG_COLUMNS
from wattgrid.streaming.common import decoded_topic, write_batch_once


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"}))


def accepted_log_rows(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Log rows of accepted messages, arrival time taken from the message."""
    decoded = decoded_topic(messages, topic)
    return log_rows(decoded.filter(F.col("reject_reason").isNull()))


def rejected_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    decoded = decoded_topic(messages, topic)
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "message_id", "received_at", "key", "payload", "reject_reason")


def start_log_ingest(messages: DataFrame, log_location: str, checkpoint: str, topic: str = READINGS_TOPIC,
                     trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append every accepted message of the topic to the log folder."""
    writer = (accepted_log_rows(messages, topic).writeStream.format("parquet").outputMode("append")
              .option("path", log_location).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, quarantine_location: str, checkpoint: str,
                     topic: str = READINGS_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Keep every rejected message of the topic with its reason and payload."""
    writer = (rejected_messages(messages, topic).writeStream.format("parquet").outputMode("append")
              .option("path", quarantine_location).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_ingest(messages: DataFrame, log_location: str, quarantine_location: str, checkpoint: str,
                 topic: str = READINGS_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Append accepted readings to the log and rejected messages to the
    quarantine in one checkpointed query.

    Each micro-batch is decoded once and kept for its two writes; both land
    under the batch id and are skipped when already committed, so a restart
    neither loses nor repeats a message in either table.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        try:
            write_batch_once(log_rows(decoded.filter(F.col("reject_reason").isNull())), log_location, batch_id)
            write_batch_once(decoded.filter(F.col("reject_reason").isNotNull()).select(
                "message_id", "received_at", "key", "payload", "reject_reason"), quarantine_location, batch_id)
        finally:
            decoded.unpersist()

    writer = decoded_topic(messages, topic).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_log(spark, log_location: str) -> DataFrame:
    """The received log written by ``start_ingest``."""
    return spark.read.parquet(log_location).select(*LOG_COLUMNS)


def read_quarantine(spark, quarantine_location: str) -> DataFrame:
    """The quarantine written by ``start_ingest``."""
    return spark.read.parquet(quarantine_location).select(
        "message_id", "received_at", "key", "payload", "reject_reason")
