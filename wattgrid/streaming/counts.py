"""Running per-key counts of delivered, accepted and rejected messages.

A streaming aggregation keyed by the message key (NULL is its own group)
keeps the counts in the state store; each micro-batch appends the rows it
updated, and the newest row of every key is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.messages import READINGS_TOPIC
from wattgrid.streaming.common import decoded_topic, write_batch_once

COUNT_COLUMNS = ["key", "messages", "accepted", "rejected", "last_received_at"]


def key_counts(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    decoded = decoded_topic(messages, topic)
    ok = F.col("reject_reason").isNull()
    return decoded.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(ok, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("accepted"),
        F.sum(F.when(ok, F.lit(0)).otherwise(F.lit(1))).cast("long").alias("rejected"),
        F.max("received_at").alias("last_received_at"))


def start_count_stream(messages: DataFrame, location: str, checkpoint: str, topic: str = READINGS_TOPIC,
                       trigger: dict | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, location, batch_id)

    writer = key_counts(messages, topic).writeStream.outputMode("update").foreachBatch(run).option(
        "checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def read_counts(spark: SparkSession, location: str) -> DataFrame:
    """The newest counts of every key."""
    versions = spark.read.parquet(location)
    newest = versions.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, [versions["key"].eqNullSafe(newest["key"]),
                                  versions["batch_id"] == newest["batch_id"]], "left_semi").select(*COUNT_COLUMNS)
