"""Keep every facility's latest readings current as messages arrive.

The state is a small table keyed by facility: the readings at each
facility's greatest event time, as distinct rows with their number of
copies (so replayed deliveries grow a count, not the state).  Every
micro-batch folds its accepted readings into the previous state with
map-side aggregates and a semi-join on (facility, latest time), all on the
JVM, so a facility that carries a third of the stream is still spread over
many tasks.  The new state is written under the batch id; the newest
committed one is current, and a restart resumes from the checkpoint and the
last committed state.

Because the rule only compares event times, the result does not depend on
arrival order or on how the input is split into batches: late readings
change a facility's set only if they tie or pass its greatest time, and an
update replaces the facility's whole tied set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.functions.messages import READINGS_TOPIC
from wattgrid.operators.ordering import expand_counts
from wattgrid.schemas import STATUS_COLUMNS
from wattgrid.streaming.common import batch_path, decoded_topic, write_batch_once
from wattgrid.streaming.dashboard import committed_batches

STATE_COLUMNS = STATUS_COLUMNS + ["copies"]


def accepted_status_rows(decoded: DataFrame) -> DataFrame:
    """Accepted readings with a facility code and an event time, in the
    status layout."""
    ok = F.col("reject_reason").isNull() & F.col("facility_code").isNotNull() & F.col("event_time").isNotNull()
    return decoded.filter(ok).select(
        "facility_name", "facility_code", "unit_code", "event_time", "power_mw", "emissions_t",
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))


def fold_status(previous: DataFrame | None, readings: DataFrame) -> DataFrame:
    """New state from the previous state and a batch of readings.

    Readings are first counted per distinct row (map-side), the greatest
    time per facility is an aggregate with a map-side step, and the rows at
    that time are kept by a semi-join; copies of equal rows are summed.
    """
    new = readings.groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    both = new if previous is None else previous.select(*STATE_COLUMNS).unionByName(new)
    latest = both.groupBy("facility_code").agg(F.max("event_time").alias("event_time"))
    kept = both.join(latest, ["facility_code", "event_time"], "left_semi")
    return kept.groupBy(*STATUS_COLUMNS).agg(F.sum("copies").cast("long").alias("copies"))


def start_status_stream(messages: DataFrame, state_location: str, checkpoint: str,
                        topic: str = READINGS_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Fold every micro-batch into the stored status state."""
    spark = messages.sparkSession
    last: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        if not last:
            last.extend([b for b in committed_batches(spark, state_location) if b < batch_id][-1:] or [-1])
        previous = None
        if 0 <= last[0] < batch_id:
            previous = spark.read.parquet(batch_path(state_location, last[0]))
        write_batch_once(fold_status(previous, accepted_status_rows(batch)), state_location, batch_id)
        last[0] = batch_id

    writer = decoded_topic(messages, topic).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def current_status(spark: SparkSession, state_location: str) -> DataFrame:
    """The newest committed status, one row per delivered copy (copies are
    regenerated in chunks spread over tasks)."""
    batches = committed_batches(spark, state_location)
    if not batches:
        return spark.createDataFrame([], "facility_name string, facility_code string, unit_code string, "
                                         "event_time timestamp, power_mw double, emissions_t double, "
                                         "latitude double, longitude double")
    state = spark.read.parquet(batch_path(state_location, batches[-1])).select(*STATE_COLUMNS)
    return expand_counts(state, "copies", "_wg_copy").select(*STATUS_COLUMNS)
