"""Reading messages: decoding, delivery analysis, publishing and the
received log built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.messages import READINGS_TOPIC, decode_payload, encode_message
from wattgrid.functions.text import point_geometry
from wattgrid.functions.time import arrival_time, floor_time, micros_between
from wattgrid.operators.readings import clean_rows
from wattgrid.operators.ordering import number_rows
from wattgrid.schemas import LOG_COLUMNS, READING_COLUMNS

DECODED_FIELDS = ["facility_name", "facility_code", "unit_code", "event_time",
                  "power_mw", "emissions_t", "lat", "lon"]
# Running maxima are computed in slices of this many message ids, so one
# facility's deliveries are never ordered inside a single task.
ID_SLICE = 1 << 20


def on_topic(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Messages of one exact topic."""
    return messages.filter(F.col("topic") == topic)


def decode_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Each reading message with its reject reason (NULL when accepted) and
    its typed fields (NULL when rejected)."""
    decoded = decode_payload(on_topic(messages, topic), "payload")
    return decoded.select("message_id", "received_at", "reject_reason", *DECODED_FIELDS)


def split_valid_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> tuple[DataFrame, DataFrame]:
    """The topic's messages split into accepted readings and rejected
    messages (with their reason and raw payload); together they hold every
    message of the topic exactly once."""
    decoded = decode_payload(on_topic(messages, topic), "payload")
    accepted = decoded.filter(F.col("reject_reason").isNull()).select(
        "message_id", "received_at", *DECODED_FIELDS)
    rejected = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "message_id", "received_at", "key", "payload", "reject_reason")
    return accepted, rejected


def accepted_readings(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    return decode_messages(messages, topic).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def log_rows(decoded: DataFrame, received_at: Column | None = None) -> DataFrame:
    """Received-log rows from accepted decoded readings: fields renamed,
    point geometry added and arrival time kept from the message (or given)."""
    arrival = F.col("received_at") if received_at is None else received_at
    return decoded.select(
        arrival.alias("received_at"), "event_time", "facility_name", "facility_code", "unit_code",
        "power_mw", "emissions_t", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        point_geometry("lon", "lat").alias("geometry")).select(*LOG_COLUMNS)


def append_log_batch(messages: DataFrame, topic: str = READINGS_TOPIC, clock: str | None = None) -> DataFrame:
    """The log rows one batch of delivered messages appends.  With ``clock``
    the arrival time is that fixed value instead of the message's own."""
    accepted = accepted_readings(messages, topic)
    return log_rows(accepted, None if clock is None else arrival_time(clock))


def quarantined_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Messages of the topic that fail validation, with reason and payload."""
    return split_valid_messages(messages, topic)[1]


def message_outcome_counts(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    decoded = decode_payload(messages, "payload")
    outcome = (F.when(F.col("topic") != topic, F.lit("other_topic"))
               .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
               .otherwise(F.lit("accepted")))
    return decoded.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def message_replay_counts(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Readings delivered more than once, how often, and in how many
    distinct versions (NaN equals NaN, NULL equals NULL)."""
    acc = accepted_readings(messages, topic)
    version = F.struct("power_mw", "emissions_t", "lat", "lon", "facility_name")
    agg = acc.groupBy("facility_code", "unit_code", "event_time").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(version).alias("versions"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return agg.filter(F.col("deliveries") >= 2)


def earlier_max(df: DataFrame, key: str, order: str, value: str, name: str, slice_size: int = ID_SLICE) -> DataFrame:
    """Add ``name`` = greatest ``value`` among rows of the same ``key`` with a
    smaller ``order`` (NULL for the first).

    A key's rows are cut into slices of ``order`` values: each slice's
    maximum is aggregated map-side, the maxima of earlier slices are combined
    over the short list of slices, and only a slice's own rows are ordered
    together.  A key holding a third of all rows is thus spread over many
    tasks.
    """
    sliced = df.withColumn("_wg_slice", F.floor(F.col(order) / F.lit(slice_size)).cast("long"))
    per_slice = sliced.groupBy(key, "_wg_slice").agg(F.max(value).alias("_wg_slice_max"))
    before = Window.partitionBy(key).orderBy("_wg_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_slice.select(key, "_wg_slice", F.max("_wg_slice_max").over(before).alias("_wg_prior"))
    within = Window.partitionBy(key, "_wg_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = sliced.join(prior, [key, "_wg_slice"], "left")
    inner = F.max(value).over(within)
    return joined.withColumn(name, F.greatest(F.col("_wg_prior"), inner)).drop("_wg_slice", "_wg_prior")


def late_messages(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Accepted readings delivered after a newer reading of the same
    facility, with how far behind that newest earlier reading they are."""
    acc = accepted_readings(messages, topic).filter(
        F.col("facility_code").isNotNull() & F.col("event_time").isNotNull())
    marked = earlier_max(acc, "facility_code", "message_id", "event_time", "_prev_max")
    late = marked.filter(F.col("_prev_max") > F.col("event_time"))
    behind = F.floor(micros_between("event_time", "_prev_max") / F.lit(1_000_000)).cast("long")
    return late.select("message_id", "facility_code", "unit_code", "event_time", "received_at",
                       behind.alias("behind_seconds"))


def message_delay_quantiles(messages: DataFrame, topic: str = READINGS_TOPIC, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay percentiles per facility from a mergeable
    quantile sketch; count and maximum are exact."""
    acc = accepted_readings(messages, topic).filter(
        F.col("facility_code").isNotNull() & F.col("event_time").isNotNull())
    delay = (micros_between("event_time", "received_at") / F.lit(1e6)).alias("delay")
    d = acc.select("facility_code", delay)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("facility_code").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"),
                                         F.max("delay").alias("max_delay"))
    return agg.select("facility_code", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_delay")


def number_for_publishing(clean: DataFrame) -> DataFrame:
    """Cleaned (hence distinct) readings numbered from 1 in (timestamp,
    facility_code, unit_code) order."""
    numbered = number_rows(clean, ["timestamp", "facility_code", "unit_code"], "seq", start=1,
                           distinct_rows=True)
    return numbered.select("seq", *READING_COLUMNS)


def encode_readings(prepared: DataFrame, topic: str = READINGS_TOPIC,
                    max_messages: int | None = None) -> DataFrame:
    """Messages from numbered readings: seq, topic, key = facility code and
    the JSON value; only seq <= ``max_messages`` when it is given."""
    rows = prepared if max_messages is None else prepared.filter(F.col("seq") <= max_messages)
    value = encode_message(*[F.col(c) for c in ("facility_name", "facility_code", "unit_code", "timestamp",
                                                "power_mw", "emissions_t", "lat", "lon")])
    return rows.select("seq", F.lit(topic).alias("topic"), F.col("facility_code").alias("key"), value.alias("value"))


def publish_messages(raw: DataFrame, topic: str = READINGS_TOPIC, max_messages: int | None = None) -> DataFrame:
    """Cleaned readings as ordered JSON messages keyed by facility."""
    return encode_readings(number_for_publishing(clean_rows(raw)), topic, max_messages)


def delivered(encoded: DataFrame) -> DataFrame:
    """Encoded messages as a broker delivers them: ``seq`` is the message id."""
    return encoded.select(F.col("seq").alias("message_id"), "topic", "key", F.col("value").cast("binary").alias("payload"),
                          F.current_timestamp().alias("received_at"))


def messages_round_trip(raw: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Publish every cleaned reading and decode it back with the message
    validator; a lossless format gives every row with no reject reason."""
    msgs = publish_messages(raw, topic)
    decoded = decode_payload(msgs.withColumn("payload", F.col("value").cast("binary")), "payload")
    return decoded.select("seq", "reject_reason", *DECODED_FIELDS)


_NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_POINT = rf"^POINT\(({_NUMBER}) ({_NUMBER})\)$"


def log_geometry_check(log: DataFrame) -> DataFrame:
    """Log rows whose point geometry is unparsable, lacks a position, or
    disagrees with the latitude and longitude columns."""
    g = F.col("geometry")
    parsable = g.isNotNull() & g.rlike(_POINT)
    x = F.regexp_extract(g, _POINT, 1).try_cast("double")
    y = F.regexp_extract(g, _POINT, 2).try_cast("double")
    problem = (F.when(~parsable, F.lit("unparsable"))
               .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_position"))
               .when(~x.eqNullSafe(F.col("longitude")) | ~y.eqNullSafe(F.col("latitude")), F.lit("mismatch")))
    checked = log.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return checked.select("received_at", "facility_code", "unit_code", "event_time", "geometry",
                          "latitude", "longitude", "problem")


def log_measurement_reconciliation(log: DataFrame, measurements: DataFrame) -> DataFrame:
    """Readings whose value sets differ between the received log and the
    warehouse measurements, or that only one side has.

    Both sides are reduced to distinct value pairs and compared by grouping
    their union, so no join multiplies rows.
    """
    keys = ["facility_code", "unit_code", "event_time"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        kept = df.filter(F.col("facility_code").isNotNull() & F.col("unit_code").isNotNull()
                         & F.col("event_time").isNotNull())
        return kept.select(*keys, "power_mw", "emissions_t").distinct().withColumn("_side", F.lit(tag))

    both = side(log, "log").unionByName(side(measurements, "warehouse"))
    per_value = both.groupBy(*keys, "power_mw", "emissions_t").agg(
        F.max(F.when(F.col("_side") == "log", F.lit(1)).otherwise(F.lit(0))).alias("_l"),
        F.max(F.when(F.col("_side") == "warehouse", F.lit(1)).otherwise(F.lit(0))).alias("_w"))
    per_key = per_value.groupBy(*keys).agg(
        (F.max("_l") == 1).alias("in_log"), (F.max("_w") == 1).alias("in_warehouse"),
        F.sum("_l").cast("long").alias("log_versions"), F.sum("_w").cast("long").alias("warehouse_versions"),
        F.max(F.when(F.col("_l") != F.col("_w"), F.lit(1)).otherwise(F.lit(0))).alias("_differs"))
    return per_key.filter(F.col("_differs") == 1).drop("_differs")


def log_arrivals_per_minute(log: DataFrame) -> DataFrame:
    return log.groupBy(floor_time("received_at", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("facility_code").alias("facilities"),
        F.min("event_time").alias("oldest_event"), F.max("event_time").alias("newest_event"))


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
LOG_ARRIVALS_PER_MINUTE_SQL = """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', received_at))) AS minute, count(*) AS rows,
       count(DISTINCT facility_code) AS facilities, min(event_time) AS oldest_event, max(event_time) AS newest_event
FROM received_log GROUP BY 1
"""

LOG_GEOMETRY_CHECK_SQL = """
WITH p AS (
    SELECT *, regexp_extract(geometry, '^POINT\\(([-+]?[0-9.eE+-]+) ([-+]?[0-9.eE+-]+)\\)$', 1) AS xs,
              regexp_extract(geometry, '^POINT\\(([-+]?[0-9.eE+-]+) ([-+]?[0-9.eE+-]+)\\)$', 2) AS ys
    FROM received_log),
c AS (
    SELECT *, CASE
        WHEN geometry IS NULL OR TRY_CAST(xs AS DOUBLE) IS NULL OR TRY_CAST(ys AS DOUBLE) IS NULL THEN 'unparsable'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN TRY_CAST(xs AS DOUBLE) IS DISTINCT FROM longitude OR TRY_CAST(ys AS DOUBLE) IS DISTINCT FROM latitude
             THEN 'mismatch' END AS problem
    FROM p)
SELECT received_at, facility_code, unit_code, event_time, geometry, latitude, longitude, problem
FROM c WHERE problem IS NOT NULL
"""
