"""Encoding and decoding of JSON reading messages.

A reading message is one UTF-8 JSON object with eight keys, in this order
when we write it.  On the way in, a message must be valid UTF-8, one JSON
object, hold all eight keys, carry four numbers (numeric text and NaN are
accepted) and, when the time is given, ISO-8601 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import format_iso_utc, parse_event_time

# Topic that carries reading messages.
READINGS_TOPIC = "grid/egn/facility-readings"

# The keys of a reading message, in the order they are written.
MESSAGE_KEYS = ["facility_name", "facility_code", "unit_code", "timestamp",
                "power_mw", "emissions_t", "lat", "lon"]
NUMBER_KEYS = ["power_mw", "emissions_t", "lat", "lon"]
TEXT_KEYS = ["facility_name", "facility_code", "unit_code"]

# Reject reasons, in the order the checks run.
BAD_UTF8, NOT_JSON, MISSING_KEY, BAD_NUMBER, BAD_TIME = (
    "bad_utf8", "not_json", "missing_key", "bad_number", "bad_time")

_NAN_PATTERN = r'^"?(?i:nan)"?$'
# A number field: decimal text, or NaN bare (which the parser quotes) or quoted.
_NUMBER_PATTERN = r'^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|"?(?i:nan)"?)$'


def encode_message(facility_name: Column, facility_code: Column, unit_code: Column,
                   event_time: Column, power_mw: Column, emissions_t: Column,
                   lat: Column, lon: Column) -> Column:
    """One reading as JSON text with the eight keys in order.

    Time is written as ISO-8601 UTC text, numbers as JSON numbers and a NULL
    as JSON null (fields are never dropped).
    """
    body = F.struct(
        facility_name.alias("facility_name"), facility_code.alias("facility_code"),
        unit_code.alias("unit_code"), format_iso_utc(event_time).alias("timestamp"),
        power_mw.alias("power_mw"), emissions_t.alias("emissions_t"),
        lat.alias("lat"), lon.alias("lon"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def _number_value(v: Column) -> Column:
    return F.when(v.rlike(_NAN_PATTERN), F.lit(float("nan"))).otherwise(v.try_cast("double"))


def _last_of_each_key(m: Column) -> Column:
    """The map with the last value of every repeated key, in any session.

    Hardly any message repeats a key, so only those that do are searched.
    """
    entries = F.map_entries(m)
    last = F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))), lambda later: later["key"] == e["key"])))
    return F.when(F.size(F.array_distinct(F.map_keys(m))) == F.size(m), m).otherwise(last)


def decode_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reject_reason`` and the decoded reading fields to ``df``.

    Accepted messages get ``reject_reason`` NULL and typed fields
    ``facility_name``, ``facility_code``, ``unit_code``, ``event_time``,
    ``power_mw``, ``emissions_t``, ``lat`` and ``lon``; rejected ones get the
    first failing check and NULL fields.  A bad message never fails the job.
    The work is staged in projections so the JSON is parsed once per row.
    A key repeated inside one object keeps its last value.
    """
    text = F.col(payload).cast("string") if dict(df.dtypes)[payload] == "binary" else F.col(payload)
    staged = df.withColumn("_wg_text", text).withColumn("_wg_utf8", F.is_valid_utf8(F.col("_wg_text")))
    # One object and nothing else: it must be a list's first item, followed by
    # the item put after it.  Trailing text, a second object or a stray bracket
    # breaks the list or changes its length.
    items = F.from_json(F.concat(F.lit("["), F.col("_wg_text"), F.lit(',{"_end":"1"}]')),
                        "array<map<string,string>>", {"allowSingleQuotes": "false"})
    staged = staged.withColumn("_wg_items", F.when(F.col("_wg_utf8"), items)).withColumn(
        "_wg_map",
        F.when((F.size("_wg_items") == 2) & F.get("_wg_items", 1).getItem("_end").isNotNull(),
               _last_of_each_key(F.get("_wg_items", 0))),
    )
    m = F.col("_wg_map")
    wanted = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    has_all = F.size(F.array_intersect(F.map_keys(m), wanted)) == len(MESSAGE_KEYS)
    numbers_ok = F.lit(True)
    for k in NUMBER_KEYS:
        numbers_ok = numbers_ok & F.coalesce(m.getItem(k).rlike(_NUMBER_PATTERN), F.lit(False))
    raw_fields = [m.getItem(k).alias(k) for k in TEXT_KEYS]
    raw_fields += [_number_value(m.getItem(k)).alias(k) for k in NUMBER_KEYS]
    keep = [c for c in df.columns if c not in {"reject_reason", *TEXT_KEYS, "event_time", *NUMBER_KEYS}]
    # One-row generators fix the parsed values in small steps (checks, then
    # time): filters on the reject reason stay above them instead of being
    # pushed down and re-parsing the JSON once per reference, and each step
    # compiles to code small enough to run fast.
    checked = staged.select(*keep, F.inline(F.array(F.struct(
        F.col("_wg_utf8").alias("_wg_utf8"), m.isNotNull().alias("_wg_json"),
        F.coalesce(has_all, F.lit(False)).alias("_wg_keys"), numbers_ok.alias("_wg_numbers"),
        m.getItem("timestamp").alias("_wg_ts"), *raw_fields))))
    timed = checked.select("*", F.inline(F.array(F.struct(parse_event_time("_wg_ts").alias("_wg_time")))))
    reason = (
        F.when(~F.col("_wg_utf8"), F.lit(BAD_UTF8))
        .when(~F.col("_wg_json"), F.lit(NOT_JSON))
        .when(~F.col("_wg_keys"), F.lit(MISSING_KEY))
        .when(~F.col("_wg_numbers"), F.lit(BAD_NUMBER))
        .when(F.col("_wg_ts").isNotNull() & F.col("_wg_time").isNull(), F.lit(BAD_TIME))
    )
    judged = timed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    fields = [F.when(ok, F.col(k)).alias(k) for k in TEXT_KEYS]
    fields.append(F.when(ok, F.col("_wg_time")).alias("event_time"))
    fields += [F.when(ok, F.col(k)).alias(k) for k in NUMBER_KEYS]
    return judged.select(*keep, "reject_reason", *fields)
