"""From the facility catalogue and landed API responses to raw readings.

Each facility has one response per metric (power, emissions); retries leave
several, and the latest fetched one counts.  A facility gives readings only
when both latest responses are usable: its first power series and first
emissions series are then paired point by point, by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import trim_text
from wattgrid.functions.time import parse_event_time
from wattgrid.schemas import READING_COLUMNS, RESPONSE_BODY

METRICS = ["power", "emissions"]
# HTTP statuses that reject a facility outright.
DENIED_STATUSES = [400, 401, 403, 404, 416, 422, 500]
OK_STATUS = 200
STEP_MICROS = 5 * 60 * 1_000_000
# What tells one unit's series of one response apart, with the window asked for.
SERIES_COLUMNS = ["request_id", "unit_code", "facility_code", "metric", "window_start", "window_end"]


def parsed_body(body: str | Column = "body") -> Column:
    """The response body parsed to its declared shape (NULL when not JSON)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(is_json_text(b), F.from_json(b, RESPONSE_BODY))


def is_json_text(body: str | Column = "body") -> Column:
    """True when the text is one well-formed JSON value other than null."""
    b = F.col(body) if isinstance(body, str) else body
    # As the first of two list items, text after the value shows as an error or a third item.
    items = F.from_json(F.concat(F.lit("["), b, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(items) == 2) & F.get(items, 0).isNotNull(), F.lit(False))


def first_result(parsed: Column) -> Column:
    """First result of the first data block, or NULL."""
    return F.get(F.get(parsed.getField("data"), 0).getField("results"), 0)


def with_first_series(responses: DataFrame) -> DataFrame:
    """Add ``has_first``, and ``unit_code`` and ``points`` of each
    response's first series (both NULL when the body has none)."""
    staged = responses.withColumn("_wg_first", first_result(parsed_body("body")))
    return staged.select(
        *responses.columns, F.col("_wg_first").isNotNull().alias("has_first"),
        F.col("_wg_first.columns.unit_code").alias("unit_code"), F.col("_wg_first.data").alias("points"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest-fetched response per (facility_code, metric).

    Only ids and times are aggregated; the bodies stay out of the aggregate
    and are picked by id afterwards, where they were read.
    """
    newest = F.max_by("request_id", F.struct("fetched_at", "request_id"))
    latest = responses.groupBy("facility_code", "metric").agg(newest.alias("request_id")).select("request_id")
    return responses.join(F.broadcast(latest), "request_id", "left_semi")


def _per_facility(latest: DataFrame) -> DataFrame:
    """One row per facility with its latest power and emissions response."""
    fields = [c for c in latest.columns if c not in ("facility_code", "metric")]
    power, emissions = [
        latest.filter(F.col("metric") == m).select(
            "facility_code", F.lit(True).alias(f"has_{m}"), *[F.col(f).alias(f"{m}_{f}") for f in fields])
        for m in METRICS]
    return power.join(emissions, "facility_code", "full")


def drop_failed_fetches(responses: DataFrame) -> DataFrame:
    """Latest responses of facilities whose latest power and emissions
    responses both exist and avoid the deny list."""
    latest = latest_responses(responses).filter(F.col("metric").isin(METRICS))
    ok = latest.filter(~F.col("status_code").isin(DENIED_STATUSES))
    kept = ok.groupBy("facility_code").agg(F.count_distinct("metric").alias("_n")).filter(
        F.col("_n") == len(METRICS)).select("facility_code")
    return latest.join(kept, "facility_code", "left_semi").select(
        "request_id", "facility_code", "metric", "status_code", "body")


def extract_series(responses: DataFrame) -> DataFrame:
    """First series of each response whose body has one: unit code, point
    count and the time text of its first and last point."""
    s = with_first_series(responses).filter(F.col("has_first"))
    n = F.size("points")
    return s.select(
        "request_id", "facility_code", "metric", "unit_code",
        F.when(F.col("points").isNull(), F.lit(0)).otherwise(n).cast("int").alias("n_points"),
        F.get(F.get("points", 0), 0).alias("first_time"),
        F.get(F.get("points", n - 1), 0).alias("last_time"))


def explode_points(responses: DataFrame) -> DataFrame:
    """Every point of every series of every successful JSON response."""
    ok = responses.filter(F.col("status_code") == OK_STATUS).withColumn("_wg_doc", parsed_body("body"))
    blocks = ok.select("request_id", "facility_code", "metric", F.explode("_wg_doc.data").alias("_b"))
    results = blocks.select("request_id", "facility_code", "metric", F.explode("_b.results").alias("_r"))
    points = results.select("request_id", "facility_code", "metric",
                            F.col("_r.columns.unit_code").alias("unit_code"),
                            F.posexplode("_r.data").alias("pos", "_p"))
    return points.select("request_id", "facility_code", "metric", "unit_code",
                         F.col("pos").cast("int").alias("pos"),
                         F.get("_p", 0).alias("time_text"),
                         F.get("_p", 1).try_cast("double").alias("value"))


def complete_unit_readings(responses: DataFrame) -> DataFrame:
    """Power and emissions of every unit, matched by time.

    Uses all series of each facility's latest responses.  A time that only one
    metric has keeps a NULL for the other; several different values of a
    metric at one time give every combination.
    """
    points = explode_points(latest_responses(responses)).select(
        "facility_code", "unit_code", parse_event_time("time_text").alias("event_time"), "metric", "value",
    ).filter(F.col("unit_code").isNotNull() & F.col("event_time").isNotNull()).distinct()
    keys = ["facility_code", "unit_code", "event_time"]
    power = points.filter("metric = 'power'").select(*keys, F.col("value").alias("power_mw"))
    emissions = points.filter("metric = 'emissions'").select(*keys, F.col("value").alias("emissions_t"))
    return power.join(emissions, keys, "full").select(*keys, "power_mw", "emissions_t")


def series_values(responses: DataFrame) -> DataFrame:
    """One row per unit's series in each response, with the distinct instants
    of its points in microseconds: ``valued`` where any point has a value,
    ``seen`` of all points.

    Time text without an offset is local to the network.  Points whose time is
    no ISO-8601 text are left out.  The points of a series stay in one row, as
    a row for each would carry the series' columns.
    """
    offset = F.when(F.col("network_id") == "EGN", "+10:00").when(F.col("network_id") == "WGN", "+08:00").otherwise("Z")
    series = (
        responses.filter(F.col("status_code") == OK_STATUS)
        .select("request_id", "facility_code", "metric", offset.alias("offset"),
                parse_event_time("date_start", offset).alias("window_start"),
                parse_event_time("date_end", offset).alias("window_end"), F.explode(parsed_body()["data"]).alias("block"))
        .select("*", F.explode("block.results").alias("result"))
        .select(*[c for c in SERIES_COLUMNS if c != "unit_code"], F.col("result.columns.unit_code").alias("unit_code"),
                F.coalesce("result.data", F.array()).alias("points"), F.transform(
                    "result.data", lambda p: F.unix_micros(parse_event_time(F.get(p, F.lit(0)), F.col("offset")))).alias("at")))
    valued = F.filter("at", lambda _, i: F.get(F.get("points", i), F.lit(1)).try_cast("double").isNotNull())

    def instants(lists: str) -> Column:
        return F.array_distinct(F.array_compact(F.flatten(F.collect_list(lists)))).alias(lists)

    return series.select(*SERIES_COLUMNS, F.array_distinct(valued).alias("valued"), F.array_distinct("at").alias("seen")
                         ).groupBy(*SERIES_COLUMNS).agg(instants("valued"), instants("seen"))


def response_window_coverage(responses: DataFrame) -> DataFrame:
    """How well each landed series covers the window that its request asked for.

    ``expected`` counts the window's 5-minute steps, ``missing`` those without
    a value, and ``outside`` the points' instants beyond the window.
    """
    start, end = (F.unix_micros(c) for c in ("window_start", "window_end"))
    expected = F.when(end > start, F.ceil((end - start) / STEP_MICROS)).when(end <= start, F.lit(0))
    found = F.size(F.filter("valued", lambda at: (at >= start) & (at < end) & (F.pmod(at - start, F.lit(STEP_MICROS)) == 0)))
    beyond = F.size(F.filter("seen", lambda at: (at < start) | (at >= end)))
    return series_values(responses).select(
        *SERIES_COLUMNS, expected.alias("expected"), (expected - found).alias("missing"),
        F.when(expected.isNotNull(), beyond.cast("long")).alias("outside"))


def facility_series(responses: DataFrame) -> DataFrame:
    """One row per facility: status, JSON-ness and first series of its
    latest power and emissions responses."""
    latest = with_first_series(latest_responses(responses))
    latest = latest.withColumn("json_ok", is_json_text("body")).drop("body")
    return _per_facility(latest)


def usable_pairs(responses: DataFrame, require_ok_status: bool) -> DataFrame:
    """Facilities whose latest responses pass, with both point lists cut to
    the shorter length.

    The series stay as arrays until after any join with the catalogue, so
    joins move one row per facility instead of one per point.
    """
    f = facility_series(responses)
    cond = F.col("has_power") & F.col("has_emissions")
    for m in METRICS:
        cond = cond & ~F.col(f"{m}_status_code").isin(DENIED_STATUSES) & F.col(f"{m}_has_first")
        if require_ok_status:
            cond = cond & (F.col(f"{m}_status_code") == OK_STATUS)
    kept = f.filter(cond)
    n = F.least(F.size("power_points"), F.size("emissions_points"))
    return kept.select(
        "facility_code", F.col("power_unit_code").alias("unit_code"),
        F.arrays_zip(F.slice("power_points", 1, n).alias("p"), F.slice("emissions_points", 1, n).alias("e"))
        .alias("_pairs"))


def _explode_pairs(df: DataFrame, keep: list[str]) -> DataFrame:
    exploded = df.select(*keep, F.posexplode("_pairs").alias("pos", "_x"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.get("_x.p", 0).alias("timestamp"),
        F.get("_x.p", 1).try_cast("double").alias("power_mw"),
        F.get("_x.e", 1).try_cast("double").alias("emissions_t"))


def pair_metrics(responses: DataFrame) -> DataFrame:
    """Pair each kept facility's first power and first emissions series by
    position; time and unit come from the power series."""
    pairs = _explode_pairs(usable_pairs(responses, require_ok_status=False), ["facility_code", "unit_code"])
    return pairs.select("facility_code", "unit_code", "pos", "timestamp", "power_mw", "emissions_t")


def operating_catalog(catalog: DataFrame, network: str | None) -> DataFrame:
    cond = F.col("status_id") == "operating"
    if network is not None:
        cond = cond & (F.col("network_id") == network)
    return catalog.filter(cond)


def attach_facility(catalog: DataFrame, responses: DataFrame, network: str | None = None,
                    require_ok_status: bool = False) -> DataFrame:
    """Raw readings: paired points with the catalogue name, code and
    position repeated on every point.

    Any answer that is not denied counts if its body is usable; with
    ``require_ok_status`` only those of status 200 do.

    Every operating catalogue row whose trimmed code matches gives its rows
    (a repeated listing gives them again).  The join runs on one row per
    facility before the points are exploded.
    """
    cat = operating_catalog(catalog, network).select(
        F.col("code").alias("_cat_code"), F.col("name").alias("_cat_name"),
        F.col("location.lat").alias("lat"), F.col("location.lng").alias("lon"),
        trim_text("code").alias("facility_code"))
    pairs = usable_pairs(responses, require_ok_status)
    joined = pairs.join(cat, "facility_code")
    exploded = _explode_pairs(joined, ["_cat_name", "_cat_code", "unit_code", "lat", "lon"])
    out = exploded.select(
        F.col("_cat_name").alias("facility_name"), F.col("_cat_code").alias("facility_code"),
        "unit_code", "power_mw", "emissions_t", "timestamp", "lat", "lon")
    return out.select(*READING_COLUMNS)


def ingest_readings(catalog: DataFrame, responses: DataFrame, network: str = "EGN") -> DataFrame:
    """The raw 8-column readings for the operating facilities of one network."""
    return attach_facility(catalog, responses, network, require_ok_status=True)


def response_outcome(status: Column, body: Column) -> Column:
    """'ok', 'empty', 'bad_body' or 'http_<status>' for one response."""
    has_first = first_result(parsed_body(body)).isNotNull()
    return (
        F.when(status != OK_STATUS, F.concat(F.lit("http_"), status.cast("string")))
        .when(body.isNull() | ~is_json_text(body), F.lit("bad_body"))
        .when(has_first, F.lit("ok"))
        .otherwise(F.lit("empty"))
    )


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    out = responses.withColumn("outcome", response_outcome(F.col("status_code"), F.col("body")))
    return out.groupBy("metric", "outcome").agg(F.count(F.lit(1)).alias("responses"),
                                                F.count_distinct("facility_code").alias("facilities"))


def facilities_without_readings(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Operating catalogue facilities (all networks) that give no readings,
    with the first reason: no response, denied, unusable, or no points."""
    codes = operating_catalog(catalog, None).select(trim_text("code").alias("facility_code")).distinct()
    f = facility_series(responses)
    joined = codes.join(f, "facility_code", "left")

    def any_metric(test) -> Column:
        cond = F.lit(False)
        for m in METRICS:
            cond = cond | test(m)
        return cond

    no_response = any_metric(lambda m: F.coalesce(F.col(f"has_{m}"), F.lit(False)) == F.lit(False))
    denied = any_metric(lambda m: F.col(f"{m}_status_code").isin(DENIED_STATUSES))
    unusable = any_metric(lambda m: (F.col(f"{m}_status_code") != OK_STATUS)
                          | ~F.coalesce(F.col(f"{m}_json_ok"), F.lit(False))
                          | ~F.col(f"{m}_has_first"))
    no_points = any_metric(lambda m: F.coalesce(F.size(F.col(f"{m}_points")), F.lit(0)) <= 0)
    reason = (F.when(no_response, F.lit("no_response")).when(denied, F.lit("denied"))
              .when(unusable, F.lit("unusable")).when(no_points, F.lit("no_points")))
    return joined.select("facility_code", reason.alias("reason")).filter(F.col("reason").isNotNull())


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
DROP_FAILED_FETCHES_SQL = """
WITH latest AS (
    SELECT arg_max(request_id, fetched_at) AS request_id
    FROM metric_responses WHERE metric IN ('power', 'emissions') GROUP BY facility_code, metric),
l AS (SELECT r.* FROM metric_responses r JOIN latest USING (request_id)),
kept AS (SELECT facility_code FROM l WHERE status_code NOT IN (400, 401, 403, 404, 416, 422, 500)
         GROUP BY facility_code HAVING count(DISTINCT metric) = 2)
SELECT request_id, facility_code, metric, status_code, body FROM l
WHERE facility_code IN (SELECT facility_code FROM kept)
"""

EXTRACT_SERIES_SQL = """
WITH f AS (
    SELECT request_id, facility_code, metric,
           CASE WHEN json_valid(body) THEN try(json_extract(body, '$.data[0].results[0]')) END AS first
    FROM metric_responses)
SELECT request_id, facility_code, metric, json_extract_string(first, '$.columns.unit_code') AS unit_code,
       CAST(coalesce(json_array_length(first, '$.data'), 0) AS INTEGER) AS n_points,
       json_extract_string(first, '$.data[0][0]') AS first_time,
       json_extract_string(first, '$.data[-1][0]') AS last_time
FROM f WHERE first IS NOT NULL AND json_type(first) = 'OBJECT'
"""

FETCH_OUTCOME_SUMMARY_SQL = """
WITH o AS (
    SELECT metric, facility_code,
           CASE WHEN status_code <> 200 THEN 'http_' || CAST(status_code AS VARCHAR)
                WHEN body IS NULL OR NOT json_valid(body) OR try(json_type(json(body))) = 'NULL' THEN 'bad_body'
                WHEN try(json_type(json_extract(body, '$.data[0].results[0]'))) = 'OBJECT' THEN 'ok'
                ELSE 'empty' END AS outcome
    FROM metric_responses)
SELECT metric, outcome, count(*) AS responses, count(DISTINCT facility_code) AS facilities FROM o GROUP BY 1, 2
"""

EXPLODE_POINTS_SQL = """
WITH ok AS (
    SELECT request_id, facility_code, metric, body FROM metric_responses
    WHERE status_code = 200 AND json_valid(body)),
blocks AS (SELECT request_id, facility_code, metric, unnest(json_extract(body, '$.data[*]')) AS block FROM ok),
results AS (
    SELECT request_id, facility_code, metric, unnest(json_extract(block, '$.results[*]')) AS res FROM blocks),
series AS (
    SELECT request_id, facility_code, metric, json_extract_string(res, '$.columns.unit_code') AS unit_code,
           json_extract(res, '$.data') AS points
    FROM results),
numbered AS (
    SELECT *, unnest(range(CAST(coalesce(json_array_length(points), 0) AS BIGINT))) AS pos FROM series)
SELECT request_id, facility_code, metric, unit_code, CAST(pos AS INTEGER) AS pos,
       json_extract_string(points, '$[' || pos || '][0]') AS time_text,
       TRY_CAST(json_extract_string(points, '$[' || pos || '][1]') AS DOUBLE) AS value
FROM numbered
"""

COMPLETE_UNIT_READINGS_SQL = f"""
WITH points AS ({EXPLODE_POINTS_SQL}),
latest AS (SELECT arg_max(request_id, fetched_at) AS request_id FROM metric_responses GROUP BY facility_code, metric),
p AS (
    SELECT DISTINCT facility_code, unit_code, TRY_CAST(time_text AS TIMESTAMPTZ) AS event_time, metric, value
    FROM points JOIN latest USING (request_id)
    WHERE unit_code IS NOT NULL AND TRY_CAST(time_text AS TIMESTAMPTZ) IS NOT NULL)
SELECT facility_code, unit_code, event_time, a.value AS power_mw, b.value AS emissions_t
FROM (SELECT * FROM p WHERE metric = 'power') a
FULL JOIN (SELECT * FROM p WHERE metric = 'emissions') b USING (facility_code, unit_code, event_time)
"""

PAIR_METRICS_SQL = """
WITH latest AS (
    SELECT arg_max(request_id, fetched_at) AS request_id
    FROM metric_responses WHERE metric IN ('power', 'emissions') GROUP BY facility_code, metric),
l AS (SELECT r.* FROM metric_responses r JOIN latest USING (request_id)),
kept AS (SELECT facility_code FROM l WHERE status_code NOT IN (400, 401, 403, 404, 416, 422, 500)
         GROUP BY facility_code HAVING count(DISTINCT metric) = 2),
f AS (
    SELECT facility_code, metric,
           CASE WHEN json_valid(body) THEN try(json_extract(body, '$.data[0].results[0]')) END AS first
    FROM l WHERE facility_code IN (SELECT facility_code FROM kept)),
p AS (SELECT facility_code, first AS pf FROM f WHERE metric = 'power' AND json_type(first) = 'OBJECT'),
e AS (SELECT facility_code, first AS ef FROM f WHERE metric = 'emissions' AND json_type(first) = 'OBJECT'),
j AS (
    SELECT p.facility_code, json_extract_string(pf, '$.columns.unit_code') AS unit_code,
           json_extract(pf, '$.data') AS pa, json_extract(ef, '$.data') AS ea
    FROM p JOIN e ON p.facility_code = e.facility_code),
n AS (
    SELECT *, unnest(range(CAST(least(coalesce(json_array_length(pa), 0), coalesce(json_array_length(ea), 0))
                                AS BIGINT))) AS pos
    FROM j)
SELECT facility_code, unit_code, CAST(pos AS INTEGER) AS pos,
       json_extract_string(pa, '$[' || pos || '][0]') AS timestamp,
       TRY_CAST(json_extract_string(pa, '$[' || pos || '][1]') AS DOUBLE) AS power_mw,
       TRY_CAST(json_extract_string(ea, '$[' || pos || '][1]') AS DOUBLE) AS emissions_t
FROM n
"""

# Paired points of facilities whose latest power and emissions responses both
# pass ``status`` and have a first series.
_PAIRS_CTE = """latest AS (
    SELECT arg_max(request_id, fetched_at) AS request_id
    FROM metric_responses WHERE metric IN ('power', 'emissions') GROUP BY facility_code, metric),
l AS (SELECT r.* FROM metric_responses r JOIN latest USING (request_id)),
f AS (
    SELECT facility_code, metric, status_code,
           CASE WHEN json_valid(body) THEN try(json_extract(body, '$.data[0].results[0]')) END AS first
    FROM l),
p AS (SELECT facility_code, first AS pf FROM f
      WHERE metric = 'power' AND {status} AND json_type(first) = 'OBJECT'),
e AS (SELECT facility_code, first AS ef FROM f
      WHERE metric = 'emissions' AND {status} AND json_type(first) = 'OBJECT'),
j AS (
    SELECT p.facility_code, json_extract_string(pf, '$.columns.unit_code') AS unit_code,
           json_extract(pf, '$.data') AS pa, json_extract(ef, '$.data') AS ea
    FROM p JOIN e ON p.facility_code = e.facility_code),
pairs AS (
    SELECT facility_code, unit_code, pa, ea,
           unnest(range(CAST(least(coalesce(json_array_length(pa), 0), coalesce(json_array_length(ea), 0))
                             AS BIGINT))) AS pos
    FROM j)"""

_ATTACH_SELECT = """
SELECT c.name AS facility_name, c.code AS facility_code, pairs.unit_code,
       TRY_CAST(json_extract_string(pa, '$[' || pos || '][1]') AS DOUBLE) AS power_mw,
       TRY_CAST(json_extract_string(ea, '$[' || pos || '][1]') AS DOUBLE) AS emissions_t,
       json_extract_string(pa, '$[' || pos || '][0]') AS timestamp,
       c.location.lat AS lat, c.location.lng AS lon
FROM pairs JOIN facility_catalog c ON trim(c.code, ' ') = pairs.facility_code
WHERE c.status_id = 'operating'"""

_NOT_DENIED = "status_code NOT IN (400, 401, 403, 404, 416, 422, 500)"

ATTACH_FACILITY_SQL = f"WITH {_PAIRS_CTE.format(status=_NOT_DENIED)}{_ATTACH_SELECT}\n"

INGEST_READINGS_SQL = (f"WITH {_PAIRS_CTE.format(status='status_code = 200')}{_ATTACH_SELECT}"
                       " AND c.network_id = 'EGN'\n")

FACILITIES_WITHOUT_READINGS_SQL = """
WITH codes AS (SELECT DISTINCT trim(code, ' ') AS facility_code FROM facility_catalog WHERE status_id = 'operating'),
latest AS (
    SELECT arg_max(request_id, fetched_at) AS request_id
    FROM metric_responses WHERE metric IN ('power', 'emissions') GROUP BY facility_code, metric),
l AS (
    SELECT r.facility_code, r.metric, r.status_code,
           json_valid(r.body) AND coalesce(try(json_type(json(r.body))), 'NULL') <> 'NULL' AS json_ok,
           CASE WHEN json_valid(r.body) THEN try(json_extract(r.body, '$.data[0].results[0]')) END AS first
    FROM metric_responses r JOIN latest USING (request_id)),
s AS (
    SELECT facility_code,
           count(DISTINCT metric) AS metrics,
           max(CASE WHEN status_code IN (400, 401, 403, 404, 416, 422, 500) THEN 1 ELSE 0 END) AS denied,
           max(CASE WHEN status_code <> 200 OR NOT json_ok OR first IS NULL OR json_type(first) <> 'OBJECT'
                    THEN 1 ELSE 0 END) AS unusable,
           max(CASE WHEN coalesce(json_array_length(first, '$.data'), 0) = 0 THEN 1 ELSE 0 END) AS empty
    FROM l GROUP BY facility_code),
r AS (
    SELECT c.facility_code,
           CASE WHEN s.metrics IS NULL OR s.metrics < 2 THEN 'no_response'
                WHEN s.denied = 1 THEN 'denied'
                WHEN s.unusable = 1 THEN 'unusable'
                WHEN s.empty = 1 THEN 'no_points' END AS reason
    FROM codes c LEFT JOIN s ON c.facility_code = s.facility_code)
SELECT facility_code, reason FROM r WHERE reason IS NOT NULL
"""
