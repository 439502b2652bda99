"""Metric API requests: planning them as a table and fetching them in
parallel.

The fetch itself is supplied by the caller: a function of one request that
returns ``(status_code, body)``.  ``RestApi`` builds them for the service
itself, ``LandedApi`` answers from an earlier load.  Responses are landed once
and reused, since a retried task would otherwise repeat its requests.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.text import trim_text
from wattgrid.functions.time import local_date
from wattgrid.operators.ingest import STEP_MICROS, latest_responses, series_values
from wattgrid.schemas import CATALOG_DOCUMENT
from wattgrid.session import ship_with_tasks
from wattgrid.sources.store import latest_version, read_stored_table, replace_table

# Default request parameters: one week of 5-minute values, zoneless bounds,
# end exclusive.
DEFAULT_NETWORK = "EGN"
DEFAULT_INTERVAL = "5m"
DEFAULT_START = "2026-08-03T00:00:00"
DEFAULT_END = "2026-08-10T00:00:00"
DEFAULT_METRICS = ("power", "emissions")
# Minutes that each network's local time is ahead of UTC; others keep UTC.
NETWORK_OFFSET_MINUTES = {"EGN": 600, "WGN": 480}
STEPS_A_DAY = 288

REQUEST_COLUMNS = ["facility_code", "metric", "network", "interval", "date_start", "date_end"]
FETCHED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in REQUEST_COLUMNS]
    + [T.StructField("status_code", T.IntegerType(), True),
       T.StructField("fetched_at", T.TimestampType(), True),
       T.StructField("body", T.StringType(), True)])

Fetch = Callable[[dict], tuple[int, str | None]]


def plan_requests(catalog: DataFrame, network: str = DEFAULT_NETWORK, interval: str = DEFAULT_INTERVAL,
                  date_start: str = DEFAULT_START, date_end: str = DEFAULT_END,
                  metrics: tuple[str, ...] | list[str] = DEFAULT_METRICS) -> DataFrame:
    """One request per distinct trimmed code of the network's operating
    facilities and per metric, carrying the parameters as given."""
    codes = catalog.filter((F.col("network_id") == network) & (F.col("status_id") == "operating")).select(
        trim_text("code").alias("facility_code")).distinct()
    return codes.select(
        "facility_code", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"),
        F.lit(network).alias("network"), F.lit(interval).alias("interval"),
        F.lit(date_start).alias("date_start"), F.lit(date_end).alias("date_end"))


def plan_reload_requests(catalog: DataFrame, responses: DataFrame, network: str = DEFAULT_NETWORK,
                         interval: str = DEFAULT_INTERVAL, date_start: str = DEFAULT_START, date_end: str = DEFAULT_END,
                         metrics: tuple[str, ...] | list[str] = DEFAULT_METRICS) -> DataFrame:
    """The requests that would complete a load: one per planned request and
    local day with values missing.

    ``missing`` counts the 5-minute steps without a value over the units that
    the latest response names; a failed or absent one lacks the whole day.
    Asking day by day also keeps clear of ranges refused as too long.
    """
    planned = plan_requests(catalog, network, interval, date_start, date_end, metrics)
    keys = ["facility_code", "metric"]
    day = local_date("at", NETWORK_OFFSET_MINUTES.get(network, 0))
    answers = latest_responses(responses.join(F.broadcast(planned.select(*keys)), keys, "left_semi"))
    # Offsets are whole hours, so local steps start on the same minutes as UTC ones.
    steps = F.filter("valued", lambda at: F.pmod(at, F.lit(STEP_MICROS)) == 0)
    found = (series_values(answers).select(*keys, "unit_code", F.explode_outer(steps).alias("micros"))
             .withColumn("at", F.timestamp_micros("micros")).groupBy(*keys, "unit_code", day.alias("day"))
             .agg(F.count("at").alias("found"))
             .groupBy(*keys, "unit_code")
             .agg(F.map_from_entries(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "found")))).alias("found")))
    last = F.to_date(F.lit(date_end).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND"))
    days = F.explode(F.sequence(F.lit(date_start).cast("timestamp_ntz").cast("date"), last)).alias("day")
    lacking = F.lit(STEPS_A_DAY) - F.coalesce(F.try_element_at("found", F.col("day")), F.lit(0))
    requested = ["facility_code", "metric", "network", "interval"]
    return planned.join(found, keys, "left").select(*requested, "found", days).groupBy(*requested, "day").agg(
        F.sum(lacking).alias("missing")).where("missing > 0").select(
        *requested, F.concat(F.col("day").cast("string"), F.lit("T00:00:00")).alias("date_start"),
        F.concat(F.date_add("day", 1).cast("string"), F.lit("T00:00:00")).alias("date_end"), "missing")


def fetch_responses(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Issue every request through ``fetch`` on the executors.

    Requests are spread over ``partitions`` tasks; each task calls ``fetch``
    for its requests in Arrow batches.  Any exception from ``fetch`` is kept
    as a status-0 response so one failing request never fails the load.
    """
    ship_with_tasks(sys.modules[__name__])
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = requests.select(*REQUEST_COLUMNS).repartition(n, "facility_code", "metric")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for request in batch.to_dict("records"):
                try:
                    status, body = fetch(request)
                except Exception as exc:  # the request's failure is data, not a job failure
                    status, body = 0, f"{type(exc).__name__}: {exc}"
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            out = batch.copy()
            out["status_code"] = pd.Series(statuses, dtype="int32")
            out["fetched_at"] = pd.to_datetime(pd.Series(times, dtype="object"), utc=True)
            out["body"] = bodies
            yield out

    return spread.mapInPandas(run, FETCHED_SCHEMA)


def land_responses(responses: DataFrame, location: str) -> DataFrame:
    """Store fetched responses once and return a reader over them, so later
    stages, and later runs over the same ``location``, never repeat a request."""
    if latest_version(responses.sparkSession, location) is None:
        replace_table(responses.withColumn("request_id", F.monotonically_increasing_id()), location)
    return read_stored_table(responses.sparkSession, location)


Get = Callable[[str, dict[str, str]], tuple[int, str | None]]


def http_get(base_url: str, token: str, timeout: float = 60.0) -> Get:
    """GET ``base_url/path?parameters`` with the caller's bearer token; gives
    the status and the body text."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def get(path: str, parameters: dict[str, str]) -> tuple[int, str | None]:
        url = f"{base_url.rstrip('/')}/{path}?{urllib.parse.urlencode(parameters)}"
        request = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")

    return get


class RestApi:
    """The metrics service behind ``get``, asked from the executors."""

    def __init__(self, spark: SparkSession, get: Get) -> None:
        self.spark, self.get = spark, get

    def catalog(self, network: str, status: str) -> DataFrame:
        """Facilities of one network and status; none where the answer fails or is no catalogue."""
        get = self.get

        def fetch(request: dict) -> tuple[int, str | None]:
            return get("facilities/", {"network_id": network, "status_id": status})

        request = self.spark.range(1).select(*[F.lit("").alias(c) for c in REQUEST_COLUMNS])
        answer = fetch_responses(request, fetch, partitions=1).where("status_code = 200")
        listed = answer.select("fetched_at", F.explode(F.from_json("body", CATALOG_DOCUMENT).getField("data")).alias("f"))
        return listed.select("f.*", "fetched_at")

    def answers(self, requests: DataFrame) -> DataFrame:
        """The answer to each metric request, whatever its status."""
        get = self.get

        def fetch(request: dict) -> tuple[int, str | None]:
            parameters = {"metrics": request["metric"],
                          **{c: request[c] for c in ("interval", "facility_code", "date_start", "date_end")}}
            return get(f"data/facilities/{request['network']}", parameters)

        return fetch_responses(requests, fetch)


class LandedApi:
    """Answers from a stored catalogue and landed responses, to repeat a load offline.

    Each request gets the latest response to its facility and metric, or none.
    """

    def __init__(self, catalog: DataFrame, responses: DataFrame) -> None:
        self.listings, self.responses = catalog, responses

    def catalog(self, network: str, status: str) -> DataFrame:
        return self.listings.where((F.col("network_id") == network) & (F.col("status_id") == status))

    def answers(self, requests: DataFrame) -> DataFrame:
        latest = latest_responses(self.responses).select("facility_code", "metric", "status_code", "fetched_at", "body")
        return requests.join(latest, ["facility_code", "metric"]).select(*FETCHED_SCHEMA.names)


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
PLAN_REQUESTS_SQL = """
WITH codes AS (
    SELECT DISTINCT trim(code, ' ') AS facility_code FROM facility_catalog
    WHERE network_id = 'EGN' AND status_id = 'operating')
SELECT facility_code, metric, 'EGN' AS network, '5m' AS interval,
       '2026-08-03T00:00:00' AS date_start, '2026-08-10T00:00:00' AS date_end
FROM codes CROSS JOIN (VALUES ('power'), ('emissions')) AS m(metric)
"""

PLAN_RELOAD_REQUESTS_SQL = """
WITH asked AS (
    SELECT DISTINCT trim(code, ' ') AS facility_code, unnest(['power', 'emissions']) AS metric
    FROM facility_catalog WHERE network_id = 'EGN' AND status_id = 'operating'),
latest AS (SELECT arg_max(request_id, fetched_at) AS request_id FROM metric_responses GROUP BY facility_code, metric),
answer AS (
    SELECT facility_code, metric, unnest(json_extract(body, '$.data[*].results[*]')) AS result
    FROM metric_responses JOIN latest USING (request_id) WHERE status_code = 200 AND json_valid(body)),
unit AS (SELECT DISTINCT facility_code, metric, json_extract_string(result, '$.columns.unit_code') AS unit FROM answer),
point AS (
    SELECT facility_code, metric, json_extract_string(result, '$.columns.unit_code') AS unit,
           unnest(json_extract(result, '$.data[*]')) AS point FROM answer),
found AS (
    SELECT DISTINCT facility_code, metric, unit, CAST(json_extract_string(point, '$[0]') AS TIMESTAMPTZ) AS ts
    FROM point WHERE TRY_CAST(json_extract_string(point, '$[1]') AS DOUBLE) IS NOT NULL),
per_day AS (
    SELECT facility_code, metric, CAST(ts AT TIME ZONE 'UTC' + INTERVAL 10 HOUR AS DATE) AS day, count(*) AS n
    FROM found GROUP BY ALL),
day AS (SELECT CAST(unnest(range(DATE '2026-08-03', DATE '2026-08-10', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT facility_code, metric, 'EGN' AS network, '5m' AS interval, day || 'T00:00:00' AS date_start,
       CAST(day + 1 AS DATE) || 'T00:00:00' AS date_end,
       CAST(288 * greatest(coalesce(units, 0), 1) - coalesce(n, 0) AS BIGINT) AS missing
FROM asked CROSS JOIN day
LEFT JOIN (SELECT facility_code, metric, count(*) AS units FROM unit GROUP BY ALL) USING (facility_code, metric)
LEFT JOIN per_day USING (facility_code, metric, day)
WHERE missing > 0
"""
