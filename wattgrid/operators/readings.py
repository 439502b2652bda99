"""Raw readings: cleaning, ordering for publishing, quarantine and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.text import is_missing_number, trim_text
from wattgrid.functions.time import parse_event_time
from wattgrid.operators.ordering import exact_quantiles, expand_counts, number_rows
from wattgrid.schemas import READING_COLUMNS

# Order of events: by time, then by the codes as stored text.
EVENT_ORDER = ["timestamp", "facility_code", "unit_code"]
# Quarantine reasons, in the order the checks run.
QUARANTINE_REASONS = ["missing_code", "bad_time", "missing_value", "missing_position",
                      "padded_code", "repeat"]


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or, for numbers, NaN) in any listed column."""
    return df.na.drop(how="any", subset=subset or df.columns)


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column IS NOT NULL; NaN and blanks pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal to another row in every column.

    Planned as a hash aggregate with a map-side partial step, so a large
    group of copies shrinks to one row per task before the shuffle.
    """
    return df.dropDuplicates()


def clean_rows(raw: DataFrame) -> DataFrame:
    """Cleaned readings without the row index.

    Drops rows missing any of the eight values, then exact repeats compared
    as stored text (padded codes and other spellings of one instant survive),
    then turns the time text into the instant it denotes; rows whose time is
    no ISO-8601 text are incomplete too.
    """
    complete = drop_incomplete(raw.select(*READING_COLUMNS), READING_COLUMNS)
    distinct = drop_duplicate_rows(complete)
    return distinct.withColumn("timestamp", parse_event_time("timestamp")).filter(F.col("timestamp").isNotNull())


def clean_readings(raw: DataFrame) -> DataFrame:
    """Cleaned readings with ``row_index`` 0..n-1 in ascending time."""
    numbered = number_rows(clean_rows(raw), ["timestamp"], "row_index", start=0, distinct_rows=True)
    return numbered.select("row_index", *READING_COLUMNS)


def trim_codes(clean: DataFrame, codes: tuple[str, ...] = ("facility_code", "unit_code")) -> DataFrame:
    """Cleaned readings with the given codes stripped of U+0020 padding."""
    df = clean
    for c in codes:
        df = df.withColumn(c, trim_text(c))
    return df


def prepare_stream(raw: DataFrame) -> DataFrame:
    """Order readings for publishing and number them from 1.

    Time text becomes an instant first, rows missing any value are dropped,
    repeats are kept, and ``seq`` follows (timestamp, facility_code,
    unit_code) with codes compared by code point.
    """
    parsed = raw.select(*READING_COLUMNS).withColumn("timestamp", parse_event_time("timestamp"))
    complete = drop_incomplete(parsed, READING_COLUMNS)
    numbered = number_rows(complete, EVENT_ORDER, "seq", start=1)
    return numbered.select("seq", *READING_COLUMNS)


def last_n(df: DataFrame, order: list[str], n: int = 5, cols: list[str] | None = None) -> DataFrame:
    """The last ``n`` rows in ascending ``order``, returned oldest first with
    ``pos`` 1..n.  A top-k: only ``n`` rows ever leave the tasks."""
    cols = cols or df.columns
    newest = df.select(*cols).orderBy(*[F.col(c).desc_nulls_first() for c in order]).limit(n)
    pos = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    return newest.select(pos.cast("int").alias("pos"), *cols)


def last_n_readings(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest cleaned readings over six columns."""
    cols = ["timestamp", "facility_name", "facility_code", "unit_code", "power_mw", "emissions_t"]
    return last_n(clean_rows(raw), EVENT_ORDER, n, cols)


def _first_failure(c: dict[str, Column]) -> Column:
    return (
        F.when(c["facility_code"].isNull() | c["unit_code"].isNull(), F.lit("missing_code"))
        .when(parse_event_time(c["timestamp"]).isNull(), F.lit("bad_time"))
        .when(is_missing_number(c["power_mw"]) | is_missing_number(c["emissions_t"]), F.lit("missing_value"))
        .when(is_missing_number(c["lat"]) | is_missing_number(c["lon"]), F.lit("missing_position"))
        .when((c["facility_code"] != trim_text(c["facility_code"]))
              | (c["unit_code"] != trim_text(c["unit_code"])), F.lit("padded_code"))
    )


def classify_raw_counted(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their ``copies`` and the reason shared by all
    copies (``base_reason``).  Counting copies map-side first keeps a large
    group of identical rows from landing whole in one task."""
    counted = raw.select(*READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    cols = {c: F.col(c) for c in READING_COLUMNS}
    return counted.withColumn("base_reason", _first_failure(cols))


def quarantine_raw_readings(raw: DataFrame) -> DataFrame:
    """Every raw row with the first reason it fails, or NULL when usable.

    Checks run in order: missing code, bad time, missing value, missing
    position, padded code, repeat.  Of identical rows the first is judged on
    its own and the others are repeats, unless an earlier check already
    fails for all of them.
    """
    counted = classify_raw_counted(raw)
    rows = expand_counts(counted, "copies", "_wg_copy")
    reason = F.when(F.col("base_reason").isNotNull(), F.col("base_reason")).when(
        F.col("_wg_copy") > 0, F.lit("repeat"))
    return rows.select(*READING_COLUMNS, reason.alias("reason"))


def readings_quality_report(raw: DataFrame) -> DataFrame:
    """Defect counts per trimmed facility code, computed from copy counts
    without regenerating the rows."""
    counted = classify_raw_counted(raw)
    r = F.col("base_reason")
    n = F.col("copies")
    repeats = F.when(r.isNull(), n - 1).otherwise(F.lit(0))
    ok = F.when(r.isNull(), F.lit(1)).otherwise(F.lit(0))

    def of(reason: str) -> Column:
        return F.sum(F.when(r == reason, n).otherwise(F.lit(0))).cast("long")

    return counted.groupBy(trim_text("facility_code").alias("facility_code")).agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(ok).cast("long").alias("ok"),
        of("missing_value").alias("missing_value"),
        of("missing_position").alias("missing_position"),
        of("padded_code").alias("padded_code"),
        F.sum(repeats).cast("long").alias("repeat"),
        of("bad_time").alias("bad_time"),
    )


def describe_metric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of
    one numeric column, skipping NULL and NaN; repeated rows all count."""
    values = df.select(column).filter(~is_missing_number(column))
    stats = values.agg(
        F.count(column).alias("count"), F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"), F.min(column).alias("min"),
        F.max(column).alias("max"))
    q = exact_quantiles(values, column, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return stats.select(
        "count", "mean", "std", "min",
        q.select("p25").scalar().alias("p25"), q.select("p50").scalar().alias("p50"),
        q.select("p75").scalar().alias("p75"), "max")


def describe_emissions(raw: DataFrame) -> DataFrame:
    """Summary statistics of the raw emissions column."""
    return describe_metric(raw, "emissions_t")


def describe_emissions_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-facility count, min, max and approximate quartiles of emissions.

    Quartiles come from a mergeable quantile sketch with rank error about
    1/accuracy of the count, so a hot facility is summarised map-side.
    """
    values = raw.select("facility_code", "emissions_t").filter(~is_missing_number("emissions_t"))
    q = F.percentile_approx("emissions_t", [0.25, 0.5, 0.75], accuracy)
    agg = values.groupBy("facility_code").agg(
        F.count("emissions_t").alias("count"), F.min("emissions_t").alias("min"),
        q.alias("_q"), F.max("emissions_t").alias("max"))
    return agg.select("facility_code", "count", "min", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


# Expected-result SQL (DuckDB) over the stored tables, used by the tests.
# The cleaned readings: complete rows, exact repeats dropped, time parsed;
# ``fc``/``uc`` are the codes without U+0020 padding.
CLEAN_READINGS_CTE = """complete AS (
    SELECT * FROM raw_readings
    WHERE facility_name IS NOT NULL AND facility_code IS NOT NULL AND unit_code IS NOT NULL
      AND timestamp IS NOT NULL
      AND power_mw IS NOT NULL AND NOT isnan(power_mw) AND emissions_t IS NOT NULL AND NOT isnan(emissions_t)
      AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)),
clean AS (
    SELECT DISTINCT facility_name, facility_code, unit_code, power_mw, emissions_t, timestamp, lat, lon
    FROM complete),
r AS (
    SELECT facility_name, facility_code, unit_code, power_mw, emissions_t, lat, lon,
           trim(facility_code, ' ') AS fc, trim(unit_code, ' ') AS uc,
           TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts
    FROM clean)
"""

DESCRIBE_EMISSIONS_SQL = """
WITH v AS (SELECT emissions_t AS x FROM raw_readings WHERE emissions_t IS NOT NULL AND NOT isnan(emissions_t))
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM v
"""

READINGS_QUALITY_REPORT_SQL = """
WITH g AS (
    SELECT facility_name, facility_code, unit_code, power_mw, emissions_t, timestamp, lat, lon,
           count(*) AS copies,
           CASE
             WHEN facility_code IS NULL OR unit_code IS NULL THEN 'missing_code'
             WHEN timestamp IS NULL OR TRY_CAST(timestamp AS TIMESTAMPTZ) IS NULL
                  OR NOT regexp_matches(timestamp, '^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?(Z|[+-]\\d{2}(:?\\d{2})?)?$')
                  THEN 'bad_time'
             WHEN power_mw IS NULL OR isnan(power_mw) OR emissions_t IS NULL OR isnan(emissions_t) THEN 'missing_value'
             WHEN lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) THEN 'missing_position'
             WHEN facility_code <> trim(facility_code, ' ') OR unit_code <> trim(unit_code, ' ') THEN 'padded_code'
           END AS reason
    FROM raw_readings
    GROUP BY ALL)
SELECT trim(facility_code, ' ') AS facility_code,
       sum(copies)::BIGINT AS rows,
       sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END)::BIGINT AS ok,
       sum(CASE WHEN reason = 'missing_value' THEN copies ELSE 0 END)::BIGINT AS missing_value,
       sum(CASE WHEN reason = 'missing_position' THEN copies ELSE 0 END)::BIGINT AS missing_position,
       sum(CASE WHEN reason = 'padded_code' THEN copies ELSE 0 END)::BIGINT AS padded_code,
       sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE 0 END)::BIGINT AS repeat,
       sum(CASE WHEN reason = 'bad_time' THEN copies ELSE 0 END)::BIGINT AS bad_time
FROM g GROUP BY 1
"""
