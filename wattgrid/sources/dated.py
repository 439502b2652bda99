"""A stored table cut by date, in which single dates are added to or replaced.

Every write lands in a folder of its own, ``load=<id>/<column>=<date>``, and
is then named by a new version of a small list: one row for each date and
folder that count.  Readers take the newest list, so they see a write whole or
not at all, dates that a write does not touch are neither read nor copied, and
a stopped write leaves only a folder that no list names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import utc_wall_clock
from wattgrid.sources import store

EVENT_DATE = "event_date"
# What Parquet folders are called for rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _parts(spark: SparkSession, location: str) -> list[tuple[str, str]]:
    """Date and folder of everything the newest list names (a row a date and write)."""
    if store.latest_version(spark, f"{location}/parts") is None:
        return []
    return [tuple(r) for r in store.read_stored_table(spark, f"{location}/parts").select("date", "load").collect()]


def _write(rows: DataFrame, location: str, kept: list[tuple[str, str]]) -> None:
    """Store ``rows`` by date and list them together with the parts ``kept``."""
    spark, load = rows.sparkSession, uuid.uuid4().hex[:12]
    folder = f"{location}/load={load}"
    rows.write.mode("errorifexists").partitionBy(EVENT_DATE).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    added = [(name.split("=", 1)[1], load) for name in names if name.startswith(EVENT_DATE + "=")]
    store.replace_table(spark.createDataFrame([*kept, *added], "date string, load string").coalesce(1),
                        f"{location}/parts")


def with_date(rows: DataFrame, column: str = "event_time") -> DataFrame:
    """Add the UTC date that rows are stored under."""
    return rows.withColumn(EVENT_DATE, F.to_date(utc_wall_clock(column)))


def dates_of(rows: DataFrame) -> list[str]:
    """The dates that ``rows``, which carry ``event_date``, lie in: a value a day."""
    name = F.coalesce(F.col(EVENT_DATE).cast("string"), F.lit(NO_DATE))
    return [r[0] for r in rows.select(name).distinct().collect()]


def create(rows: DataFrame, location: str) -> None:
    """Make ``rows``, which carry ``event_date``, the whole content of the table."""
    _write(rows, location, [])


def add(rows: DataFrame, location: str) -> None:
    """Add ``rows`` to their dates; nothing stored is read or changed."""
    _write(rows, location, _parts(rows.sparkSession, location))


def replace_dates(rows: DataFrame, location: str, dates: list[str]) -> None:
    """Put ``rows`` in the place of everything stored under ``dates``."""
    _write(rows, location, [p for p in _parts(rows.sparkSession, location) if p[0] not in set(dates)])


def read(spark: SparkSession, location: str, schema: T.StructType, dates: list[str] | None = None,
         other: bool = False) -> DataFrame:
    """The stored rows: the columns of ``schema``, then ``event_date``.

    With ``dates`` only these are listed and opened, or, with ``other``, all
    but these.
    """
    wanted = None if dates is None else set(dates)
    folders = [f"{location}/load={load}/{EVENT_DATE}={date}" for date, load in _parts(spark, location)
               if wanted is None or (date in wanted) != other]
    full = T.StructType([*schema.fields, T.StructField(EVENT_DATE, T.DateType())])
    if not folders:
        return spark.createDataFrame([], full)
    stored = T.StructType([*full.fields, T.StructField("load", T.StringType())])
    return spark.read.schema(stored).option("basePath", location).parquet(*folders).select(*full.names)
