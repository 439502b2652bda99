"""Writers: lineage cuts, stored tables, CSV files and the received log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.schemas import RAW_READINGS, RECEIVED_LOG
from wattgrid.session import new_run_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared checkpoint root
    and read it back.

    This cuts the lineage: later stages read fixed files instead of
    recomputing, so values from non-deterministic expressions stay stable
    and a lost executor costs only the tasks of the stage it ran.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered_folders(spark: SparkSession, location: str, prefix: str, committed: bool = True) -> list[int]:
    """Numbers of the ``<prefix>=<n>`` folders below ``location``, by default
    only those whose write was finished."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    found = []
    for entry in fs.listStatus(jvm_path):
        name = entry.getPath().getName()
        if name.startswith(prefix + "=") and (not committed or fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{name}/_SUCCESS"))):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _next_folder(spark: SparkSession, location: str, prefix: str) -> str:
    """A folder after all others, those of stopped writes included."""
    taken = _numbered_folders(spark, location, prefix, committed=False)
    return f"{location.rstrip('/')}/{prefix}={taken[-1] + 1 if taken else 0}"


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest committed version of a stored table."""
    versions = _numbered_folders(spark, location, "version")
    return f"{location.rstrip('/')}/version={versions[-1]}" if versions else None


def read_stored_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the newest committed version of a stored table."""
    path = latest_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no stored version below {location}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a stored Parquet table and return a reader over what was
    stored.

    Each replacement is written as a new ``version=<n>`` folder below
    ``location`` and readers take the newest committed version, so earlier
    versions are never deleted and a failed write leaves the last good one
    in place.
    """
    spark = df.sparkSession
    target = _next_folder(spark, location, "version")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def append_rows(df: DataFrame, location: str) -> None:
    """Append rows to a stored Parquet table; nothing is trimmed or deduplicated."""
    df.write.mode("append").parquet(location)


def latest_generation(spark: SparkSession, location: str) -> str | None:
    """Folder of the current generation of a stored log."""
    generations = _numbered_folders(spark, location, "generation")
    return f"{location.rstrip('/')}/generation={generations[-1]}" if generations else None


def init_log(spark: SparkSession, location: str, reset: bool = False) -> str:
    """Make sure the received log exists and return the folder to append to.

    The log lives in ``generation=<n>`` folders below ``location``.  It is
    created empty if absent; ``reset`` starts a new, empty generation (the
    old one is kept, never deleted); otherwise the current one is reused.
    """
    current = latest_generation(spark, location)
    if current and not reset:
        return current
    target = _next_folder(spark, location, "generation")
    spark.createDataFrame([], RECEIVED_LOG).write.mode("errorifexists").parquet(target)
    return target


# Stands for a quoted empty field while a CSV is read, to tell it from a null.
EMPTY_TEXT = "\u0001empty\u0001"

# A file whose fields may hold line feeds is read by one task, so none gets longer.
ROWS_PER_CSV_FILE = 1_000_000

# CSV options that keep text exactly: quotes inside fields are doubled, and
# padding spaces are neither trimmed on write nor on read.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "lineSep": "\n", "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": EMPTY_TEXT, "mode": "PERMISSIVE", "encoding": "UTF-8",
    "enforceSchema": "false",
}


def write_csv_if_absent(df: DataFrame, path: str, options: dict[str, str] | None = None) -> bool:
    """Write ``df`` as a CSV folder with a header unless ``path`` exists.

    An existing file wins: it is left unchanged.  A folder without a commit
    marker is what a stopped write left behind; it is an error, not a file.  NaN numbers are written as
    empty fields, like NULL.  Returns True when this call wrote the file.
    """
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    existed = fs.exists(jvm_path)
    if existed and fs.getFileStatus(jvm_path).isDirectory() and not fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")):
        raise FileExistsError(f"{path} holds an unfinished write; move it away first")
    out = df.select(*[
        F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if t in ("double", "float") else F.col(c)
        for c, t in df.dtypes
    ])
    out.write.mode("ignore").option("maxRecordsPerFile", ROWS_PER_CSV_FILE).options(**CSV_WRITE_OPTIONS).options(**(options or {})).csv(path)
    return not existed


def scan_csv(spark: SparkSession, path: str, schema=None, options: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV folder or file with a header, with a declared schema or,
    when none is given, inferred types.  Empty text stays empty text."""
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**(options or {}))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    return rows.select(*[
        F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in rows.dtypes])


def scan_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings CSV with the declared raw-readings schema."""
    return scan_csv(spark, path, RAW_READINGS)
