"""Read the stored telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema.

    Declaring the schema skips inference, and Parquet pushes column pruning
    and filters down to the scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_facility_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_catalog")


def read_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_responses")


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_readings")


def read_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_messages")


def read_received_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "received_log")


def read_unit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_registry")


# Stored messages that one task decodes and keeps: about ten times as much when unpacked.
BYTES_A_TASK = 8 << 20


def decoding_tasks(spark: SparkSession, path: str) -> int:
    """Tasks to decode stored rows with: all cores, and more where each core's share would be large."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // BYTES_A_TASK))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer partitions than
    the cluster can run at once.

    A small table stored as one file is read by a single task, which leaves
    CPU-heavy parsing on one core.  Large inputs already have many more
    splits than cores and are returned unchanged, so no shuffle is added
    where the scan itself is parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
