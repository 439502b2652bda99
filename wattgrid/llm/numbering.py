"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add the column ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt by hash into as many parts as there are shuffle
    partitions, so no task sorts a whole group; part sizes, summed up, give
    each part its first number.  ``order`` must tell the rows of a group apart.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (dealt.withColumn("_at", within).join(first, [group, "_part"])
            .withColumn(name, F.col("_first") + F.col("_at") - 1).drop("_part", "_first", "_at"))
