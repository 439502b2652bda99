"""Lasting names for the tables and views of a warehouse folder.

The folder keeps a list of its own names: for a table where it lies and how it
is stored, for a view its SQL text.  ``open_warehouse`` registers them all, so
a later session needs nothing but the folder, wherever it has been moved.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattgrid.sources import dated, store

# How a table is stored: the newest of whole versions, by date, or appended to.
VERSIONS, BY_DATE, LOG = "versions", "by_date", "log"
VIEW = "view"


def table(name: str, stored: str, schema: T.StructType) -> tuple[str, str, str]:
    """Entry of a table in the folder of its own name."""
    return name, stored, schema.json()


def view(name: str, text: str) -> tuple[str, str, str]:
    """Entry of a view: SQL over the names listed before it."""
    return name, VIEW, text


def save_names(spark: SparkSession, root: str, entries: list[tuple[str, str, str]]) -> None:
    """Make ``entries`` the names of the warehouse, in the order they are given."""
    rows = [(i, *entry) for i, entry in enumerate(entries)]
    store.replace_table(spark.createDataFrame(rows, "place int, name string, stored string, definition string")
                        .coalesce(1), f"{root}/names")


def _open_log(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    # SQL text over the folder lists it anew for every query, so later rows show,
    # those that streams store in folders of their own included.
    columns = ", ".join(f"`{c}`" for c in schema.names)
    folder = store.latest_generation(spark, location).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT {columns} FROM parquet.`{folder}` "
              "WITH (recursiveFileLookup = 'true')")


def open_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Register every name of the warehouse in this session and return them.

    Tables are opened as last replaced; open the warehouse again to see a later
    replacement.  Rows appended to a log show at once, in views over it too.
    Names of a warehouse opened before are replaced where they are the same.
    """
    root = root.rstrip("/")
    read: dict[str, Callable[[str, T.StructType], DataFrame]] = {
        VERSIONS: lambda path, schema: spark.read.schema(schema).parquet(store.latest_version(spark, path)),
        BY_DATE: lambda path, schema: dated.read(spark, path, schema)}
    entries = store.read_stored_table(spark, f"{root}/names").orderBy("place").collect()
    for entry in entries:
        name, path = entry["name"], f"{root}/{entry['name']}"
        if entry["stored"] == VIEW:
            spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {entry['definition']}")
            continue
        schema = T.StructType.fromJson(json.loads(entry["definition"]))
        if entry["stored"] == LOG:
            _open_log(spark, name, path, schema)
        else:
            read[entry["stored"]](path, schema).createOrReplaceTempView(name)
    return [entry["name"] for entry in entries]
