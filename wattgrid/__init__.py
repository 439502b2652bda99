"""wattgrid: electricity generation and emissions telemetry on Apache Spark.

The package turns per-facility metric API responses into clean 5-minute
readings, normalises them into facility, unit and measurement tables,
encodes and ingests them as JSON message streams, keeps the latest status
of every facility current, and produces map-ready serving tables.

Layout:

* ``functions`` - column expressions (time parsing, text and number
  formatting, message encoding and decoding).
* ``sources`` - readers and writers: stored tables, CSV, catalogue and API
  responses, message sinks, the warehouse store.
* ``operators`` - DataFrame-in, DataFrame-out transformations.
* ``streaming`` - Structured Streaming jobs over message sources.
* ``plans`` - ready-made jobs that read the stored tables from a folder and
  return one result DataFrame each.
"""

__version__ = "0.1.0"
