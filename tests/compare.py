"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["facility_catalog", "metric_responses", "raw_readings", "reading_messages", "received_log", "unit_registry"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _coarse(v):
    if v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    if v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(tuple(_coarse(v) for v in r)))


def _close(x, y) -> bool:
    if x[0] == "f" and y[0] == "f":
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
    if x[0] == "l" and y[0] == "l":
        return len(x[1]) == len(y[1]) and all(_close(a, b) for a, b in zip(x[1], y[1]))
    return x == y


def rows_equal(a, b) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows_) -> None:
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a, b = normalise(spark_rows), normalise(duck_rows_)
    assert len(a) == len(b), f"{len(a)} Spark rows against {len(b)} expected rows"
    diffs = [(x, y) for x, y in zip(a, b) if not rows_equal(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
