"""Streams equal batch: the message table is split into files in message
order, streamed one file per trigger, stopped halfway and restarted from
its checkpoint; every sink must then equal the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from wattgrid.operators import readings
from wattgrid.session import new_run_dir
from wattgrid.sources import tables
from wattgrid.streaming import  status

PARTS = 5
DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def split_messages(spark, data_root):
    table = pq.read_table(f"{data_root}/odd/reading_messages.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("message_id", "ascending")]))
    folder, staging = new_run_dir(spark, "messages-in"), new_run_dir(spark, "messages-staged")
    os.makedirs(folder)
    os.makedirs(staging)
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        name = f"part-{i:03d}.parquet"
        paths.append((f"{staging}/{name}", f"{folder}/{name}"))
        pq.write_table(table.slice(i * step, step), f"{staging}/{name}")
    return folder, paths, spark.read.parquet(f"{data_root}/odd/reading_messages.parquet")


def _publish(paths, upto):
    """Move staged files into the watched folder, in message order."""
    for staged, target in paths[:upto]:
        if not os.path.exists(target):
            os.rename(staged, target)
            time.sleep(0.05)


def test_large_stores_are_decoded_in_small_parts(spark, data_root, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_A_TASK", 1000)
    path = tables.table_path(f"{data_root}/sf0.001", "reading_messages")
    assert tables.decoding_tasks(spark, path) > spark.sparkContext.defaultParallelism
