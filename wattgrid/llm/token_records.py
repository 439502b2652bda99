"""Token-id files for training: checksummed binary records and their index.

Files are a plain row of records, one for each document:

    8 bytes   length of the payload, little-endian like all numbers here
    4 bytes   masked CRC-32 of the length
    payload   1 byte of flags, 8 bytes of document id, then the token ids
    4 bytes   masked CRC-32 of the payload
    1 byte    line feed

Flag 1 marks a null document id.  Ids take 2 bytes each, or 4 (flag 2) where
one exceeds 65,535.  Spark's text writer stores the records, so files appear
whole or not at all, on any storage that Spark can write.  The index names
file, offset and length of every record; a reader that wants them in another
order seeks by it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.byte_tokens import ByteTokenizer

END_OF_TEXT = 2
BLOCK_BYTES = 1 << 20       # records handed to the writer at once
BLOCKS_PER_FILE = 16
HEADER, CHECKSUM, PREFIX = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<Bq")
NO_ID, WIDE = 1, 2


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that itself
    holds checksums stay telling."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record, line feed included."""
    wide = WIDE if ids.max(initial=0) > 0xFFFF else 0
    payload = PREFIX.pack(wide | (NO_ID if doc_id is None else 0), doc_id or 0) + ids.astype(
        "<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join([length, CHECKSUM.pack(masked(length)), payload, CHECKSUM.pack(masked(payload)), b"\n"])


def read_record(content: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the record at ``offset``.

    Raises ValueError where a checksum does not match.
    """
    start = offset + HEADER.size
    if start > len(content):
        raise ValueError(f"cut-off record at byte {offset}")
    length, check = HEADER.unpack_from(content, offset)
    end = start + length
    if masked(content[offset:offset + 8]) != check or end + CHECKSUM.size >= len(content):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = content[start:end]
    if masked(payload) != CHECKSUM.unpack_from(content, end)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    flags, doc_id = PREFIX.unpack_from(payload)
    ids = np.frombuffer(payload[PREFIX.size:], "<u4" if flags & WIDE else "<u2").astype("<u4")
    return None if flags & NO_ID else doc_id, ids, end + CHECKSUM.size + 1


def _blocks(ranks_file: str, end_id: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frames, size = ByteTokenizer(ranks_file), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                frames.append(frame(doc_id, np.array([*tokenizer.encode(text.as_py()), end_id], "<u4")))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    # The writer adds the last line feed.
                    yield pa.record_batch({"block": pa.array([b"".join(frames)[:-1]], pa.binary())})
                    frames, size = [], 0
        if frames:
            yield pa.record_batch({"block": pa.array([b"".join(frames)[:-1]], pa.binary())})
    return blocks


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            view, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while offset < len(view):
                doc_id, ids, end = read_record(view, offset)
                rows.append((doc_id, offset, end - offset, before, len(ids), zlib.crc32(ids)))
                offset, before = end, before + len(ids)
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch(
                [pa.array([path] * len(rows), pa.string()), *[pa.array(c, pa.int64()) for c in columns]],
                names=["path", "doc_id", "offset", "length", "before", "n_tokens", "ids_crc32"])


def _files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{location}/records").select("path", "content")


def write_records(docs: DataFrame, ranks_file: str, location: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Encode ``docs``, write them below ``location`` and return the index.

    Records stand in ascending ``doc_id`` order within files and from file to
    file; ``end_id`` closes each.  The index is made by reading the files back,
    which checks every record, and is stored too: ``file`` (place in reading
    order), ``path``, ``doc_id``, ``offset``, ``length`` (bytes), ``start``
    (ids of all documents before), ``n_tokens`` and ``ids_crc32`` (of the ids
    as 4-byte numbers).

    Defined results: a null or empty text holds the end id alone; null ids
    come first; rows that repeat an id are all written, in stored order; an
    empty table gives an empty index; other columns are not read.  ``location``
    must not exist yet.
    """
    spark = docs.sparkSession
    # The second key deals rows that share an id over many tasks.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.monotonically_increasing_id().alias("at"))
    ordered = rows.repartitionByRange("doc_id", "at").sortWithinPartitions("doc_id", "at")
    (ordered.select("doc_id", "text").mapInArrow(_blocks(ranks_file, end_id), "block binary")
     .select(F.col("block").cast("string")).write.mode("errorifexists")
     .option("maxRecordsPerFile", BLOCKS_PER_FILE).option("compression", "none").text(f"{location}/records"))

    found = _files(spark, location).mapInArrow(
        _scan, "path string, doc_id long, offset long, length long, before long, n_tokens long, ids_crc32 long")
    found.write.mode("errorifexists").parquet(f"{location}/scan")
    found = spark.read.schema(found.schema).parquet(f"{location}/scan")
    # One row for each file.
    name = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", g).cast("long") for g in (1, 2)]
    order = Window.orderBy(*name)
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("held")).select(
        "path", (F.row_number().over(order) - 1).alias("file"),
        F.coalesce(F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    found.join(files, "path").select(
        "file", "path", "doc_id", "offset", "length", (F.col("earlier") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32").write.mode("errorifexists").parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/index")


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist()):
            view = memoryview(content.as_buffer())
            for at in range(0, len(offsets), 1000):
                read = [read_record(view, offset) for offset in offsets[at:at + 1000]]
                yield pa.record_batch({"doc_id": pa.array([r[0] for r in read], pa.int64()),
                                       "ids": pa.array([r[1] for r in read], pa.list_(pa.uint32())).cast(
                                           pa.list_(pa.int32()))})


def read_shuffled(spark: SparkSession, location: str, seed: int, wanted: DataFrame | None = None) -> DataFrame:
    """``(doc_id, ids)`` of the records in an order that depends on ``seed``.

    With ``wanted``, a table with a ``doc_id`` column, only these documents are
    read.  Offsets come from the index, so other records are skipped.
    """
    index = read_index(spark, location)
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    per_file = index.groupBy("path").agg(F.collect_list("offset").alias("offsets"))  # bounded by the file size
    rows = _files(spark, location).join(per_file, "path").select("content", "offsets").mapInArrow(
        _pick, "doc_id long, ids array<int>")
    key = F.xxhash64(F.lit(seed), "doc_id", "ids")
    return rows.withColumn("_key", key).repartitionByRange("_key").sortWithinPartitions("_key").drop("_key")
