"""Packing tokenized documents into training sequences of one length.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, a table no longer than a sequence, however
large the corpus is.  Large pieces, over a third of the capacity, are matched
greedily, at most two to a sequence; smaller ones go to the tightest gap.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.byte_tokens import ByteTokenizer
from wattgrid.llm.numbering import number_within
from wattgrid.sources.store import materialize

CAPACITY = 1024
END_OF_TEXT = 2


def _tokenize(ranks_file: str, capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks_file)
        for batch in batches:
            out = defaultdict(list)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*tokenizer.encode(text.as_py()), end_id], dtype="<u4")
                # Only the first piece of a long document may be short.
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    out["doc_id"].append(doc_id)
                    out["piece"].append(piece)
                    out["start"].append(start)
                    out["length"].append(end - start)
                    out["ids_crc32"].append(zlib.crc32(ids[start:end].tobytes()))
            yield pa.record_batch([
                pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()),
                *[pa.array(out[c], pa.int64()) for c in ("start", "length", "ids_crc32")],
            ], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return pieces


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Plan sequences for ``counts`` pieces of each length.

    Returns ``(number of sequences, lengths in each)``, filled alike.
    """
    left = dict(counts)
    open_bins: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by gap

    def put(number: int, content: list[int]) -> None:
        if number:
            open_bins[capacity - sum(content)].append((number, content))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((n for n in large if n <= capacity - size and left[n] > (n == size)), None)
            if partner is None:
                put(left[size], [size])
                left[size] = 0
            else:
                pairs = left[size] // 2 if partner == size else min(left[size], left[partner])
                left[size] -= pairs
                left[partner] -= pairs
                put(pairs, [size, partner])
    for size in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[size]:
            gap = min((g for g, bins in open_bins.items() if g >= size and bins), default=None)
            number, content = (left[size], []) if gap is None else open_bins[gap].pop()
            room = (capacity if gap is None else gap) // size
            full = min(number, left[size] // room)
            put(full, content + [size] * room)
            left[size] -= full * room
            rest = number - full
            if rest and left[size] and left[size] < room:
                put(1, content + [size] * left[size])
                left[size] = 0
                rest -= 1
            if content:
                put(rest, content)
    return [b for bins in open_bins.values() for b in bins]


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``, sorted."""
    rows, next_rank, sequence = [], defaultdict(int), 0
    for number, content in plan:
        offset = 0
        for length in content:
            rows.append((length, next_rank[length], sequence, offset))
            next_rank[length] += number
            offset += length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _place(places: np.ndarray):
    keys = (places[:, 0] << 44) | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) | rank, side="right") - 1
            rows = places[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rows[:, 2] + rank - rows[:, 1]), pa.array(rows[:, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Place every document of ``docs`` in sequences of at most ``capacity`` tokens.

    ``ranks_file`` holds the vocabulary, one base64 token and its rank a line.
    Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence.  Each document ends with ``end_id``; only those
    longer than a sequence are cut.

    Defined results: a null or empty text is a piece holding the end id alone;
    repeated rows are packed each; an empty table gives an empty one; other
    columns are not read.
    """
    pieces = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _tokenize(ranks_file, capacity, end_id),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _place(places), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                        "sequence_id bigint, offset bigint")
