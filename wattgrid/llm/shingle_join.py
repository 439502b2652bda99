"""Near-duplicate texts: an exact Jaccard self-join over word shingles.

The n-grams of all texts are ordered by their hash and this global order is
cut into fragments (vertical partitioning).  A fragment counts partial
overlaps on its own; the partial counts are then summed.  This happens twice:

1. For each text: how many of its shingles occur in any other text.  Two texts
   can only link when that holds for the threshold's share of each, which
   leaves few texts to compare.
2. For each candidate pair: the exact size of the intersection.

Candidates share one of the rarest shingles of both sets (prefix filter).
Texts that already belong together are never compared again, so a large group
of near copies costs a few comparisons for each text instead of all pairs, and
no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.components import connected_components
from wattgrid.sources.store import materialize

WIDTH = 5          # words in a shingle
PERCENT = 75       # least Jaccard similarity of a link, in percent
SEGMENTS = 8       # fragments in which the overlap of a pair is counted
TEXTS_AT_ONCE = 1000
PROGRESS = 0.8     # share of open pairs left, above which passes over pivots end

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, remembered while the vocabulary is in use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer than five words has its whole word sequence as its
    only shingle; a null text or one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = len(values) - WIDTH + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(WIDTH):
        part = values[k:k + n]
        total += (part ^ (part >> np.uint64(31))) * _MIX[k]
    total ^= total >> np.uint64(30)
    total *= _MIX[1]
    total ^= total >> np.uint64(28)
    return np.unique(total)


def parity_marks(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each of at least 4 bits a shingle.

    Where the marks of two sets differ, at least one shingle is in only one of
    them.  Halves of longer marks, combined by xor, are the marks of half the length.
    """
    bits = 64 << (len(shingles) * 4 // 64).bit_length()
    at = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _cut_into_fragments(n_fragments: int):
    """Rows of one fragment each, holding many texts' shingles of that range."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = [shingle_set(text.as_py(), hashes) for text in part.column("text")]
                sizes = np.array([len(s) for s in sets])
                if not sizes.sum():
                    continue
                values = np.concatenate(sets)
                ids = np.repeat(part.column("doc_id").fill_null(0).to_numpy(), sizes)
                fragment = ((values >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)).astype(np.int32)
                row = np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(fragment, kind="stable")
                fragment, ids, row = fragment[order], ids[order], row[order]
                low = (values[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
                new_fragment = np.diff(fragment, prepend=-1) != 0
                starts = np.flatnonzero(new_fragment | (np.diff(row, prepend=-1) != 0))
                firsts = np.flatnonzero(new_fragment)
                cuts = np.append(np.searchsorted(starts, firsts), len(starts))
                yield pa.record_batch({
                    "fragment": pa.array(fragment[firsts]),
                    "ids": _lists(ids[starts], cuts),
                    "sizes": _lists(np.diff(np.append(starts, len(low))).astype(np.int32), cuts),
                    "shingles": _lists(low, np.append(firsts, len(low))),
                })
    return cut


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """All list items of a column, in order."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks])


def _count_shared(n_parts: int):
    """Partial overlap of each text with all others in one fragment.

    The counts of many texts travel in one row for each part of the ids, so
    the number of rows does not grow with texts times fragments.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        shingles, sizes, ids = _flat(table, "shingles"), _flat(table, "sizes"), _flat(table, "ids")
        order = np.argsort(shingles, kind="stable")
        ordered = shingles[order]
        same = ordered[1:] == ordered[:-1]
        shared = np.zeros(len(shingles), dtype=np.int32)
        shared[order] = np.append(same, False) | np.insert(same, 0, False)
        counts = np.add.reduceat(shared, np.cumsum(sizes) - sizes)
        ids, counts = ids[counts > 0], counts[counts > 0]
        part = ((ids.astype(np.uint64) * _MIX[0] >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        parts, firsts = np.unique(part[order], return_index=True)
        cuts = np.append(firsts, len(ids))
        yield pa.record_batch({"part": pa.array(parts), "ids": _lists(ids[order], cuts),
                               "counts": _lists(counts[order].astype(np.int32), cuts)})
    return count


def _sum_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlap of each text with all others, summed over the fragments."""
    ids, sums = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            ids, at = np.unique(np.append(ids, _flat(table, "ids")), return_inverse=True)
            sums = np.bincount(at, weights=np.append(sums, _flat(table, "counts"))).astype(np.int64)
    yield pa.record_batch({"id": pa.array(ids), "shared": pa.array(sums)})


def _sets_of_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size of every text, and the set itself where a link is possible."""
    hashes = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            sets = [shingle_set(text.as_py(), hashes) for text in part.column("text")]
            shared = part.column("shared").to_pylist()
            keep = [100 * (s or 0) >= PERCENT * len(x) and len(x) > 0 for s, x in zip(shared, sets)]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "key": pa.array([xxhash.xxh3_128_digest(x.tobytes()) if k else None
                                 for k, x in zip(keep, sets)], pa.binary()),
                "shingles": pa.array([x.view(np.int64) if k else None for k, x in zip(keep, sets)],
                                     pa.list_(pa.int64())),
                "marks": pa.array([parity_marks(x) if k else None for k, x in zip(keep, sets)], pa.list_(pa.int64())),
            })


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, key, shingles, marks)`` of every row of ``docs``.

    ``key``, ``shingles`` and ``marks`` are null for texts that cannot link with any
    other because too few of their shingles occur elsewhere.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        texts.mapInArrow(_cut_into_fragments(n),
                         "fragment int, ids array<bigint>, sizes array<int>, shingles array<int>")
        .repartitionById(n, F.col("fragment"))
        .mapInArrow(_count_shared(n), "part int, ids array<bigint>, counts array<int>")
        .repartitionById(n, F.col("part"))
        .mapInArrow(_sum_shared, "id bigint, shared bigint"))
    return materialize(
        texts.join(shared, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "text", "shared")
        .mapInArrow(_sets_of_candidates,
                    "doc_id bigint, n_shingles bigint, key binary, shingles array<bigint>, marks array<bigint>"),
        "shingles")


def _prefixes(sets: DataFrame) -> DataFrame:
    """``(shingle, id, n, own, at)``: the rarest shingles of each set that others hold too.

    Two sets of sizes n and m at or over the threshold share at least one of
    the first ``n - ceil(0.75 n) + 1`` shingles of each, in any common order;
    taking rare ones first keeps passages that many texts share out of it.
    ``own`` is the number of shingles that no other set holds, ``at`` the
    place of the shingle in its set's order, from 0.
    """
    each = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    found = each.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    own = F.col("n") - F.size("others")
    return (
        each.join(found, "shingle").groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("others"))
        # Shingles that no other set holds come first in the order.
        .select("id", "n", own.alias("own"), F.posexplode(F.slice(
            "others", F.lit(1), F.greatest(_prefix_length(F.col("n")) - own, F.lit(0)).cast("int"))).alias("pos", "other"))
        .select(F.col("other.shingle").alias("shingle"), "id", "n", "own", (F.col("own") + F.col("pos")).alias("at")))


def _prefix_length(n: Column) -> Column:
    return n - F.ceil(n * PERCENT / 100) + 1


def _may_be_first(n: Column, at: Column, m: Column, at_other: Column) -> Column:
    """Whether a shingle can be the first that two linked sets have in common.

    Linked sets share at least ``0.75 / 1.75 (n + m)`` shingles, and none comes
    before the first of them, so each set must hold that many from there on.
    """
    both = F.ceil((n + m) * PERCENT / (100 + PERCENT))
    return F.least(n - at, m - at_other) >= both


def _long_enough(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _differences(marks: Column, others: Column) -> Column:
    """At least how many shingles are in only one of two sets, by their marks."""
    length = F.least(F.size(marks), F.size(others))

    def folded(longs: Column) -> Column:
        halves = F.zip_with(F.slice(longs, F.lit(1), length), F.slice(longs, length + 1, length),
                            lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(longs) == length, longs).otherwise(halves)

    return F.aggregate(F.zip_with(folded(marks), folded(others), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, n: total + n)


def _close_enough(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose marks do not rule out a link.

    Linked sets of sizes n and m differ in at most ``0.25 / 1.75 (n + m)``
    shingles.  Texts that share a long passage without linking end here, before
    their sets are moved.
    """
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("marks").alias("marks_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("marks").alias("marks_b"))
    most = (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where((100 + PERCENT) * _differences(F.col("marks_a"), F.col("marks_b")) <= most)
            .select("a", "b"))


def _links(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose exact similarity reaches the threshold.

    Overlaps are counted in each segment of the global order and summed.
    """
    left = segments.select(F.col("id").alias("a"), "segment", F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    right = segments.select(F.col("id").alias("b"), "segment", F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    both = F.sum(F.size(F.array_intersect("part_a", "part_b")))
    return (pairs.join(left, "a").join(right, ["b", "segment"])
            .groupBy("a", "b").agg(both.alias("both"), F.first(F.col("n_a") + F.col("n_b")).alias("sizes"))
            .where(100 * F.col("both") >= PERCENT * (F.col("sizes") - F.col("both")))
            .select("a", "b"))


def _open_rows(prefixes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Prefix rows with the group of their text, where a shingle meets several groups."""
    rows = prefixes.withColumn("group", F.col("id"))
    if groups is not None:
        rows = (prefixes.join(groups, "id", "left")
                .withColumn("group", F.coalesce("component", "id")).drop("component"))
    several = (rows.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("shingle"))
    return materialize(rows.join(several, "shingle", "left_semi"), "open")


def _open_pairs(rows: DataFrame) -> int:
    """How often two texts of different groups meet in a shingle."""
    each = rows.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    pairs = each.groupBy("shingle").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("n"))
    return int(pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def linked_sets(sets: DataFrame) -> DataFrame:
    """``(id, component)`` of all sets that link with another one.

    ``sets`` holds distinct sets as ``(id, n, shingles, marks)``.
    """
    segment = F.shiftrightunsigned("shingle", 61)
    segments = materialize(
        sets.select("id", "n", F.explode("shingles").alias("shingle"))
        .groupBy("id", "n", segment.alias("segment")).agg(F.collect_list("shingle").alias("part")), "segments")
    prefixes = materialize(_prefixes(sets), "prefixes")
    links, groups, rows = None, None, _open_rows(prefixes, None)
    at, before, left = 0, float("inf"), _open_pairs(rows)
    while left and left < PROGRESS * before:
        # Each text is compared with one of another group: of the shingles' pivots,
        # the one it meets most.  The first pivots have the fewest shingles of
        # their own, as an original among its edited copies; later ones vary.
        order = F.struct(F.when(F.lit(at % 2 == 0), F.col("own")), F.xxhash64("id", F.lit(at)), "id", "n", "group")
        pivots = rows.groupBy("shingle").agg(F.min(order).alias("pivot"))
        pairs = (rows.join(pivots, "shingle")
                 .where((F.col("group") != F.col("pivot.group")) & _long_enough(F.col("n"), F.col("pivot.n")))
                 .groupBy(F.col("id").alias("a"), F.col("pivot.id").alias("b")).agg(F.count("*").alias("met"))
                 .groupBy("a").agg(F.max_by("b", F.struct("met", -F.col("b"))).alias("b")))
        found = _links(pairs, segments)
        links = materialize(found if links is None else links.unionByName(found), "links")
        groups = materialize(connected_components(links), "groups")
        rows = _open_rows(prefixes, groups)
        at, before, left = at + 1, left, _open_pairs(rows)
    # Every pair of texts that may link and is not yet in one group.
    right = rows.select("shingle", F.col("id").alias("b"), F.col("n").alias("m"), F.col("at").alias("at_b"),
                        F.col("group").alias("other"))
    pairs = (rows.join(right, "shingle").where(F.col("group") < F.col("other"))
             .where(_long_enough(F.col("n"), F.col("m")))
             .where(_may_be_first(F.col("n"), F.col("at"), F.col("m"), F.col("at_b")))
             .select(F.col("id").alias("a"), "b").distinct())
    found = _links(_close_enough(pairs, sets), segments)
    return connected_components(found if links is None else links.unionByName(found))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Defined results: a null text, one without words or a row without
    ``doc_id`` links with nothing; equal sets link always; rows that repeat a ``doc_id`` share its
    component; an empty table gives an empty one.  Other columns are not read.
    """
    rows = shingle_sets(docs)
    keyed = rows.where("key is not null")
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("id"))
    firsts = (keyed.groupBy("doc_id").agg(F.first(F.struct("key", "n_shingles", "shingles", "marks")).alias("s"))
              .join(first.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
              .select(F.col("doc_id").alias("id"), F.col("s.n_shingles").alias("n"), "s.shingles", "s.marks"))
    linked = linked_sets(firsts)
    groups = first.join(linked, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "key").join(groups, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
