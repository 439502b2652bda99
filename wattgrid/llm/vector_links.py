"""Near-duplicate embeddings by neighbour descent.

A first neighbour graph comes from cells of random hyperplanes.  It is refined
by comparing the neighbours of each vector with one another, until lists
hardly change.  Edges at or over the threshold form groups.  A neighbour list
can be too short for all links of a vector; lists are therefore enlarged to
the whole group, and to every other group near enough for a link whose lists
can be too short as well.  They are compared in blocks, which gives exact link
counts there and joins groups that only weaker links connect.  Recall is
audited against a brute-force search for samples of vectors inside and outside
large groups, and more cells are added while it is too low in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.components import connected_components
from wattgrid.sources.store import materialize

THRESHOLD = 0.98
NEIGHBOURS = 8       # length of a neighbour list
BLOCK = 256          # vectors compared with one another at once
TREES = 3            # hyperplane partitions added at a time
AUDITED = {True: 200, False: 1000}  # vectors in the recall audit, in large groups and outside
LEAST_RECALL = 0.98
HARDLY = 0.01        # share of changed neighbours at which refinement ends
CENTRES = 512        # block centres compared with one another at once
EDGES = "a bigint, b bigint, similarity double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.sqrt((wide * wide).sum(axis=1))[:, None]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, slice]]:
    """Each row's list ``members`` as ids and unit vectors."""
    for batch in batches:
        members = batch.column("members")
        ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
        flat = members.flatten()
        for row, end in enumerate(ends):
            span = slice(ends[row - 1] if row else 0, end)
            part = flat.slice(span.start, span.stop - span.start)
            vectors = part.field("vector").flatten().to_numpy().reshape(len(part), -1)
            yield batch, row, part.field("id").to_numpy(), _unit(vectors), part


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest others of each member of a block that improve on its list."""
    for _, _, ids, unit, part in _blocks(batches):
        if len(ids) < 2:
            continue
        similarity = unit @ unit.T
        similarity[ids[:, None] == ids[None, :]] = -2
        k = min(NEIGHBOURS, len(ids) - 1)
        best = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(similarity, best, axis=1)
        better = found > part.field("worst").to_numpy()[:, None]
        yield pa.record_batch({"a": pa.array(np.repeat(ids, better.sum(axis=1))),
                               "b": pa.array(ids[best][better]), "similarity": pa.array(found[better])})


def _grouped(rows: DataFrame, key: list[str], size: int) -> DataFrame:
    """Lists ``members`` of at most about ``size`` rows of each key, dealt by a hash that differs between keys."""
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_n"))
    part = F.pmod(F.xxhash64("id", *key), F.ceil(F.col("_n") / size))
    return (rows.join(sizes, key).groupBy(*key, part.alias("_part"))
            .agg(F.collect_list(F.struct("id", "vector", "worst")).alias("members")).select("members"))


def _cells(vectors: DataFrame, trees: range, dimension: int, bits: int) -> DataFrame:
    """Candidate neighbours from the cells of random hyperplanes."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            for tree in trees:
                planes = np.random.default_rng([tree, dimension]).standard_normal((dimension, bits))
                code = ((matrix @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int64)
                yield pa.record_batch({
                    "tree": pa.array(np.full(batch.num_rows, tree, np.int32)), "label": batch.column("label"),
                    "code": pa.array(code), "id": batch.column("id"), "vector": batch.column("vector"),
                    "worst": pa.array(np.full(batch.num_rows, -2.0))})

    cells = vectors.select("label", "id", "vector").mapInArrow(
        coded, "tree int, label int, code bigint, id bigint, vector array<float>, worst double")
    return _grouped(cells, ["tree", "label", "code"], BLOCK).mapInArrow(_nearest, EDGES)


def _lists(edges: DataFrame) -> DataFrame:
    """The best neighbours of each vector."""
    best = (edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
            .groupBy("a").agg(F.sort_array(F.collect_list(F.struct("similarity", "b")), asc=False).alias("found")))
    return best.select("a", F.inline(F.slice("found", 1, NEIGHBOURS))).select("a", "b", "similarity")


def _descend(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with one another."""
    both = lists.select("a", "b").unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.distinct().unionByName(lists.select("a", F.col("a").alias("b")).distinct())
    worst = lists.groupBy("a").agg(
        F.when(F.count("*") >= NEIGHBOURS, F.min("similarity")).otherwise(-2.0).alias("worst"))
    known = vectors.select("id", "vector").join(worst, F.col("id") == F.col("a")).select("id", "vector", "worst")
    rows = around.join(known, F.col("b") == F.col("id")).select("a", "id", "vector", "worst")
    return _grouped(rows, ["a"], 4 * NEIGHBOURS).mapInArrow(_nearest, EDGES)


def _count_links(threshold: float):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, ids, unit, part in _blocks(batches):
            copies, side = part.field("copies").to_numpy(), part.field("side").to_numpy()
            low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
            linked = unit @ unit.T >= threshold
            linked &= ids[:, None] != ids[None, :]
            if low != high:
                linked &= side[:, None] != side[None, :]
            joined = low["component"] != high["component"] and linked.any()
            yield pa.record_batch({
                "id": pa.array(ids), "n": pa.array(linked @ copies),
                "a": pa.array([low["component"] if joined else None] * len(ids), pa.int64()),
                "b": pa.array([high["component"] if joined else None] * len(ids), pa.int64())})
    return counts


def _extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre of each block, and the angle from it to the farthest member."""
    for batch, row, _, unit, _ in _blocks(batches):
        centre = unit.sum(axis=0)
        centre = centre / np.linalg.norm(centre) if centre.any() else unit[0]
        radius = np.arccos(np.clip(unit @ centre, -1, 1).min())
        yield pa.record_batch({"label": batch.column("label").slice(row, 1), "block": batch.column("block").slice(row, 1),
                               "centre": pa.array([centre.tolist()]), "radius": pa.array([radius])})


def _near_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Pairs of blocks of different groups of a label that are near enough for a link."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.column("members")[row].values
                centre = part.field("centre").flatten().to_numpy().reshape(len(part), -1)
                radius, page = part.field("radius").to_numpy(), part.field("page").to_numpy()
                component = part.field("block").field("component").to_numpy()
                apart = np.arccos(np.clip(centre @ centre.T, -1, 1))
                close = apart <= np.arccos(threshold) + radius[:, None] + radius[None, :] + 1e-6
                close &= component[:, None] < component[None, :]
                if batch.column("first")[row].as_py() != batch.column("second")[row].as_py():
                    close &= page[:, None] != page[None, :]
                low, high = np.nonzero(close)
                yield pa.record_batch({"low": part.field("block").take(pa.array(low)),
                                       "high": part.field("block").take(pa.array(high))})

    pages = blocks.groupBy("label").agg(F.ceil(F.count("*") / CENTRES).cast("int").alias("pages"))
    rows = (blocks.join(pages, "label").withColumn("page", F.pmod(F.xxhash64("block"), F.col("pages")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))))
    block = "struct<component: bigint, part: int>"
    return (rows.groupBy("label", F.least("page", "other").alias("first"), F.greatest("page", "other").alias("second"))
            .agg(F.collect_list(F.struct("block", "centre", "radius", "page")).alias("members"))
            .mapInArrow(near, f"low {block}, high {block}"))


def _links_of_groups(grouped: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of each vector to its group and to the groups nearby.

    A large group is dealt into blocks; each pair of blocks is one small
    comparison, and only counts leave it, with the two groups ``a`` and ``b``
    if it found a link between them.  A group no larger than a neighbour list
    has all its links in the lists, so only larger ones are compared.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = materialize(grouped.join(sizes, "component").withColumn("block", F.struct(
        "component", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))), "blocks")
    extents = materialize(
        rows.where(F.col("size") > NEIGHBOURS).groupBy("label", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("members"))
        .mapInArrow(_extents, "label int, block struct<component: bigint, part: int>, centre array<double>, radius double"),
        "blocks")
    own = sizes.withColumn("parts", parts).select(
        "component", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("p")).select(
        "component", "p", F.explode(F.sequence("p", F.col("parts") - 1)).alias("q")).select(
        F.struct("component", F.col("p").alias("part")).alias("low"),
        F.struct("component", F.col("q").alias("part")).alias("high"))
    pairs = materialize(own.unionByName(_near_blocks(extents, threshold)), "blocks")
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return (
        rows.join(sides, "block").groupBy("low", "high")
        .agg(F.collect_list(F.struct("id", "vector", "copies", (F.col("block") == F.col("low")).cast("int").alias("side")))
             .alias("members"))
        .mapInArrow(_count_links(threshold), "id bigint, n bigint, a bigint, b bigint"))


def _joined(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """Components after the pairs ``a`` and ``b`` of them are found to be linked."""
    merged = connected_components(pairs).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return components.join(merged, "component", "left").select(
        "id", F.coalesce("into", "component").alias("component"))


def _audit(vectors: DataFrame, components: DataFrame, counted: DataFrame, threshold: float, round_: int) -> float:
    """Mean share of its true links that a linked vector has, inside or outside large groups, the lower of both."""
    large = components.groupBy("component").agg((F.count("*") > NEIGHBOURS).alias("large"))
    known = vectors.join(components.join(large, "component"), "id", "left").select(
        "id", "label", "vector", F.coalesce("large", F.lit(False)).alias("large"))
    sample = [r for side, size in AUDITED.items() for r in known.where(F.col("large") == side)
              .orderBy(F.xxhash64("id", F.lit(round_)), "id").limit(size).collect()]
    if not sample:
        return 1.0
    ids, labels = np.array([r["id"] for r in sample]), np.array([r["label"] for r in sample])
    sides = pa.array([r["large"] for r in sample])
    asked = _unit(np.array([r["vector"] for r in sample], dtype=np.float32))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
                hit = (asked @ unit.T >= threshold) & (labels[:, None] == batch.column("label").to_numpy())
                hit &= ids[:, None] != batch.column("id").to_numpy()
                yield pa.record_batch({"id": pa.array(ids), "large": sides,
                                       "n": pa.array(hit @ batch.column("copies").to_numpy())})

    true = (vectors.mapInArrow(search, "id bigint, large boolean, n bigint")
            .groupBy("id", "large").agg(F.sum("n").alias("true")).where(F.col("true") > 0))
    shares = true.join(counted, "id", "left").groupBy("large").agg(
        F.avg(F.coalesce("n", F.lit(0)) / F.col("true")).alias("share")).collect()
    return min((r["share"] for r in shares), default=1.0)


def link_vectors(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links of every row of ``rows`` (``vec_id``, ``label``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (other vectors of the same label at or over
    the cosine ``threshold``), ``component_id`` (smallest id that links reach),
    ``kept`` (true for that id) and ``audited_recall``, the same in all rows.

    Defined results: vectors that are null, zero, or hold null or non-finite
    components, and those without a label or of another length than most, link
    with nothing; equal vectors always link; an empty table gives an empty one;
    other columns are not read.
    """
    number = F.col("embedding").cast("array<float>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("label").isNotNull() & usable & F.exists(number, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), number.alias("vector"))
    lengths = valid.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    everything = rows.select(F.col("vec_id").cast("long").alias("vec_id"))
    if lengths is None:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"), F.lit(1.0).alias("audited_recall"))
    same_length = valid.where(F.size("vector") == lengths["d"])
    # Equal vectors are compared once and counted as often as they occur.
    key = [F.col("label"), F.xxhash64("vector").alias("k1"), F.hash("vector").alias("k2")]
    keyed = materialize(same_length.select("id", "vector", *key), "vectors")
    vectors = materialize(keyed.groupBy("label", "k1", "k2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    bits = max(0, int(np.ceil(np.log2(largest / BLOCK))))
    lists = links = None
    for round_ in count():
        added = materialize(_cells(vectors, range(round_ * TREES, (round_ + 1) * TREES), lengths["d"], bits), "neighbours")
        strong = added.where(F.col("similarity") >= threshold).select("a", "b")
        links = strong if links is None else links.unionByName(strong)
        lists = materialize(_lists(added if lists is None else added.unionByName(lists)), "neighbours")
        changed = 1.0
        while changed > HARDLY:
            better = materialize(_descend(lists, vectors), "neighbours")
            links = links.unionByName(better.where(F.col("similarity") >= threshold).select("a", "b"))
            before, lists = lists, materialize(_lists(better.unionByName(lists)), "neighbours")
            changed = lists.join(before, ["a", "b"], "left_anti").count() / max(lists.count(), 1)
        components = materialize(connected_components(links), "components")
        compared = materialize(_links_of_groups(vectors.join(components, "id"), threshold), "links")
        counted = compared.groupBy("id").agg(F.sum("n").alias("n"))
        components = materialize(
            _joined(components, compared.where("a is not null").select("a", "b").distinct()), "components")
        recall = _audit(vectors, components, counted, threshold, round_)
        if recall >= LEAST_RECALL:
            break
    groups = (vectors.join(components, "id", "left").join(counted, "id", "left")
              .select("label", "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = keyed.join(groups, ["label", "k1", "k2"]).select("id", "n_links", "component_id")
    return everything.join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        F.lit(float(recall)).alias("audited_recall"))
