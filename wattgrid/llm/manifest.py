"""Hash trees over a dataset: one tree for each group of rows, one over their roots.

H is SHA-256 as lower-case hex text.  Two neighbouring nodes become the H of
their digests, a last single one its own H, until one is left.  Trees are cut
into aligned blocks of 256 nodes.  A block keeps each of its levels as one hex
string: fixed-width substrings of it hash to the parents, and those beside a
node are its siblings.  Block roots are the nodes of the next pass, so every
pass has 256 times fewer rows and no task holds a whole tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.sources.store import materialize

HEIGHT = 8                  # levels hashed in one pass
BLOCK = 1 << HEIGHT
DIGEST = 64


def digest_fields(fields: list[str | Column]) -> Column:
    """H over the fields: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(f) for f in fields]), 256)


def _node(level: Column, at: Column) -> Column:
    return F.substring(level, at * DIGEST + 1, F.lit(DIGEST))


def _positions(nodes: DataFrame) -> DataFrame:
    """Place ``pos`` of every node in its ``tree``, in ascending ``key``.

    Equal keys are told apart by the stored order, which also deals them over
    many tasks.
    """
    dealt = materialize(nodes.withColumn("at", F.monotonically_increasing_id())
                        .repartitionByRange("tree", "key", "at").withColumn("part", F.spark_partition_id()), "leaves")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "at"))
    return dealt.withColumn("within", within).join(first, ["tree", "part"]).select(
        "tree", (F.col("first") + F.col("within") - 1).alias("pos"), "node", "row")


def _hash_blocks(nodes: DataFrame) -> DataFrame:
    """Levels ``l0`` to ``l7``, ``height`` and ``root`` of each aligned block."""
    blocks = nodes.groupBy("tree", F.shiftright("pos", HEIGHT).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", "row"))).alias("items"))
    blocks = blocks.select("tree", "block", F.transform("items", lambda x: x["row"]).alias("rows"),
                           F.array_join(F.transform("items", lambda x: x["node"]), "").alias("l0"))
    for level in range(HEIGHT):
        below = F.col(f"l{level}")
        last = F.floor((F.length(below) - 1) / (2 * DIGEST))
        parents = F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.sha2(
            F.substring(below, i * (2 * DIGEST) + 1, F.lit(2 * DIGEST)), 256))
        blocks = blocks.withColumn(f"l{level + 1}", F.array_join(parents, ""))
    # A tree of one block ends where one node is left; other blocks are as high as their neighbours.
    whole_tree = (F.col("block") == 0) & (F.size("rows") < BLOCK)
    levels = F.array(*[F.col(f"l{i}") for i in range(HEIGHT + 1)])
    height = F.when(whole_tree, F.ceil(F.log2(F.size("rows")))).otherwise(F.lit(HEIGHT)).cast("int")
    return blocks.withColumn("height", height).withColumn(
        "root", F.substring(F.get(levels, F.col("height")), 1, DIGEST)).drop(f"l{HEIGHT}")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All passes from the leaves up, and the root ``node`` of each tree."""
    passes = []
    while True:
        blocks = materialize(_hash_blocks(nodes), "hash-blocks")
        passes.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("pos"), F.col("root").alias("node"),
                              F.lit(None).cast("int").alias("row"))
        if nodes.where("pos > 0").isEmpty():
            return passes, nodes.select("tree", "node")


def _descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, node, subroot, above)`` of every leaf, with the siblings on its way up.

    ``tops`` holds the root of each ``tree``: ``subroot`` and the siblings ``above`` it.
    """
    found = tops.select("tree", F.lit(0).cast("long").alias("pos"), "subroot", "above")
    for blocks in reversed(passes):
        def climb(row: Column, at: Column) -> Column:
            own = [F.struct(_node(F.col(f"l{j}"), F.shiftright(at, j).bitwiseXOR(F.lit(1))).alias("sibling"),
                            (F.shiftright(at, j) % 2 == 1).alias("left")) for j in range(HEIGHT)]
            return F.struct((F.col("block") * BLOCK + at).alias("pos"), row.alias("row"),
                            _node(F.col("l0"), at).alias("node"),
                            F.concat(F.slice(F.array(*own), F.lit(1), F.col("height")), F.col("above")).alias("above"))
        found = (blocks.join(found.select("tree", F.col("pos").alias("block"), "subroot", "above"), ["tree", "block"])
                 .select("tree", "subroot", F.inline(F.transform("rows", climb))))
    return found.select("row", "node", "subroot", "above")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(
        F.when(s["left"], F.concat(s["sibling"], node)).otherwise(F.concat(node, s["sibling"])), 256))


def siblings_text(siblings: Column) -> Column:
    return F.array_join(F.transform(siblings, lambda s: s["sibling"]), "")


def build_manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: dict[str, Column]) -> DataFrame:
    """Place every row of ``rows`` in the hash tree of its ``group``.

    Leaves ascend by ``key``; the roots of the groups, null first and then by
    their UTF-8 bytes, are the leaves of the last tree.  Returns ``key``, the
    columns of ``keep`` and ``leaf``, ``subroot`` (of the group), ``root`` and
    ``siblings``: structs of ``sibling`` (empty where a node has none) and
    whether it stands ``left``, from the leaf up.  ``fold`` turns a leaf and
    its siblings into the root again.

    Defined results: each of several equal rows is a leaf of its own; null keys
    come first; rows with equal keys stand in stored order; an empty table
    gives an empty one.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"),
                         F.struct(key, *[c.alias(name) for name, c in keep.items()]).alias("row"))
    passes, subroots = _grow(_positions(leaves))
    tops, roots = _grow(_positions(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("row"))))
    nothing = F.array().cast("array<struct<sibling:string,left:boolean>>")
    heads = _descend(tops, roots.select("tree", F.col("node").alias("subroot"), nothing.alias("above")))
    found = _descend(passes, heads.select("row.tree", F.col("node").alias("subroot"), "above"))
    return found.select("row.*", F.col("node").alias("leaf"), "subroot", roots.select("node").scalar().alias("root"),
                        F.col("above").alias("siblings"))
