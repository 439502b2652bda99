"""The hash tree against a plain recursive one."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from wattgrid.llm import manifest


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return _h("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [_h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2, None: 1}, {"en": 5, "de": 3, "ab": 1}, {"en": 256, "de": 257, "": 255}, {"en": 1025, None: 300}])
def test_matches_a_recursive_tree(spark, sizes):
    rows = [(i * 37 % 10_007, lang, None if i % 11 == 0 else f"tëxt {i}") for lang, n in sizes.items()
            for i in range(hash(str(lang)) % 1000, hash(str(lang)) % 1000 + n)]
    found = manifest.build_manifest(
        spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3),
        manifest.digest_fields(["doc_id", "lang", "text"]), "lang", "doc_id", {"lang": F.col("lang")})
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).withColumn(
        "proof", manifest.siblings_text(F.col("siblings"))).collect()
    assert len(found) == len(rows)

    by_lang = {lang: sorted(r for r in rows if r[1] == lang) if lang is not None else
               sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([_leaf(*r) for r in by_lang[lang]]) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order])
    expected = {(r[0], lang): (_leaf(*r), trees[lang][0], "".join(trees[lang][1][i] + above[order.index(lang)]))
                for lang in order for i, r in enumerate(by_lang[lang])}
    for r in found:
        assert (r.leaf, r.subroot, r.proof) == expected[r.doc_id, r.lang]
        assert r.root == r.folded == root


def test_repeated_rows_are_leaves_each_and_changes_show(spark):
    rows = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, None, None)],
                                 "doc_id bigint, lang string, text string")
    found = manifest.build_manifest(rows, manifest.digest_fields(["doc_id", "text"]), "lang", "doc_id", {})
    changed = found.select("root", manifest.fold(F.lit(_leaf(1, "b")), F.col("siblings")).alias("folded")).collect()
    assert len(changed) == 3 and all(r.root != r.folded for r in changed)
    assert manifest.build_manifest(rows.limit(0), F.col("text"), "lang", "doc_id", {}).count() == 0
