"""Marks of shingle sets must never rule out a pair of texts that links."""

import random

import numpy as np
from pyspark.sql import functions as F

from wattgrid.llm import shingle_join


def test_marks_never_exceed_the_true_difference(spark):
    generator = random.Random(5)
    rows = []
    for n in (1, 3, 12, 15, 16, 17, 31, 33, 140, 255, 257, 3000):
        for changed in (0, 1, n // 7, n // 4):
            one = {generator.getrandbits(64) for _ in range(n)}
            other = set(list(one)[changed:]) | {generator.getrandbits(64) for _ in range(changed // 2)}
            marks = [shingle_join.parity_marks(np.array(sorted(x), dtype=np.uint64)).tolist() for x in (one, other)]
            rows.append((*marks, len(one ^ other)))
    found = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>, differ int").select(
        "differ", F.size("a").alias("a"), F.size("b").alias("b"),
        shingle_join._differences(F.col("a"), F.col("b")).alias("least")).collect()
    assert all(r.least <= r.differ for r in found)
    assert all(r.least == 0 for r in found if r.differ == 0)
    assert any(r.a != r.b and r.least > 0 for r in found)
    assert all(r.least >= 0.8 * r.differ for r in found if r.differ > 50)


def test_near_copies_link_where_the_lengths_of_their_marks_differ(spark):
    words = [f"word{i}" for i in range(300)]
    texts = {}
    for n in (20, 36, 68, 132, 260):  # n - 4 shingles: just at a power of two
        texts[n] = " ".join(words[:n - 2] + [f"end{n}"])
        texts[n + 1000] = " ".join(words[:n - 2] + [f"end{n}", "and", "more"])
        words = words[1:] + words[:1]
        generator = random.Random(n)
        generator.shuffle(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(rows).collect()}
    assert found == {n: n % 1000 for n in texts}
