"""Removal of lines that many documents share: menus, notices, signatures."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """Key of a line: its ends stripped of ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Returns one row for each row of ``docs``: its columns as the struct
    ``doc``, the remaining ``text``, ``n_lines`` before and ``n_dropped``.
    Lines keep their order and are joined by a line feed.

    Defined results: a null or empty text is one empty line and stays empty;
    lines of white space only are never dropped; each row counts as a document
    of its own, also when rows repeat; a text that loses all lines is empty.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    lines = (
        rows.select("doc.doc_id", F.xxhash64(text).alias("text_hash"),
                    F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where("key <> ''").withColumn("key", F.md5("key")))
    # A row's own repeats count once: texts are told apart before counting.
    once = rows.select(F.explode(F.array_distinct(F.transform(
        F.split(text, "\n"), lambda line: F.md5(line_key(line))))).alias("key"))
    shared = once.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("key")
    dropped = (lines.join(shared, "key").groupBy("doc_id", "text_hash")
               .agg(F.collect_set("at").alias("dropped"))
               .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped"))
    joined = rows.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64(text) == F.col("_hash")), "left")
    split = joined.select("doc", "dropped", F.split(text, "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return split.select(
        "doc",
        F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
            F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
