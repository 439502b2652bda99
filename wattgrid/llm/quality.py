"""Document quality rules: base text statistics and an n-gram likelihood ratio.

Every document is scored by how much likelier its words and word pairs are
under a trusted target collection than under the raw corpus, divided by their
number.  N-grams are counted by a 64-bit hash.  Both multinomials know the
n-grams that at least two trusted documents share; all other words are one
further event, so text of words that the target never uses scores low even if
nobody has seen them before.  All work is done by DataFrame functions.

Defined results: a null or empty text has no words, fails the base rules and
is rejected; repeated rows are scored alike; without any trusted document the
ratio is 0 for everything and only the base rules decide; ties at the
threshold are kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[^\x20\x09-\x0D.,;:!?]+"
SYMBOLS = r"[#*$%&|<>]+"
# Log ratios are kept as whole millionths, so sums do not depend on the order
# in which rows arrive and every run gives the same verdict.
SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the base rules and of the likelihood ratio."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Most documents of the target collection, taken by a hash of their id.
    max_trusted: int = 100_000
    # Least share of the target's words that an n-gram needs to be known.  It
    # bounds the number of known words, and of known pairs, by its inverse.
    min_rate: float = 1e-6
    # A document is rejected when its mean ratio is as low as that of a text
    # with this share of unknown words: a part of its own and a multiple of the
    # target's share, which is large for a small target collection, but at most ...
    unknown_share: float = 0.2
    unknown_factor: float = 2.75
    max_unknown: float = 0.8
    # ... and never for a mean above this (nats for each n-gram).
    min_log_ratio: float = -0.05


@dataclass(frozen=True)
class LogRatios:
    """Weights of the known n-grams, ``(n_gram, weight)``, and of an unknown word."""

    known: DataFrame
    unknown: int
    # Share of the target's words that are unknown.
    share: float


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Most texts repeat no window, which a distinct count of the window hashes
    shows.  For the others, hashes are sorted with their positions, so equal
    ones are neighbours; the starts of repeated windows, in text order, each
    add the words not yet covered.
    """
    windows = F.slice(F.arrays_zip(words, _tail(words, 2), _tail(words, 3)),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("key"), i.alias("at"))))
        repeated = _let(ordered, lambda o: F.filter(
            o, lambda w, i: (F.get(o, i + 1)["key"] == w["key"]) | (F.get(o, i - 1)["key"] == w["key"])))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"])

    return _let(F.transform(windows, lambda w: F.xxhash64(w)),
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _tail(words: Column, start: int) -> Column:
    return F.slice(words, F.lit(start), F.greatest(F.size(words) - start + 1, F.lit(0)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for each row and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _terms(text: str = "text") -> Column:
    """Lower-case words without sentence marks."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def _with_n_grams(rows: DataFrame) -> DataFrame:
    """One row for each word and pair in ``terms``: ``n_gram`` is even for words, odd for pairs."""
    keep = [c for c in rows.columns if c != "terms"]
    pairs = rows.select(*keep, F.inline_outer(F.arrays_zip(
        F.col("terms").alias("word"), _tail(F.col("terms"), 2).alias("following"))).alias("word", "following"))
    word = F.shiftleft(F.xxhash64("word"), 1)
    pair = F.when(F.col("following").isNotNull(), F.shiftleft(F.xxhash64("word", "following"), 1) + 1)
    return pairs.select(*keep, F.explode(F.array(F.when(F.col("word").isNotNull(), word), pair)).alias("n_gram"))


IS_WORD = "n_gram % 2 = 0"


def log_ratios(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> LogRatios:
    """Compare the target collection with the raw corpus.

    ``trusted`` holds the ``doc_id`` of each document of the target
    collection.  All documents are counted; only ids and counts are moved.
    """
    # Bounded by ``max_trusted`` ids.
    target = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rules.max_trusted)
    # Tells documents apart by one of 63 bits, which takes less room in a shuffle than their ids.
    mark = F.expr("shiftleft(1L, CAST(pmod(xxhash64(doc_id), 63) AS INT))")
    counts = materialize(
        _with_n_grams(docs.join(F.broadcast(target), "doc_id", "left_semi").select("doc_id", _terms().alias("terms")))
        .where("n_gram is not null").groupBy("n_gram").agg(
            F.count("*").alias("target"), (F.bit_count(F.bit_or(mark)) > 1).alias("shared")), "target-counts")
    in_target = counts.agg(F.coalesce(F.sum(F.when(F.expr(IS_WORD), F.col("target"))), F.lit(0)).alias("words"),
                           F.coalesce(F.sum(F.when(~F.expr(IS_WORD), F.col("target"))), F.lit(0)).alias("pairs")).first()
    known = counts.where(F.col("shared") & (F.col("target") >= rules.min_rate * in_target["words"]))

    found = _with_n_grams(docs.select(_terms().alias("terms"))).where("n_gram is not null")
    in_raw = found.join(F.broadcast(known.select("n_gram", F.lit(True).alias("known"))), "n_gram", "left").groupBy(
        # Unknown n-grams are one event for words and one for pairs.
        F.when(F.col("known"), F.col("n_gram")).alias("n_gram"), F.expr(IS_WORD).alias("is_word")).agg(
        F.count("*").alias("raw"))
    both = materialize(in_raw.join(known, "n_gram", "left"), "n-gram-counts")
    sums = {r["is_word"]: r for r in both.groupBy("is_word").agg(
        F.sum("raw").alias("raw"), F.coalesce(F.sum(F.when(F.col("n_gram").isNull(), F.col("raw"))), F.lit(0)).alias("unknown"),
        F.coalesce(F.sum("target"), F.lit(0)).alias("known")).collect()}
    if not in_target["words"] or True not in sums:
        return LogRatios(both.select("n_gram", F.lit(0).cast("long").alias("weight")).where("n_gram is not null"), 0, 0.0)
    words, pairs = sums[True], sums.get(False)
    times = F.when(F.col("is_word"), words["raw"] / in_target["words"]).otherwise(
        pairs["raw"] / in_target["pairs"] if pairs and in_target["pairs"] else 1.0)
    weights = both.where("target is not null").select(
        "n_gram", F.round(F.log(F.col("target") * times / F.col("raw")) * SCALE).cast("long").alias("weight"))
    # One more of each, so that a target without unknown words has a ratio too.
    unknown = math.log((in_target["words"] - words["known"] + 1) / (in_target["words"] + 1)
                       * (words["raw"] + 1) / (words["unknown"] + 1))
    return LogRatios(weights, round(unknown * SCALE), 1 - words["known"] / in_target["words"])


def score_documents(docs: DataFrame, ratios: LogRatios, rules: QualityRules = QualityRules()) -> DataFrame:
    """Base statistics, mean log ratio and verdict, one row for each row of ``docs``.

    The rules bound the number of known n-grams, so these are broadcast.
    Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    base = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                    words_of(F.col("text")).alias("words"), _terms().alias("terms"),
                    (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")))
                    .cast("long").alias("n_symbols"),
                    _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                    .cast("long").alias("n_dup_lines"))
        .select("*", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = (
        _with_n_grams(base.drop("words")).join(F.broadcast(ratios.known), "n_gram", "left")
        .groupBy("row").agg(F.sum(F.coalesce("weight", F.when(F.expr(IS_WORD), ratios.unknown), F.lit(0))).alias("total"),
                            F.count("n_gram").alias("n_grams"), *[F.first(c).alias(c) for c in kept]))
    n_grams = F.greatest("n_grams", F.lit(1))
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    # A text of unknown words has a ratio for every second n-gram.
    share = min(rules.unknown_share + rules.unknown_factor * ratios.share, rules.max_unknown)
    limit = min(round(share * ratios.unknown / 2), round(rules.min_log_ratio * SCALE)) * n_grams
    return stats.select(*kept, failed.alias("base_failed"),
                        (F.col("total") / n_grams / SCALE).alias("log_ratio"),
                        (~failed & (F.col("total") >= limit)).alias("kept"))
