"""Quality statistics against plain Python, and the verdict on texts that the target never saw."""

from __future__ import annotations

import random
import re
from collections import Counter

from wattgrid.llm import quality


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def _scored(spark, texts, trusted):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    ratios = quality.log_ratios(rows, rows.where(f"doc_id < {trusted}"))
    return {r["doc_id"]: r for r in quality.score_documents(rows, ratios).collect()}


def test_statistics_match_plain_python(spark):
    chance = random.Random(21)
    texts = [None, "", " \n\t ", "a b c a b c", "x x x x x", "é # %\n\né # %\n \n \nü b", "one\r\ntwo\r\none\r\n"]
    texts += ["".join(chance.choice(["a", "b", "c", " ", " ", "\n", "\t", "|", "ß"]) for _ in range(chance.randint(1, 400)))
              for _ in range(80)]
    found = _scored(spark, texts, 10)
    for i, text in enumerate(texts):
        r = found[i]
        expected = _statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_unseen_gibberish_goes_and_unseen_good_texts_stay(spark):
    chance = random.Random(22)

    def word():
        return "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(3, 9)))

    language = [word() for _ in range(3000)]
    rank = [1 / (i + 1) for i in range(3000)]
    good = [" ".join(chance.choices(language, rank, k=120)) for _ in range(200)]
    junk = [" ".join(word() for _ in range(120)) for _ in range(12)]
    symbols = [" ".join(w + "%%%" for w in chance.choices(language, rank, k=120)) for _ in range(12)]
    found = _scored(spark, [*good, *junk, *symbols, None], 100)
    assert all(found[i].kept for i in range(200)) and not any(found[i].kept for i in range(200, 225))


def test_without_trusted_texts_only_the_base_rules_decide(spark):
    chance = random.Random(23)
    texts = [" ".join(str(chance.random()) for _ in range(60)), "too short", None]
    found = _scored(spark, texts, 0)
    assert [found[i].kept for i in range(3)] == [True, False, False]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality.score_documents(empty, quality.log_ratios(empty, empty)).count() == 0
