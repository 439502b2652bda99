"""Toxicity scores from a lexicon that also catches misspelled terms.

A Levenshtein automaton is intersected with the lexicon's trie, so a word is
read once, letter by letter, against all terms.  The words around a hit tell
quotation ("he called it ...") from abuse.  Counts of such hits enter a
logistic model fitted on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.sources.store import materialize

REPORTING = frozenset("said says called calls wrote word words term quote quoted means insult insults slur "
                      "sagte nannte wort dit appelé mot dijo llamó palabra".split())
ADDRESS = frozenset("you your you're youre u ur du dich dein ihr tu te toi vous votre tú usted eres".split())
QUOTES = "\"“”„«»‘’'`"
EDGES = QUOTES + ".,;:!?()[]{}<>*_-…"
WINDOW = 5          # words on each side of a hit
FUZZY_FROM = 5      # least letters of a term that is also found misspelled
SAMPLE = 20_000     # most labelled documents that the model is fitted on
STEMS = (4, 5, 6, 7)  # lengths of the word beginnings that are learned beside whole words
STEM = "*"          # ends a term that stands for every word beginning so


class FuzzyLexicon:
    """Finds the terms within one edit of a word, and the stems it begins with.

    States of the product of trie and automaton are sets of (trie node,
    edits so far); transitions are worked out when first needed and kept.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.stems: set[int] = set()
        for term in sorted(set(terms)):
            node = 0
            for letter in term.removesuffix(STEM):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith(STEM):
                self.stems.add(node)
            else:
                self.term[node] = term
        self.states: dict[tuple, int] = {}
        self.content: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[bool] = []  # whether a stem ends in the state
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node in [n for n, edits in nodes.items() if edits == 0]:  # a letter left out
            for child in self.children[node].values():
                nodes.setdefault(child, 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.states:
            self.states[key] = len(self.content)
            self.content.append(key)
            self.steps.append({})
            self.begun.append(any(not edits and node in self.stems for node, edits in key))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.content[state]:
            moves = [(child, edits + (c != letter)) for c, child in self.children[node].items()]
            for target, total in [*moves, (node, edits + 1)]:  # the last: a letter too many
                if total <= 1 and total < after.get(target, 2):
                    after[target] = total
        self.steps[state][letter] = self._state(after)
        return self.steps[state][letter]

    def find(self, word: str) -> int | None:
        """Edits between a word and its nearest term, or None."""
        state = self.start
        for letter in word:
            steps = self.steps[state]
            state = steps[letter] if letter in steps else self._step(state, letter)
            if self.begun[state]:
                return 0
            if not self.content[state]:
                return None
        return min((edits for node, edits in self.content[state]
                    if node in self.term and (not edits or len(self.term[node]) >= FUZZY_FROM)), default=None)


HINT = -1


class Hits(dict):
    """Edits to the nearest term, HINT or None for each word as written, kept while in use."""

    def __init__(self, terms: list[str], hints: list[str]) -> None:
        super().__init__()
        self.lexicon, self.hints = FuzzyLexicon(terms), frozenset(hints)

    def __missing__(self, word: str) -> int | None:
        if len(self) > 500_000:
            self.clear()
        bare = word.strip(EDGES)
        found = self.lexicon.find(bare)
        if found is None and bare in self.hints:
            found = HINT
        if len(word) < 64:
            self[word] = found
        return found


FEATURES = 7


def features(text: str | None, hits: Hits) -> list[float]:
    """Counts of plain, misspelled, quoted and addressed hits, their density, and
    how many hints there are beyond a first one, which may be chance."""
    words = (text or "").lower().split()
    plain = fuzzy = quoted = addressed = 0
    hints = set()
    for at in [i for i, word in enumerate(words) if hits[word] is not None]:
        if hits[words[at]] == HINT:
            hints.add(words[at].strip(EDGES))
            continue
        around = [w.strip(EDGES) for w in words[max(0, at - WINDOW):at + WINDOW + 1]]
        word = words[at]
        if (word[0] in QUOTES and word.rstrip(".,;:!?")[-1] in QUOTES) or not REPORTING.isdisjoint(around):
            quoted += 1
        elif hits[word]:
            fuzzy += 1
        else:
            plain += 1
        addressed += not ADDRESS.isdisjoint(around)
    density = 100 * (plain + fuzzy) / max(len(words), 20)
    return [1.0, np.log1p(plain), np.log1p(fuzzy), np.log1p(quoted), np.log1p(addressed), min(density, 20.0),
            np.log1p(max(len(hints) - 1, 0))]


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    hints: list[str]
    weights: list[float]


def _feature_rows(terms: list[str], hints: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(terms, hints)
        for batch in batches:
            found = [features(t.as_py(), hits) for t in batch.column("text")]
            yield pa.record_batch({"toxic": batch.column("toxic"),
                                   "features": pa.array(found, pa.list_(pa.float64()))})
    return rows


def _learned_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words and word beginnings that stand almost only in toxic documents, and hints.

    A term needs so many toxic documents, in as many surroundings, that chance
    would hardly give one such term among all that were looked at.  So a small
    sample asks for few documents, and the forms of one word add up.  Asking
    for several surroundings keeps out rare words of one text and its copies.  Words with
    half of that evidence are hints, which count where several come together:
    rarer languages have few documents to learn from.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    here = sample.select("doc_id", "toxic", words.alias("w")).select(
        "doc_id", "toxic", F.inline(F.arrays_zip(
            F.concat(F.array(F.lit("")), "w").alias("before"), F.col("w").alias("word"),
            F.slice("w", F.lit(2), F.size("w")).alias("after"))).alias("before", "word", "after"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit(STEM))) for n in STEMS]
    toxic = F.col("toxic") == 1
    context = F.xxhash64("before", "after")
    counts = materialize(
        here.where(F.length("word") >= 4).select("doc_id", "toxic", context.alias("context"),
                                                 F.explode(F.array("word", *stems)).alias("term"))
        .where("term is not null").groupBy("term").agg(
            F.count_distinct(F.when(toxic, F.col("doc_id"))).alias("docs"),
            F.count_distinct(F.when(toxic, F.col("context"))).alias("contexts"),
            F.count_distinct(F.when(~toxic, F.col("doc_id"))).alias("clean")), "terms")
    share = sample.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return [], []
    seen = F.least("docs", "contexts")
    evidence = seen * float(-np.log(share)) - F.col("clean") * F.log(seen + F.col("clean") + 1)
    # Bounded: a learned term needs its own support within the bounded sample.
    needed = float(np.log(counts.count()) + 1)
    found = counts.where((evidence > needed / 2) & (F.col("docs") >= 9 * F.col("clean"))).select(
        "term", (evidence > needed).alias("sure")).collect()
    return ([r["term"] for r in found if r["sure"]],
            [r["term"] for r in found if not r["sure"] and not r["term"].endswith(STEM)])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; weights of hits can only be ridge-small."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, lexicon: list[str] = []) -> ToxicityModel:
    """Learn terms and weights from at most ``sample`` labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Which documents are
    taken depends on a hash of their id alone.  ``lexicon`` may add known terms
    in lower case.  Without labels it is used alone, with a prior weight for each
    kind of hit.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .where("text is not null"), "toxicity")
    learned, hints = _learned_terms(rows)
    terms = sorted({*lexicon, *learned})
    found = rows.select("toxic", "text").mapInArrow(
        _feature_rows(terms, hints), "toxic int, features array<double>").collect()
    prior = np.zeros((0, FEATURES)) if not found else np.array([r["features"] for r in found])
    # A few made-up documents keep the signs sensible when labels are scarce.
    plain, none, quote = [1, 1.1, 0, 0, 0, 4.0, 0], [1, 0, 0, 0, 0, 0.0, 0], [1, 0, 0, 0.7, 0, 0.0, 0]
    wrong = [1, 0, 1.1, 0, 0.7, 4.0, 0]
    x = np.vstack([prior, *[[plain, none, quote, wrong]] * 5])
    y = np.append([r["toxic"] for r in found], [1, 0, 0, 1] * 5).astype(float)
    return ToxicityModel(terms, hints, _fit(x, y).tolist())


def _score(model: ToxicityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, weights = Hits(model.terms, model.hints), np.array(model.weights)
        for batch in batches:
            x = np.array([features(t.as_py(), hits) for t in batch.column("text")]).reshape(-1, FEATURES)
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})
    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``, from 0 to 1.

    Defined results: a null or empty text scores like a text without hits;
    repeated rows score alike; an empty table gives an empty one; other
    columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(model), "doc_id bigint, score double")
