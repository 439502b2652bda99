"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations


import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattgrid.llm import (licenses, line_dedup, packing, page_text, resharding, shingle_join, subword,
                          toxicity, vector_links)

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(400)]
BASE = [RANDOM.choice(WORDS) for _ in range(120)]


def _made() -> list[str | None]:
    edited = [" ".join(w if at != 7 * i else "EDIT" for at, w in enumerate(BASE)) for i in range(1, 9)]
    other = [" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(3, 90))) for _ in range(20)]
    return [None, "", " \n\t", "one two", "ONE two", " ".join(BASE), " ".join(BASE), *edited, *other,
            "Menu\n" + " ".join(BASE[:60]), " ".join(RANDOM.choices(WORDS, k=6000))]


MADE = _made()


def _texts() -> list[str | None]:
    return MADE


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, shingles int").repartition(3)


def _rows(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def _shingles(texts: list[str | None]) -> list[set]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    return sets


def _groups_by_all_pairs(texts: list[str | None]) -> list[int]:
    sets, group = _shingles(texts), list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_copies_around_the_threshold_match_all_pairs(spark):
    # Copies with one to five edits: some link with a few others only, some with none.
    texts = [" ".join(RANDOM.choice(WORDS) if at in edits else w for at, w in enumerate(BASE[:RANDOM.randint(100, 120)]))
             for edits in (set(RANDOM.sample(range(100), RANDOM.randint(1, 5))) for _ in range(150))]
    expected = _groups_by_all_pairs(texts)
    assert 10 < len(set(expected)) < 140
    found = _rows(shingle_join.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[i]["component_id"] for i in range(len(texts))] == expected


def test_rows_without_id_link_with_nothing(spark):
    text = " ".join(BASE)
    found = shingle_join.near_duplicates(spark.createDataFrame(
        [(None, text), (4, text), (7, text), (9, "other words")], "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (4, 4), (7, 4), (9, 9)}


def test_near_duplicates_match_all_pairs(docs):
    texts, group = _texts(), _groups_by_all_pairs(_texts())
    found = _rows(shingle_join.near_duplicates(docs))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in _shingles(texts)]


def test_shared_lines_go_and_others_keep_their_order(spark):
    texts = [f"Menu \nown {i}\n\nMENU\nlast" for i in range(10)] + [None, "", "menu", "x\ny"]
    found = _rows(line_dedup.drop_shared_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).select("doc.doc_id", "text", "n_dropped"))
    assert found[3]["text"] == "own 3\n" and found[3]["n_dropped"] == 3
    assert [found[i]["text"] for i in (10, 11, 12, 13)] == ["", "", "", "x\ny"]


def test_packing_places_every_id_once(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= packing.CAPACITY
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)


def test_packing_comes_close_to_the_least_number_of_sequences():
    chance = random.Random(11)
    for top in (300, 700, 1024):
        counts = Counter(chance.randint(1, top) for _ in range(2000))
        plan = packing.plan_sequences(dict(counts))
        packed = Counter()
        for number, content in plan:
            assert sum(content) <= packing.CAPACITY and sum(3 * n > packing.CAPACITY for n in content) <= 2
            packed.update({n: number * content.count(n) for n in set(content)})
        over_half = sum(n for size, n in counts.items() if 2 * size > packing.CAPACITY)
        least = max(-(-sum(size * n for size, n in counts.items()) // packing.CAPACITY), over_half)
        assert packed == counts and sum(number for number, _ in plan) <= 1.03 * least + 1


def test_resharding_moves_no_more_than_needed():
    flow = resharding.minimum_cost_flow([10, 2, 0], [4, 4, 4])
    assert sum(v for (i, j), v in flow.items() if i != j) == 6
    assert [sum(v for (_, j), v in flow.items() if j == t) for t in range(3)] == [4, 4, 4]


def test_resharding_keeps_all_rows(docs):
    rows = resharding.reshard(docs.withColumn("old", docs.doc_id.cast("int") % 3), "old", 4).rows.toPandas()
    assert sorted(d["doc_id"] for d in rows.doc) == list(range(len(_texts())))


def test_licences_follow_the_rule_order(spark):
    bsd = "\n".join(s for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse") for s in licenses.SENTENCES[k])
    rows = spark.createDataFrame([(0, bsd), (1, "Some text.\nReleased under the MIT License.\nMore."), (2, None),
                                  (3, "no licence")], "doc_id bigint, text string")
    found = _rows(licenses.scan_licences(rows))
    assert [found[i]["licences"] for i in range(4)] == [["BSD-3-Clause"], ["MIT"], [], []]


GPL = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_standard_notices_name_their_licence(spark):
    notices = [(GPL.format(":", ",", 3), "GPL-3.0-or-later"), (GPL.format(";", ";", 3), "GPL-3.0-or-later"),
               (GPL.format(";", ";", 2), "GPL-2.0-or-later"), (MPL, "MPL-2.0")]
    notices += [("\n".join(licenses.SENTENCES[i][0] for i in ids), name) for ids, name in licenses.RULES]
    bsd = "\n".join(licenses.SENTENCES[i][0] for i in licenses.RULES[0][0])
    notices += [(bsd.replace("the copyright holder nor", f"{name} nor"), "BSD-3-Clause")
                for name in ("Example Inc.", "the Example Foundation")]
    found = _rows(licenses.scan_licences(spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(notices)], "doc_id bigint, text string")))
    assert [found[i]["licences"] for i in range(len(notices))] == [[name] for _, name in notices]


def test_misspelled_terms_are_found_within_one_edit():
    lexicon = toxicity.FuzzyLexicon(["moron", "scum"])
    assert [lexicon.find(w) for w in ("moron", "morron", "moro", "mor0n", "maroons", "scum", "scun")] == [
        0, 1, 1, 1, None, 0, None]


def test_terms_are_learned_in_every_language_from_its_forms(spark):
    # Two invented languages; insults of the rarer one come in many endings.
    chance = random.Random(12)

    def text(words, insults):
        return " ".join(chance.choices(words, k=60) + insults)

    common, rare = WORDS[:200], ["ñ" + w for w in WORDS[200:]]
    rows = [(text(common, ["grumbo"] * (i % 10 == 0)), int(i % 10 == 0)) for i in range(400)]
    rows += [(text(rare, ["vlaksu" + w[:3] for w in chance.choices(WORDS, k=2)] * (i % 5 == 0)), int(i % 5 == 0))
             for i in range(80)]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(rows)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    unseen = [text(common, ["Grumbo!"]), text(rare, ["vlaksuzzz", "vlaksuyy"]), text(common, []), text(rare, [])]
    scores = _rows(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(unseen)), "doc_id bigint, text string"), model))
    assert [scores[i]["score"] >= 0.5 for i in range(4)] == [True, True, False, False]


def test_toxicity_tells_abuse_from_quotation(spark):
    # Made up for the test.
    texts = ["you are a stupid idiot and a moron", 'the word "idiot" is old', "a fine day", None, "",
             "idiot" + "!" * 70 + " moron, you " + "stupid" + "?" * 99]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = _rows(toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels, lexicon=["idiot", "moron", "stupid"])))
    assert scores[0]["score"] >= 0.5 and scores[5]["score"] >= 0.5 and all(scores[i]["score"] < 0.5 for i in (1, 2, 3, 4))


def test_subword_ids_vary_with_the_seed_and_decode_to_the_text(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, again, other = (_rows(subword.encode_texts(docs, model, seed)) for seed in (1, 1, 2))
    assert first == again and first != other
    decoded = _rows(subword.decode_texts(subword.encode_texts(docs, model, 1), model))
    assert [decoded[i]["text"] for i in range(len(_texts()))] == [t or "" for t in _texts()]


def test_each_occurrence_of_a_word_is_segmented_anew():
    model = subword.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    feed = model.segment("\n", iter(()))[0][0]
    ids = subword.Encoder(model, 1, 0.1).encode(0, "\n" + "something\n" * 3000).tolist()
    forms, form = Counter(), []
    for i in ids[2:]:
        if i == feed:
            forms[tuple(form)] += 1
        form = [] if i == feed else [*form, i]
    # The same merges, each skipped by the toss of a coin.
    tossed = Counter(tuple(model.segment("something", (at for at in range(99) if RANDOM.random() < 0.1))[0])
                     for _ in range(3000))
    assert forms.total() == 3000 and len(forms) > 5
    assert all(abs(forms[f] - n) < 150 for f, n in tossed.items())


def test_chunks_merged_together_get_the_ids_of_chunks_merged_alone():
    model = subword.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "The something thing, of▁it \U0001F600 é\n\n  " + "weather " * 40 + "a" * 70 + " " + "b" * 63
    chunks = set(subword.CHUNK.findall(text))
    together = dict(model.segment_all(chunks))
    assert len(together) > 5
    for chunk, (ids, merges, places) in together.items():
        alone, tried, _ = model.segment(chunk, iter(()))
        assert (ids, merges) == (alone.tobytes(), tried) and len(places) == merges
    for dropout in (0, 0.1, 0.6):
        fresh, learned = subword.Encoder(model, 5, dropout), subword.Encoder(model, 5, dropout)
        learned.learn([text, None])
        assert [fresh.encode(i, text) for i in range(30)] == [learned.encode(i, text) for i in range(30)]


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6, 1])
def test_texts_encoded_side_by_side_get_the_ids_of_texts_encoded_alone(dropout):
    model = subword.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    parts = ["something", "weather", "thing,", "of▁it", "\U0001F600é", "\n", " ", "", "internationalisation" * 4, "\x00", "東京"]
    made = random.Random(5)
    texts = [" ".join(made.choices(parts, k=made.randint(1, 150))) for _ in range(3 * subword.FEW)]
    texts += [None, "", " ", "\n", "\n\n a", *texts[:3], "weather " * 3000]
    ids = [None, *range(len(texts) - 1)]
    alone = subword.Encoder(model, 5, dropout)
    together = subword.Encoder(model, 5, dropout).encode_all(ids, texts)
    assert together.to_pylist() == [alone.encode(i, text).tolist() for i, text in zip(ids, texts)]
    assert subword.Encoder(model, 5, dropout).encode_all([1, None], ["", None]).to_pylist() == [[], []]


def test_chunks_with_skipped_merges_are_merged_together(monkeypatch):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    merged_alone, segment = [], subword.PieceModel.segment
    monkeypatch.setattr(subword.PieceModel, "segment", lambda *args: merged_alone.append(args[1]) or segment(*args))
    made = random.Random(6)
    texts = [" ".join(made.choices(WORDS, k=200)) for _ in range(400)]
    batch = pa.record_batch({"doc_id": pa.array(range(400)), "text": pa.array(texts)})
    assert sum(part.num_rows for part in subword._encode(model_file, 1, 0.1)(iter([batch]))) == 400
    assert len(merged_alone) < 2000  # of 80,000 chunks, about a third with skips


def test_main_text_of_an_unseen_layout():
    page = ('<body><div class="cookie-notice">We use cookies</div><div id="content"><h1>Title</h1><p>First &amp; '
            'best<p>Second\n line</div><div class="comments"><p>Nice one</p></div><footer>(c)</footer>')
    model = page_text.fit_page_model()
    assert page_text.main_text(page, model) == "Title\nFirst & best\nSecond line"
    assert page_text.main_text(None, model) == ""


def test_pages_without_a_container_keep_their_text():
    model = page_text.fit_page_model()
    prose = "A plain paragraph that says something about the weather in the north."
    assert page_text.main_text(f"<html><body><p>{prose}</p></body></html>", model) == prose
    assert page_text.main_text(prose, model) == prose
    many = "".join(f"<p>{prose} {i}" for i in range(9))
    assert page_text.main_text(f"<title>x</title><h1>Title</h1>{many}", model).count("\n") == 9


@pytest.mark.parametrize("piece", ["<a ", "<x>", "<!", "</", "<p a='", '<p a="\'>', "<title>", "<ul><x><li>", "</b>", "<!-- ",
                                   "<div a=b>c", "<svg>", "< ", "'\"<q>"])
def test_a_megabyte_of_broken_markup_is_read_in_seconds(piece):
    # Corrupted on purpose.
    started = time.process_time()
    page = page_text.parse("<p>first</p>" + piece * (1_000_000 // len(piece)))
    assert page.blocks[0][1] == "first" and time.process_time() - started < 30


def test_quoted_ends_and_unclosed_tags_are_read():
    def blocks(source):
        return [text for _, text in page_text.parse(source).blocks]
    assert blocks('<p title="a > b">one</p><p title=\'"\'>two') == ["one", "two"]
    assert blocks('<p title="open>one</p><p>two</p>') == ["one", "two"]
    assert blocks("1 < 2<!-- > --> and<script>x</script> 3<p>rest <a") == ["1 < 2 and 3", "rest <a"]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal((6, 16))
    vectors = np.concatenate([c + 0.03 * rng.standard_normal((12, 16)) for c in centre]).astype(np.float32)
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(100, 0, None), (101, None, rows[0][2]), (102, 0, [0.0] * 16), (103, 0, [float("nan")] * 16), (104, 0, rows[0][2])]
    found = _rows(vector_links.link_vectors(spark.createDataFrame(
        rows, "vec_id bigint, label int, embedding array<float>")), "vec_id")
    valid = [r for r in rows if r[0] < 100 or r[0] == 104]
    for i, label, v in valid:
        near = [j for j, other, w in valid if j != i and other == label
                and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= vector_links.THRESHOLD]
        assert found[i]["n_links"] == len(near)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (100, 101, 102, 103))


def _embedding_links(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Number of links and component of each vector, by all pairs."""
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    linked = unit @ unit.T >= vector_links.THRESHOLD
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(group)).min(axis=1))
        if (least == group).all():
            return linked.sum(axis=1), group.tolist()
        group = least


def _found_links(spark, vectors: np.ndarray) -> dict:
    return _rows(vector_links.link_vectors(spark.createDataFrame(
        [(i, 0, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, label int, embedding array<float>")), "vec_id")


def test_dense_groups_joined_by_weaker_links_are_one(spark):
    rng = np.random.default_rng(5)
    first, second = np.eye(32)[0], np.cos(0.215) * np.eye(32)[0] + np.sin(0.215) * np.eye(32)[1]
    vectors = np.concatenate([c + 0.006 * rng.standard_normal((300, 32)) for c in (first, second)]
                             + [rng.standard_normal((900, 32))]).astype(np.float32)
    n_links, group = _embedding_links(vectors)
    assert group[300:600] == [0] * 300 and n_links[:600].min() < 310
    found = _found_links(spark, vectors)
    assert [found[i]["n_links"] for i in range(len(vectors))] == n_links.tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == group


def test_pairs_beside_a_large_group_are_found(spark):
    rng = np.random.default_rng(6)
    crowd = np.eye(32)[0] + 0.02 * rng.standard_normal((1500, 32))
    single = rng.standard_normal((1500, 32))
    near = single + 0.17 * rng.standard_normal((1500, 32))
    vectors = np.concatenate([crowd, single, near]).astype(np.float32)
    n_links, _ = _embedding_links(vectors)
    found = _found_links(spark, vectors)
    linked = [i for i in range(1500, len(vectors)) if n_links[i]]
    assert len(linked) > 1000
    assert np.mean([found[i]["n_links"] / n_links[i] for i in linked]) >= 0.97
    assert [found[i]["n_links"] for i in range(1500)] == n_links[:1500].tolist()


@pytest.mark.parametrize("run,key", [
    (shingle_join.near_duplicates, "doc_id"), (licenses.scan_licences, "doc_id"),
    (lambda d: line_dedup.drop_shared_lines(d), "text")])
def test_empty_tables_give_empty_results(docs, run, key):
    assert run(docs.limit(0)).select(key).count() == 0


