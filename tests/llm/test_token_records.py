"""Record files against the tokenizer library, an exact round trip and damaged bytes."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattgrid.llm import packing, token_records
from wattgrid.llm.byte_tokens import ByteTokenizer
from wattgrid.session import new_run_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def _ids(library, text):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_records_hold_every_document_in_order(spark, library):
    texts = ["one two", None, "", "naïve café\n\n", "<|endoftext|> in a text", "\n" * 50, "word " * 30_000, "same", "same"]
    rows = [(i * 7 % 9, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (4, "id given twice", "x")]
    location = new_run_dir(spark, "records")
    found = token_records.write_records(
        spark.createDataFrame(rows, "doc_id bigint, text string, offset string").repartition(3), RANKS, location)
    found = sorted(found.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    expected = sorted((r[0] if r[0] is not None else -1, len(_ids(library, r[1])),
                       zlib.crc32(_ids(library, r[1]).tobytes())) for r in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected

    shuffled = token_records.read_shuffled(spark, location, seed=1).collect()
    other = token_records.read_shuffled(spark, location, seed=2).collect()
    assert [r.doc_id for r in shuffled] != [r.doc_id for r in other]
    assert sorted(zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in shuffled) == sorted(e[2] for e in expected)
    some = spark.createDataFrame([(4,), (5,)], "doc_id bigint")
    assert sorted(r.doc_id for r in token_records.read_shuffled(spark, location, 1, some).collect()) == [4, 4, 5]


def test_every_offset_of_the_index_opens_its_record(spark, library, monkeypatch):
    # Blocks of a few records and files of a few blocks: many files, ordered by name.
    texts = [f"text number {i} " * (i % 5) for i in range(60)]
    location = new_run_dir(spark, "records")
    index = token_records.write_records(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), RANKS, location).collect()
    for r in index:
        with open(r.path.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            doc_id, ids, end = token_records.read_record(memoryview(file.read(r.length)), 0)
        assert doc_id == r.doc_id and end == r.length and ids.tolist() == _ids(library, texts[doc_id]).tolist()
    assert len(glob.glob(f"{location}/records/*.txt")) == len({r.file for r in index})


def test_damaged_records_are_noticed():
    record = token_records.frame(5, np.array([1, 70_000, 2]))
    assert token_records.read_record(memoryview(record), 0)[1].tolist() == [1, 70_000, 2]
    for at in range(len(record) - 1):
        # Corrupted on purpose.
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            token_records.read_record(memoryview(bytes(broken)), 0)
    with pytest.raises(ValueError):
        token_records.read_record(memoryview(record[:9]), 0)


def test_an_empty_table_gives_an_empty_index(spark):
    rows = spark.createDataFrame([], "doc_id bigint, text string")
    location = new_run_dir(spark, "records")
    assert token_records.write_records(rows, RANKS, location).count() == 0
    assert token_records.read_shuffled(spark, location, 1).count() == 0


def test_long_white_space_encodes_like_the_library(spark, library):
    text = "a" + " " * 1_000_000 + "b"
    assert ByteTokenizer(RANKS).encode(text) == library.encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), RANKS)
    assert pieces.agg({"length": "sum"}).first()[0] == 1_000_002
