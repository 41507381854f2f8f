"""Piece encoding against the tokenizer's own library, there and back."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from labelscope.llm import piece_encoding as pe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def made_up_texts(library):
    """Made-up texts of single characters, of whole pieces in a random order, and of spaces."""
    draw = random.Random(5)
    pieces = [library.id_to_piece(i) for i in range(259, library.piece_size())]
    for _ in range(3000):
        yield "".join(draw.choice("abcdeth  ingsxr▁é😀ß\n\t\0中ﬃ1230#") for _ in range(draw.randrange(40)))
        yield "".join(draw.choice(pieces) for _ in range(draw.randrange(12))).replace("▁", draw.choice(["▁", " ", ""]))
        yield "".join(draw.choice("  ▁ab") for _ in range(draw.randrange(70)))


def test_ids_and_texts_equal_the_library(library):
    vocabulary = pe.vocabulary(MODEL)
    texts = [*made_up_texts(library), "", " ", "<s></s><unk><0x41>", "a" * 100_000, " " * 100_000 + "x", "﻿"]
    ids = library.encode(texts, add_eos=True)
    assert [vocabulary.encode(text).tolist() for text in texts] == ids
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(i) for i in ids]


def test_decoding_any_ids(library):
    vocabulary = pe.vocabulary(MODEL)
    draw = random.Random(6)
    # Without bytes from 0x80 on, which need not be texts.
    some = [i for i in range(library.piece_size()) if i not in vocabulary.byte_ids[128:]]
    ids = [[draw.choice([draw.choice(some), draw.randrange(131)]) for _ in range(draw.randrange(6))] for _ in range(3000)]
    decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32())).slice(7))
    assert decoded.to_pylist() == [library.decode(i) for i in ids[7:]]
    assert vocabulary.decode(pa.array([[vocabulary.byte_ids[200]], []], pa.list_(pa.int32()))).to_pylist() == ["�", ""]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "é b", 5), (1, "é b", 5), (None, None, 6), (2, "", 7)], "doc_id long, text string, piece_ids int")
    rows = pe.encode_documents(df, MODEL).collect()
    assert [r.decoded_text for r in rows] == ["é b", "é b", "", ""] and [len(r.piece_ids) for r in rows][2:] == [1, 1]
    assert pe.encode_documents(df.where("false"), MODEL).collect() == []
    lists = spark.createDataFrame([([2],), (None,)], "ids array<int>")
    assert [r[0] for r in lists.select(pe.decode_ids(lists.ids, MODEL)).collect()] == ["", None]


def test_stored_documents(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = pe.document_pieces(spark, sf001).collect()
    assert len(got) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in got:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
