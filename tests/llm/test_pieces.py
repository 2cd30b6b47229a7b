"""Piece encoding against the sentencepiece library, and exact round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cinemetrics.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_and_texts_equal_the_library(library):
    rng = random.Random(3)
    parts = ["▁", " ", "  ", "the", "ing", "é", "é", "\n", "\t", "<s>", "</s>", "<0x41>", "中", "\x00", "😀",
             " ", "==", "0", "12", "A", ".", "..", "#", " " * 9]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += [" " * k for k in range(40)] + ["a" * 3000, "", "word " * 5000]
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    encoded = pieces.encode_texts(vocabulary, texts)
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected
    assert pieces.decode_ids(vocabulary, encoded) == library.decode(expected)


def test_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "Hello  world\n", "x")], "doc_id long, text string, ids string")
    rows = {(r.doc_id, r.n_tokens) for r in pieces.encoded_documents(docs).collect()}
    assert (1, 2) in rows and len(rows) == 2
    assert pieces.encoded_documents(docs.limit(0)).count() == 0


def test_a_large_batch_is_taken_in_small_parts():
    texts = ["word " * 200] * 5000
    parts = list(pieces._parts_of(pa.array(texts)))
    assert [text for part in parts for text in part] == texts
    assert max(sum(map(len, part)) for part in parts) <= 1 << 20
