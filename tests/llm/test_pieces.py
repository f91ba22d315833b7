"""SentencePiece ids against the library's own encoder."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def texts(library):
    """Odd texts, random letters and random rows of pieces, which make many merges compete."""
    pick = random.Random(3)
    known = [library.id_to_piece(i).replace(pieces.SPACE, " ") for i in range(300, 32_000)]
    some = [" ".join(pick.choice(known) for _ in range(pick.randint(1, 4))) + pick.choice(known) for _ in range(3000)]
    some += ["".join(pick.choice(letters) for _ in range(pick.randint(1, 60))) for letters in ("ab ern", "aeinrst  \n.,éü1①") for _ in range(3000)]
    return [*some, "", " ", "  a  b ", " \ta\n", "▁x ▁", "\x00", "<s>a</s><0x0A>", "ﬁ①", "é", "日本語のテキスト", "x" * 5000, "a" * 70 + " " * 70, "\U0001F600" * 3]


def test_ids_are_those_of_the_library(library, texts):
    with open(MODEL, "rb") as file:
        own = pieces.Encoder(file.read())
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text), text


def test_forgotten_stretches_are_encoded_again(library, texts, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    with open(MODEL, "rb") as file:
        own = pieces.Encoder(file.read())
    assert [own.encode(t).tolist() for t in texts[::7]] == [library.encode(t) for t in texts[::7]]


def test_documents_are_encoded_and_decoded_whole(spark, library, texts, monkeypatch):
    rows = [(i, t, 7) for i, t in enumerate(texts[:200] + texts[-15:])]
    rows += [(900, None, 7), (None, "no id", 7), (3, "same id", 7), rows[5], (901, "long text, " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = pieces.decode_ids(pieces.encode_texts(docs, MODEL), MODEL).collect()
    expected = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.ids, r.decoded) for r in found))) == sorted(map(str, expected))
    assert pieces.decode_ids(pieces.encode_texts(docs.limit(0), MODEL), MODEL).count() == 0
