"""Piece ids against the sentencepiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tablelab.llm import pieces

# Made-up texts with odd characters and spacing.
TEXTS = [
    None, "", " ", "   ", "The house of the rising sun", "  two  spaces\tand\nlines  ", "naïve Ünïcode",
    "日本語のテキスト", "🦊🦊 emoji \U0001f9ff", "x" * 500, "ab" * 20_000, "word " * 20_000, "\x00\x01", "don't",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def best_score_model(model, byte_fallback=True):
    """The same pieces in a model that the library segments by the best sum of scores.

    Scores become small enough for its 32-bit sums to be exact.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for piece in proto.pieces:
        piece.score = max(piece.score, -40_000)
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return proto.SerializeToString()


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ids_are_those_of_the_library(model, byte_fallback):
    proto = best_score_model(model, byte_fallback)
    ours = pieces.PieceModel(proto)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    rng = random.Random(2)
    letters = "etaoin shrdluéß▁日🦊  .\n"
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500)]
    for text in texts:
        packed = ours.encode(text)
        ids = [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]
        assert ids == library.encode(text), text[:80]


def test_texts_come_back_exactly(spark, model):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(table, model, ids_col="ids")
    got = {r.doc_id: r for r in pieces.decode_pieces(encoded, model, "ids", "back").collect()}
    assert [got[i].back for i in range(len(TEXTS))] == TEXTS
    assert got[0].ids is None and got[1].ids == []
    assert pieces.encode_pieces(table.limit(0), model).count() == 0


def test_a_full_memory_is_emptied(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    small, large = pieces.PieceModel(model), pieces.PieceModel(model)
    for text in ["a b c d e f a b", "one two three four one"]:
        monkeypatch.setattr(pieces, "REMEMBERED", 3)
        ids = small.encode(text)
        monkeypatch.setattr(pieces, "REMEMBERED", 100)
        assert ids == large.encode(text)
    assert len(small) <= 3


def test_ids_cut_within_a_character_are_decoded(spark, model):
    """As at the end of a training window. The library says what cut characters become."""
    ids = [i for i in sentencepiece.SentencePieceProcessor(model_proto=model).encode("a 🦊𓀀")]
    rows = [(k, ids[:k]) for k in range(len(ids) + 1)] + [(99, ids)]
    got = pieces.decode_pieces(spark.createDataFrame(rows, "n int, piece_ids array<int>"), model)
    texts = {r.n: r.decoded for r in got.collect()}
    assert texts[99] == "a 🦊𓀀" and any("�" in texts[k] for k in range(len(ids)))
    assert all(texts[k].rstrip("�") == "a 🦊𓀀"[: len(texts[k].rstrip("�"))] for k in texts)
