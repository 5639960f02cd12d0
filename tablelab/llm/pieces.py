"""Encoding texts into SentencePiece ids and back.

The pieces of a model form an Aho-Corasick automaton. It reads a text once; at each
character it follows its output links to every piece that ends there, and each of them may
improve the best score of a segmentation up to that character. Walking back from the end
gives the segmentation with the highest sum of piece scores.

In most models no piece goes on over a space, so the best segmentation of a text is that of
its words in a row. Words repeat, and each worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType
from tablelab.llm.words import text_slices

SPACE = "▁"
#: By how much a character that is no piece scores below the lowest piece.
UNKNOWN_PENALTY = 10
#: Words that a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 200_000, 48


class PieceModel(dict):
    """The pieces of a SentencePiece model; as a dictionary, the packed ids of words seen."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = processor.normalize
        self.unknown = processor.unk_id()
        self.bytes = {}
        self.spellings = []
        self.automaton = ahocorasick.Automaton()
        lowest, joined = 0.0, False
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.spellings.append(bytes([int(piece[3:-1], 16)]))
                continue
            if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.spellings.append(b"" if processor.is_control(i) else "�".encode())
                continue
            score = processor.get_score(i)
            self.automaton.add_word(piece, (len(piece), score, i))
            self.spellings.append(piece.replace(SPACE, " ").encode())
            lowest, joined = min(lowest, score), joined or SPACE in piece.lstrip(SPACE)
        self.automaton.make_automaton()
        self.unknown_score = lowest - UNKNOWN_PENALTY
        self.parts = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.adds_space = self.normalize("a").startswith(SPACE)

    def segment(self, text: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, that with the longest last piece."""
        if not text:
            return []
        best = [0.0] + [float("-inf")] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        reached = 0  # up to here, characters that are no piece have been allowed for

        def allow(end: int) -> None:
            for k in range(reached, end):
                if text[k] not in self.automaton and best[k] + self.unknown_score > best[k + 1]:
                    best[k + 1], back[k + 1] = best[k] + self.unknown_score, (1, -1)

        for last, (size, score, piece) in self.automaton.iter(text):
            if last > reached:
                allow(last)
                reached = last
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (size, piece)
        allow(len(text))
        ids: list[int] = []
        end, in_unknown = len(text), False
        while end:
            size, piece = back[end]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(text[end - 1].encode())]
            elif not in_unknown:
                ids.append(self.unknown)
            in_unknown = piece < 0
            end -= size
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.segment(word), dtype="<i4").tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.parts.findall(self.normalize(text))))


@lru_cache(maxsize=2)
def _opened(model: bytes) -> PieceModel:
    return PieceModel(model)


def _with_column(
    table: DataFrame, source: str, name: str, kind: str, convert: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """``table`` with the column ``name``, which ``convert`` makes from ``source`` slice by slice."""
    table = table.drop(name) if name != source else table
    schema = StructType([*table.schema.fields, StructField(name, DataType.fromDDL(kind))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, source):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, convert(part[source])], [*part.schema.names, name]
            )

    return table.mapInArrow(add, schema)


def encode_pieces(
    documents: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids"
) -> DataFrame:
    """``documents`` with the piece ids of every whole text, as an array of integers.

    ``model`` is the content of a SentencePiece model file. A null text gives null, an empty
    one no ids. Characters that are no piece become byte pieces where the model has them,
    else one unknown id per run of such characters. A column already named ``ids_col`` is
    replaced, repeated rows stay, and an empty table gives an empty result.
    """

    def encode(texts: pa.Array) -> pa.Array:
        pieces = _opened(model)
        packed = [None if t is None else pieces.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(p or b"") // 4 for p in packed)], dtype=np.int32)
        ids = np.frombuffer(b"".join(p for p in packed if p), dtype="<i4")
        nulls = pa.array([p is None for p in packed])
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=nulls)

    return _with_column(documents, text_col, ids_col, "array<int>", encode)


def decode_pieces(
    encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded"
) -> DataFrame:
    """``encoded`` with the texts that its piece ids stand for.

    This undoes ``encode_pieces`` exactly if the model has byte pieces and normalises nothing,
    except that the character U+2581, which stands for a space in pieces, becomes a space. In
    lists that were cut within a character, its bytes become U+FFFD.
    A null array gives null, and a column already named ``text_col`` is replaced.
    """

    def decode(arrays: pa.Array) -> pa.Array:
        pieces = _opened(model)
        found = pa.array(pieces.spellings, pa.binary()).take(arrays.flatten())
        sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), found), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        if pieces.adds_space:
            texts = pc.utf8_slice_codeunits(texts, 1)
        return pc.if_else(arrays.is_valid(), texts, pa.scalar(None, pa.string()))

    return _with_column(encoded, ids_col, text_col, "string", decode)
