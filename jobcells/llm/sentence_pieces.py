"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is compiled from a model file: its normaliser (spaces become
the piece for a space, one goes in front), its pieces, and the fallback to
single bytes.  Composed with a word it is a small lattice of the pieces that
spell it, and the word's encoding is the lightest path in the tropical
semiring.  In a unigram model an arc weighs its piece's cost.  In a BPE model
every state remembers its last piece, and an arc that merging would never
leave beside that piece has infinite weight; the one path that is left is the
merged encoding.  Pieces never continue over a space into the next word, so
words are composed one by one, and their paths are remembered.

Odd rows: a null or empty text has no pieces and decodes to an empty text.
Repeated rows give repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobcells.llm.common import read_documents

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, BYTE, UNIGRAM = 1, 6, 1  # kinds of pieces and of models in the file format
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000
#: Rows decoded at once.
DECODED_ROWS = 256


class PieceTransducer(dict):
    """Ids of every word seen, as little-endian 32-bit numbers; a key stands for itself after a space."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only models that keep the text as it is, with a space in front, are supported")
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in model.pieces]
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.longest: dict[str, int] = {}  # length of the longest piece with these last two characters
        for piece in self.pieces:
            self.longest[piece[-2:]] = max(len(piece), self.longest.get(piece[-2:], 1))
        surface = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        for value, i in self.bytes.items():
            surface[i] = bytes([value])
        self.surface = pa.array(surface, pa.large_binary())
        self.names = [p.piece for p in model.pieces]
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Symbols that are left when the best-scored neighbours of ``text`` are merged for as long as any can be."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                piece = self.pieces.get(symbols[i] + symbols[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], i
            if at < 0:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves piece ``a`` followed by piece ``b`` as they are."""
        known = self.pairs.get(a << 32 | b)
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[a << 32 | b] = self.merged(self.names[a] + self.names[b]) == [self.names[a], self.names[b]]
        return known

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the lightest path; ``text`` has no space after its first other character."""
        # states[i]: weight, last piece (-1: none that could merge), start of the last arc, its ids
        states: list[tuple] = [(0.0, -1, 0, ())]
        find, longest, unigram = self.pieces.get, self.longest.get, self.unigram
        for j in range(1, len(text) + 1):
            best = None
            for i in range(max(0, j - longest(text[max(0, j - 2) : j], 1)), j):
                piece = find(text[i:j])
                if piece is None:
                    continue
                if unigram:
                    weight = states[i][0] - self.scores[piece]
                    if best is None or weight < best[0]:
                        best = weight, piece, i, (piece,)
                elif states[i][1] < 0 or self.stay_apart(states[i][1], piece):
                    best = states[i][0], piece, i, (piece,)
                    break  # merging ends in one way only
            if best is None:
                best = states[j - 1][0] + 1e9, -1, j - 1, tuple(self.bytes[x] for x in text[j - 1].encode())
            states.append(best)
        ids, at = [], len(text)
        while at:
            _, _, at, arc = states[at]
            ids.append(arc)
        return [x for arc in reversed(ids) for x in arc]

    def __missing__(self, word: str) -> bytes:
        ids = struct.pack(f"<{len(path := self.shortest_path(SPACE + word))}i", *path)
        if len(self) < CACHED_WORDS:  # common words come early
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        return self.texts(pa.array([ids], pa.list_(pa.int32())))[0]

    def texts(self, rows: pa.ListArray) -> list[str]:
        """The text that the ids of each row spell; an empty one for a null."""
        texts = []
        for at in range(0, len(rows), DECODED_ROWS):
            part = rows.slice(at, DECODED_ROWS)
            spelled = self.surface.take(part.flatten())
            _, starts, data = spelled.buffers()
            sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            cuts = np.frombuffer(starts, np.int64)[np.append(0, sizes.cumsum())].tolist()
            data = memoryview(data) if data else b""
            texts += [str(data[start + 1 : end], "utf-8", "replace") for start, end in zip(cuts, cuts[1:])]
        return texts


@lru_cache(maxsize=2)
def transducer(model: str) -> PieceTransducer:
    """The model's transducer; a worker keeps it, with the words it knows, for its next tasks."""
    return PieceTransducer(model)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every row's text."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model)
        for batch in batches:
            ids = [pieces.encode(x.as_py() or "") for x in batch["text"]]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model)
        for batch in batches:
            texts = pa.array(pieces.texts(batch["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return decode(encode(read_documents(spark, tables_dir), model), model)
