"""SentencePiece BPE ids of texts, through a table of prefixes, and texts from ids.

The library merges neighbouring symbols, best score first. The same ids follow from a
table: for each prefix of a word, its last piece. That piece is unique. An automaton
lists the pieces that end at a place, and the right one is the piece that the merges
would leave unmerged beside the last piece of what comes before it. The ids are then
read off the table backwards.

Pieces never run past the start of a word, so words are encoded once and kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .wordhash import row_chunks, string_buffers

MODEL_FILE = "piece_bpe_32k.model"
#: Words that a worker keeps. When there are more, those met last go: common words are met early.
KEPT = 400_000

_SPACE = "▁"
_END = object()


def model_path(folder: str | None = None) -> str:
    """The model's file in a folder of tokenizers, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(
    docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """One row per row: its id and `ids`, the text's piece ids with the end id last.

    With `decode`, there is also `decoded`, the text that these ids stand for.
    It costs less than a later `decode_pieces`, as the ids need not come back.

    Null and empty texts have the end id only. `model` is the path of a
    byte-fallback BPE model that leaves texts as they are before it splits them.
    Other columns are not read.
    """
    with open(model, "rb") as f:
        data = f.read()
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(data)  # for this task only: its words would fill an idle worker's memory
        for batch in batches:
            texts = batch.column(1)
            for row, stop in row_chunks(string_buffers(texts)[1]):
                ids = codec.encode(texts[row:stop].to_pylist())
                columns = {"id": batch.column(0)[row:stop], "ids": ids}
                if decode:
                    columns["decoded"] = pa.array(map(codec.decode, _lists(ids)), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {source.schema[0].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """The table with `decoded` added: the text that the ids stand for, null for null ids."""
    with open(model, "rb") as f:
        data = f.read()
    at = encoded.columns.index(ids_column)
    schema = StructType([*encoded.drop("decoded").schema, StructField("decoded", StringType())])
    kept = [i for i, c in enumerate(encoded.columns) if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(data)
        for batch in batches:
            texts = pa.array([ids if ids is None else codec.decode(ids) for ids in _lists(batch.column(at))], pa.string())
            columns = [batch.column(i) for i in kept]
            yield pa.RecordBatch.from_arrays([*columns, texts], names=schema.names)

    return encoded.mapInArrow(decode, schema)


def piece_round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Per document: its number of ids, and digests of its ids and of the text decoded from them."""
    return encode_pieces(docs, model, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    valid = column.is_valid().to_pylist()
    for ok, start, end in zip(valid, offsets.tolist(), offsets[1:].tolist()):
        yield values[start:end].tolist() if ok else None


class _Words(dict):
    """Ids by word, four bytes each; a new word is encoded when it is first asked for."""

    def __init__(self, codec: PieceCodec) -> None:
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT:
            for old in list(self)[KEPT // 2 :]:
                del self[old]
        ids = (self.codec.end,) if word is _END else self.codec.encode_word(_SPACE + word.replace(" ", _SPACE))
        self[word] = found = np.array(ids, dtype="<i4").tobytes()
        return found


class PieceCodec:
    """Encoder and decoder for a byte-fallback BPE model, from the model file's bytes."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = library.eos_id()
        self.scores: dict[str, float] = {}
        self.names: list[str] = []
        self.surfaces: list[str] = []
        self.byte_ids: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        for i in range(library.get_piece_size()):
            piece, surface = library.id_to_piece(i), ""
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                surface = bytes([value]).decode("utf-8", "surrogateescape")
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                surface = piece.replace(_SPACE, " ")
                self.scores[piece] = library.get_score(i)
                self.ids[piece] = i
            self.names.append(piece)
            self.surfaces.append(surface)
        self.beside: dict[int, bool] = {}
        self.words = _Words(self)
        self.library = library

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the pieces in a word; built when a word is first encoded."""
        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        self.__dict__["automaton"] = found
        self._check(self.library)
        return found

    def _check(self, library: sentencepiece.SentencePieceProcessor) -> None:
        if len(self.byte_ids) < 256 or any(_SPACE in p.lstrip(_SPACE) for p in self.scores):
            raise ValueError("the model has no byte pieces, or pieces that run over a word's start")
        for sample in (" ﬁ  Ⅷ Äb\t　x ", "Two words, 12.5%"):
            if self.encode([sample]).to_pylist()[0] != [*library.encode(sample), self.end]:
                raise ValueError("the model changes texts before it splits them")

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        words: list[list] = []
        for text in texts:
            text = (text or "").replace(_SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                # A run of spaces belongs to the word after it.
                own = [u[1:] for u in re.findall(" +[^ ]*", " " + text)]
            else:
                own = text.split(" ") if text else []
            own.append(_END)
            words.append(own)
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, chain.from_iterable(words))), dtype="<i4")
        offsets = np.concatenate([[0], np.flatnonzero(ids == self.end) + 1]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

    def encode_word(self, word: str) -> tuple[int, ...]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        beside = self.beside
        for end, match in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - match[1]]
                left = before[0] if before else -1
                fits = beside.get(left << 32 | match[0])
                if fits is None:
                    fits = self._stay_apart(left, match[0])
                if fits:
                    last[end + 1] = match
        ids, at = [], len(word)
        while at:
            if last[at]:
                piece, length = last[at]
                ids.append(piece)
                at -= length
            else:  # no piece has this character: it stands as its bytes
                at -= 1
                ids.extend(self.byte_ids[b] for b in reversed(word[at].encode()))
        return tuple(reversed(ids))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges turn the two pieces' characters into just these two; left is -1 for none."""
        wanted = [self.names[i] for i in (left, right) if i >= 0]
        parts, scores = list("".join(wanted)), self.scores
        while len(parts) > len(wanted):
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        fits = parts == wanted and (len(parts) == 1 or "".join(parts) not in scores)
        if len(self.beside) >= KEPT:
            self.beside.clear()
        self.beside[left << 32 | right] = fits
        return fits

    def decode(self, ids: list[int]) -> str:
        text = "".join(map(self.surfaces.__getitem__, ids))
        text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text
