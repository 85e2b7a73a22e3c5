"""Token ids of a corpus in packed files, in document order.

A file is a Parquet table of pages. A page has the ids of some whole documents, about
`PAGE_IDS` of them, in blocks of `BLOCK_IDS`. Each block is patched frame-of-reference
coded: its minimum is subtracted, the rest is packed at the width that fits most ids,
and the few that do not fit stand in an exception list. The start of every block is
indexed, so one block can be read without the others.

The packed bits run through the block in 64 rows: bit planes of equal positions lie side
by side, which lets numpy pack and unpack many blocks at once.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .wordhash import row_chunks, string_buffers

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1024
PAGE_IDS = 1 << 16
#: Share of a block's ids that its packed width must fit.
FIT_SHARE = 0.95
#: Pieces that a worker keeps. When there are more, those that never came again go.
KEPT = 500_000
#: Text that is encoded at once.
CHUNK_BYTES = 4 << 20

_PAGE = (
    "shard int, page int, first_id bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts array<bigint>, block_minimums array<bigint>, block_widths array<int>, packed binary, "
    "exception_places array<bigint>, exception_values array<bigint>"
)
_DOCS = "shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids_crc32 bigint"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder of tokenizers, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write every text's ids, each followed by `end_id`, to new files at `path`, by ascending document id.

    `tokenizer` is the path of a byte-level BPE tokenizer without a normalizer.
    Null and empty texts have the end id only. Null document ids come last. Rows
    that repeat an id stand side by side. Other columns are not read.
    """
    with open(tokenizer, "rb") as f:
        data = f.read()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(data, end_id)
        shard, page, first = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal page, first, held, size
            if held:
                ids, lengths = (np.concatenate([h[i] for h in held]) for i in (0, 1))
                doc_ids = list(chain.from_iterable(h[2] for h in held))
                yield _page_batch(shard, page, first, doc_ids, lengths, ids)
                page, first, held, size = page + 1, first + len(ids), [], 0

        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for row, stop in row_chunks(string_buffers(texts)[1], CHUNK_BYTES):
                ids, lengths = codec.encode(texts[row:stop])
                edges, names = np.concatenate([[0], np.cumsum(lengths)]), doc_ids[row:stop].to_pylist()
                at = 0
                while at < len(names):
                    to = max(at + 1, int(np.searchsorted(edges, edges[at] + PAGE_IDS - size, side="right")) - 1)
                    held.append((ids[edges[at] : edges[to]], lengths[at:to], names[at:to]))
                    size += int(edges[to] - edges[at])
                    at = to
                    if at < len(names) or size >= PAGE_IDS:
                        yield from flush()
        yield from flush()

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange(F.col("id").asc_nulls_last())
        .sortWithinPartitions(F.col("id").asc_nulls_last())
    )
    ordered.mapInArrow(pages, _PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its ids unpacked as `ids`, with its shard and its start there."""
    pages = spark.read.schema(_PAGE).parquet(path)
    return pages.mapInArrow(_read_ids, "shard int, doc_id bigint, start_in_shard bigint, ids array<int>")


def summarize_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: where its ids start in the whole corpus, their number and their CRC-32."""
    pages = spark.read.schema(_PAGE).parquet(path)
    sizes = F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = pages.groupBy("shard").agg(F.sum(sizes).alias("n"))  # a row per file part
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    found = pages.mapInArrow(_read_digests, _DOCS).join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
    return found.select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


@lru_cache(maxsize=2)
def piece_codec(tokenizer: bytes, end_id: int) -> PieceCodec:
    """One codec per worker and tokenizer, with the pieces that it has met."""
    return PieceCodec(tokenizer, end_id)


def _byte_letters() -> dict[int, str]:
    """The character that byte-level BPE writes for each byte: itself if it is visible in Latin-1, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()
#: White space of other kinds than blank, tab, line feed, form feed and carriage return.
_OTHER_SPACE = r"\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A letter or digit before punctuation. An apostrophe is left out, as it begins endings like 's.
_WORD_END = r"([0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([!-&(-/:-@\[-`{-~])"


class PieceCodec:
    """The tokenizer's ids of whole texts, with a memory of pieces.

    Byte-level BPE never joins across a space that a visible character follows, across a line end
    between two of them, or from a word to the punctuation after it. So texts are cut there, all at
    once, and equal pieces are encoded once. Texts with more white space in a row are only cut before
    such spaces. Added tokens such as an end mark may take in text on both sides, so a text that holds one is not cut.
    """

    def __init__(self, tokenizer: bytes, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.model = self.tokenizer.model
        self.end = end_id
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uneven = rf"\s\s|[\x00{_OTHER_SPACE}]"
        self.cut = re.compile(r"(?= \S)")
        # Known pieces, how many ids each has, all their ids, and whether they came again.
        self.known = pa.array([""], pa.large_string())
        self.sizes, self.ids, self.again = np.zeros(1, np.int64), np.zeros(0, np.uint32), np.ones(1, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, end ids included, and the number of ids of each text."""
        pieces, counts = self._pieces(texts.fill_null("").cast(pa.large_string()))
        coded = pieces.dictionary_encode()
        known = self._places(coded.dictionary)[coded.indices.to_numpy()]
        starts, own = np.cumsum(self.sizes) - self.sizes, self.sizes[known]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = self.ids[np.repeat(starts[known] - ends[:-1], own) + np.arange(ends[-1])]
        edges = ends[np.concatenate([[0], np.cumsum(counts)])]
        return np.insert(ids, edges[1:], self.end), np.diff(edges) + 1

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, one after another, and each text's number of pieces."""
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        marked = pc.replace_substring_regex(marked, _WORD_END, "\\1\0\\2")
        pieces = pc.split_pattern(marked, "\0")
        uneven, whole = pc.match_substring_regex(texts, self.uneven), np.zeros(len(texts), dtype=bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        apart = np.flatnonzero(whole | uneven.to_numpy(zero_copy_only=False))
        if len(apart):
            own = [[text] if whole[i] else self.cut.split(text) for i, text in zip(apart, texts.take(apart).to_pylist())]
            order = np.arange(len(texts))
            order[apart] = len(texts) + np.arange(len(apart))
            pieces = pa.concat_arrays([pieces, pa.array(own, pieces.type)]).take(pa.array(order))
        return pieces.flatten(), pc.list_value_length(pieces).to_numpy()

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of some different pieces stands among the known ones, after learning the new ones."""
        if len(self.known) > KEPT:
            kept, ids = self.again, np.repeat(self.again, self.sizes)
            self.known, self.sizes, self.ids = self.known.filter(pa.array(kept)), self.sizes[kept], self.ids[ids]
            self.again = np.arange(len(self.sizes)) < KEPT // 2
        found = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(found.is_null())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        self.again[places[places >= 0]] = True
        places[places < 0] = len(self.known) + np.arange(len(new))
        learned = self._learn(new.to_pylist())
        self.known = pa.concat_arrays([self.known, new])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, learned), dtype=np.int64, count=len(learned))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(learned), dtype=np.uint32)])
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        return places

    def _learn(self, new: list[str]) -> list[list[int]]:
        """Encode pieces: plain words go straight to the merges, the rest through the whole tokenizer."""
        merged, space = self.model.tokenize, _LETTERS[ord(" ")]
        learned, others = [], []
        for piece in new:
            word = piece[1:] if piece[:1] == " " else piece
            if word.isalpha() and word.isascii():
                learned.append([token.id for token in merged(piece.replace(" ", space))])
            elif word.isalpha() and max(word) < "\u0250":
                learned.append([token.id for token in merged(piece.encode().decode("latin-1").translate(_LETTERS))])
            else:
                others.append((len(learned), piece))
                learned.append([])
        encoded = self.tokenizer.encode_batch_fast([piece for _, piece in others], add_special_tokens=False)
        for (at, _), found in zip(others, encoded):
            learned[at] = found.ids
        return learned


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of ids as packed 64-bit words, with minimum, width and start of each block, and exceptions."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, ids[-1] if len(ids) else 0, dtype=np.uint64)
    padded[: len(ids)] = ids
    table = padded.reshape(blocks, BLOCK_IDS)
    minimums = table.min(axis=1) if blocks else np.zeros(0, np.uint64)
    rest = table - minimums[:, None]
    fit = int(BLOCK_IDS * FIT_SHARE)
    typical = np.partition(rest, fit, axis=1)[:, fit] if blocks else np.zeros(0, np.uint64)
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    over = rest >> widths.astype(np.uint64)[:, None] != 0
    places = np.flatnonzero(over)
    values = rest.reshape(-1)[places]
    rest[over] = 0
    lanes = BLOCK_IDS // 64
    starts = np.concatenate([[0], np.cumsum(widths * lanes)])
    packed = np.zeros(starts[-1], dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        rows = rest[chosen].reshape(len(chosen), 64, lanes)
        words = np.zeros((len(chosen), width, lanes), dtype=np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[:, word] |= rows[:, i] << np.uint64(shift)
            if shift + width > 64:
                words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
        packed[starts[chosen][:, None] + np.arange(width * lanes)] = words.reshape(len(chosen), -1)
    return {
        "starts": starts[:-1], "minimums": minimums, "widths": widths, "packed": packed, "places": places, "values": values
    }


def unpack_ids(block: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The first n ids of blocks made by `pack_ids`."""
    starts, widths, packed, lanes = block["starts"], block["widths"], block["packed"], BLOCK_IDS // 64
    rest = np.zeros((len(starts), 64, lanes), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        words = packed[starts[chosen][:, None] + np.arange(width * lanes)].reshape(len(chosen), width, lanes)
        mask = np.uint64((1 << width) - 1)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            value = words[:, word] >> np.uint64(shift)
            if shift + width > 64:
                value = value | words[:, word + 1] << np.uint64(64 - shift)
            rest[chosen, i] = value & mask
    flat = rest.reshape(-1)
    flat[block["places"]] = block["values"]
    flat += np.repeat(block["minimums"].astype(np.uint64), BLOCK_IDS)
    return flat[:n].astype(np.uint32)


def _page_batch(
    shard: int, page: int, first: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    block = pack_ids(ids)
    longs = lambda x: pa.array([np.asarray(x).astype(np.int64)], pa.list_(pa.int64()))
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "page": pa.array([page], pa.int32()),
        "first_id": pa.array([first], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_lengths": longs(lengths),
        "block_starts": longs(block["starts"]),
        "block_minimums": longs(block["minimums"]),
        "block_widths": pa.array([block["widths"].astype(np.int32)], pa.list_(pa.int32())),
        "packed": pa.array([block["packed"].astype("<u8").tobytes()], pa.binary()),
        "exception_places": longs(block["places"]),
        "exception_values": longs(block["values"]),
    }
    return pa.RecordBatch.from_pydict(columns)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, np.ndarray]]:
    """Shard, document ids, starts in the shard, lengths and all ids of each page."""
    for batch in batches:
        for i in range(batch.num_rows):
            cell = lambda name: batch.column(name)[i]
            array = lambda name: cell(name).values.to_numpy()
            lengths = array("doc_lengths")
            block = {
                "starts": array("block_starts"), "minimums": array("block_minimums"), "widths": array("block_widths"),
                "packed": np.frombuffer(cell("packed").as_buffer(), dtype="<u8"),
                "places": array("exception_places"), "values": array("exception_values"),
            }
            starts = cell("first_id").as_py() + np.cumsum(lengths) - lengths
            yield cell("shard").as_py(), cell("doc_ids").as_py(), starts, lengths, unpack_ids(block, int(lengths.sum()))


def _read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, doc_ids, starts, lengths, ids in _read_pages(batches):
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
        columns = [pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(starts), lists]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "start_in_shard", "ids"])


def _read_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, doc_ids, starts, lengths, ids in _read_pages(batches):
        data, ends = memoryview(ids.astype("<u4").tobytes()), (4 * np.cumsum(lengths)).tolist()
        crcs = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends], ends)]
        columns = [
            pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(starts),
            pa.array(lengths), pa.array(crcs, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "start_in_shard", "n_tokens", "ids_crc32"])
