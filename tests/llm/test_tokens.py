"""Token ids against the libraries, and round trips of the packed files."""

import itertools
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roster_engine.llm import pieces, token_files
from roster_engine.llm.storage import scratch_path

TEXTS = st.text(alphabet=st.sampled_from("  \n\tabehtTHE'sß é12.,%中😀▁\x00\x0b\x1c\xa0\u3000​"), max_size=60)


@cache
def piece_coders():
    with open(pieces.model_path(), "rb") as f:
        model = f.read()
    return sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_pieces_equal_the_library(text):
    library, codec = piece_coders()
    ids = codec.encode([text]).to_pylist()[0]
    assert ids == [*library.encode(text), library.eos_id()]
    assert codec.decode(ids) == library.decode(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_token_ids_equal_the_library(texts):
    with open(token_files.tokenizer_path(), "rb") as f:
        data = f.read()
    library = Tokenizer.from_str(data.decode())
    ids, lengths = token_files.piece_codec(data, 0).encode(pa.array(texts, pa.string()))
    wanted = [[*library.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert ids.tolist() == sum(wanted, [])
    assert lengths.tolist() == [len(w) for w in wanted]


def test_texts_with_an_added_token_equal_the_library():
    """The texts are made up; some hold the tokenizer's own end mark."""
    with open(token_files.tokenizer_path(), "rb") as f:
        data = f.read()
    library, codec = Tokenizer.from_str(data.decode()), token_files.PieceCodec(data, 0)
    parts = ["<|endoftext|>", "<|endof", "text|>", " ", "\n", "the", " end"]
    texts = [" <|endoftext|>", "the end", *map("".join, itertools.product(parts, repeat=4))]
    ids, lengths = codec.encode(pa.array(texts))
    wanted = [[*found.ids, 0] for found in library.encode_batch(texts, add_special_tokens=False)]
    assert wanted[0] == [220, 50256, 0]
    assert ids.tolist() == list(itertools.chain.from_iterable(wanted))
    assert lengths.tolist() == [len(w) for w in wanted]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_257, 2**32])
def test_packed_blocks_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, min(top, 300), n, dtype=np.uint64)
    ids[::50] = top - 1  # outliers
    assert np.array_equal(token_files.unpack_ids(token_files.pack_ids(ids.astype(np.uint32)), n), ids)


def test_files_hold_all_ids_in_document_order(spark):
    texts = {i: f"Text number {i}, " * (i % 7) for i in range(200, 0, -1)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, token_files.tokenizer_path())
    library, start = Tokenizer.from_file(token_files.tokenizer_path()), 0
    stored = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    for r in token_files.summarize_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert stored[r.doc_id] == ids
        start += len(ids)


def test_decoding_apart_gives_the_same_texts(spark):
    docs = spark.createDataFrame([(1, "Two  words\nü 😀"), (2, None), (3, "plain text")], "doc_id long, text string")
    encoded = pieces.encode_pieces(docs, pieces.model_path(), decode=True)
    again = pieces.decode_pieces(encoded.withColumnRenamed("decoded", "first"), pieces.model_path())
    found = {r.doc_id: (r["first"], r.decoded) for r in again.collect()}
    assert found == {1: ("Two  words\nü 😀",) * 2, 2: ("", ""), 3: ("plain text",) * 2}
