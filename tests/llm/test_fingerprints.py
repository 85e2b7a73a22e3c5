"""Winnowing against a plain version, its guarantee, and the comparison with the next document."""

import hashlib

import numpy as np

from roster_engine.llm.fingerprints import GRAM_BYTES, WINDOW, fingerprint_documents, fingerprints_per_document, winnow
from roster_engine.llm.wordhash import rolling_hashes

TEXT = " ".join(f"{i * i % 991} steps" for i in range(400))


def test_equals_plain_winnowing():
    for text in (TEXT, "abc" * 300, "short", "x" * 131):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes = (rolling_hashes(data, min(GRAM_BYTES, len(data))) >> np.uint64(24)).tolist()
        window = min(WINDOW, len(hashes))
        kept = []
        for i in range(len(hashes) - window + 1):
            part = hashes[i : i + window]
            at = i + max(k for k, h in enumerate(part) if h == min(part))
            if not kept or kept[-1] != at:
                kept.append(at)
        found, positions = winnow(text)
        assert positions.tolist() == kept and found.tolist() == [hashes[k] for k in kept]


def test_shared_passage_is_found():
    passage = TEXT[500 : 500 + WINDOW + GRAM_BYTES - 1]
    assert set(winnow("a" * 300 + passage + "b" * 300)[0]) & set(winnow("c" * 77 + passage + "d" * 200)[0])


def test_short_texts_are_near_their_edited_half(spark):
    texts = ["Bring gloves and water for all", "0123456789" * 4, "The gate on the north side opens at nine, " * 2, "zyxwvutsrqponmlkjihgfedcba" * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprints_per_document(docs).collect()
    assert len(found) == 4 and all(0 < r.near_edited < 1 for r in found)


def test_next_document_by_descending_id(spark):
    texts = {i: TEXT[i * 7 : i * 7 + 40 * (i % 9)] for i in range(60)} | {70: None, 71: TEXT, 72: TEXT}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in fingerprints_per_document(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
    assert found[71].fingerprint == found[72].fingerprint and found[72].near_next == 1
    assert {r.doc_id: len(r.hashes) for r in fingerprint_documents(docs).collect()}[70] == 0
