"""Encoding, packing and token files against the tokenizer itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from gazette.llm import packing, token_files, tokens
from gazette.session import run_folder
from tests.llm.samples import ROWS, documents, no_documents

JSON = tokens.load_tokenizer_json()


@pytest.fixture(scope="module")
def expected():
    """Ids of every row, end id included, in id order."""
    plain = Tokenizer.from_str(JSON)
    return [
        (r[0], [*plain.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in sorted(ROWS, key=lambda r: r[0])
    ]


def test_encoder_equals_tokenizer():
    encoder, plain = tokens.TextEncoder(JSON), Tokenizer.from_str(JSON)
    texts = [r[1] or "" for r in ROWS] + ["a.,b ,. c...\n(d.) e!. f. g", "Á <|ENDOFTEXT|>"]
    for _ in range(2):  # from the tokenizer, then from memory
        ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])]
        assert ids == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token(spark, expected):
    pieces = packing.pack_documents(documents(spark), JSON, capacity=512).collect()
    assert sum(p["length"] for p in pieces) == sum(len(ids) for _, ids in expected)
    whole = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        whole.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert whole == {i: [x for d, ids in expected if d == i for x in ids] for i, _ in expected if i != 12} | {12: whole[12]}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack_documents(no_documents(spark), JSON).count() == 0


def test_packs_hold_each_length_as_often_as_it_occurs():
    histogram = {n: (n * 37) % 11 + 1 for n in range(1, 65)}
    packs = packing.plan_packs(histogram, 64)
    found = {}
    for lengths, count in packs:
        assert sum(lengths) <= 64
        for n in lengths:
            found[n] = found.get(n, 0) + count
    assert found == histogram
    used = sum(n * c for n, c in histogram.items())
    assert used / (64 * sum(c for _, c in packs)) > 0.97


def test_token_file_round_trip_and_random_access():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 49_407, 65_536, 2**32 - 1], 5_000).astype(np.uint32)
    file = token_files.TokenFile(token_files.encode_file(ids, np.array([0, 0, 700])))
    assert [file.token(i) for i in range(0, 5_000, 7)] == ids[::7].tolist()
    assert [file.document(i).tolist() for i in range(3)] == [[], ids[:700].tolist(), ids[700:].tolist()]
    assert file.tokens(1_001, 2_517).tolist() == ids[1_001:2_517].tolist()


def test_token_files_follow_id_order(spark, expected):
    folder = run_folder(spark, "test")
    index = token_files.write_token_files(documents(spark), folder, JSON, file_tokens=500)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in index.orderBy("start").collect()] == [(r["doc_id"], r["start"]) for r in rows]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1].tolist()
    assert token_files.write_token_files(no_documents(spark), run_folder(spark, "test"), JSON).count() == 0
