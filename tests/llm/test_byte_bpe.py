"""Byte-level BPE against the tiktoken library, and its joins against merging from scratch."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from touchpoint.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts: odd white space, other scripts, characters of recent Unicode versions, repetitions.
ODD_TEXTS = [None, "", " ", "\n \t x", "it's we'LL 'd", "<|endoftext|>", "É𝄞 ß\x1c\x85漢字", "͸Ɤ\U00010d40 \U0001c000", "ab" * 4000, "漢" * 3000, " " * 2000]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.ranks_of(byte_bpe.rank_lines()), special_tokens={})


def test_joined_halves_are_the_whole(library):
    encoder, pick = byte_bpe.TreeEncoder(byte_bpe.ranks_of(byte_bpe.rank_lines())), random.Random(5)
    for _ in range(500):
        letters = pick.choice([b"ab", b"the ", b"aeinorst", bytes(range(256))])
        data = bytes(pick.choice(letters) for _ in range(pick.randint(1, 60)))
        cut = pick.randint(0, len(data))
        assert encoder.join(encoder.merged(data[:cut]), encoder.merged(data[cut:])) == encoder.tokens(data) == encoder.merged(data)


def test_short_pieces_merge_together_as_they_do_alone():
    ranks, pick = byte_bpe.ranks_of(byte_bpe.rank_lines()), random.Random(8)
    alone, together = byte_bpe.TreeEncoder(ranks), byte_bpe.ShortPieces(ranks)
    letters = [b"ab", b"the ", b"aeinorst", bytes(range(256))]
    pieces = [b"", b"\0", b"a\0", *[bytes(pick.choices(pick.choice(letters), k=pick.randint(1, byte_bpe.SHORT_BYTES))) for _ in range(3000)]]
    ids, counts = together(pieces)
    expected = [[ranks[t] for t in alone.merged(p)] for p in pieces]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_ids_stay_right_when_the_memory_of_pieces_is_emptied(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMORY_PIECES", 5)
    monkeypatch.setattr(byte_bpe, "PIECES_AT_ONCE", 3)
    encoder = byte_bpe.TextEncoder((byte_bpe.rank_lines(), byte_bpe.split_pattern(byte_bpe.FIRST_PLANE), byte_bpe.split_pattern(0x10FFFF)))
    texts = [t or "" for t in ODD_TEXTS]
    for run in (texts, texts[::-1], ["", ""], texts):
        ids, counts = encoder(run)
        expected = [library.encode_ordinary(t) for t in run]
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_ids_and_bytes_equal_the_library(spark, library):
    pick = random.Random(3)
    texts = ODD_TEXTS + ["".join(pick.choice("abcdeé '\n1漢😀") for _ in range(pick.randint(1, 300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids int, _ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode() and row["_ids"] == "kept"
    assert byte_bpe.encode(docs.limit(0)).count() == 0


def test_document_digests(spark, tmp_path, library):
    import hashlib

    texts = ["two words", None, "tail  "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in byte_bpe.document_tokens(spark, str(tmp_path)).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]] or "")
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((texts[row["doc_id"]] or "").encode()))
