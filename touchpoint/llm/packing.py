"""Packing of tokenized texts into fixed-length sequences with bounded space.

Every partition keeps a fixed number of open windows. A text's whole windows
are emitted as they are; its rest goes to the open window it fills best. If
it fits none and no more may be opened, the fullest window is topped up with
the head of the rest and emitted. At the end of a partition its open windows
are poured together, which leaves one partial window; those of many
partitions are poured together in turn. So almost no padding remains, memory
is constant, and texts move nowhere: only the few leftover pieces do.

Defined cases: a null or empty text is one end token; a text longer than a
window spans several; repeated rows are packed each on its own; an empty
table gives no sequence.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm.bpe import Memory, byte_characters, lowered, tokenizer_json
from touchpoint.llm.common import broadcast_source, limit_batches, once_per_worker, stored

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 16
END_TOKEN = 1
#: Remembered words per worker process.
MEMORY_WORDS = 800_000
#: Partitions whose leftovers one task pours together.
PARTITIONS_POURED = 256
_ID_BYTES = 4
_SPLIT_ALSO_AT = re.compile("[\x1c-\x1f]")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Ids of texts as little-endian bytes, by the tokenizers library, each distinct word encoded once.

    Words are prepared here as the tokenizer file says and go straight to the
    library's model, at about a third of the cost of its whole encoding step.
    """

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        file = json.loads(source)
        self.special = [t["content"] for t in file["added_tokens"]]
        self._pieces = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._characters = str.maketrans(dict(enumerate(byte_characters())))
        self._tokenize = self.tokenizer.model.tokenize
        self.known = Memory(self._word, MEMORY_WORDS)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            return self._whole(word)
        pieces = self._pieces(lowered(word))
        if not (word.isascii() and word.isprintable()):  # these characters stand for their own bytes
            pieces = [p.encode().decode("latin-1").translate(self._characters) for p in pieces]
        return pack_ids([token.id for piece in pieces for token in self._tokenize(piece)])

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SPLIT_ALSO_AT.search(text):  # Python splits here, the tokenizer does not
            return self._whole(text)
        return b"".join(map(self.known.__getitem__, text.split()))


@dataclass
class Piece:
    row_id: int
    start: int
    ids: bytes
    row_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * _ID_BYTES
        return Piece(self.row_id, self.start, self.ids[:at], self.row_tokens), Piece(self.row_id, self.start + tokens, self.ids[at:], self.row_tokens)

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece)


class Packer:
    """Bounded-space packing of pieces, in the order in which they come."""

    def __init__(self, size: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS):
        self.size, self.most = size, open_windows
        self.open: list[Window] = []

    def put(self, piece: Piece) -> Iterator[Window]:
        """Place a piece; gives the windows that this fills."""
        while len(piece) >= self.size:
            head, piece = piece.cut(self.size)
            yield Window([head], self.size)
        while len(piece):
            fitting = [w for w in self.open if w.used + len(piece) <= self.size]
            if fitting:
                best = max(fitting, key=lambda w: w.used)
                best.add(piece)
                piece = piece.cut(len(piece))[1]
            elif len(self.open) < self.most:
                self.open.append(best := Window([piece], len(piece)))
                return
            else:
                best = max(self.open, key=lambda w: w.used)
                head, piece = piece.cut(self.size - best.used)
                best.add(head)
            if best.used == self.size:
                self.open.remove(best)
                yield best

    def leftovers(self) -> list[Window]:
        """The open windows poured together: all full but the last."""
        return pour([p for w in sorted(self.open, key=lambda w: -w.used) for p in w.pieces], self.size)


def pour(pieces: list[Piece], size: int) -> list[Window]:
    """Pieces one after another, cut at the ends of windows."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece):
            if not windows or windows[-1].used == size:
                windows.append(Window())
            head, piece = piece.cut(min(len(piece), size - windows[-1].used))
            windows[-1].add(head)
    return windows


_SCHEMA = "row_id long, start long, length long, ids_crc32 long, row_tokens long, sequence_id long, offset long, ids binary"


def _rows(windows: list[tuple[int, Window, bool]]) -> pa.RecordBatch:
    """One row per piece; only pieces of windows still to be poured carry their ids."""
    rows: list[tuple] = []
    for sequence, window, carry in windows:
        offset = 0
        for p in window.pieces:
            rows.append((p.row_id, p.start, len(p), zlib.crc32(p.ids), p.row_tokens, sequence, offset, p.ids if carry else None))
            offset += len(p)
    columns = list(zip(*rows)) or [()] * 8
    names = [x.split(" ")[0] for x in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)


def pack(docs: DataFrame, row_id: str = "doc_id", text: str = "text", path: str | None = None, size: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a text: where its tokens lie in the text and in which sequence."""
    limit_batches(docs.sparkSession)
    source = broadcast_source(docs.sparkSession, tokenizer_json(path))

    def place(batches):
        ids_of, packer = once_per_worker(source, WordIds), Packer(size, open_windows)
        end = pack_ids([END_TOKEN])
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            full = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(value.as_py()) + end
                for window in packer.put(Piece(key, 0, ids, len(ids) // _ID_BYTES)):
                    full.append(((part << 32) + made, window, False))
                    made += 1
            yield _rows(full)
        last = packer.leftovers()
        yield _rows([((part << 32) + made + i, w, w.used < size) for i, w in enumerate(last)])

    def pour_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["sequence_id"], r["offset"]))
        windows = pour([Piece(r["row_id"], r["start"], r["ids"], r["row_tokens"]) for r in rows], size)
        # Ids below zero belong to poured windows alone.
        first = -(key[0].as_py() + 1) << 32
        return pa.Table.from_batches([_rows([(first + i, w, False) for i, w in enumerate(windows)])])

    pieces = stored(docs.select(F.col(row_id).cast("long").alias("row_id"), F.col(text).alias("text")).mapInArrow(place, _SCHEMA), "packed")
    open_ones = pieces.where("ids is not null")
    group = F.shiftright(F.col("sequence_id"), 32) / PARTITIONS_POURED
    poured = open_ones.groupBy(F.floor(group).alias("group")).applyInArrow(pour_group, _SCHEMA)
    placed = pieces.where("ids is null").unionByName(poured).drop("ids")
    return placed.withColumnsRenamed({"row_id": row_id, "row_tokens": "doc_tokens"})


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
