"""Byte-level BPE by tree reduction: texts of any length from the encodings of their halves.

Encoding. The tokens of two neighbouring strings join into those of the whole
string, and the joining is associative, so a string is encoded by halving it
down to a few bytes and joining upwards. A join re-encodes a window around the
seam. A sequence of tokens is the right encoding exactly if every two
neighbours in it encode to themselves. So once the window's first and last
tokens are those that stood there before, no token outside can change. Until
then the window grows to the left, or moves on to the right.

A text is first split into words, numbers, signs and white space, and every
piece is encoded by itself. Pieces repeat, so their ids are remembered up to a
fixed number. Most new pieces are short words: those of many texts are merged
together, one join in each of them at a time, and only longer ones are halved.

Decoding. The bytes of a sequence are those of its halves, one after the other.

Defined cases: a null or empty text has no ids; ids that are null decode to no
bytes; text that looks like a special token is ordinary text; other columns
pass through, and one that has the name of the result is replaced.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType

from touchpoint.llm.bpe import NEVER, Memory
from touchpoint.llm.common import broadcast_source, limit_batches, once_per_worker

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text splits into pieces, with the classes that ``split_pattern`` fills in.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
#: Last character of the first plane. Few texts go beyond it, and classes without the rest are searched much faster.
FIRST_PLANE = 0xFFFF
#: Strings up to this many bytes are merged directly.
LEAF_BYTES = 6
#: Pieces up to this many bytes are merged many at once.
SHORT_BYTES = 24
#: Short pieces merged together, and characters of text encoded together, which bounds a worker's memory.
PIECES_AT_ONCE = 10_000
TEXT_AT_ONCE = 4_000_000
#: Remembered pieces, and remembered windows, per worker process.
MEMORY_PIECES = 600_000
#: Ids that are decoded without halving them further.
LEAF_IDS = 4096


def rank_lines(path: str | None = None) -> bytes:
    """The rank file's content; by default the one for English in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def ranks_of(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def split_pattern(last: int) -> str:
    """``PIECES`` with the letters, digits and white space up to ``last`` of the tiktoken library's own Unicode version.

    The library is asked which characters belong to a class, because Python's
    tables may be of another version and then split rare characters differently.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))

    def members(name: str) -> str:
        found = tiktoken.Encoding(name, pat_str=rf"\{name}", mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(everything)
        ranges = [[c for _, c in run] for _, run in groupby(enumerate(map(ord, bytes(found).decode())), lambda x: x[1] - x[0])]
        return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in ranges)

    return PIECES.replace("{L}", members("p{L}")).replace("{N}", members("p{N}")).replace("{s}", members("s"))


class TreeEncoder:
    """Tokens of byte strings under given ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._remembered = Memory(self.merged, MEMORY_PIECES)

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens by the definition: again and again, join the neighbours of lowest rank, from the left."""
        rank, parts = self.ranks.get, [data[i : i + 1] for i in range(len(data))]
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring strings as one."""
        if not left:
            return right
        left = left.copy()
        for at, token in enumerate(right):
            before = 1
            while True:
                window = self._remembered[b"".join(left[-before:]) + token]
                if before >= len(left) or window[0] == left[-before]:
                    break
                before *= 2
            left[-before:] = window
            if window[-1] == token:
                return left + right[at + 1 :]
        return left

    def tokens(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self._remembered[data]
        half = len(data) // 2
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def ids(self, piece: bytes) -> list[int]:
        """A whole piece that is itself a token stays one, whatever its merges."""
        known = self.ranks.get(piece)
        return [known] if known is not None else [self.ranks[t] for t in self.tokens(piece)]


class ShortPieces:
    """Ids of many short byte strings at once, each merged by the definition."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([(a * (self.none + 1) + b, rank) for a, b, rank in halves if a is not None and b is not None], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs, self.joined = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], self.none)
        self.bytes_joined = self.rank(self.bytes[:, None], self.bytes)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, ``none`` if they make none."""
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.none)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # A row for each piece, with a column that holds no token before it and one after it.
        width = int(sizes.max(initial=1)) + 2
        letters = np.array(pieces, f"S{width - 2}").view(np.uint8).reshape(len(pieces), width - 2)
        column = np.arange(width)
        left = (column > 0) & (column <= sizes[:, None])
        tokens, ranks = np.full(left.shape, self.none), np.full(left.shape, self.none)
        tokens[:, 1:-1] = np.where(left[:, 1:-1], self.bytes[letters], self.none)
        ranks[:, 1:-2] = np.where(left[:, 2:-1], self.bytes_joined[letters[:, :-1], letters[:, 1:]], self.none)
        before, after = np.tile(column - 1, (len(pieces), 1)), np.tile(column + 1, (len(pieces), 1))
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            token = ranks[rows, at]
            more = token < self.none
            rows, at, token = rows[more], at[more], token[more]
            taken = after[rows, at]
            following, previous = after[rows, taken], before[rows, at]
            tokens[rows, at], left[rows, taken], ranks[rows, taken] = token, False, self.none
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self.rank(token, tokens[rows, following])
            ranks[rows, previous] = self.rank(tokens[rows, previous], token)
        return tokens[left], left.sum(axis=1)


class Numbers(dict):
    """A number for every piece, in the order of their first sight; ``new`` lists those seen lately."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Ids of whole texts. Those of the pieces lie one after the other in ``ids``, and are found by the pieces' numbers."""

    def __init__(self, source: tuple[bytes, str, str]):
        lines, usual, full = source
        self.usual, self.full = re.compile(usual).findall, re.compile(full).findall
        self.beyond = re.compile(f"[^\0-{chr(FIRST_PLANE)}]").search
        self.ranks = ranks_of(lines)
        self.long, self.short = TreeEncoder(self.ranks).ids, ShortPieces(self.ranks)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Append the ids of new pieces."""
        parts, sizes = [self.ids], []
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[first : first + PIECES_AT_ONCE]
            # A whole piece that is itself a token stays one, whatever its merges.
            alone = {i: [self.ranks[p]] if p in self.ranks else self.long(p) for i, p in enumerate(part) if len(p) > SHORT_BYTES or p in self.ranks}
            ids, counts = self.short([b"" if i in alone else p for i, p in enumerate(part)])
            if alone:
                places = np.repeat(np.cumsum(counts)[list(alone)], [len(x) for x in alone.values()])
                ids = np.insert(ids, places, [i for x in alone.values() for i in x])
                counts[list(alone)] = [len(x) for x in alone.values()]
            parts.append(ids.astype(np.int32))
            sizes.append(counts)
        if sizes:
            self.ids = np.concatenate(parts)
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes)))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        if len(self.numbers) >= MEMORY_PIECES:
            self.forget()
        number = self.numbers.__getitem__
        split = ((self.full if self.beyond(t) else self.usual)(t) for t in texts)
        found = [np.fromiter(map(number, pieces), np.int64, len(pieces)) for pieces in split]
        new, self.numbers.new = self.numbers.new, []
        self.learn([piece.encode() for piece in new])
        pieces = np.concatenate(found)
        starts = self.ends[pieces]
        counts = self.ends[pieces + 1] - starts
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([0, *map(len, found)])])


def _together(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of at most ``TEXT_AT_ONCE`` characters; a longer text alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > TEXT_AT_ONCE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class TreeDecoder:
    def __init__(self, lines: bytes):
        ranks = ranks_of(lines)
        self.tokens = np.full(max(ranks.values()) + 1, None)
        self.tokens[list(ranks.values())] = list(ranks)

    def __call__(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(self.tokens[ids.view(np.uint32)].tolist())
        half = len(ids) // 2
        return self(ids[:half]) + self(ids[half:])


def _with_column(docs: DataFrame, source: str, made: str, kind: DataType, work) -> DataFrame:
    """``docs`` with ``work(batches' column source)`` as the column ``made``."""
    limit_batches(docs.sparkSession)
    kept = [f for f in docs.schema if f.name != made]
    names = [f.name for f in kept]

    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], work(batch.column(len(names)))], names=[*names, made])

    columns = [F.col(f"`{n}`") for n in names]
    return docs.select(*columns, F.col(f"`{source}`").alias(made)).mapInArrow(add, StructType(kept).add(made, kind))


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text."""
    source = broadcast_source(docs.sparkSession, (rank_lines(path), split_pattern(FIRST_PLANE), split_pattern(sys.maxunicode)))

    def encoded(texts: pa.Array) -> pa.Array:
        encoder = once_per_worker(source, TextEncoder)
        found = [encoder(run) for run in _together([t.as_py() or "" for t in texts])]
        ids, counts = map(np.concatenate, zip((np.zeros(0, np.int32), np.zeros(1, np.int64)), *found))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids))

    return _with_column(docs, text, ids, ArrayType(IntegerType()), encoded)


def decode(docs: DataFrame, ids: str = "ids", decoded: str = "decoded", path: str | None = None) -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for."""
    source = broadcast_source(docs.sparkSession, rank_lines(path))

    def joined(rows: pa.Array) -> pa.Array:
        decoder = once_per_worker(source, TreeDecoder)
        return pa.array([decoder(r.values.to_numpy()) if r.is_valid else b"" for r in rows], pa.binary())

    return _with_column(docs, ids, decoded, BinaryType(), joined)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them."""
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
