"""Byte-pair encoding and decoding as streaming transducers with bounded memory.

Encoding. The tokens of a longer text agree with those of its prefix except
near the prefix's end, so tokens can be emitted while the text is read. For
every prefix the encoder keeps only its last token: the one token that ends
there and stays apart from the last token before it (two tokens stay apart
if encoding their joined text gives the same two). No token is longer than
``lookahead``, so every later encoding passes through one of the last
``lookahead`` prefixes; what all of them share can no longer change and is
emitted. Memory depends on the merge list, not on the length of the text.

Decoding. Every id contributes its bytes to an incremental UTF-8 decoder,
which gives out characters as soon as they are complete.

Encoded runs between white space and their decoded text are remembered up to
a fixed number, since words repeat.

Defined cases: a null or empty text has no tokens and decodes to an empty
text; special tokens written in a text become their ids, as the tokenizers
library does.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchpoint.llm.common import broadcast_source, limit_batches, once_per_worker

#: Remembered words per worker process.
MEMORY_WORDS = 600_000
#: Words of a text handled at a time.
WORDS_AT_ONCE = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
#: A rank after all merges.
NEVER = 1 << 60

_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_SPLIT_ALSO_AT = re.compile("[\x1c-\x1f]")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word-level file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def lowered(word: str) -> str:
    """A word composed and in lower case, letter by letter as the tokenizers library does it."""
    return unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


class Memory(dict):
    """Results by key, made when first asked for; emptied when full."""

    def __init__(self, make: Callable, limit: int = MEMORY_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Encoder:
    """Streaming encoder for a byte-level BPE file with a suffix at word ends."""

    def __init__(self, source: str):
        file = json.loads(source)
        model = file["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._characters = str.maketrans(dict(enumerate(byte_characters())))
        tokens = [t for t in self.ids if t not in self.special]
        #: Tokens inside a word, and at its end (without the suffix), with their ids.
        self.inner = {t: self.ids[t] for t in tokens if not t.endswith(self.suffix)}
        self.final = {t.removesuffix(self.suffix): self.ids[t] for t in tokens if t.endswith(self.suffix)}
        #: Characters after which the tokens before them can no longer change.
        self.lookahead = max(map(len, [*self.inner, *self.final]))
        made = {left + right: (left, right) for left, right in self.ranks}
        self._right_edge = Memory(lambda token: self._edge(token, made, 1))
        self._left_edge = Memory(lambda token: self._edge(token, made, 0))
        for token, (left, right) in made.items():  # tokens that no text is encoded to
            if self._joined(left, right, self.ranks[left, right]):
                (self.final if token.endswith(self.suffix) else self.inner).pop(token.removesuffix(self.suffix))
        #: The longest token by its last three characters: where to begin looking.
        self._inner_reach, self._final_reach = self._reach(self.inner), self._reach(self.final)
        self._apart = Memory(lambda pair: not self._joined(*pair))
        self._piece = Memory(lambda piece: tuple(self.stream(piece.encode().decode("latin-1").translate(self._characters))))
        self.word = Memory(self._word)

    @staticmethod
    def _reach(tokens: Iterable[str]) -> dict[str, int]:
        reach: dict[str, int] = {}
        for token in tokens:
            if len(token) > 2:
                reach[token[-3:]] = max(len(token), reach.get(token[-3:], 0))
        return reach

    def _edge(self, token: str, made: dict[str, tuple[str, str]], side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one edge of a token while it is merged, each with the rank that ends it."""
        until, symbols = NEVER, []
        while True:
            symbols.append((token, until))
            if token not in made:
                return symbols
            until = self.ranks[made[token]]
            token = made[token][side]

    def _joined(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether a merge of rank under ``before`` crosses the border of two tokens.

        Merges run by rank, and among equals from the left, so a crossing merge
        happens if its rank comes before whatever ends either of its symbols.
        """
        for x, end_x in self._right_edge[left]:
            for y, end_y in self._left_edge[right]:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < min(end_x, before) and rank <= end_y:
                    return True
        return False

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of one word, given as byte characters, each emitted once it is stable."""
        # last[i]: the last token of the encoding of text[:i]; tokens up to ``done`` were emitted.
        text, last, done = "", [""], 0
        inner, apart, reach, lookahead = self.inner, self._apart, self._inner_reach, self.lookahead
        for character in characters:
            if text:  # the character before was not the word's last
                end = len(text)
                longest = reach.get(text[-3:], 2)
                for start in range(end - longest if end > longest else 0, end):
                    token = text[start:]
                    if token in inner and (not (start or done) or (last[start] and apart[last[start], token])):
                        last.append(token)
                        break
                if end >= 4 * lookahead:
                    stable = self._stable(last, done)
                    yield from self._back(last, stable, done)
                    if stable > done:  # the last stable token stays, as it decides what may follow
                        done = len(last[stable])
                        text, last = text[stable - done :], [""] * done + last[stable:]
            text += character
        end = len(text)
        for start in range(max(0, end - self._final_reach.get(text[-3:], 2)), end):
            token = text[start:]
            if token in self.final and (not (start or done) or (last[start] and apart[last[start], token + self.suffix])):
                yield from self._back(last, start, done)
                yield self.final[token]
                break

    def _stable(self, last: list[str], done: int) -> int:
        """The prefix through which the encodings of all longer texts pass."""
        ends = set(range(len(last) - self.lookahead, len(last)))
        while len(ends) > 1:
            longest = max(ends)
            ends.remove(longest)
            ends.add(max(done, longest - len(last[longest])))
        return ends.pop()

    def _back(self, last: list[str], end: int, done: int) -> list[int]:
        """The ids up to ``end`` that were not emitted before."""
        ids = []
        while end > done:
            ids.append(self.inner[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        if word in self.special:
            return (self.special[word],)
        return tuple(i for piece in self._pieces(lowered(word)) for i in self._piece[piece])

    def runs(self, text: str | None, of: Memory | None = None) -> Iterator:
        """Ids of a text (or what ``of`` holds), one run for each stretch without white space or special tokens."""
        if not text:
            return
        word = (self.word if of is None else of).__getitem__
        parts = self._special.split(text) if self._special and any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                yield word(part)
            elif _SPLIT_ALSO_AT.search(part):
                yield from filter(None, map(word, filter(None, _SPACES.split(part))))
            else:
                yield from map(word, part.split())


class Decoder:
    """Text from ids: every id's bytes go through an incremental UTF-8 decoder."""

    def __init__(self, source: str):
        file = json.loads(source)
        names = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        suffix = file["model"]["end_of_word_suffix"] or ""
        special = {t["id"] for t in file["added_tokens"]}
        #: As the file says: without a decoder, vocabulary entries joined by spaces.
        self.entries = {i: t.encode() for i, t in names.items()}
        #: As a reader wants it: the original bytes, with a space after every word.
        self.plain = {
            i: t.encode() if i in special else bytes(byte_of[c] for c in t.removesuffix(suffix)) + b" " * t.endswith(suffix) for i, t in names.items()
        }

    def stream(self, ids: Iterable[int], plain: bool = False) -> Iterator[str]:
        """Pieces of text, each given out as soon as its characters are complete."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table, gap = (self.plain, b"") if plain else (self.entries, b" ")
        between = b""
        for i in ids:
            yield state.decode(between + table[i])
            between = gap
        yield state.decode(b"", True)


def _helpers(source: str) -> tuple[Encoder, Memory]:
    """An encoder, and each word's number of ids, its ids as written and the text they decode to."""
    encoder, decoder = Encoder(source), Decoder(source)

    def describe(word: str) -> tuple[int, str, str]:
        ids = encoder._word(word)
        return len(ids), " ".join(map(str, ids)), "".join(decoder.stream(ids))

    return encoder, Memory(describe)


def _digests(encoder: Encoder, words: Memory, text: str | None) -> tuple[int, str, str]:
    """Number of tokens, digest of the ids and of the decoded text, a block of words at a time."""
    count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()
    runs = filter(itemgetter(0), encoder.runs(text, words))
    while block := list(islice(runs, WORDS_AT_ONCE)):
        gap = " " if count else ""
        sizes, written, surfaces = zip(*block)
        count += sum(sizes)
        ids.update((gap + " ".join(written)).encode())
        decoded.update((gap + " ".join(surfaces)).encode())
    return count, ids.hexdigest(), decoded.hexdigest()


def encode_and_decode(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` without its text, with the token count and digests of its ids and of the text decoded from them."""
    limit_batches(docs.sparkSession)
    source = broadcast_source(docs.sparkSession, tokenizer_json(path))
    kept = [f for f in docs.schema if f.name != text]
    made = ["n_tokens", "ids_sha256", "decoded_sha256"]
    kept = [f for f in kept if f.name not in made]
    schema = StructType([*kept, StructField(made[0], LongType()), StructField(made[1], StringType()), StructField(made[2], StringType())])
    names = [f.name for f in kept]

    def digest(batches):
        encoder, words = once_per_worker(source, _helpers)
        for batch in batches:
            found = [_digests(encoder, words, t.as_py()) for t in batch.column(names.index(text) if text in names else len(names))]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))] if found else [pa.array([], k) for k in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *columns], names=[*names, *made])

    return docs.select(*[f"`{n}`" for n in names], f"`{text}`").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
