"""Language identification by prediction by partial matching (PPM) over bytes.

For every language a tree of byte contexts of up to three bytes is learned
from labelled texts and then frozen. In a context, a byte seen there costs
its share of the counts; the remaining (escape) probability goes to unseen
bytes in proportion to the next shorter context's distribution. Each
context thus holds a proper distribution, and a text's score under a
language is its exact code length in bits. The shortest code wins.

The trees are small (bounded by ``SAMPLE_ROWS`` texts per language and a
minimum count per context), so they travel to the tasks inside the function;
texts are scored whole where they lie, without a shuffle.

Defined cases: a null, empty or letterless text gets ``und`` with score 0;
repeated rows get equal results; ties go to the alphabetically first
language; without any labelled text every row is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from touchpoint.llm.common import broadcast_model, limit_batches, model_of, sample_per_group
from touchpoint.llm.textbytes import flat, slices

UNDETERMINED = "und"
#: Texts learned from per language, chosen by a hash of their id.
SAMPLE_ROWS = 400
#: Occurrences that a context of two or three bytes needs to be kept.
MIN_CONTEXT = 40
_START = 32
#: A-Z count as a-z, so that headings in capitals read like prose.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``symbols`` maps a byte to its symbol (0: never seen in learning).
    ``context`` maps the last three symbols to the longest kept context.
    ``bits[context * n_symbols + symbol]`` is the code length per language.
    """

    languages: list[str]
    symbols: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each row's text takes under each language."""
        n = int(self.symbols.max()) + 1
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return out
        symbol = self.symbols[_FOLDED[data]].astype(np.int32)
        last = np.full((3, len(data)), self.symbols[_START], np.int32)
        for back in (1, 2, 3):
            last[back - 1, back:] = symbol[:-back]
            for shift in range(back):  # a text's first bytes have no context in the row before
                at = offsets[:-1] + shift
                last[back - 1, at[at < offsets[1:]]] = self.symbols[_START]
        costs = self.bits[self.context[(last[2] * n + last[1]) * n + last[0]] * n + symbol]
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        out[filled] = np.add.reduceat(costs, offsets[filled], axis=0, dtype=np.float64)
        return out


def _byte_runs(batches):
    """Counts of all runs of one to four bytes (with their context) per language, batch by batch."""
    for batch in batches:
        texts = batch.to_pandas()
        for language, group in texts.groupby("language"):
            data, offsets = flat(pa.array(group["text"]))
            padded = np.concatenate([x for i in range(len(offsets) - 1) for x in (np.full(3, _START, np.uint8), data[offsets[i] : offsets[i + 1]])])
            padded = _FOLDED[padded]
            real = np.ones(len(padded), bool)
            for i, at in enumerate(offsets[:-1]):
                real[at + 3 * i : at + 3 * i + 3] = False
            wide = padded.astype(np.uint32)
            runs = (wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24)[real[3:]]
            values, counts = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(values), "run": values.astype(np.int64), "n": counts})


def learn(labelled: DataFrame, text: str, language: str, order_by: Column, sample_rows: int = SAMPLE_ROWS, min_context: int = MIN_CONTEXT) -> ContextTrees | None:
    """Trees from at most ``sample_rows`` whole texts per language; None if there is no text."""
    limit_batches(labelled.sparkSession)
    texts = labelled.select(F.col(language).alias("language"), F.col(text).alias("text"), order_by.alias("pick")).where("language is not null and text <> ''")
    sample = sample_per_group(texts, "language", "pick", sample_rows).select("language", "text")
    runs = sample.mapInArrow(_byte_runs, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n")).toPandas()
    if runs.empty:
        return None
    languages = sorted(runs["language"].unique())
    owner = np.searchsorted(languages, runs["language"].to_numpy().astype(str))
    return _trees(languages, owner, runs["run"].to_numpy(np.int64), runs["n"].to_numpy(np.float64), min_context)


def _trees(languages: list[str], owner: np.ndarray, run: np.ndarray, n: np.ndarray, min_context: int) -> ContextTrees:
    seen = np.unique(np.concatenate([run >> shift & 255 for shift in (0, 8, 16, 24)]))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    parts = [symbols[run >> shift & 255].astype(np.int64) for shift in (0, 8, 16, 24)]
    counts = np.full((size, len(languages)), 0.5)
    np.add.at(counts, (parts[0], owner), n)
    levels = [(counts / counts.sum(0))[None]]
    context = np.zeros(size**3, np.int32)
    total = 1
    for depth in (1, 2, 3):
        code = sum(parts[k] * size ** (k - 1) for k in range(1, depth + 1))
        kept, place = np.unique(code, return_inverse=True)
        enough = np.bincount(place, n) >= (min_context if depth > 1 else 1)
        new = np.cumsum(enough) - 1
        rows = enough[place]
        kept = kept[enough]
        counts = np.zeros((len(kept), size, len(languages)))
        np.add.at(counts, (new[place[rows]], parts[0][rows], owner[rows]), n[rows])
        # The parent is the context without its oldest byte: what the lookup holds so far.
        parent = np.concatenate(levels)[context[kept]]
        known = counts > 0
        amount, distinct = counts.sum(1, keepdims=True), known.sum(1, keepdims=True)
        unseen = (parent * ~known).sum(1, keepdims=True)
        escape = np.where(unseen > 0, distinct, 0)
        spread = np.where(known, counts, escape * parent / np.where(unseen > 0, unseen, 1)) / np.maximum(amount + escape, 1)
        levels.append(np.where(amount > 0, spread, parent))
        ids = (total + np.arange(len(kept))).astype(np.int32)
        whole = context.reshape(-1, size**depth)
        whole[:, kept] = ids
        total += len(kept)
    bits = -np.log2(np.concatenate(levels)).reshape(-1, len(languages))
    return ContextTrees([str(x) for x in languages], symbols, context, bits.astype(np.float32))


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the posterior of the predicted language, tempered by length)."""
    limit_batches(docs.sparkSession)
    name, score = f"{prefix}lang_pred", f"{prefix}score"
    kept = [c for c in docs.columns if c not in (name, score)]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    if trees is None:
        return docs.withColumns({name: F.lit(UNDETERMINED), score: F.lit(0.0)})
    model = broadcast_model(docs.sparkSession, trees)
    schema = StructType([*docs.schema, StructField(name, StringType()), StructField(score, DoubleType())])

    def predict(batches):
        trees = model_of(model)
        names = np.array(trees.languages, object)
        for batch in batches:
            column = batch.column(kept.index(text))
            data, offsets = flat(column)
            lengths = np.concatenate([trees.code_lengths(d, o) for _, _, d, o in slices(data, offsets, 1_000_000)] or [np.zeros((0, len(names)))])
            best = lengths.argmin(1) if len(lengths) else np.zeros(0, int)
            excess = (lengths - lengths.min(1, keepdims=True)) * np.log(2) if len(lengths) else lengths
            # Neighbouring bytes are not independent: long texts count as at most 200 bytes of evidence.
            weight = np.minimum(1, 200 / np.maximum(np.diff(offsets), 1))
            share = 1 / np.exp(-excess * weight[:, None]).sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(share)], names=[*kept, name, score])

    found = docs.mapInArrow(predict, schema)
    letters = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({name: F.when(letters, F.col(name)).otherwise(UNDETERMINED), score: F.when(letters, F.col(score)).otherwise(0.0)})


def _part(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def learn_from_tables(spark: SparkSession, folder: str) -> ContextTrees | None:
    """Trees from the documents that are not held out (``crc32(doc_id) mod 3`` is 1)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return learn(docs.where(_part(3) != 1), "text", "lang", F.xxhash64("doc_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs.select("doc_id", "text"), learn_from_tables(spark, folder)).select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")
