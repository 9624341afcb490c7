"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Words and the beginnings of words are terms. A bounded sample of labelled
texts per class is indexed by the terms that tell the classes apart. Many
texts are compared with all examples at once in single precision; its error
is bounded, so exact cosines are needed only for the examples that can be
among the nearest, and the result is exact. The nearest examples vote by
cosine, corrected for how much rarer toxic texts are than their share of the
sample, and the nearest one is given as evidence.

Texts are scored whole where they lie; only the index travels, and its size
is bounded by ``EXAMPLES`` and ``TERMS``.

Defined cases: a null or empty text, or one without any indexed term, gets
the share of toxic texts among such examples; ties between examples go to
the one indexed first; without labels of both classes every text gets the
share of toxic labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from touchpoint.llm.common import broadcast_model, limit_batches, model_of, sample_per_group, stored
from touchpoint.llm.textbytes import Words, flat, slices

#: Labelled texts per class in the index, chosen by a hash of their id.
EXAMPLES = 3000
#: Terms in the index at most, which bounds its memory: those with the highest chi-squared.
TERMS = 20_000
#: Chi-squared (here at the 1% level) and number of examples that a term needs.
LEAST_CHI2, LEAST_EXAMPLES = 6.63, 3
NEIGHBOURS = 25
#: Terms whose weights in all examples are kept as a matrix: 12 MB.
COMMON_TERMS = 512
#: Texts compared with the examples at once, and pairs of them whose exact cosine is found at once.
ROWS, PAIRS = 128, 10_000
#: Weight of the overall share of toxic texts beside the votes.
PRIOR_WEIGHT = 0.05
#: Beginnings of words, in bytes, that count as terms of their own.
BEGINNINGS = (4, 5, 6, 7, 8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term hash and count of every distinct term of each row (of the known terms, if given)."""
    words = Words(_LOWER[data], offsets, _SEPARATORS)
    kinds, places = [words.hashes()], [np.arange(len(words.starts))]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        kinds.append(words.hashes(size)[longer] ^ np.uint64(size))
        places.append(longer)
    if known is not None:
        marked = np.zeros(1 << 18, bool)
        marked[known & np.uint64((1 << 18) - 1)] = True
        for k, hashes in enumerate(kinds):
            likely = np.flatnonzero(marked[hashes & np.uint64((1 << 18) - 1)])
            likely = likely[np.isin(hashes[likely], known)]
            kinds[k], places[k] = hashes[likely], places[k][likely]
    hashes, place = np.concatenate(kinds), np.concatenate(places)
    row = np.searchsorted(words.rows, place, "right") - 1
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)])
    return row[first], hashes[first], np.diff(np.r_[first, len(row)])


@dataclass
class Index:
    """Weights of the examples' terms: by example, by term, and as a matrix for the commonest terms."""

    terms: np.ndarray
    idf: np.ndarray
    starts: np.ndarray  # [example]: where its terms begin, and the end
    term: np.ndarray
    weight: np.ndarray
    common: np.ndarray  # [common term, example]: weight, in single precision
    place: np.ndarray  # [term]: its row in ``common``, or -1
    rare_starts: np.ndarray  # [term]: where its examples begin, and the end; none for common terms
    rare_example: np.ndarray
    rare_weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    vote: np.ndarray  # per class
    share: float
    share_without_terms: float

    def _rough(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
        """Cosines of all rows with all examples in single precision."""
        common = self.place[term] >= 0
        weights = np.zeros((rows, len(self.common)), np.float32)
        weights[row[common], self.place[term[common]]] = weight[common]
        cosines = weights @ self.common
        row, term, weight = row[~common], term[~common], weight[~common]
        at, of = _runs(self.rare_starts[term], self.rare_starts[term + 1])
        np.add.at(cosines.reshape(-1), row[of] * len(self.ids) + self.rare_example[at], (weight[of] * self.rare_weight[at]).astype(np.float32))
        return cosines

    def _cosines(self, row: np.ndarray, example: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact cosines of pairs of a row and an example."""
        found = []
        for first in range(0, len(row), PAIRS):
            pairs = slice(first, first + PAIRS)
            at, of = _runs(self.starts[example[pairs]], self.starts[example[pairs] + 1])
            found.append(np.bincount(of, weights[row[pairs][of], self.term[at]] * self.weight[at]))
        return np.concatenate(found)

    def nearest(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, example and exact cosine of the nearest examples of each row, nearest first."""
        rough = self._rough(row, term, weight, rows)
        last = max(0, len(self.ids) - NEIGHBOURS)
        # Sums of n positive products differ from the exact ones by less than this part of them.
        error = (np.bincount(row, minlength=rows) + 4) * 2.0**-22
        least = np.partition(rough, last, axis=1)[:, last] * (1 - error)
        near, example = np.nonzero((rough >= least.astype(np.float32)[:, None]) & (rough > 0))
        weights = np.zeros((rows, len(self.terms)))
        weights[row, term] = weight
        cosine = self._cosines(near, example, weights)
        order = np.lexsort((example, -cosine, near))
        near, example, cosine = near[order], example[order], cosine[order]
        first = np.arange(len(near)) - np.searchsorted(near, near) < NEIGHBOURS
        return near[first], example[first], cosine[first]

    def scores(self, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Toxicity of rows numbered from 0, each with a term at least, and the nearest example with its cosine."""
        rows = row[-1] + 1
        weight = (1 + np.log(count)) * self.idf[term]
        weight /= np.sqrt(np.bincount(row, weight**2))[row]
        near, example, cosine = self.nearest(row, term, weight, rows)
        toxic = self.toxic[example]
        votes = cosine * self.vote[toxic]
        score = (np.bincount(near, votes * toxic) + PRIOR_WEIGHT * self.share) / (np.bincount(near, votes) + PRIOR_WEIGHT)
        best = np.searchsorted(near, np.arange(rows))
        return np.minimum(1.0, score), self.ids[example[best]], np.minimum(1.0, cosine[best])


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs from ``starts`` to ``ends``, and the run that each belongs to."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def learn(labelled: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "toxic", share: float | None = None) -> Index | float:
    """The index over a sample of labelled texts, or the share of toxic ones if a class is missing.

    ``share`` gives the share of toxic texts where ``labelled`` is a sample already.
    """
    limit_batches(labelled.sparkSession)
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("int").alias("toxic"), F.col(text).alias("text"))
    if share is None:
        share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    sample = stored(sample_per_group(labelled.withColumn("pick", F.xxhash64("id")), "toxic", "pick", EXAMPLES).select("id", "toxic", "text"), "examples")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return share

    def terms(batches):
        for batch in batches:
            data, offsets = flat(batch.column(2))
            for first, _, part, at in slices(data, offsets):
                row, term, count = _terms(part, at)
                own = pa.array(row + first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(term.view(np.int64)), pa.array(count)], names=["id", "toxic", "term", "n"])

    found = stored(sample.repartition(1 + sum(sizes.values()) // 500).mapInArrow(terms, "id long, toxic int, term long, n long"), "example-terms")
    clean, toxic = sizes[0], sizes[1]
    a, b = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    chi2 = (toxic + clean) * F.pow(a * clean - b * toxic, 2) / (F.lit(float(toxic * clean)) * (a + b) * (toxic + clean - a - b))
    chosen = (
        found.groupBy("term")
        .agg(F.count("*").alias("examples"), chi2.alias("chi2"))
        .where((F.col("chi2") >= LEAST_CHI2) & (F.col("examples") >= LEAST_EXAMPLES))
        .orderBy(F.desc("chi2"), "term")
        .limit(TERMS)
    )
    # Arrow columns: as rows of Python objects, the postings would take many times their size.
    postings = found.join(F.broadcast(chosen), "term").select("id", "term", "n", "examples").toArrow().to_pandas()
    people = sample.select("id", "toxic").toArrow().to_pandas()
    if postings.empty:
        return share
    return _index(postings, people, share, sizes)


def _index(postings, people, share: float, sizes: dict[int, int]) -> Index:
    terms, term = np.unique(postings["term"].to_numpy().view(np.uint64), return_inverse=True)
    idf = np.zeros(len(terms))
    idf[term] = np.log((1 + len(people)) / postings["examples"].to_numpy())
    weight = (1 + np.log(postings["n"].to_numpy())) * idf[term]
    ids, example = np.unique(postings["id"].to_numpy(), return_inverse=True)
    weight /= np.sqrt(np.bincount(example, weight**2))[example]
    # Examples are ordered by their heaviest term, then by id.
    lead = np.zeros(len(ids), np.int64)
    heaviest = np.lexsort((term, weight))
    lead[example[heaviest]] = term[heaviest]
    order = np.lexsort((ids, lead))
    ids, example = ids[order], np.argsort(order)[example]
    # Rows with the same id count as one example.
    cells, cell = np.unique(example * len(terms) + term, return_inverse=True)
    weight, (example, term) = np.bincount(cell, weight), np.divmod(cells, len(terms))
    examples = np.bincount(term, minlength=len(terms))
    place = np.full(len(terms), -1)
    commonest = np.argsort(-examples, kind="stable")[:COMMON_TERMS]
    place[commonest] = np.arange(len(commonest))
    is_common = place[term] >= 0
    common = np.zeros((len(commonest), len(ids)), np.float32)
    common[place[term[is_common]], example[is_common]] = weight[is_common]
    rare = np.flatnonzero(~is_common)
    rare = rare[np.argsort(term[rare], kind="stable")]
    label = people.set_index("id")["toxic"]
    toxic = label.loc[ids].to_numpy()
    vote = np.array([(1 - share) / sizes[0], share / sizes[1]]) * len(people)
    bare = np.bincount(label.drop(ids).to_numpy(), minlength=2) * vote
    return Index(
        terms, idf, np.searchsorted(example, np.arange(len(ids) + 1)), term, weight,
        common, place, np.searchsorted(term[rare], np.arange(len(terms) + 1)), example[rare], weight[rare],
        ids, toxic, vote, share, float(bare[1] / bare.sum()) if bare.sum() else share,
    )


def score(docs: DataFrame, index: Index | float, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``evidence_id`` (nearest example) and ``evidence_cosine``."""
    limit_batches(docs.sparkSession)
    made = [prefix + c for c in ("score", "evidence_id", "evidence_cosine")]
    kept = [c for c in docs.columns if c not in made]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    if not isinstance(index, Index):
        return docs.withColumns(dict(zip(made, (F.lit(float(index)), F.lit(None).cast("long"), F.lit(None).cast("double")))))
    schema = StructType([*docs.schema, StructField(made[0], DoubleType()), StructField(made[1], LongType()), StructField(made[2], DoubleType())])
    shared = broadcast_model(docs.sparkSession, index)

    def rate(batches):
        index = model_of(shared)
        for batch in batches:
            scores = np.full(batch.num_rows, index.share_without_terms)
            nearest, cosines = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            bare = np.ones(batch.num_rows, bool)
            data, offsets = flat(batch.column(kept.index(text)))
            for first, _, part, at in slices(data, offsets):
                row, term, count = _terms(part, at, index.terms)
                term = np.searchsorted(index.terms, term)
                own, row = np.unique(row, return_inverse=True)
                bare[first + own] = False
                for start in range(0, len(own), ROWS):
                    some = first + own[start : start + ROWS]
                    low, high = np.searchsorted(row, (start, start + ROWS))
                    scores[some], nearest[some], cosines[some] = index.scores(row[low:high] - start, term[low:high], count[low:high])
            values = [pa.array(scores), pa.array(nearest, mask=bare), pa.array(cosines, mask=bare)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], names=[*kept, *made])

    return docs.mapInArrow(rate, schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_from_tables(spark: SparkSession, folder: str) -> Index | float:
    """The index over the labelled documents that are not held out (``crc32(doc_id) mod 5`` is 0)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic", F.xxhash64("doc_id").alias("pick"))
    usable = stored(labels.where(~_held_out() & F.col("toxic").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = sample_per_group(usable, "toxic", "pick", EXAMPLES).select("doc_id", "toxic")
    return learn(docs.join(F.broadcast(chosen), "doc_id"), share=share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, with its nearest labelled example as evidence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(docs, learn_from_tables(spark, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence_id", "evidence_cosine")
