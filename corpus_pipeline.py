"""The corpus pipeline: from raw documents to packed training sequences.

Five stages, each applied to all that the one before it kept: documents
without a recognisable language go, then toxic ones; repeated passages are
cut out; of each group of near duplicates one document stays; the rest is
packed into sequences. All but the last return the columns they were given.

A stage takes ``(spark, docs, folder)``; ``folder`` holds the tables that the
two classifiers learn from. Rows with null ids or texts pass through every
stage: a text without letters has no language and goes in the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm import language_id, near_duplicates, packing, repeated_passages, toxicity
from touchpoint.llm.common import stored, unused_prefix

#: A document whose language is less certain than this is not prose in any of the known ones.
LEAST_LANGUAGE_SCORE = 0.4
#: Score from which a document is rejected as toxic.
TOXIC_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the learned languages."""
    own = unused_prefix(docs)
    found = language_id.identify(docs, language_id.learn_from_tables(spark, folder), prefix=own)
    kept = (F.col(f"{own}lang_pred") != language_id.UNDETERMINED) & (F.col(f"{own}score") >= LEAST_LANGUAGE_SCORE)
    return found.where(kept).select(*[F.col(f"`{c}`") for c in docs.columns])


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the nearest labelled examples do not vote toxic."""
    own = unused_prefix(docs)
    found = toxicity.score(docs, toxicity.learn_from_tables(spark, folder), prefix=own)
    return found.where(F.col(f"{own}score") < TOXIC_SCORE).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with earlier ones; those of which nothing is left go.

    Near duplicates keep what they share with each other, so that the next stage still finds them.
    """
    own = f"{unused_prefix(docs)}removed"
    cut = repeated_passages.remove_repeated_passages(docs, near_percent=near_duplicates.SIMILAR_PERCENT, removed=own)
    return cut.where((F.col(own) == 0) | (F.col("text") != "")).drop(own)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without near duplicates."""
    return near_duplicates.distinct_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of fixed length, one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("line dedup", without_repeated_passages),
    ("MinHash near-dedup", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written once and read by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
