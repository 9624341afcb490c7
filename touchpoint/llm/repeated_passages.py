"""Removal of passages that many texts share, by content-defined chunks of lines.

Only lines that occur more than once can belong to a repeated passage, so all
others leave first. What remains of a text are runs of neighbouring lines. A
run is cut into chunks where a rolling hash over neighbouring line hashes says
so, and between lines that do not stand together everywhere (the edge of a
passage). So the lines of a chunk are the same wherever one of them stands,
however far other lines have shifted it. Chunks that repeat are compared byte
by byte; then all but the first occurrence are removed, wherever neighbouring
ones add up to a passage. Single short lines, such as a licence line, stay.

Only texts with places that repeat are shuffled, once, to meet those places;
all else works on hashes. Counts are stored before they are joined, so that Spark can split the
rows of a very frequent line or chunk over several tasks.

Defined cases: equal texts count as one text and get equal results, since
whole copies are for a comparison of documents to judge; a null text stays
null and an empty one empty; a text that repeats others throughout becomes
empty; the first occurrence is the one with the smallest id (nulls last).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.llm.common import possibly_among, stored, unused_prefix

#: Characters that neighbouring repeated chunks need to be a passage: about 35 words.
PASSAGE_CHARS = 200
#: One in so many places between repeated lines is a border of chunks by its rolling hash.
BORDER_RATE = 4
#: Neighbouring words that are compared as one when texts are held against each other.
SHINGLE_WORDS = 5
NEWLINE = "\n"


def _key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _repeated_among(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """``lines`` that are in ``repeated``, with its columns; most others leave before the shuffle."""
    return possibly_among(lines, "hash", repeated, "likely").where("likely").drop("likely").join(repeated, "hash")


def _chunks(texts: DataFrame) -> DataFrame:
    """Chunks of repeated lines: where each stands in its text, its size and its hash."""
    line = F.transform(F.split("text", NEWLINE), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("chars")))
    distinct = texts.where("text <> ''").select("key", "id", line.alias("lines"))
    # Copies of a text are one entry from here on.
    entries = stored(distinct.groupBy("key").agg(F.min("id").alias("id"), F.any_value("lines").alias("lines")), "lines")
    neighbour = lambda i: F.coalesce(F.get("lines", i)["hash"], F.lit(0))
    beside = F.transform("lines", lambda x, i: F.struct(x["hash"].alias("hash"), x["chars"].alias("chars"), neighbour(i - 1).alias("above"), neighbour(i + 1).alias("below")))
    lines = entries.select("key", "id", F.posexplode(beside).alias("place", "line")).select("key", "id", "place", "line.*")
    always = lambda side: (F.min(side) == F.max(side)).alias(f"same_{side}")
    repeated = stored(lines.groupBy("hash").agg(F.count("*").alias("n"), always("above"), always("below")).where("n > 1").drop("n"), "repeated-lines")
    order = Window.partitionBy("key").orderBy("place")
    before = lambda c: F.lag(c).over(order)
    border = (
        before("place").isNull()
        | (F.col("place") - before("place") > 1)
        | ~F.col("same_above")
        | ~before("same_below")
        | (F.pmod(F.xxhash64(before("hash"), "hash"), F.lit(BORDER_RATE)) == 0)
    )
    numbered = _repeated_among(lines.drop("above", "below"), repeated).withColumn("border", border.cast("int")).withColumn("chunk", F.sum("border").over(order))
    content = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"])
    chunks = numbered.groupBy("key", "chunk").agg(
        F.any_value("id").alias("id"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("chars").alias("chars"),
        F.xxhash64(content).alias("content"),
    )
    # While a text's chunks are still together; the later join by content can then be split.
    within = F.col("first") > F.min("first").over(Window.partitionBy("key", "content"))
    return stored(chunks.withColumn("within", within), "chunks")


def _repetitions(chunks: DataFrame) -> DataFrame:
    """The chunks that repeat an earlier one; ``within`` if their own text holds an earlier one."""
    place = F.struct(F.col("id").isNull().alias("without_id"), "id", "key", "first")
    origin = stored(chunks.groupBy("content").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n"), "origins")
    return chunks.join(origin, "content").where("key <> origin.key or first <> origin.first")


def _passages(repetitions: DataFrame) -> DataFrame:
    """The repeated chunks that add up to a passage with their neighbours."""
    order = Window.partitionBy("key").orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > 1, F.lit(True)).cast("int")
    passages = repetitions.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
    size = F.sum("chars").over(Window.partitionBy("key", "passage"))
    return passages.withColumn("size", size).where(F.col("size") >= PASSAGE_CHARS).select("key", "first", "last", "content", "origin", "within")


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, as the comparison of documents forms them."""
    words = F.filter(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), r"[\t-\r ]+"), lambda w: w != "")
    run = lambda h: lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)])
    runs = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - SHINGLE_WORDS + 1, F.lit(0))), run(h))
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: F.when(F.size(h) < SHINGLE_WORDS, F.array(F.xxhash64(h))).otherwise(runs(h)))[0]


def _outside_near_copies(repetitions: DataFrame, source: DataFrame, percent: int) -> DataFrame:
    """The passages to cut if a text keeps what it shares with an earlier near copy.

    Two texts must still be near copies after all other passages are cut. So
    all pairs count as near copies at first; those that are not leave, which
    cuts more, until every pair left is similar enough in what remains.
    """
    repetitions = stored(repetitions.withColumn("other", F.col("origin.key")), "repetitions")
    near = stored(_passages(repetitions).where("not within").select("key", F.col("origin.key").alias("other")).where("key <> other").distinct(), "near")
    concerned = near.select("key").union(near.select("other")).distinct()
    possible = possibly_among(source.select("key", "text"), "key", concerned, "possible").where("possible")
    texts = stored(possible.join(concerned, "key", "left_semi").groupBy("key").agg(F.any_value("text").alias("text")), "compared-texts")
    open_pairs = near
    while True:
        free = repetitions.join(near.withColumn("near", F.lit(True)), ["key", "other"], "left").where("near is null or within")
        gone = stored(_passages(free), "passages")
        places = gone.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("places"))
        left = F.when(F.col("places").isNull(), F.col("text")).otherwise(_with_lines("text", F.col("places"), _left_over))
        rest = texts.join(places, "key", "left").select("key", left.alias("text"))
        both = open_pairs.join(rest.toDF("key", "text_a"), "key").join(rest.toDF("other", "text_b"), "other")
        sets = F.array(F.struct(_shingles(F.col("text_a")).alias("a"), _shingles(F.col("text_b")).alias("b")))
        similar = F.transform(sets, lambda s: 100 * F.size(F.array_intersect(s["a"], s["b"])) >= percent * F.size(F.array_union(s["a"], s["b"])))[0]
        failed = stored(both.where(~similar).select("key", "other"), "not-near")
        if failed.isEmpty():
            return gone
        near = stored(near.join(failed, ["key", "other"], "left_anti"), "near")
        changed = failed.select("key").distinct()
        open_pairs = near.join(changed, "key", "left_semi").union(near.join(changed.toDF("other"), "other", "left_semi").select("key", "other")).distinct()


def _places(repetitions: DataFrame) -> DataFrame:
    """For every text concerned, the chunks in it that repeat others or are repeated."""
    last = F.col("origin.first") + F.col("last") - F.col("first")
    origins = repetitions.select(F.col("origin.key").alias("key"), F.col("origin.first").alias("first"), last.alias("last"), "content", F.lit(False).alias("again"))
    places = repetitions.select("key", "first", "last", "content", F.lit(True).alias("again")).union(origins.distinct())
    return places.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last", "content", "again"))).alias("places"))


def _differing(found: DataFrame, text: str, places: str) -> list[int]:
    """Hashes that stand for different bytes at different places.

    With 64 bits these are a few in a million million chunks, so they fit the driver.
    """
    pieces = found.where(F.col(places).isNotNull()).select(F.explode(_with_lines(text, F.col(places), _cut_out)).alias("piece")).select("piece.*")
    return [row[0] for row in pieces.groupBy("content").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high")).where("low <> high").select("content").collect()]


def _with_lines(text: str, places: Column, work) -> Column:
    """``work(lines, places)`` with the text split once, not once for each place."""
    return F.transform(F.array(F.struct(F.split(text, NEWLINE).alias("lines"), places.alias("places"))), lambda x: work(x["lines"], x["places"]))[0]


def _cut_out(lines: Column, places: Column) -> Column:
    piece = lambda p: F.array_join(F.slice(lines, p["first"] + 1, p["last"] - p["first"] + 1), NEWLINE)
    return F.transform(places, lambda p: F.struct(p["content"].alias("content"), piece(p).alias("bytes")))


def _left_over(lines: Column, places: Column) -> Column:
    """The lines between the removed places, which are in order."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(places, i - 1)["last"] + 1)
    end = lambda i: F.coalesce(F.get(places, i)["first"], F.size(lines))
    gaps = F.transform(F.sequence(F.lit(0), F.size(places)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.array_join(F.flatten(gaps), NEWLINE)


def remove_repeated_passages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", near_percent: int | None = None, removed: str | None = None) -> DataFrame:
    """``docs`` with passages that stand in an earlier text cut out of ``text``.

    With ``near_percent``, a text keeps what it shares with an earlier one if
    their sets of five-word shingles are that similar, for a later comparison
    of documents; passages of all other texts are cut out. ``removed`` names a column for the number of lines cut.
    """
    own = unused_prefix(docs)
    source = docs.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text")).withColumn("key", _key(F.col("text")))
    key, places = f"{own}key", f"{own}places"
    repetitions = _repetitions(_chunks(source))
    passages = stored(_passages(repetitions), "passages") if near_percent is None else _outside_near_copies(repetitions, source, near_percent)
    concerned = stored(_places(passages), "places").toDF(key, places)
    possible = f"{own}possible"
    keyed = possibly_among(docs.withColumn(key, _key(F.col(f"`{text}`"))), key, concerned.select(key), possible)
    found = stored(keyed.where(possible).join(concerned, key, "left").drop(key, possible), "texts-with-places")
    others = keyed.where(~F.col(possible)).drop(key, possible)
    differing = _differing(found, f"`{text}`", places)
    gone = F.filter(places, lambda p: p["again"] & ~p["content"].isin(differing)) if differing else F.filter(places, lambda p: p["again"])
    count = F.coalesce(F.aggregate(gone, F.lit(0), lambda n, p: n + p["last"] - p["first"] + 1), F.lit(0))
    cut = found.withColumn(f"{own}text", F.when(count == 0, F.col(f"`{text}`")).otherwise(_with_lines(f"`{text}`", gone, _left_over)))
    columns = [F.col(f"{own}text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != removed]
    made = lambda lines: [lines.cast("long").alias(removed)] if removed else []
    untouched = [F.col(f"`{c}`") for c in docs.columns if c != removed]
    return cut.select(*columns, *made(count)).union(others.select(*untouched, *made(F.lit(0))))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and the number of lines cut."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, removed="lines_removed")
